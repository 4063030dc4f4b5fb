"""Licence notices in texts, found by the Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Callable
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

THRESHOLD = 0.8

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {0} as published by the Free Software Foundation, either version {1} of the "
    "License, or (at your option) any later version. This program is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You "
    "should have received a copy of the GNU {0} along with this program. If not, see "
    "<https://www.gnu.org/licenses/>."
)
GNU_LICENSES = (
    ("GPL-2.0-or-later", "General Public License", "2"),
    ("GPL-3.0-or-later", "General Public License", "3"),
    ("LGPL-2.1-or-later", "Lesser General Public License", "2.1"),
    ("LGPL-3.0-or-later", "Lesser General Public License", "3"),
    ("AGPL-3.0-or-later", "Affero General Public License", "3"),
)

# Notices by SPDX identifier, in the wording that their licences recommend.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    (
        "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    # The standard paragraphs in full.
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the '
        "Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the '
        "Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software. THE SOFTWARE IS "
        'PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
        "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
        "OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of "
        "source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. 3. Neither the "
        "name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written "
        "permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND "
        "ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED "
        "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
        "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED "
        "TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
        "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
        "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN "
        "ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
        "DAMAGE.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of "
        "source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND "
        "ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED "
        "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
        "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED "
        "TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
        "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
        "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN "
        "ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
        "DAMAGE.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
        "agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
        "implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    *(
        (name, GNU_NOTICE[:end].format(license, version))
        for name, license, version in GNU_LICENSES
        for end in (GNU_NOTICE.index(" This program is distributed"), None)
    ),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
)


_WORD = re.compile(r"[^\W_]+")


def _bigrams(text: str) -> list[str]:
    """Pairs of neighbouring words in lower case; all but letters and digits separates words."""
    return [f"{a} {b}" for a, b in pairwise(_WORD.findall(text.lower()))]


def _telling_words(grams: list[str], ratio: float) -> set[str]:
    """Words of a template, longest first, of which every match holds at least one.

    A match shares at least ``ratio`` of the template's bigrams. Words that together
    touch more bigrams than a match may lack can't all be missing from it.
    """
    words, touched = set(), set()
    for word in sorted({w for gram in grams for w in gram.split()}, key=lambda w: (-len(w), w)):
        words.add(word)
        touched |= {gram for gram in grams if word in gram.split()}
        if len(touched) > (1 - ratio) * len(grams):
            break
    return words


def _matcher(templates: list[tuple[str, list[str]]], threshold: float) -> Callable[[str], list[tuple[int, str, float]]]:
    """A function from a text to the line, licence and score of each notice in it."""
    known = [(name, set(grams), len(grams)) for name, grams in templates]
    ratio = threshold / (2 - threshold)

    def find(text):
        words, line_of = [], []
        spans = set()
        for number, line in enumerate(text.split("\n"), 1):
            own = _WORD.findall(line.lower())
            if len(own) > 1:
                spans.add((len(words), len(words) + len(own) - 1))
            words += own
            line_of += [number] * len(own)
        grams = [f"{a} {b}" for a, b in pairwise(words)]
        spans.add((0, len(grams)))
        found = []
        for name, wanted, length in known:
            least = ratio * len(wanted) - 1e-9
            hits = [0, *accumulate(gram in wanted for gram in grams)]
            if hits[-1] < least:
                continue
            windows = {(a, a + length) for a in range(len(grams) - length + 1) if hits[a + length] - hits[a] >= least}
            for a, b in windows | {(a, b) for a, b in spans if hits[b] - hits[a] >= least}:
                held = set(grams[a:b])
                shared = len(held & wanted)
                score = 2 * shared / (len(held) + len(wanted))
                if score >= threshold:
                    first = next(i for i in range(a, b) if grams[i] in wanted)
                    found.append((-shared, -score, a, b, name, line_of[first]))
        best: dict[tuple[int, str], float] = {}
        taken: list[tuple[int, int]] = []
        for _, score, a, b, name, line in sorted(found):
            at = bisect(taken, (a, b))
            if (at and taken[at - 1][1] > a) or (at < len(taken) and taken[at][0] < b):
                continue
            taken.insert(at, (a, b))
            key = line, name
            best[key] = max(best.get(key, 0.0), -score)
        return [(line, name, score) for (line, name), score in sorted(best.items())]

    return find


def find_licenses(
    df: DataFrame,
    text: str = "text",
    into: str = "notice",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per notice whose wording matches a licence's template.

    Each template is compared with every stretch of its own length in the text, across
    line breaks, and with each line and the whole text. ``into`` holds the ``line`` on
    which the notice begins, counted from 1, the ``license`` and the ``score``: twice the
    shared word bigrams over the sum of both counts. Where passages
    overlap, the one that shares most with its template stands for them, so that licences of
    similar wording are told apart; a line has one row per licence. Texts without any of the templates' telling words can't match and
    are set aside first.

    Texts without a match, null and empty texts give no row. Other columns pass
    through; a column named ``into`` is replaced.
    """
    table = [(name, grams) for name, wording in templates if (grams := _bigrams(wording))]
    if not table:
        raise ValueError("no template has two words")
    ratio = threshold / (2 - threshold)
    telling = set().union(*(_telling_words(sorted(set(grams)), ratio) for _, grams in table))
    any_telling = "|".join(re.escape(w) for w in sorted(telling))
    may_match = F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{any_telling})(?![\p{{L}}\p{{N}}])")
    find = F.udf(_matcher(table, threshold), "array<struct<line:int,license:string,score:double>>")
    return df.where(may_match).withColumn(into, F.explode(find(F.col(text))))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, by line."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", "notice.line", "notice.license", "notice.score")

"""Repeated runs of lines against a search of every run at every earlier place."""

from __future__ import annotations

import random
import re

import pytest

from plantpulse.llm.line_dedup import remove_repeated_lines


def without_copies(texts, min_words):
    """Texts, in order, without lines of runs that stand at an earlier place."""
    lines = [text.split("\n") for text in texts]
    words = [[len(re.findall(r"[^\x20\x09-\x0D]+", line)) for line in text] for text in lines]
    first, removed = {}, [set() for _ in texts]
    for d, text in enumerate(lines):
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                if sum(words[d][a:b]) >= min_words:
                    source = first.setdefault(tuple(text[a:b]), (d, a))
                    if source[0] != d or source[1] + b - a <= a:
                        removed[d].update(range(a, b))
    return [
        ("\n".join(line for i, line in enumerate(text) if i not in removed[d]), len(removed[d]))
        for d, text in enumerate(lines)
    ]


def dedup(spark, texts, min_words):
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, `row.a` int")
    rows = remove_repeated_lines(frame.repartition(3), min_words=min_words).orderBy("doc_id").collect()
    return [(r["text"], r["removed_lines"]) for r in rows]


@pytest.mark.parametrize("seed", range(3))
def test_random_corpora_equal_a_full_search(spark, seed):
    rng = random.Random(seed)
    pool = ["", " ", "one", "two words", "now three words", "a b c d", "\t x"]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(1, 14))) for _ in range(60)]
    assert dedup(spark, texts, 7) == without_copies(texts, 7)


def test_runs_put_together_from_two_places_stay(spark):
    a, b, c = (" ".join([letter] * 20) for letter in "ABC")
    texts = [f"{a}\n{b}", f"{b}\n{c}", f"{a}\n{b}\n{c}"]
    assert dedup(spark, texts, 50) == [(t, 0) for t in texts]
    assert dedup(spark, [*texts, f"new\n{a}\n{b}\n{c}"], 50)[3] == ("new", 3)


def test_a_line_repeated_over_and_over_keeps_its_first_run(spark):
    assert dedup(spark, ["\n".join(["five words in this line"] * 500)], 20) == [("\n".join(["five words in this line"] * 4), 496)]

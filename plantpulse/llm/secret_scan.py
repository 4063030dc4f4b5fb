"""Secrets in texts: known credential formats and high-entropy strings.

Everything is expressed with built-in functions, so the scan is one projection
over the table, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"

WINDOW = 20  # characters per entropy window


@dataclass(frozen=True)
class Format:
    """A credential format: its pattern, and the least length of one group of it."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    Format(
        "assign",
        r"""(?=[apstAPST])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        12,
    ),
    Format("access", "AKIA[A-Z0-9]+", 0, 18),
    # A shorter run is never a match, so the bound is in the pattern.
    Format("hex", "[0-9a-f]{16,}", 0, 16),
)

# Strings that may be secrets for their entropy: long runs with a digit in them.
CANDIDATE = Format(
    "entropy",
    rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{{{WINDOW},}}",
    0,
    WINDOW,
)

# Character classes of candidates and the bits per character from which a window of
# such characters counts as random. The first class that fits applies.
ENTROPY_CLASSES = (
    ("[0-9a-fA-F]+", 3.0),
    ("[A-Z0-9]+|[a-z0-9]+", 3.5),
    ("[A-Za-z0-9+/_=-]+", 3.8),
)

# Candidates that are long but not secret: plain numbers and dates, words joined by
# dashes or underscores with a number at the end, UUIDs, placeholders.
ALLOWED = (
    "[0-9/_=+-]+",
    "(?:[A-Za-z]?[a-z]*[-/_=+]+)*+[A-Za-z]?[a-z]*[-/_=+]*[0-9]{1,8}",
    "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    ".*(?:EXAMPLE|example|placeholder|0123456789|abcdefgh|ABCDEFGH).*",
)


def _matches(text: Column, form: Format) -> Column:
    """Leftmost non-overlapping matches of a format, as spans.

    Each extracted piece holds the text since the last match and the match itself,
    so the pieces' lengths add up to positions. ``\\G`` ties a piece to the end of
    the one before it, which keeps the scan linear in the text.
    """
    pieces = F.transform(
        F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{form.pattern})"), F.lit(0)),
        lambda piece: F.struct(
            F.char_length(piece).alias("size"),
            F.regexp_extract(piece, form.pattern, 0).alias("value"),
            F.char_length(F.regexp_extract(piece, form.pattern, form.group)).alias("length"),
        ),
    )

    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + piece["size"]
        span = F.struct(
            (end - F.char_length(piece["value"])).alias("start"),
            F.lit(FORMATS.index(form) if form in FORMATS else len(FORMATS)).alias("rank"),
            end.alias("end"),
            F.lit(form.kind).alias("kind"),
            piece["value"].alias("value"),
        )
        found = F.when(
            piece["length"] >= form.least, F.concat(state["found"], F.array(span))
        ).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(pieces, start, step, lambda state: state["found"])


def _clog(count: Column) -> Column:
    """count * log2(count), zero at zero."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _random_part(value: Column, threshold: Column) -> Column:
    """Where the windows whose entropy reaches ``threshold`` begin and end.

    The entropy of a window of W characters is log2(W) - S / W, where S is the sum of
    count * log2(count) over its characters. The counts are carried along: moving on by
    one character changes two of them, and S with them. They are kept in a string with one
    place per character that candidates may have, where the letter A stands for zero.
    """
    w, zero = WINDOW, ord("A")
    characters = F.split(value, "")
    leaving = F.concat(F.array_repeat(F.lit(""), w), characters)

    def place(char: Column) -> Column:
        return F.ascii(char) - ord("+") + 1

    def counted(counts: Column, char: Column) -> Column:
        return F.ascii(F.substr(counts, place(char), F.lit(1))) - zero

    def changed(counts: Column, char: Column, count: Column) -> Column:
        return F.overlay(counts, F.char(count + zero), place(char), F.lit(1))

    def leave(state: Column, step: Column) -> Column:
        n = counted(state["counts"], step["left"])
        return F.when(
            step["left"] != "",
            F.struct(
                (state["total"] - _clog(n) + _clog(n - 1)).alias("total"),
                changed(state["counts"], step["left"], n - 1).alias("counts"),
            ),
        ).otherwise(F.struct(state["total"].alias("total"), state["counts"].alias("counts")))

    def come(state: Column, step: Column) -> Column:
        n = counted(state["counts"], step["came"])
        total = state["total"] - _clog(n) + _clog(n + 1)
        high = (state["i"] + 1 >= w) & (F.log2(F.lit(float(w))) - total / w >= threshold)
        return F.struct(
            (state["i"] + 1).alias("i"),
            total.alias("total"),
            changed(state["counts"], step["came"], n + 1).alias("counts"),
            F.when(high & (state["first"] < 0), state["i"] + 1 - w).otherwise(state["first"]).alias("first"),
            F.when(high, state["i"] + 1).otherwise(state["last"]).alias("last"),
        )

    def step(state: Column, change: Column) -> Column:
        # Transforming one element evaluates the state after leaving only once.
        left = F.transform(F.array(leave(state, change)), lambda s: come(_with(state, s), change))
        return left[0]

    start = F.struct(
        F.lit(0).alias("i"),
        F.lit(0.0).alias("total"),
        F.lit("A" * (ord("z") - ord("+") + 1)).alias("counts"),
        F.lit(-1).alias("first"),
        F.lit(-1).alias("last"),
    )
    changes = F.zip_with(
        characters,
        F.slice(leaving, F.lit(1), F.char_length(value)),
        lambda came, left: F.struct(came.alias("came"), left.alias("left")),
    )
    return F.aggregate(changes, start, step)


def _with(state: Column, new: Column) -> dict[str, Column]:
    """The state's fields, with the total and counts of ``new``."""
    return {name: state[name] for name in ("i", "first", "last")} | {"total": new["total"], "counts": new["counts"]}


def _random_spans(text: Column, allowed: tuple[str, ...]) -> Column:
    """Spans of the random parts of candidate strings, allow-list aside."""
    listed = "^(?:" + "|".join(f"(?:{a})" for a in allowed) + ")$" if allowed else "^$"

    def threshold(value: Column) -> Column:
        bits = F.lit(0.0)
        for pattern, least in reversed(ENTROPY_CLASSES):
            bits = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(least)).otherwise(bits)
        return bits

    candidates = F.filter(_matches(text, CANDIDATE), lambda s: ~s["value"].rlike(listed))
    classed = F.transform(
        candidates, lambda s: F.struct(s.alias("span"), threshold(s["value"]).alias("bits"))
    )
    windows = F.transform(
        classed,
        lambda c: F.struct(
            c["span"].alias("span"), _random_part(c["span"]["value"], c["bits"]).alias("part")
        ),
    )
    return F.transform(
        F.filter(windows, lambda c: c["part"]["last"] > 0),
        lambda c: F.struct(
            (c["span"]["start"] + c["part"]["first"]).alias("start"),
            c["span"]["rank"].alias("rank"),
            (c["span"]["start"] + c["part"]["last"]).alias("end"),
            c["span"]["kind"].alias("kind"),
            c["span"]["value"].alias("value"),
        ),
    )


def scan_secrets(
    df: DataFrame,
    text: str = "text",
    into: str = "secrets",
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """Add the spans of secrets in each text, ordered by start.

    A span holds ``start`` and ``end`` (code points, end exclusive), its ``kind``
    (``assign``: a value assigned to a credential's name, ``access``: an access key
    id, ``hex``: a long run of hex digits, ``entropy``: any other random-looking
    string), the kind's ``rank`` among spans with equal starts and the matched
    ``value``. ``allowed`` holds patterns of whole strings that are never reported
    for their entropy alone; it doesn't suppress the known formats. A random string
    that overlaps a known format is reported once, under the format.

    A null or empty text has no spans. Other columns pass through; a column named
    ``into`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*(_matches(body, form) for form in FORMATS))
    both = df.withColumn(
        into, F.struct(known.alias("known"), _random_spans(body, allowed).alias("random"))
    )
    known, random = F.col(into)["known"], F.col(into)["random"]
    apart = F.filter(
        random,
        lambda r: ~F.exists(known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])),
    )
    return both.withColumn(into, F.array_sort(F.concat(known, apart)))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per known format, a digest of their spans,
    and all spans as text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets")
    kinds = [form.kind for form in FORMATS]

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return scan_secrets(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(span_text(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256).alias(
            "base_sha256"
        ),
        span_text(spans).alias("spans"),
    )

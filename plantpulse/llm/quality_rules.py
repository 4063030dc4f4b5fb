"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in that is was for on with as at be by this are from or an it he "
    "der die das und ist von mit den dem des ein eine zu im auf für nicht sich auch "
    "le la les et est un une du de que qui dans pour sur au aux par en "
    "el los las y es con por para se del al lo su como"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``measure`` lies within ``least`` and ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


# A text must have 50 words, half of them outside repeated three-word windows.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeated_word_share", most=0.5),
)

RULES = (
    Rule("mean_word_chars", least=2.0, most=15.0),
    Rule("symbol_share", most=0.2),
    Rule("shout_share", most=0.2),
    Rule("stop_word_share", least=0.05),
    Rule("duplicate_line_share", most=0.6),
)


def passes(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """The rules as one condition."""
    tests = [F.lit(True)]
    for rule in rules:
        if rule.least is not None:
            tests.append(measures[rule.measure] >= rule.least)
        if rule.most is not None:
            tests.append(measures[rule.measure] <= rule.most)
    return reduce(Column.__and__, tests)


def _window_hashes(words: Column) -> Column:
    """A hash and the place of every window of three words."""
    n = F.size(words)
    rest = lambda k: F.slice(words, F.lit(k + 1), F.greatest(n - k, F.lit(0)))
    zipped = F.arrays_zip(words.alias("a"), rest(1).alias("b"), rest(2).alias("c"))
    hashes = F.transform(zipped, lambda w: F.xxhash64(w["a"], w["b"], w["c"]))
    return F.slice(hashes, F.lit(1), F.greatest(n - 2, F.lit(0)))


def _covered(places: Column) -> Column:
    """How many words the windows of three words that start at these places cover."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        places,
        start,
        lambda state, at: F.struct(
            (state["words"] + at + 3 - F.greatest(state["end"], at)).alias("words"),
            (at + 3).alias("end"),
        ),
        lambda state: state["words"],
    )


def with_text_measures(df: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add a struct of counts of each text's words, symbols, lines and repetitions.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_shouts``
    (words ending in two exclamation marks), ``n_stop_words``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words inside three-word windows that occur twice or more in
    the text). All are zero for a null or empty text.
    """
    col = lambda name: F.col(into)[name]
    body = F.coalesce(F.col(text), F.lit(""))
    df = df.withColumn(
        into,
        F.struct(
            F.array_remove(F.split(body, SPACE), "").alias("words"),
            F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
            F.char_length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).alias("n_symbols"),
        ),
    )
    df = df.withColumn(
        into,
        F.struct(
            F.size(col("words")).alias("n_words"),
            F.char_length(F.array_join(col("words"), "")).alias("word_chars"),
            col("n_symbols").alias("n_symbols"),
            F.size(F.filter(col("words"), lambda w: F.endswith(w, F.lit("!!")))).alias("n_shouts"),
            F.size(F.filter(col("words"), lambda w: F.lower(w).isin(STOP_WORDS))).alias(
                "n_stop_words"
            ),
            F.size(col("lines")).alias("n_lines"),
            (F.size(col("lines")) - F.size(F.array_distinct(col("lines")))).alias("n_dup_lines"),
            _window_hashes(col("words")).alias("windows"),
        ),
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_shouts", "n_stop_words", "n_lines", "n_dup_lines")
    # Sorting brings equal windows together; most texts repeat none and skip it.
    repeats = F.size(F.array_distinct(col("windows"))) < F.size(col("windows"))
    placed = F.transform(col("windows"), lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    df = df.withColumn(
        into,
        F.struct(
            *(col(name).alias(name) for name in counts),
            F.when(repeats, F.sort_array(placed)).alias("ordered"),
        ),
    )
    again = F.filter(
        col("ordered"),
        lambda w, i: F.coalesce(w["hash"] == F.get(col("ordered"), i - 1)["hash"], F.lit(False))
        | F.coalesce(w["hash"] == F.get(col("ordered"), i + 1)["hash"], F.lit(False)),
    )
    places = F.sort_array(F.transform(again, lambda w: w["at"]))
    return df.withColumn(
        into,
        F.struct(
            *(col(name).cast("long").alias(name) for name in counts),
            F.coalesce(_covered(places), F.lit(0)).cast("long").alias("n_repeat_words"),
        ),
    )


def apply_quality_rules(
    df: DataFrame,
    text: str = "text",
    into: str = "measures",
    base: tuple[Rule, ...] = BASE_RULES,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Add the measures of each text, and whether it passes the rules.

    The struct ``into`` gains ``base_failed`` (a base rule is broken) and ``kept``
    (no rule at all is broken). A null or empty text fails by its word count. Other
    columns pass through; a column named ``into`` is replaced.
    """
    df = with_text_measures(df, text, into)
    m = F.col(into)
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    measures = {
        "n_words": m["n_words"],
        "repeated_word_share": m["n_repeat_words"] / words,
        "mean_word_chars": m["word_chars"] / words,
        "symbol_share": m["n_symbols"] / words,
        "shout_share": m["n_shouts"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "duplicate_line_share": m["n_dup_lines"] / lines,
    }
    base_passed = passes(base, measures)
    return df.withColumn(
        into,
        m.withField("base_failed", ~base_passed).withField(
            "kept", base_passed & passes(rules, measures)
        ),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    m = F.col("measures")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return apply_quality_rules(docs).select("doc_id", *(m[name].alias(name) for name in names))

"""Repeated runs of lines: every copy but the first is deleted.

The corpus is a sequence of line ids. Prefix doubling ranks its suffixes by their
first line, then by their first 2, 4, 8, ... lines, until no two suffixes agree.
Suffixes of equal rank form an interval of the suffix array whose common prefix has
at least that many lines. Two such prefixes, one from a run's first line and one up to its
last, tell every run of lines apart, so a run is compared as a whole with earlier places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.storage import staged

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _document_key(doc_id: str, text: str) -> Column:
    """Names a row; rows with equal id and text share the name."""
    return F.xxhash64(
        F.coalesce(F.col(doc_id).cast("string"), F.lit("")),
        F.col(doc_id).isNull(),
        F.coalesce(F.col(text), F.lit("")),
    )


def _ranked(suffixes: DataFrame, by: list[str], width: int) -> DataFrame:
    """Suffixes that share their first ``width`` lines with another one, with that prefix's rank.

    Ranks follow the sort order of ``by``.
    """
    intervals = (
        suffixes.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
        .sort(*by)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    ranked = suffixes.join(intervals, by).withColumn("width", F.lit(width))
    return ranked.drop(*by)


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Add ``ahead`` and ``behind``: how many lines it takes from this one on, or up to this
    one, to hold ``min_words`` words; null if the text hasn't as many.

    A longer run is covered by the shortest ones within it.
    """
    text = Window.partitionBy("key")
    after = F.sum("words").over(text.orderBy("at"))
    totals = lines.withColumn("after", after).withColumn("before", F.col("after") - F.col("words"))
    start = Window.unboundedPreceding
    ends = F.count(F.lit(1)).over(text.orderBy("before").rangeBetween(start, min_words - 1))
    begins = F.count(F.lit(1)).over(text.orderBy("after").rangeBetween(start, -min_words))
    enough = F.max("after").over(text) - F.col("before") >= min_words
    return totals.select(
        "doc",
        "key",
        "at",
        "head",
        F.when(enough, ends - F.col("at")).cast("int").alias("ahead"),
        F.when(F.col("after") >= min_words, F.col("at") + 1 - begins).cast("int").alias("behind"),
    )


def repeated_runs(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Later copies of runs of lines: ``key`` of the document and its ``windows``.

    A window ``(at, end)`` covers lines (counted from 0, end exclusive) with ``min_words``
    words that stand together at an earlier place of the corpus, by document id and line.
    Longer runs appear as overlapping windows.
    """
    lines = df.select(
        F.col(f"`{doc_id}`").alias("doc"),
        _document_key(doc_id, text).alias("key"),
        F.posexplode(
            F.transform(
                F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n"),
                lambda x: F.struct(F.xxhash64(x).alias("head"), F.regexp_count(x, F.lit(WORD)).alias("words")),
            )
        ).alias("at", "line"),
    ).select("doc", "key", "at", "line.*")
    # Partitioned by text, the lines stay in place for what follows.
    lines = _shortest_runs(lines.repartition("key").dropDuplicates(["key", "at"]), min_words)
    alike = staged(_ranked(lines, ["head"], 1), "line-suffixes")
    suffixes, width = alike.select("key", "at", "rank", "width"), 1
    prefixes = suffixes
    while not suffixes.isEmpty():
        # The next ``width`` lines are the prefix of the suffix that begins after them.
        heads = suffixes.select("key", "at", F.col("rank").alias("head"))
        tails = suffixes.select("key", (F.col("at") - width).alias("at"), F.col("rank").alias("tail"))
        width *= 2
        suffixes = staged(_ranked(heads.join(tails, ["key", "at"]), ["head", "tail"], width), "line-suffixes")
        prefixes = prefixes.unionByName(suffixes)

    ahead = F.struct(F.col("at"), F.col("ahead").alias("size"))
    behind = F.struct((F.col("at") + 1 - F.col("behind")).alias("at"), F.col("behind").alias("size"))
    runs = alike.select("doc", "key", F.explode(F.array(ahead, behind)).alias("run")).select("doc", "key", "run.*")
    width = F.expr("shiftleft(1, length(bin(size)) - 1)")  # the greatest power of two within
    runs = runs.where("size IS NOT NULL").distinct().withColumn("width", width)
    heads = prefixes.select("key", "at", "width", F.col("rank").alias("head"))
    tails = prefixes.select("key", F.col("at").alias("last"), "width", F.col("rank").alias("tail"))
    runs = runs.join(heads, ["key", "at", "width"]).withColumn("last", F.expr("at + size - width"))
    runs = staged(runs.join(tails, ["key", "last", "width"]).drop("last"), "line-runs")
    same = ["size", "head", "tail"]
    firsts = runs.groupBy(*same).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "key", "at")).alias("first")
    )
    copies = runs.join(firsts.where("n > 1"), same)
    # A run that repeats itself line by line is no copy of the part that it overlaps.
    apart = (F.col("key") != F.col("first.key")) | (F.col("at") >= F.col("first.at") + F.col("size"))
    return copies.where(apart).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("at", (F.col("at") + F.col("size")).alias("end")))).alias("windows")
    )


def _stretches(windows: Column) -> Column:
    """Windows that overlap or touch, merged."""
    span = "array<struct<at:int,end:int>>"

    def step(done: Column, window: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["at"].alias("at"), F.greatest(last["end"], window["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (window["at"] <= F.try_element_at(done, F.lit(-1))["end"]),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer)),
        ).otherwise(F.concat(done, F.array(window)))

    return F.aggregate(windows, F.array().cast(span), step)


def remove_repeated_lines(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = MIN_WORDS,
    into: str = "removed_lines",
) -> DataFrame:
    """Delete later copies of repeated runs of lines that hold ``min_words`` words.

    The first copy, by document id and line, stays. Runs may repeat within a text or
    across texts; shorter ones, such as common phrases and notices, stay everywhere. All
    lines of a run must stand together at one earlier place.
    ``into`` counts the lines that a text lost. Every row is kept, with an empty text
    if all of its lines were copies. Rows that agree in id and text count as one
    document, so neither is a copy of the other; a null text stays null.

    Other columns pass through; a column named ``into`` is replaced.
    """
    runs = repeated_runs(df, doc_id, text, min_words)
    names = [c for c in df.columns if c != into]
    row = F.struct(*(F.col(f"`{c}`") for c in names)).alias("row")
    joined = df.select(row, _document_key(doc_id, text).alias("key")).join(runs, "key", "left")
    joined = joined.select(
        "row",
        F.when(F.col("windows").isNotNull(), F.split(F.col("row")[text], "\n")).alias("lines"),
        _stretches(F.col("windows")).alias("runs"),
    )

    stays = F.filter(
        F.col("lines"),
        lambda line, i: ~F.exists("runs", lambda run: (run["at"] <= i) & (i < run["end"])),
    )
    cut = F.col("runs").isNotNull()
    # Exploding one element keeps later filters from evaluating the lines once more.
    joined = joined.select("row", "lines", F.explode(F.array(F.when(cut, stays))).alias("stays"))
    shorter = F.col("stays").isNotNull()
    return joined.select(
        *(
            F.when(shorter, F.array_join("stays", "\n")).otherwise(F.col("row")[c]).alias(c)
            if c == text
            else F.col("row")[c].alias(c)
            for c in names
        ),
        F.when(shorter, F.size("lines") - F.size("stays")).otherwise(0).alias(into),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without later copies of repeated passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)

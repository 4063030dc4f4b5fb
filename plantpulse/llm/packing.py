"""Pack texts of any length into as few sequences of a fixed length as possible.

How many sequences are needed depends on the lengths' histogram alone, which is small
however large the corpus is. So the packing is planned on the driver, for lengths and not
for texts: patterns of a few lengths that exactly fill a sequence are enumerated, and a
non-negative least-squares fit tells how often each should be used to bring about the
histogram. The counts are rounded down, and what they leave over is packed best fit first,
the longest lengths before shorter ones. Spark then deals the texts of each length to the
places that the plan has for it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.bpe import VOCABULARY, _encoded, read_definition
from plantpulse.llm.storage import staged

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

# How many of the enumerated patterns are fitted: those that the histogram can fill most often.
PATTERNS = 4096
SWEEPS = 20

# A group of equal sequences: how many, and their content as (length, how often in a row).
Group = tuple[int, tuple[tuple[int, int], ...]]


def _filling_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of two or three lengths that fill a sequence, one row each; 0 for no third."""
    limit = len(counts) - 1
    lengths = np.flatnonzero(counts[:limit])
    first, second = np.meshgrid(lengths, lengths, indexing="ij")
    third = limit - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    first, second, third = first[fits], second[fits], third[fits]
    there = (third == 0) | (counts[third] > 0)
    patterns = np.stack([first, second, third], axis=1)[there]
    stock = np.where(patterns > 0, counts[patterns], counts.max())
    best = np.argsort(-stock.min(axis=1), kind="stable")[:PATTERNS]
    return patterns[best]


def _fitted_repeats(counts: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """How often to use each pattern: a non-negative least-squares fit to the histogram.

    Coordinate descent: each step sets one pattern's count to its best value given the others.
    """
    rest = counts.astype(float).tolist()
    members = [[n for n in row if n] for row in patterns.tolist()]
    weights = [sum(row.count(n) for n in row) for row in members]
    repeats = [0.0] * len(members)
    for _ in range(SWEEPS):
        for p, row in enumerate(members):
            change = sum(rest[n] for n in row) / weights[p]
            change = max(change, -repeats[p])
            if change:
                repeats[p] += change
                for n in row:
                    rest[n] -= change
    return np.array(repeats)


def _best_fit(counts: np.ndarray) -> Iterator[Group]:
    """Pack what is left, the longest first, each into the fullest sequences with room for it.

    Sequences with equal content are handled as one group, so the work depends on the number
    of lengths and not of texts.
    """
    limit = len(counts) - 1
    by_room: dict[int, list[Group]] = {}
    rooms = np.zeros(limit + 1, np.int64)  # groups by the room they have left

    def put(group: Group, room: int) -> None:
        by_room.setdefault(room, []).append(group)
        rooms[room] += 1

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            wide = np.flatnonzero(rooms[length:])
            if len(wide):
                room = int(wide[0]) + length
                size, content = by_room[room].pop()
                rooms[room] -= 1
            else:
                room, size, content = limit, left, ()
            # As many as fit into each sequence, and the rest into one more.
            times = min(room // length, left)
            used = min(size, left // times)
            if size > used and content:
                put((size - used, content), room)
            put((used, (*content, (length, times))), room - times * length)
            left -= used * times
    for groups in by_room.values():
        yield from groups


def plan_packing(counts: np.ndarray) -> list[Group]:
    """Groups of equal sequences that hold ``counts[n]`` texts of each length n.

    The last index of ``counts`` is the length of a sequence.
    """
    rest, groups = counts.astype(np.int64), []
    if rest[-1]:
        groups.append((int(rest[-1]), ((len(rest) - 1, 1),)))
        rest[-1] = 0
    patterns = _filling_patterns(rest) if rest.any() else np.zeros((0, 3), int)
    repeats = np.floor(_fitted_repeats(rest, patterns)).astype(np.int64)
    for p in np.argsort(-repeats, kind="stable"):
        lengths, times = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        size = int(min(repeats[p], (rest[lengths] // times).min()))
        if size > 0:
            rest[lengths] -= size * times
            groups.append((size, tuple(zip(lengths.tolist()[::-1], times.tolist()[::-1]))))
    return groups + list(_best_fit(rest))


def _places(groups: list[Group]) -> dict[int, list[tuple[int, int, int, int, int]]]:
    """Per length, the places for its texts: (first, end, sequence, offset, times).

    Texts number ``first`` to ``end`` of the length fill the sequences from ``sequence`` on,
    ``times`` in each, beginning at ``offset``.
    """
    places: dict[int, list] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for size, content in groups:
        offset = 0
        for length, times in content:
            first = taken.get(length, 0)
            taken[length] = first + size * times
            places.setdefault(length, []).append((first, taken[length], sequence, offset, times))
            offset += length * times
        sequence += size
    return places


def pack_sequences(df: DataFrame, length: str = "length", limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Deal rows of 1 to ``limit`` tokens to sequences: adds ``sequence_id`` and ``offset``.

    Every row is placed, whole, and the rows of a sequence follow each other without gaps.
    Equal rows get places of their own. Other columns pass through; a row without a length, or
    with one out of range, is an error.
    """
    names = [c for c in df.columns if c not in ("sequence_id", "offset")]
    size = F.col(f"`{length}`").cast("int")
    valid = F.when(size.between(1, limit), size).otherwise(F.raise_error(F.lit("no such length")).cast("int"))
    rows = staged(
        df.select(
            F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"),
            valid.alias("n"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("at"),
        ),
        "pieces",
    )
    # Number the rows of each length: within their part, after those of earlier parts.
    parts = staged(rows.groupBy("n", "part").agg(F.count(F.lit(1)).alias("rows")), "piece-counts")
    counts = np.zeros(limit + 1, np.int64)
    for r in parts.groupBy("n").agg(F.sum("rows").alias("rows")).collect():  # one row per length
        counts[r["n"]] = r["rows"]
    earlier = F.sum("rows").over(Window.partitionBy("n").orderBy("part")) - F.col("rows")
    within = F.row_number().over(Window.partitionBy("n", "part").orderBy("at")) - 1
    numbered = rows.withColumn("within", within).join(
        parts.select("n", "part", earlier.alias("earlier")), ["n", "part"]
    )
    places = df.sparkSession.createDataFrame(
        list(_places(plan_packing(counts)).items()),
        "n int, places array<struct<first:long,end:long,sequence:long,offset:long,times:long>>",
    )
    number = F.col("earlier") + F.col("within")
    # The plan has at most ``limit`` rows.
    placed = numbered.select("row", "n", number.alias("number")).join(F.broadcast(places), "n")
    mine = F.filter("places", lambda p: (p["first"] <= F.col("number")) & (F.col("number") < p["end"]))[0]
    placed = placed.select("row", "n", "number", mine.alias("place"))
    nth = F.col("number") - F.col("place.first")
    return placed.select(
        *(F.col("row")[c].alias(c) for c in names),
        (F.col("place.sequence") + F.floor(nth / F.col("place.times"))).alias("sequence_id"),
        (F.col("place.offset") + nth % F.col("place.times") * F.col("n")).alias("offset"),
    )


def cut_texts(
    df: DataFrame, definition: str, text: str = "text", doc_id: str = "doc_id", limit: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Encode texts, end each with ``END_OF_TEXT``, and cut those that exceed ``limit`` tokens.

    One row per piece: the text's ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the text
    before it), ``length`` and ``ids``, its token ids as packed little-endian 32-bit integers. A
    null or empty text is its end alone. Only a text's last piece is shorter than ``limit`` if
    it has several. Rows that share an id are cut as texts of their own.
    """
    rows = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encoded(batches, shared.value):
            owners, pieces, ids = [], [], []
            ends = batch.column(1).offsets.to_numpy()
            values = batch.column(1).values.to_numpy().astype("<u4")
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                tokens = np.append(values[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                for nth, start in enumerate(range(0, len(tokens), limit)):
                    owners.append(i)
                    pieces.append(nth)
                    ids.append(tokens[start : start + limit].tobytes())
            pieces = np.array(pieces, np.int32)
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            columns = [
                batch.column(0).take(pa.array(owners, pa.int32())),
                pa.array(pieces),
                pa.array(pieces.astype(np.int64) * limit),
                pa.array(lengths),
                pa.array(ids, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def joined_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its pieces' ``ids``, joined in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    definition = read_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    pieces = cut_texts(docs, definition)
    return pack_sequences(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    )

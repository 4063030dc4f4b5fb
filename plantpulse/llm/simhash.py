"""Near duplicates by SimHash fingerprints that differ in few bits.

Comparing all pairs of fingerprints is out of the question, so they meet at anchors.
The 64 bits are dealt into three blocks of 23, 23 and 18 bits. Of two fingerprints that
differ in four bits at most, one of the first two blocks differs in one bit at most, or
the third one not at all. The anchors of a 23-bit block are the 4096 words of the binary
Golay code, which cover the block: every value lies within three bits of one anchor, its
own. A fingerprint is copied to every anchor within three plus one bits, so two blocks
that differ in one bit share the own anchor of either. In the third block every value is
an anchor itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.components import connected_components
from plantpulse.llm.storage import staged

SEED = 42
MAX_BITS = 4
SHINGLE_WORDS = 4

GOLAY_BITS, GOLAY_GENERATOR, GOLAY_RADIUS = 23, 0b101011100011, 3
REST_BITS = 64 - 2 * GOLAY_BITS

TEXTS_AT_ONCE = 64

# Fingerprints compared in one group; fuller anchors are split into pairs of parts.
GROUP_SIZE = 20_000


def _fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """The SimHash of each text."""
    hashes: list[int] = []
    counts = []
    for text in texts:
        words = (text or "").encode().lower().split()
        if not words:
            counts.append(0)
            continue
        k = min(shingle_words, len(words))
        joined = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = (ends - sizes)[: len(words) - k + 1].tolist()
        ends = ends[k - 1 :].tolist()
        hashes += [
            xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)
        ]
        counts.append(len(starts))
    counts = np.array(counts)
    result = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8), bitorder="little")
        firsts = np.cumsum(counts[filled]) - counts[filled]
        ones = np.add.reduceat(bits.reshape(-1, 64), firsts, axis=0, dtype=np.int32)
        majority = 2 * ones > counts[filled][:, None]
        result[filled] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return result


def with_fingerprint(
    df: DataFrame,
    text: str = "text",
    into: str = "fingerprint",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Replace the column ``text`` by its SimHash, as a long in ``into``.

    Words are runs without white space, A-Z in lower case. Each shingle of
    ``shingle_words`` words, repeats included, votes with the bits of its XXH64; a text
    with fewer words is one shingle. Null, empty and blank texts have the fingerprint 0.
    """
    names = [c for c in df.columns if c not in (text, into)]
    rows = df.select(F.struct(*names).alias("row"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            prints = [
                _fingerprints(texts.slice(at, TEXTS_AT_ONCE).to_pylist(), shingle_words)
                for at in range(0, len(texts), TEXTS_AT_ONCE)
            ]
            prints = np.concatenate([np.zeros(0, np.uint64), *prints])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], ["row", "value"]
            )

    schema = rows.select("row", F.lit(0).cast("long").alias("value")).schema
    out = rows.mapInArrow(run, schema)
    return out.select(*(F.col("row")[c].alias(c) for c in names), F.col("value").alias(into))


@cache
def _near_words() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Errors of up to ``GOLAY_RADIUS`` + 1 bits, sorted by syndrome, and each syndrome's range."""
    basis = []
    for i in range(GOLAY_BITS):
        value = 1 << i
        for bit in range(GOLAY_BITS - 1, 10, -1):
            if value >> bit & 1:
                value ^= GOLAY_GENERATOR << (bit - 11)
        basis.append(value)
    errors, syndromes = [], []
    for weight in range(GOLAY_RADIUS + 2):
        for places in combinations(range(GOLAY_BITS), weight):
            errors.append(sum(1 << p for p in places))
            syndrome = 0
            for p in places:
                syndrome ^= basis[p]
            syndromes.append(syndrome)
    order = np.argsort(syndromes, kind="stable")
    ranges = np.searchsorted(np.array(syndromes)[order], np.arange(2**11 + 1))
    return np.array(basis), np.array(errors)[order], ranges


def _anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors near each fingerprint: index of the fingerprint, and the anchor."""
    basis, errors, ranges = _near_words()
    mask = (1 << GOLAY_BITS) - 1
    index, anchor = [], []
    for block in range(2):
        part = (prints >> np.uint64(block * GOLAY_BITS)).astype(np.int64) & mask
        syndrome = np.zeros(len(part), np.int64)
        for i in range(GOLAY_BITS):
            syndrome ^= np.where(part >> i & 1, basis[i], 0)
        n = ranges[syndrome + 1] - ranges[syndrome]
        rows = np.repeat(np.arange(len(part)), n)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
        index.append(rows)
        anchor.append((block << 32) | (part[rows] ^ errors[ranges[syndrome[rows]] + nth]))
    index.append(np.arange(len(prints)))
    anchor.append((2 << 32) | (prints >> np.uint64(2 * GOLAY_BITS)).astype(np.int64))
    return np.concatenate(index), np.concatenate(anchor)


def _stars(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what ``max_bits`` bits connect: one less than members."""
    linked = np.zeros(len(prints), bool)
    rows = max(1, 1_000_000 // len(prints))
    for at in range(0, len(prints), rows):
        near = np.bitwise_count(prints[at : at + rows, None] ^ prints) <= max_bits
        linked[at : at + rows] = near.sum(axis=1) > 1
    left, links = np.unique(prints[linked]), []
    while len(left):
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                found = left[near]
                left = left[~near]
                queue.extend(found)
                links += [(root, x) for x in found]
    return links


def _compare(max_bits: int):
    """Links within each group of a partition that is sorted by group."""

    def links(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        borders = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1, append=groups[-1:] + 1))
        found = []
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            if b - a > 1:
                found += _stars(prints[a:b], max_bits)
        found = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if whole:
                yield links(groups[:whole], prints[:whole])
                groups, prints = groups[whole:], prints[whole:]
        if len(groups):
            yield links(groups, prints)

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Components of distinct ``fingerprint`` values linked at ``max_bits`` bits or fewer.

    Returns ``node`` and ``root`` for every fingerprint but its component's root.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            index, anchor = _anchors(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(values[index])], ["anchor", "print"])

    members = prints.select("fingerprint").mapInArrow(place, "anchor long, print long")
    # There are no more anchors than the code has words, so this list is bounded.
    parts = (
        members.groupBy("anchor")
        .count()
        .where(F.col("count") > GROUP_SIZE)
        .select("anchor", F.ceil(F.col("count") / GROUP_SIZE).cast("int").alias("parts"))
    )
    members = members.join(F.broadcast(parts), "anchor", "left")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("anchor", F.least(part, other), F.greatest(part, other)),
    )
    # A clash of two groups' hashes would only compare more than needed.
    groups = members.select(
        F.explode(F.coalesce(pairs, F.array(F.xxhash64("anchor")))).alias("group"), "print"
    )
    links = groups.repartition("group").sortWithinPartitions("group").mapInArrow(_compare(max_bits), "a long, b long")
    return connected_components(links)


def near_duplicates(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the least id linked to it.

    Two documents link when their fingerprints differ in ``max_bits`` bits or fewer;
    links chain. Texts without words share the fingerprint 0 and link like any other.
    A row with a null id takes part but never names a component, unless all of its
    members lack an id.
    """
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    docs = staged(with_fingerprint(docs, shingle_words=shingle_words), "fingerprints")
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = link_fingerprints(prints, max_bits).withColumnRenamed("node", "fingerprint")
    prints = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    components = prints.groupBy("root").agg(F.min("least").alias("component_id"))
    return docs.join(
        prints.join(components, "root").select("fingerprint", "component_id"), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )

"""Random forests that tell two classes apart, grown level by level over any number of rows.

Each level takes one pass.  Tasks count their rows by tree, node, feature, value bin and
class, one task per tree adds these counts up and picks the cuts, and only the cuts reach the
driver.  A cached row takes a byte per feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 32
# Bin edges are quantiles of about this many rows; the trees count all rows.
EDGE_ROWS = 10_000
# How often a tree draws a row, for each of 256 equally likely numbers: Poisson with mean 1.
DRAWS = np.repeat(np.arange(6, dtype=np.int8), [94, 94, 47, 16, 4, 1])


@dataclass(frozen=True)
class Forest:
    """Complete trees: the children of node ``i`` are ``2i + 1`` (up to the cut) and ``2i + 2``.

    A node that needs no split has an infinite cut.  ``risk`` is the share of class 1 in each
    node of the last level.
    """

    feature: np.ndarray
    cut: np.ndarray
    risk: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        trees = [
            (i, f.tolist(), c.tolist(), r.tolist()) for i, (f, c, r) in enumerate(zip(self.feature, self.cut, self.risk))
        ]
        schema = "tree int, feature array<int>, cut array<double>, risk array<double>"
        spark.createDataFrame(trees, schema).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        trees = sorted(spark.read.parquet(path).collect(), key=lambda row: row.tree)
        return cls(*(np.array([row[name] for row in trees]) for name in ("feature", "cut", "risk")))

    def score(self, features: Iterable[Column]) -> Column:
        """Mean share of class 1 over the trees; the features come in training order."""

        def mean_risk(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for batch in columns:
                values = np.column_stack(batch)
                start, total = np.arange(len(values)) * values.shape[1], np.zeros(len(values))
                for feature, cut, risk in zip(self.feature, self.cut, self.risk):
                    total += risk[_descend(values.ravel(), start, feature, cut, len(risk)) - len(cut)]
                yield pd.Series(total / len(self.risk))

        return F.pandas_udf(mean_risk, "double")(*features)


def _descend(flat: np.ndarray, start: np.ndarray, feature: np.ndarray, cut: np.ndarray, width: int) -> np.ndarray:
    """The node that each row reaches on the level of ``width`` nodes; a row's values begin at its ``start``."""
    node = np.zeros(len(start), dtype=np.int64)
    for _ in range(width.bit_length() - 1):
        place = feature.take(node)
        place += start
        right = flat.take(place) > cut.take(node)
        node += node
        node += 1
        node += right.view(np.int8)
    return node


def _bin_edges(rows: DataFrame, key: str, features: list[str]) -> np.ndarray:
    """Per feature up to 31 ascending edges, then infinity."""
    every = max(rows.count() // EDGE_ROWS, 1)
    some = rows.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).dropDuplicates([key]).select(features).toPandas()
    edges = np.full((len(features), BINS + 1), np.inf)
    for i, name in enumerate(features):
        if len(some):
            known = np.unique(np.quantile(some[name], np.arange(1, BINS) / BINS, method="lower"))
            edges[i, : len(known)] = known
    return edges


def _binned(rows: DataFrame, key: str, label: str, features: list[str], edges: np.ndarray) -> DataFrame:
    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = [np.searchsorted(e, batch.column(f).to_numpy()).astype(np.int8) for e, f in zip(edges, features)]
            yield pa.RecordBatch.from_arrays([batch.column("draw"), batch.column("label"), *map(pa.array, bins)], names)

    names = ["draw", "label", *(f"bin_{i}" for i in range(len(features)))]
    schema = "draw long, label tinyint, " + ", ".join(f"{name} tinyint" for name in names[2:])
    keyed = rows.select(F.xxhash64(key).alias("draw"), F.col(label).cast("tinyint").alias("label"), *features)
    return keyed.mapInArrow(to_bins, schema)


def _best_cuts(counts: np.ndarray, tried: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and bin that part each node's classes best, and the share of class 1 on both sides.

    ``counts`` has the axes tried feature, node, bin and class.
    """
    left = counts.cumsum(axis=2)
    both = left[:, :, -1:]
    right = both - left

    def purity(side: np.ndarray) -> np.ndarray:
        return (side**2).sum(axis=-1) / np.maximum(side.sum(axis=-1), 1)

    allowed = np.minimum(left.sum(axis=-1), right.sum(axis=-1)) >= least
    gain = np.where(allowed, purity(left) + purity(right) - purity(both), 0).transpose(1, 0, 2)
    node = np.arange(len(gain))
    choice, cut = np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), BINS)
    split = gain[node, choice, cut] > 1e-9
    cut = np.where(split, cut, BINS)
    sides = np.stack([left[choice, node, np.minimum(cut, BINS - 1)], right[choice, node, np.minimum(cut, BINS - 1)]], axis=1)
    return tried[node, choice], cut, (sides[..., 1] / np.maximum(sides.sum(axis=-1), 1)).ravel()


def grow_forest(
    rows: DataFrame, key: str, label: str, features: list[str], trees: int, depth: int, least: int, seed: int
) -> Forest | None:
    """Learn ``label`` (0 or 1) from number columns without nulls; None without rows.

    ``key`` is unique and decides how often each tree draws a row, so the forest depends on
    the rows alone.  Each node tries as many features as the root of their number, and
    leaves at least ``least`` drawn rows on both sides.
    """
    edges = _bin_edges(rows, key, features)
    binned = _binned(rows, key, label, features, edges).persist()
    try:
        if binned.isEmpty():
            return None
        rng = np.random.default_rng(seed)
        mixers = rng.integers(2**63, size=trees, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        feature = np.zeros((trees, 2**depth - 1), dtype=np.int64)
        cut = np.full(feature.shape, BINS, dtype=np.int8)
        tries = int(np.ceil(np.sqrt(len(features))))
        # Each task sends one set of counts, so their number follows the cores, not the rows.
        parts = binned.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
        for level in range(depth):
            width = 2**level
            tried = rng.random((trees, width, len(features))).argsort(axis=2)[:, :, :tries]
            found = _grow_level(parts, mixers, feature, cut, tried, least)
            here = slice(width - 1, 2 * width - 1)
            for row in found:
                feature[row.tree, here], cut[row.tree, here] = row.feature, row.cut
        risk = np.array([row.risk for row in sorted(found, key=lambda row: row.tree)])
        return Forest(feature, edges[feature, cut], risk)
    finally:
        binned.unpersist()


def _grow_level(
    parts: DataFrame, mixers: np.ndarray, feature: np.ndarray, cut: np.ndarray, tried: np.ndarray, least: int
) -> list:
    trees, width, tries = tried.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((trees, tries, width * BINS * 2))
        for batch in batches:
            draw, labels, *bins = (column.to_numpy() for column in batch.columns)
            flat, draw = np.column_stack(bins).ravel(), draw.view(np.uint64)
            for tree in range(trees):
                times = DRAWS.take((draw * mixers[tree] >> np.uint64(56)).view(np.int64))
                drawn = np.flatnonzero(times > 0)
                start, weight = drawn * len(bins), times.take(drawn).astype(np.float64)
                node = _descend(flat, start, feature[tree], cut[tree], width) - (width - 1)
                place = node * (BINS * 2) + labels.take(drawn)
                for i in range(tries):
                    value = flat.take(start + tried[tree, :, i].take(node)).astype(np.int64)
                    counts[tree, i] += np.bincount(place + 2 * value, weight, counts.shape[2])
        sent = [pa.array(range(trees), pa.int32()), pa.array([c.tobytes() for c in counts])]
        yield pa.RecordBatch.from_arrays(sent, ["tree", "counts"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        tree = int(group["tree"].iloc[0])
        counts = np.zeros(tries * width * BINS * 2)
        for part in group["counts"]:
            counts += np.frombuffer(part)
        best = _best_cuts(counts.reshape(tries, width, BINS, 2), tried[tree], least)
        return pd.DataFrame([(tree, *best)], columns=["tree", "feature", "cut", "risk"])

    counted = parts.mapInArrow(count, "tree int, counts binary")
    schema = "tree int, feature array<long>, cut array<long>, risk array<double>"
    return counted.groupBy("tree").applyInPandas(choose, schema).collect()

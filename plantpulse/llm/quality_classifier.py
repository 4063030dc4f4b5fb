"""A classifier of text quality: support vectors on naive Bayes features.

A text's features are indicators of its n-grams: words, and runs of one to three word
shapes. Each indicator is scaled by the log-ratio of its share in either class, and a
linear model with hinge loss is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.words import Words, distinct, mix, split_words

# Features are hashed into this many columns.
FEATURES = 1 << 18

# The model is fitted on this many labelled texts at most, chosen by a hash of their id.
SAMPLE_ROWS = 8_000

SHAPE_RUNS = 3
EPOCHS = 12
COST = 1.0

# Classes of a word's first and last byte: letters, capitals and digits are alike, other
# characters stand for themselves.
_CLASS = np.arange(256, dtype=np.uint64)
_CLASS[ord("a") : ord("z") + 1] = ord("a")
_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_CLASS[ord("0") : ord("9") + 1] = ord("0")
_CLASS[128:] = ord("a")


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of consecutive texts, and where each text's begin."""
    hashes, texts = words.hashes(), len(words.bounds) - 1
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(words.bounds))
    same = np.zeros(len(hashes), np.uint64)
    same[1:] = hashes[1:] == hashes[:-1]
    size = np.minimum(words.ends - words.starts, 15).astype(np.uint64)
    first, last = _CLASS[words.data[words.starts]], _CLASS[words.data[words.ends - 1]]
    shapes = mix(size | first << np.uint64(8) | last << np.uint64(16) | same << np.uint64(24))
    found, run = [(owner, hashes)], shapes
    for n in range(1, SHAPE_RUNS + 1):
        if n > 1:
            run = mix(run[:-1] * np.uint64(31) + shapes[n - 1 :])
        inside = owner[: len(run)] == owner[n - 1 :]
        found.append((owner[: len(run)][inside], run[inside] + np.uint64(n)))
    keys = np.concatenate([o * np.uint64(FEATURES) + mix(f) % np.uint64(FEATURES) for o, f in found])
    keys = distinct(keys)
    starts = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) * np.uint64(FEATURES))
    return (keys % np.uint64(FEATURES)).astype(np.int32), starts


@dataclass(frozen=True)
class QualityModel:
    """Weights per feature, and the line that turns a margin into log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    @property
    def tells_apart(self) -> bool:
        """Whether the labels showed both good and bad texts; if not, all score alike."""
        return bool(self.weights.any())

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text to be of good quality."""
        margins = np.zeros(len(texts))
        for row, words in split_words(texts):
            features, starts = _features(words)
            sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
            n = np.diff(starts)
            margins[row : row + len(n)] = np.diff(sums[starts]) / np.sqrt(np.maximum(n, 1))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))


def _descend(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights that minimise the hinge loss, found one example's dual variable at a time."""
    weights, alphas = np.zeros(FEATURES), np.zeros(len(rows))
    examples = [scale[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norms = np.array([x @ x for x in examples])
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(np.flatnonzero(norms)):
            gradient = labels[i] * (weights[rows[i]] @ examples[i]) - 1
            alpha = min(max(alphas[i] - gradient / norms[i], 0.0), COST)
            if alpha != alphas[i]:
                weights[rows[i]] += (alpha - alphas[i]) * labels[i] * examples[i]
                alphas[i] = alpha
    return weights


def _odds_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of the labels on the margins."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * line)
    return float(line[0]), float(line[1])


def fit_quality_model(
    labelled: DataFrame, text: str = "text", label: str = "quality"
) -> QualityModel:
    """Fit a model to texts labelled 1 (good) or 0; rows without a label don't count.

    The rows' features are gathered on the driver, so ``labelled`` must be a bounded
    sample. With one class only, or no rows, every text gets that class's share.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for _, words in split_words(batch.column(0)):
                features, starts = _features(words)
                packed += [features[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(packed, pa.binary()), batch.column(1)], ["features", "label"]
            )

    sample = rows.mapInArrow(run, "features binary, label int").toArrow()
    features = [np.frombuffer(x.as_py(), np.int32) for x in sample["features"]]
    good = sample["label"].to_numpy() == 1
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, float(np.log(share / (1 - share))))
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for row, is_good in zip(features, good, strict=True):
        counts[int(is_good)][row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights = _descend(features, ratios, np.where(good, 1.0, -1.0)) * ratios
    margins = np.array([weights[r].sum() / np.sqrt(max(len(r), 1)) for r in features])
    return QualityModel(weights.astype(np.float32), *_odds_line(margins, good))


def with_quality_score(
    df: DataFrame, model: QualityModel, text: str = "text", into: str = "score"
) -> DataFrame:
    """Add each text's score between 0 and 1; higher means better.

    A null or empty text has no features and gets the model's score for that. Other
    columns pass through; a column named ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(pa.array(texts, pa.large_string())))

    return df.withColumn(into, score(F.col(text).cast("string")))


# Texts with a lower score count as bad.
LEAST_SCORE = 0.7


def _is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit to a sample of at most ``SAMPLE_ROWS`` labelled documents, none held out."""
    sample = (
        labels.where(~_is_held_out(F.col("doc_id")) & F.col("quality").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(SAMPLE_ROWS)
    )
    return fit_quality_model(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_quality_score(docs, model).select(
        "doc_id",
        _is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"),
    )

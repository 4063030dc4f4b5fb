"""Ranked search: the texts that share the rarest terms with a query, most often and briefly.

Texts are reduced once to the query terms that they hold. For each query, one bitmap per term
tells which texts of a block hold it, and together they give each text's mask of matched terms.
No text scores higher than its mask could: each of its terms at the block's best. So masks are
evaluated by descending maximum score, and as soon as that falls below the scores already
found, no text is left that could be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.storage import staged
from plantpulse.llm.words import distinct, split_words

BEST = 10
# Queries searched together. Their terms and best texts are what each task holds in memory.
QUERIES_AT_ONCE = 20_000
# Texts of a mask's rank that are scored before the search looks whether it may stop.
FIRST_LOOK = 64

# Terms are runs of ASCII letters, digits and any characters beyond ASCII.
_BETWEEN = np.ones(256, bool)
for _first, _last in ("09", "AZ", "az"):
    _BETWEEN[ord(_first) : ord(_last) + 1] = False
_BETWEEN[0x80:] = False

U = np.uint64


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, terms as hashes, and their rows counted from the first."""
    for row, words in split_words(texts, _BETWEEN):
        counts = np.diff(words.bounds)
        yield row, len(counts), words.hashes(), np.repeat(np.arange(len(counts)), counts)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for _, rows, terms, owners in _terms(batch.column(1)):
            bounds = np.searchsorted(owners, np.arange(rows + 1))
            found += [distinct(terms[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["row", "terms"])


def _held_terms(vocabulary: np.ndarray):
    """Reduce texts to their number of terms and the vocabulary's terms among them, with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, held, times = [], [], []
            for _, rows, terms, owners in _terms(batch.column(1)):
                totals.append(np.bincount(owners, minlength=rows))
                nth = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                hit = vocabulary[nth] == terms
                pairs, counts = np.unique((owners[hit] << 32) | nth[hit], return_counts=True)
                bounds = np.searchsorted(pairs >> 32, np.arange(rows + 1))
                numbers, counts = (pairs & 0xFFFFFFFF).astype(np.uint32), counts.astype(np.uint32)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    held.append(numbers[a:b].tobytes())
                    times.append(counts[a:b].tobytes())
            columns = [batch.column(0), pa.array(np.concatenate(totals or [np.zeros(0, np.int64)]))]
            columns += [pa.array(x, pa.binary()) for x in (held, times)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return run


def _flat(column: pa.Array) -> np.ndarray:
    """All numbers packed in a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.int64)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(_flat(batch.column(0)))
        if len(counts) > len(total):
            total, counts = counts, total
        total[: len(counts)] += counts
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "texts"])


@dataclass
class _Queries:
    terms: list[np.ndarray]  # each query's terms, as numbers
    weights: np.ndarray  # of each term
    texts: int  # texts with a term, and terms in them
    length: int


def _search(queries: _Queries):
    """The best texts of a task for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]
        for batch in batches:
            block = _Block(batch, queries)
            for q, terms in enumerate(queries.terms):
                scores, docs = best[q]
                new = block.search(terms, int(scores[-1]) if len(scores) == BEST else 1)
                if new is not None:
                    best[q] = _best(np.concatenate([scores, new[0]]), np.concatenate([docs, new[1]]))
        sizes = [len(scores) for scores, _ in best]
        scores, docs = (np.concatenate([b[i] for b in best] or [np.zeros(0, np.int64)]) for i in (0, 1))
        columns = [np.repeat(np.arange(len(best)), sizes), docs, scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

    return run


def _best(scores: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([docs, -scores])[:BEST]
    return scores[order], docs[order]


class _Block:
    """A batch of texts: which of them hold a term, and what it adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, queries: _Queries):
        self.docs = batch.column(0).to_numpy()
        held = np.array([len(x) // 4 for x in batch.column(2).to_pylist()], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(held)])
        self.term, times = _flat(batch.column(2)), _flat(batch.column(3))
        n = batch.column(1).to_numpy()
        length = 10 + (90 * n * queries.texts) // max(queries.length, 1)
        owner = np.repeat(np.arange(len(held)), held)
        self.gain = queries.weights[self.term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[owner]))
        order = np.argsort(self.term, kind="stable")
        self.texts = owner[order]  # by term
        self.bounds = np.searchsorted(self.term[order], np.arange(len(queries.weights) + 1))
        self.most = np.zeros(len(queries.weights), np.int64)
        there = np.flatnonzero(np.diff(self.bounds))
        if len(there):
            self.most[there] = np.maximum.reduceat(self.gain[order], self.bounds[there])
        self.asked = np.zeros(len(queries.weights), bool)

    def search(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray] | None:
        """The best texts that score ``least`` or more."""
        terms = terms[self.most[terms] > 0]
        if self.most[terms].sum() < least:
            return None
        masks = np.zeros((len(self.docs), -(-len(terms) // 64)), U)
        for i, term in enumerate(terms):
            masks[self.texts[self.bounds[term] : self.bounds[term + 1]], i // 64] |= U(1 << i % 64)
        # One value per mask, so that texts can be grouped by it.
        values = masks[:, 0] if masks.shape[1] == 1 else masks.view(f"V{masks.itemsize * masks.shape[1]}")[:, 0]
        _, examples, group = np.unique(values, return_index=True, return_inverse=True)
        limit = np.zeros(len(examples), np.int64)
        for i, term in enumerate(terms):
            limit += self.most[term] * ((masks[examples, i // 64] >> U(i % 64)) & U(1)).astype(np.int64)

        highest = limit[group]
        texts = np.flatnonzero(highest >= least)
        texts = texts[np.argsort(-highest[texts], kind="stable")]
        self.asked[terms] = True
        scores, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, FIRST_LOOK
        while at < len(texts) and highest[texts[at]] >= least:
            some = texts[at : at + step]
            found = self._scores(some)
            good = found >= least
            scores, docs = _best(np.concatenate([scores, found[good]]), np.concatenate([docs, self.docs[some[good]]]))
            if len(scores) == BEST:
                least = max(least, int(scores[-1]))
            at, step = at + step, step * 4
        self.asked[terms] = False
        return scores, docs

    def _scores(self, texts: np.ndarray) -> np.ndarray:
        """What the query's terms add up to in each of some texts."""
        sizes = self.starts[texts + 1] - self.starts[texts]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[texts] - ends + sizes, sizes)
        total = np.concatenate([[0], np.cumsum(self.gain[places] * self.asked[self.term[places]])])
        return total[ends] - total[ends - sizes]


def search_texts(
    docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id"
) -> DataFrame:
    """The ``BEST`` highest-scoring texts of ``docs`` for each row of ``queries``.

    Both tables have a column ``text``. A term is a run of ASCII letters, digits and characters
    beyond ASCII, A-Z in lower case. Each of a query's distinct terms adds its weight, higher for
    rarer terms, times a share that grows with how often the text holds it and falls with the
    text's length. Returns ``query_id``, ``rank`` (from 1), ``doc_id`` (an integer) and ``score``;
    equal scores rank by ``doc_id``. Only texts that score above 0 are returned, so an empty or
    null query has none. Equal rows of ``queries`` count once; rows of ``docs`` that share an id
    are ranked as texts of their own.
    """
    spark = docs.sparkSession
    asked = queries.select(F.struct(F.col(f"`{query_id}`").alias("id"), F.xxhash64("text").alias("part")).alias("row"), "text")
    asked = asked.distinct().mapInArrow(
        _query_terms, f"row struct<id:{queries.schema[query_id].dataType.simpleString()},part:long>, terms binary"
    )
    asked = staged(asked, "queries")
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = None
    for block in range(blocks):
        part = _search_block(spark, texts, asked.where(F.pmod("row.part", F.lit(blocks)) == block))
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("id").alias(query_id), "rank", "doc_id", "score")


def _search_block(spark: SparkSession, texts: DataFrame, asked: DataFrame) -> DataFrame:
    rows = asked.collect()  # about QUERIES_AT_ONCE
    hashes = [np.frombuffer(r["terms"], U) for r in rows]
    vocabulary = distinct(np.concatenate([*hashes, np.zeros(1, U)]))
    held = staged(
        texts.mapInArrow(_held_terms(vocabulary), "doc_id long, n long, terms binary, times binary"), "held-terms"
    )
    n_texts, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = held.select("terms").mapInArrow(_count_texts, "term long, texts long")
    weights = np.zeros(len(vocabulary), np.int64)
    for term, count in counts.groupBy("term").agg(F.sum("texts")).collect():  # one row per query term
        weights[term] = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * count + 1)))

    terms = [np.searchsorted(vocabulary, h) for h in hashes]
    best = held.mapInArrow(_search(_Queries(terms, weights, n_texts, length)), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    names = spark.createDataFrame(
        [(i, r["row"]["id"]) for i, r in enumerate(rows)], f"query long, id {asked.schema['row'].dataType['id'].dataType.simpleString()}"
    )
    return ranked.join(F.broadcast(names), "query")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-matching documents of every benchmark item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return search_texts(docs, items)

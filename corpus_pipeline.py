"""From raw documents to token ids: the cleaning steps of a training corpus, in order."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.bpe import VOCABULARY, encode_texts, read_definition
from plantpulse.llm.decontamination import find_benchmark_copies
from plantpulse.llm.line_dedup import remove_repeated_lines
from plantpulse.llm.quality_classifier import LEAST_SCORE, fit_on_labels, with_quality_score
from plantpulse.llm.simhash import near_duplicates
from plantpulse.llm.storage import staged


def _columns(docs: DataFrame) -> list[Column]:
    """The documents' own columns, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    The classifier learns from the labels in ``sf_dir``; where those don't show both good
    and bad documents, it accepts them all.
    """
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.tells_apart:
        return docs
    scored = with_quality_score(docs, model, into="_score")
    return scored.where(F.col("_score") >= LEAST_SCORE).select(*_columns(docs))


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages.

    ``n_chars`` follows the text. A document of which nothing but white space is left is
    dropped, as its text stands elsewhere in the corpus.
    """
    cut = remove_repeated_lines(docs, into="_removed")
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("_removed") > 0, length).otherwise(F.col("n_chars")))
    return cut.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S")).select(*_columns(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(staged(copies, "near-copies"), "doc_id", "left_anti").select(*_columns(docs))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark in ``sf_dir``.

    Rows that share an id stay or go together; rows without an id stay.
    """
    copies = find_benchmark_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = staged(copies.select("doc_id").distinct(), "benchmark-copies")
    return docs.join(found, "doc_id", "left_anti").select(*_columns(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in place of their texts."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encode_texts(docs, definition)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", delete_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs

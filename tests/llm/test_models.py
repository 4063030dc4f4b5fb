"""Encoding, archives and models: round trips, brute force and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
from base64 import b32encode
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantpulse.llm.bpe import VOCABULARY, decode_tokens, encode_texts, read_definition
import corpus_pipeline
from plantpulse.llm import language_model
from plantpulse.llm.language_model import STRENGTH, score_texts
from plantpulse.llm.ngram_trie import MonotoneSequence
from plantpulse.llm.quality_classifier import QualityModel, document_scores
from plantpulse.llm.warc import assemble_captures, read_records, write_archives
from plantpulse.session import work_path

TEXTS = [
    None,
    "",
    "It's <|endoftext|> OK",
    "ΑΣ ΣΑΣ İstanbul ŒUVRE café",
    "a\x1cb 日本語 １２ ½ 😀👩‍👩‍👧 x\x00y",
    "WE'LL 'S don'T " + "a" * 5000,
]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    definition, library = read_definition(path), Tokenizer.from_file(path)
    rows = decode_tokens(encode_texts(frame(spark, TEXTS), definition), definition).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_archives_round_trip(spark):
    html = [None, "", "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "same", "same", "last\n"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = work_path(spark, "test-warc")
    write_archives(pages, path)
    captures = {c["response"]["target_uri"]: c for c in assemble_captures(read_records(spark, path)).collect()}
    kinds = [captures[f"http://h/{i}"]["response"]["type"] for i in range(len(html))]
    assert kinds == ["response", "revisit", "response", "response", "revisit", "response"]
    for i, text in enumerate(html):
        capture, payload = captures[f"http://h/{i}"], (text or "").encode()
        assert len(capture["requests"]) == len(capture["metadata"]) == 1
        assert capture["response"]["payload_bytes"] == len(payload)
        assert capture["response"]["payload_digest"] == "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
        if kinds[i] == "response":
            assert bytes(capture["response"]["payload"]) == payload


def test_monotone_sequence_finds_what_it_holds():
    values = np.unique(np.random.default_rng(0).integers(0, 1 << 30, 5000)).astype(np.uint64)
    sequence = MonotoneSequence(values, 18)
    assert (sequence[np.arange(len(values))] == values).all()
    assert (sequence.find(values) == np.arange(len(values))).all()
    assert (sequence.find(np.setdiff1d(values + np.uint64(1), values)) == -1).all()


def test_language_model_matches_the_formula(spark):
    texts = ["a b a b c", "A b", None, "", "c d e a b", "new words b"]
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    learnt = tokens[:5]
    words = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip(["\n", *t], t))
    total = sum(words.values()) + 0.1 * (len(words) + 1)
    share = lambda w: (words[w] + 0.1) / total
    rows = score_texts(frame(spark, texts), F.col("doc_id") < 5).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row["doc_id"]]
        base = sum(math.log10(share(w)) for w in own)
        model = sum(
            math.log10((pairs[v, w] + STRENGTH * share(w)) / (words[v] + STRENGTH))
            for v, w in zip(["\n", *own], own)
        )
        assert row["n_tokens"] == len(own)
        assert math.isclose(row["base_score"], base, abs_tol=1e-9)
        assert math.isclose(row["score"], model, abs_tol=0.001 * len(own))


def test_quality_classifier_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_scores(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    right = sum(r["predicted"] == r["quality"] for r in rows)
    assert right >= 0.9 * len(rows)


def test_the_corpus_keeps_what_the_classifier_calls_good(spark, sf001, monkeypatch):
    scored = lambda docs, model, into: docs.withColumn(into, F.col("doc_id") / 10)
    monkeypatch.setattr(corpus_pipeline, "with_quality_score", scored)
    monkeypatch.setattr(corpus_pipeline, "fit_on_labels", lambda docs, labels: QualityModel(np.ones(1), 1.0, 0.0))
    kept = corpus_pipeline.keep_good_quality(spark, spark.range(10).withColumnRenamed("id", "doc_id"), sf001)
    assert sorted(r["doc_id"] for r in kept.collect()) == [7, 8, 9]


def test_language_model_scores_rows_without_a_name_of_their_own(spark):
    rows = [(1, "a b c", True), (1, "a", True), (None, "b b", True), (None, None, True), (2, "a b " * 40_000, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    scores = score_texts(docs, F.col("learns")).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in scores) == [(0, 1), (0, 3), (1, 2), (1, 4), (2, 80_001)]
    assert all(r["n_known"] == r["n_tokens"] and r["train_tokens"] == 80_011 for r in scores)
    assert score_texts(docs.limit(0), F.col("learns")).isEmpty()


def test_language_model_makes_a_row_for_each_text_however_many_places_score_it(spark):
    texts = pa.table({"text": [" ".join(f"w{i % 7} w{i * k % 101}" for i in range(60)) for k in range(1, 30)]})
    texts = texts.add_column(1, "doc_id", pa.array(range(29))).add_column(2, "learns", pa.array([True, *[False] * 28]))
    texts = texts.add_column(3, "row", pa.array(range(29))).combine_chunks()
    found = []
    for places in (1, 40):
        questions = pa.Table.from_batches(language_model._ask({}, places)(texts.to_batches()))
        assert len(set(questions["place"].to_pylist())) > places // 2
        dealt = [questions.filter(pc.equal(questions["place"], p)) for p in questions["place"].unique()]
        rows = language_model._add_up(200.0)(pa.concat_tables(map(language_model._answer(200.0), dealt))).to_pylist()
        found.append([(r["doc_id"], r["n_tokens"], r["n_known"], round(r["score"], 6)) for r in rows])
    assert len(found[0]) == 29 and found[0] == found[1]

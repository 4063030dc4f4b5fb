"""The corpus pipeline step by step, on small, made-up documents with odd rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from plantpulse.llm.bpe import VOCABULARY
from plantpulse.llm.simhash import near_duplicates
from plantpulse.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int"


def prose(seed: int, words: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 100_000, words))


def documents(spark, texts):
    """Documents from pairs of an id and a text."""
    rows = [(i, t, None, "made up", None if t is None else len(t), 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark):
    """Labels of no document here, and a benchmark of three items, one of them null."""
    path = work_path(spark, "stages")
    spark.createDataFrame([(-1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(0, prose(1000, 40)), (1, prose(1001, 40)), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_no_documents_stay_no_documents(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0


def test_without_labels_every_document_is_good(spark, folder):
    texts = [(1, prose(1, 30)), (1, ""), (None, None)]
    assert kept(corpus_pipeline.keep_good_quality, spark, documents(spark, texts), folder) == sorted(texts, key=str)


def test_later_copies_of_a_passage_go(spark, folder):
    passage = "\n".join(prose(i, 20) for i in range(3))
    texts = [(1, f"first\n{passage}"), (2, f"second\n{passage}"), (3, passage), (4, None), (5, "")]
    docs = documents(spark, texts)
    assert kept(corpus_pipeline.delete_repeated_passages, spark, docs, folder) == [(1, texts[0][1]), (2, "second"), (4, None), (5, "")]
    lengths = {r["doc_id"]: r["n_chars"] for r in corpus_pipeline.delete_repeated_passages(spark, docs, folder).collect()}
    assert lengths == {1: len(texts[0][1]), 2: 6, 4: None, 5: 0}


def test_one_of_each_group_of_near_duplicates_stays(spark, folder):
    long = prose(7, 4000)
    texts = [(5, long), (3, long), (9, f"{long} end"), (None, long), (4, prose(8, 60)), (4, prose(9, 60))]
    expected = [t for t in texts if t[0] not in (5, 9)]
    assert kept(corpus_pipeline.keep_one_of_near_duplicates, spark, documents(spark, texts), folder) == sorted(expected, key=str)


def test_documents_with_a_benchmark_item_go(spark, folder):
    texts = [(1, f"{prose(1, 300)} {prose(1000, 40)} {prose(2, 9)}"), (2, prose(3, 300)), (3, None), (3, ""), (None, "x")]
    assert kept(corpus_pipeline.drop_benchmark_copies, spark, documents(spark, texts), folder) == sorted(texts[1:], key=str)


def test_all_steps_in_a_row(spark, folder):
    passage = "\n".join(prose(i, 20) for i in range(3))
    texts = [(1, f"{prose(20, 80)}\n{passage}"), (2, f"{prose(21, 90)}\n{passage}"), (3, prose(22, 70)), (4, prose(22, 70) + " "), (5, prose(1001, 40))]
    path = work_path(spark, "corpus-input")
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, path).collect()}
    assert sorted(found) == [1, 2, 3]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    expected = {1: texts[0][1], 2: prose(21, 90), 3: texts[2][1]}
    ids = next(c for c, t in found[1].asDict().items() if isinstance(t, list))
    assert {i: r[ids] for i, r in found.items()} == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in expected.items()}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_comparing_all_pairs(spark):
    texts = [None, "", "One two", "one TWO", "É a b c d e"]
    for seed in range(25):
        words = prose(seed, 300 + seed).split()
        for changes in range(4):
            words[10 * changes] = f"new{changes}"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        linked = [min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if linked == least:
            break
        least = linked
    rows = near_duplicates(documents(spark, enumerate(texts))).collect()
    found = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in rows}
    assert found == dict(enumerate(zip(prints, least)))
    assert len(set(least)) < len(texts)

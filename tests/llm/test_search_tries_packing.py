"""Lexical search, conversation tries and sequence packing against brute force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantpulse.llm.bpe import VOCABULARY, read_definition
from plantpulse.llm.lexical_search import search_texts
from plantpulse.llm.packing import cut_texts, joined_sequences, pack_sequences, plan_packing
from plantpulse.llm.prefix_trie import conversation_trie

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def best_texts(docs, queries):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    texts = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * k + 1))) for t, k in texts.items()}
    found = set()
    for item, query in set(queries):
        scores = []
        for i, c in held:
            share = 10 + 90 * sum(c.values()) * n // max(length, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * share)) for t in set(terms(query)) & set(c))
            scores += [(-score, i)] if score else []
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)}
    return found


def test_search_equals_scoring_every_text(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(150)] + ["É1", "ß", "A-b"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(400)]
    docs += [(900 + i, "w3 w4 w5, W3") for i in range(15)] + [(1000, None), (1001, ""), (1002, "w9 " * 30_000)]
    queries = [(i, text(8)) for i in range(12)] + [(50, " ".join(words)), (51, None), (52, "?!"), (53, "unheard"), (0, "w3"), (0, "w3")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit(1)).repartition(7)
    found = search_texts(frame, spark.createDataFrame(queries, "item_id int, text string"))
    assert {tuple(r) for r in found.collect()} == best_texts(docs, queries)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert search_texts(docs.limit(0), queries).isEmpty() and search_texts(docs, queries.limit(0)).isEmpty()


def trie_nodes(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    below, nodes = {}, set()
    for path in sorted(members, key=len, reverse=True):
        size = len(path[-1][1].encode()) if path else 0
        leaves = sum(below[c][0] for c in children[path]) or 1
        saved = sum(below[c][1] for c in children[path]) + (len(members[path]) - 1) * size
        below[path] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        counts = len(members[path]), len(children[path]), leaves, saved
        nodes.add((min(members[path]), len(path), parent, *counts, sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("partitions", [1, 23])
def test_trie_equals_listing_every_beginning(spark, partitions):
    """Made-up chats, many of them equal or cut short."""
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["hi", "é", "", "ok then"]))
    chats = {i: tuple(turn() for _ in range(rng.randrange(6))) for i in range(300)}
    chats |= {i: (("user", "hi"),) * 3 for i in range(1000, 1150)} | {7000: (("user", "hi"),) * 300}
    rows = [(c, d or None, role or None, text or None, 0) for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id int, turn int, role string, text string, depth int")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = [tuple(r) for r in conversation_trie(frame, spark.createDataFrame([(c,) for c in chats], "conv_id int")).collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(found) == len(set(found)) and set(found) == trie_nodes(chats)


def test_no_conversations_have_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).isEmpty()


@pytest.mark.parametrize(
    "lengths",
    [[], [2048] * 3, [1] * 5000, [1500] * 7, list(range(1, 2049)), [700] * 4000 + list(range(1, 2049)), [1024, 1024, 512, 1536]],
    ids=["none", "full", "shortest", "alone", "each", "mostly one", "exact"],
)
def test_plan_holds_every_length_in_few_sequences(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=2049)
    groups, used = plan_packing(counts), Counter()
    for size, content in groups:
        assert size > 0 and sum(n * times for n, times in content) <= 2048
        for n, times in content:
            used[n] += size * times
    assert used == Counter(lengths)
    # No three lengths above 683 share a sequence, and none above 1364 shares one with any of them.
    alone, large = (sum(n > least for n in lengths) for least in (1364, 683))
    fewest = max(-(-sum(lengths) // 2048), alone + -(-(large - alone) // 2))
    assert sum(size for size, _ in groups) <= 1.01 * fewest + 1


def test_packed_texts_can_be_put_together_again(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = [None, "", "same text", "same text", "long one " * 3000, *(f"{i} " * i for i in range(200))]
    frame = spark.createDataFrame([(i // 2, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(5)
    packed = pack_sequences(cut_texts(frame, read_definition(path))).cache()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in joined_sequences(packed).collect()}
    rows = packed.collect()
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows) and max(map(len, sequences.values())) <= 2048
    tokens = Counter()
    for r in rows:
        own = sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert own.tobytes() == bytes(r["ids"]) and r["start"] == 2048 * r["piece"]
        tokens[r["doc_id"]] += len(own)
    expected = Counter()
    for i, text in enumerate(texts):
        expected[i // 2] += len(library.encode(text or "", add_special_tokens=False).ids) + 1
    assert tokens == expected

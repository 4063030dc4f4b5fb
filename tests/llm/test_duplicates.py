"""Duplicate and benchmark searches on small, made-up texts."""

from __future__ import annotations

import numpy as np

from plantpulse.llm.components import connected_components
from plantpulse.llm.decontamination import find_benchmark_copies
from plantpulse.llm.line_dedup import remove_repeated_lines
from plantpulse.llm.simhash import link_fingerprints, near_duplicates

SCHEMA = "doc_id long, text string, key int, row int"


def sentence(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, 100_000, words))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(texts)], SCHEMA)


def test_later_copies_of_long_runs_go_and_short_lines_stay(spark):
    passage = "\n".join(sentence(i, 20) for i in range(3))
    texts = [f"own a\n{passage}\nshort", f"{passage}\nshort\nown b", passage, None, "", "short"]
    rows = remove_repeated_lines(frame(spark, texts)).collect()
    kept = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in rows}
    # The run in the second text goes on with the short line, as it does in the first.
    assert kept == {0: (texts[0], 0), 1: ("own b", 4), 2: ("", 3), 3: (None, 0), 4: ("", 0), 5: ("short", 0)}


def test_repeats_in_an_empty_table(spark):
    assert remove_repeated_lines(frame(spark, []).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 200 + i) for i in range(30)] + [(7, 7), (1, 0)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in roots} == {(i, 0) for i in range(1, 21)} | {(200 + i, 100) for i in range(30)}


def test_every_pair_within_four_bits_links(spark):
    rng = np.random.default_rng(1)
    prints, expected = [], 0
    for value in rng.integers(0, 2**64, 300, np.uint64):
        near = int(value)
        for bit in rng.choice(64, 4, replace=False):
            near ^= 1 << int(bit)
        prints += [int(value), near]
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    roots = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    root = {r["node"]: r["root"] for r in roots}
    pairs = zip(signed[::2], signed[1::2], strict=True)
    assert all(root.get(a, a) == root.get(b, b) for a, b in pairs)
    assert len(root) == 300


def test_near_duplicates_of_odd_texts(spark):
    long = sentence(5, 400)
    rows = near_duplicates(frame(spark, [None, "", long, long + " tail", sentence(6, 50)])).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_benchmark_items_are_found_whole_and_reworded(spark):
    items = [sentence(i, 40) for i in range(30)]
    reworded = items[3].split()
    reworded[5:8] = ["other", "words"]
    texts = [None, "", sentence(90, 300), f"{sentence(91, 77)} {items[2]} {sentence(92, 30)}", " ".join(reworded)]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    found = find_benchmark_copies(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(3, 2), (4, 3)}


def test_a_benchmark_item_that_most_texts_hold_is_found_in_each(spark):
    items = [sentence(i, 40) for i in range(5)]
    texts = [f"{sentence(100 + i, 50 + i)} {items[1] if i % 3 else ''} {sentence(300 + i, 40)}" for i in range(90)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = find_benchmark_copies(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in range(90) if i % 3}


def test_a_copy_with_one_half_heavily_reworded_is_found(spark):
    items = [sentence(i, 40) for i in range(5)]
    words = items[2].split()
    words[20:35] = [f"other{i}" for i in range(15)]
    texts = [f"{sentence(50 + i, 100)} {' '.join(words) if i == 7 else ''} {sentence(80 + i, 90)}" for i in range(20)]
    found = find_benchmark_copies(frame(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"], r["share"]) for r in found.collect()] == [(7, 2, 25 / 40)]

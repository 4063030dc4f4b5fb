"""Benchmark items that appear in texts, word for word or reworded.

Only words of the benchmark can tell, so each text is reduced to those once, with their
places. Passages of it are TF-IDF vectors over these words. A randomised singular value
decomposition, summed up over all tasks, finds the few dimensions in which passages vary
most; there each passage is compared with every benchmark piece by cosine. An item that
stands in much of the corpus shapes these dimensions itself and no longer stands out in
them, so pieces are also looked up by pairs of neighbouring words. What comes close is
checked by the longest common subsequence of words and by the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.storage import staged
from plantpulse.llm.words import distinct, mix, split_words

# Passages are twice as long as a stride. Items are cut into pieces of a stride at most,
# so that each piece lies within one passage.
STRIDE = 32

DIMENSIONS = 96
OVERSAMPLED = 8
COSINE = 0.3
WEIGHT = 0.5  # of a piece, that a passage must hold at least
PAIRS = 16  # of neighbouring words that a piece is looked up by, the benchmark's rarest first

SHARE = 0.6  # of an item's words that a reworded copy has in common with it, in order
SURE_SHARE = 0.9  # from here on the answer isn't checked
LEAST_SHARE = 0.3  # of a piece's words, below which it doesn't count towards its item
ANSWER_WORDS = 5  # words that an item ends with, unless it has an answer of its own
ANSWER_SHARE = 0.5

BLOCK_ITEMS = 20_000  # benchmark items searched for at once


@dataclass(frozen=True)
class Pieces:
    """Benchmark items, cut into pieces of words that are numbered by ``vocabulary``."""

    vocabulary: np.ndarray  # sorted hashes
    words: list[np.ndarray]  # of each piece
    items: list[int]  # number of each piece's item
    begins: list[int]  # place of each piece in its item
    sizes: list[int]  # words of each item
    answers: list[np.ndarray]  # of each item


def _pieces(texts: list[str], answers: list[str | None]) -> Pieces:
    hashes = []
    for values in (texts, answers):
        own = [np.zeros(0, np.uint64)] * len(values)
        for row, words in split_words(pa.array(values, pa.large_string())):
            all_words = words.hashes()
            for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
                own[row + i] = all_words[a:b]
        hashes.append(own)
    texts_words, answer_words = hashes
    answer_words = [a if len(a) else t[-ANSWER_WORDS:] for a, t in zip(answer_words, texts_words)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts_words, *answer_words]))
    number = lambda words: np.searchsorted(vocabulary, words)
    pieces, items, begins = [], [], []
    for i, words in enumerate(texts_words):
        if len(words):
            begin = 0
            for part in np.array_split(number(words), -(-len(words) // STRIDE)):
                pieces.append(part)
                items.append(i)
                begins.append(begin)
                begin += len(part)
    return Pieces(vocabulary, pieces, items, begins, [len(w) for w in texts_words], [number(a) for a in answer_words])


def _pairs(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbouring words to look pieces up by, sorted, with their piece and place in it.

    A piece of a single word has that word as its pair, whatever follows.
    """
    size = len(pieces.vocabulary)
    keys = np.concatenate([p[:-1] * size + p[1:] if len(p) > 1 else p + size * size for p in pieces.words])
    counts = [max(len(p) - 1, 1) for p in pieces.words]
    owners = np.repeat(np.arange(len(counts)), counts)
    firsts = np.cumsum([0, *counts[:-1]])
    places = np.arange(len(keys)) - firsts[owners]
    _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
    order = np.lexsort((mix(keys.astype(np.uint64)), times[number], owners))
    used = order[np.arange(len(keys)) - firsts[owners[order]] < PAIRS]
    used = used[np.argsort(keys[used], kind="stable")]
    return keys[used], owners[used], places[used]


def _look_up(pairs, size: int, least: np.ndarray, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strides in which pieces begin, told by two of their pairs about as far apart as there.

    ``at`` has the text and place of each word, ``least`` how many pairs each piece needs.
    """
    keys, owners, places = pairs
    maybe = np.zeros(1 << 20, bool)
    maybe[keys & 0xFFFFF] = True
    own = words[:-1].astype(np.int64) * size + words[1:]
    next_to = np.flatnonzero((at[1:] == at[:-1] + 1) & maybe[own & 0xFFFFF])
    single = np.flatnonzero(np.isin(words, keys[keys >= size * size] - size * size))
    own = np.concatenate([own[next_to], words[single] + size * size])
    begins = at[np.concatenate([next_to, single])]
    first, last = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
    times = last - first
    hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    piece = owners[hit]
    text, place = np.repeat(begins >> 32, times), np.repeat(begins & 0xFFFFFFFF, times)
    begin = text << 32 | np.maximum(place - places[hit], 0)
    order = np.lexsort((begin, piece))
    piece, begin = piece[order], begin[order]
    near = (piece[1:] == piece[:-1]) & (begin[1:] - begin[:-1] <= STRIDE // 2)
    sure = np.concatenate([near, [False]])[: len(piece)] | (least[piece] < 2)
    piece, begin = piece[sure], begin[sure]
    return begin >> 32 << 32 | (begin & 0xFFFFFFFF) // STRIDE, piece


def _reduce(shared):
    """Texts as the benchmark's words in them: their numbers and places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.vocabulary
        maybe = np.zeros(1 << 16, bool)
        maybe[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
        for batch in batches:
            for row, words in split_words(batch.column(1)):
                hashes = words.hashes()
                at = np.flatnonzero(maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
                number = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
                hit = vocabulary[number] == hashes[at]
                at, number = at[hit], number[hit].astype(np.int32)
                n = len(words.bounds) - 1
                cuts = np.searchsorted(at, words.bounds)
                places = (at - np.repeat(words.bounds[:-1], np.diff(cuts))).astype(np.int32)
                ends = pa.array(cuts, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.ListArray.from_arrays(ends, pa.array(number)), pa.ListArray.from_arrays(ends, pa.array(places))],
                    ["id", "words", "places"],
                )

    return run


def _blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch with their text and place, and where each stride of a text begins and lies."""
    sizes = np.diff(batch.column(1).offsets.to_numpy())
    words = batch.column(1).flatten().to_numpy()
    places = batch.column(2).flatten().to_numpy()
    text = np.repeat(np.arange(len(batch)), sizes).astype(np.int64) << 32
    block = text | places // STRIDE
    firsts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(block) else np.zeros(0, np.int64)
    return words, text | places, block, firsts


def _once(words: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each stride, the strides, and where the words of each begin."""
    firsts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
    nth = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(words)))
    keys = distinct(nth << 32 | words)
    return keys & 0xFFFFFFFF, block[firsts], np.searchsorted(keys >> 32, np.arange(len(firsts)))


def _count_blocks(size: int):
    """In how many strides each word occurs; the last entry counts the strides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, np.int64)
        for batch in batches:
            words, _, _, firsts = _blocks(batch)
            if len(words):
                nth = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(words)))
                once = distinct(nth * size + words) % size
                counts[:size] += np.bincount(once, minlength=size)
                counts[size] += len(firsts)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["word", "n"])

    return run


def _sketch(shared):
    """A task's share of A'(A R), for its passages A and the random matrix R."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, columns = shared.value
        weighted = weights[:, None] * _random(len(weights), columns)
        total = np.zeros_like(weighted)
        for batch in batches:
            words, _, block, _ = _blocks(batch)
            kept = weights[words] > 0
            words, block = words[kept], block[kept]
            for at in range(0, len(words), 20_000):
                w, own, firsts = _once(words[at : at + 20_000], block[at : at + 20_000])
                passages = np.add.reduceat(weighted[w], firsts, axis=0)
                nth = np.repeat(np.arange(len(own)), np.diff(firsts, append=len(w)))
                order = np.argsort(w, kind="stable")
                ordered = w[order]
                starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                used = ordered[starts]
                total[used] += weights[used, None] * np.add.reduceat(passages[nth[order]], starts, axis=0)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([r.tobytes() for r in total[used]], pa.binary())], ["word", "sums"])

    return run


def _random(rows: int, columns: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((rows, columns), np.float32)


def _add_rows(sums: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.float32) for x in sums["sums"])
    return pa.table({"word": sums["word"][:1], "sums": pa.array([total.tobytes()], pa.binary())})


def _mask(piece: np.ndarray) -> tuple[int, dict[int, int]]:
    """A piece's length, and a bit for each place of each of its words."""
    places: dict[int, int] = {}
    for i, word in enumerate(piece.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return len(piece), places


def _common(mask: tuple[int, dict[int, int]], words: list[int]) -> int:
    """Length of the longest common subsequence, for all places of the piece at once."""
    size, places = mask
    everything = row = (1 << size) - 1
    for word in words:
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & everything
    return size - row.bit_count()


def _search(shared, cosine: float, share: float):
    """Items in texts, with the share of their words in common.

    Wherever a piece is near a passage, the whole item is compared with the words around
    it. Pieces that lie apart in the text add up, too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, latent = shared.value
        wanted = np.stack([latent[p].sum(axis=0) for p in pieces.words])
        sizes = np.maximum(np.linalg.norm(wanted, axis=1), 1e-9)
        wanted = (wanted / sizes[:, None]).T
        heavy = latent.any(axis=1)
        masks = [_mask(p) for p in pieces.words]
        wholes: dict[int, list[np.ndarray]] = {}
        for item, piece in zip(pieces.items, pieces.words):
            wholes.setdefault(item, []).append(piece)
        whole_masks = {i: _mask(np.concatenate(parts)) for i, parts in wholes.items() if len(parts) > 1}
        answer_masks = [_mask(a) for a in pieces.answers]
        pairs = _pairs(pieces)
        least = np.array([len(p) - 1 for p in pieces.words])
        for batch in batches:
            words, at, block, _ = _blocks(batch)
            kept = np.flatnonzero(heavy[words])
            found = [_look_up(pairs, len(pieces.vocabulary), least, words, at)] if len(words) else []
            for part in np.array_split(kept, len(kept) // 50_000 + 1) if len(kept) else []:
                w, own, firsts = _once(words[part], block[part])
                sums = np.add.reduceat(latent[w], firsts, axis=0)
                # A passage is a stride and the next one, if that has words, too.
                follows = np.flatnonzero(own[1:] == own[:-1] + 1)
                passages = sums.copy()
                passages[follows] += sums[follows + 1]
                # Close in direction, and long enough to hold half of the piece's weight.
                close = passages @ wanted
                near = close >= cosine * np.linalg.norm(passages, axis=1)[:, None]
                rows, numbers = np.nonzero(near & (close >= WEIGHT * sizes))
                found.append((own[rows], numbers))
            if not found:
                continue
            strides, numbers = map(np.concatenate, zip(*found, strict=True))
            strides, numbers = np.unique(np.stack([strides, numbers]), axis=1)
            begins = np.array(pieces.begins)[numbers]
            rest = np.array(pieces.sizes)[np.array(pieces.items)[numbers]] - begins
            # A piece may begin in the stride before, as words without weight tell nothing.
            first = (strides & 0xFFFFFFFF) * STRIDE - STRIDE
            text = strides >> 32 << 32
            around = (first, first + 3 * STRIDE, first - begins, first + 3 * STRIDE + rest)
            ends = [np.searchsorted(at, text + np.maximum(place, 0)).tolist() for place in around]
            parts: dict[tuple[int, int], dict[int, int]] = {}
            best: dict[tuple[int, int], int] = {}
            answered = set()
            for row, piece, a, b, c, d in zip((strides >> 32).tolist(), numbers.tolist(), *ends, strict=True):
                near = words[a:b].tolist()
                common = _common(masks[piece], near)
                item = pieces.items[piece]
                key = row, item
                if common < LEAST_SHARE * len(pieces.words[piece]):
                    continue
                of_item = parts.setdefault(key, {})
                of_item[piece] = max(common, of_item.get(piece, 0))
                if item in whole_masks:
                    near = words[c:d].tolist()
                    best[key] = max(best.get(key, 0), _common(whole_masks[item], near))
                if key not in answered and _common(answer_masks[item], near) >= ANSWER_SHARE * len(pieces.answers[item]):
                    answered.add(key)
            out = []
            for key, of_item in parts.items():
                held = max(best.get(key, 0), sum(of_item.values())) / pieces.sizes[key[1]]
                if held >= SURE_SHARE or held >= share and key in answered:
                    out.append((*key, held))
            if out:
                rows, items, shares = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(items, pa.int32()), pa.array(shares, pa.float64())],
                    ["id", "item", "share"],
                )

    return run


def _find_block(docs: DataFrame, items: list, share: float) -> DataFrame:
    """Copies of a block of benchmark items; ``docs`` has ``id`` and ``text``."""
    spark = docs.sparkSession
    pieces = _pieces([i["text"] for i in items], [i["answer"] for i in items])
    size = len(pieces.vocabulary)
    empty = spark.createDataFrame([], "id long, item int, share double")
    if not size:
        return empty
    sent = spark.sparkContext.broadcast(pieces)
    reduced = staged(
        docs.mapInArrow(_reduce(sent), "id long, words array<int>, places array<int>"), "benchmark-words"
    )
    counts = np.zeros(size + 1)
    for row in reduced.mapInArrow(_count_blocks(size), "word long, n long").groupBy("word").sum("n").collect():
        counts[row[0]] = row[1]
    blocks, counts = counts[-1], counts[:-1]
    weights = np.where(counts > 0, np.log((1 + blocks) / (1 + counts)) + 1, 0)
    weights = weights.astype(np.float32)
    columns = min(DIMENSIONS + OVERSAMPLED, size)
    sums = reduced.mapInArrow(_sketch(spark.sparkContext.broadcast((weights, columns))), "word long, sums binary")
    # Two steps, so that no group holds a row from every task.
    for keys in (["word", F.pmod(F.xxhash64("sums"), F.lit(64))], ["word"]):
        sums = sums.groupBy(*keys).applyInArrow(_add_rows, "word long, sums binary")
    sketch = np.zeros((size, columns), np.float32)
    for row in sums.collect():
        sketch[row["word"]] = np.frombuffer(row["sums"], np.float32)
    # Each singular vector counts alike: the leading ones only tell common words apart.
    left, values, _ = np.linalg.svd(sketch, full_matrices=False)
    rank = min(DIMENSIONS, int((values > 1e-6 * values[0]).sum()))
    latent = weights[:, None] * left[:, :rank] / np.maximum(values[:rank], 1e-30)
    found = reduced.mapInArrow(
        _search(spark.sparkContext.broadcast((pieces, latent.astype(np.float32))), COSINE, share),
        "id long, item int, share double",
    )
    return found.groupBy("id", "item").agg(F.max("share").alias("share"))


def find_benchmark_copies(
    df: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    share: float = SHARE,
) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it contains.

    The result has ``doc_id``, ``item_id`` and the ``share`` of the item's words that the
    document has in the same order. A copy below a share of 0.9 must also hold half of
    the item's answer: its column ``answer``, if there is one, else its last words.
    Items without words are never found, nor are they in null or empty texts.

    The benchmark is gathered on the driver in blocks of ``BLOCK_ITEMS`` items, and the
    documents are searched once for each block.
    """
    docs = df.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_id).alias("item_id"), "text", answer.alias("answer"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = mine.collect()
        copies = _find_block(docs, rows, share)
        names = df.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {dict(items.dtypes)['item_id']}")
        copies = copies.join(F.broadcast(names), "item").select("id", "item_id", "share")
        found = copies if found is None else found.unionByName(copies)
    return found.select(F.col("id").alias("doc_id"), "item_id", "share")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_benchmark_copies(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))

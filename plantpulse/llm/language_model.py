"""A bigram language model of a corpus, and the probability it gives each text.

With c(v, w) for how often w follows v, the model is

    P(w | v) = (c(v, w) + S * P(w)) / (c(v) + S)        P(w) = (c(w) + 0.1) / Z

where Z makes the probabilities of all known words and one unknown word add up to 1. The
logarithm of a text's probability is a sum in which the numerators depend on a word and
the one before it, and the denominators on single words. So all pairs that end in a word
can be scored in one place, by a trie of that word's predecessors. Texts are read in blocks
of limited size. A block asks the places about each of its distinct pairs once, and adds up
the answers by text, so what is sent grows with the texts and not with the number of
places. No task ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.ngram_trie import BigramTrie, quantised, restored
from plantpulse.llm.storage import staged
from plantpulse.llm.words import mix, split_words

ADDED = 0.1  # added to each word's count
STRENGTH = 300.0  # S above: how many tokens the single words' shares count for

TOKENS_PER_PLACE = 4_000_000

# A word with more than this share of all tokens, or more than a place should hold, is spread
# over all places.
FREQUENT = 1 / 2000

# A block has at most this many tokens, as a power of two: their number fits the low bits of a sort key.
BLOCK_BITS = 20
WORD_BITS = 24  # a sort key's high bits, from the word; those between come from the word before

END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and for its beginning

# Stretches of a place's words that are scored one after the other, to bound its memory.
STRETCHES = 8

NO_ID = np.iinfo(np.int64).min  # stands for a null id

# What a block asks a place: words, their counts where they are known, and how many pairs end in
# each; for each pair, the word before and how often the block teaches it.
ASKED = {"words": np.uint64, "known": np.int64, "sizes": np.int32, "before": np.uint32, "times": np.int32}
# What comes back with the answer: how often the block holds each pair, and in which of its texts.
# One of the block's questions also carries the names of its texts.
OWNED = {"repeats": np.int32, "owners": np.uint16}
TEXTS = {"docs": np.int64, "rows": np.int64}
# The answer: a count for each word, and a logarithm for each pair, as the trie keeps it.
ANSWERED = {"sizes": np.int32, "counts": np.int64, "codes": np.uint16}
UNSEEN = 65535  # code of a pair that was never learnt, far above any logarithm
BLOCK = "first long, part int"
TEXTS_AT_ONCE = 50_000


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of consecutive texts, each closed by an end, and the number of their text."""
    for row, words in split_words(texts):
        counts = np.diff(words.bounds)
        owners = np.repeat(np.arange(row, row + len(counts)), counts + 1)
        tokens = np.full(len(owners), END)
        is_word = np.ones(len(owners), bool)
        is_word[np.cumsum(counts + 1) - 1] = False
        tokens[is_word] = words.hashes()
        yield tokens, owners


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [t for t, _ in _tokens(batch.column(0))]
        words, counts = np.unique(np.concatenate(tokens or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _packed(values: np.ndarray, kind: type) -> bytes:
    """The size, then all first bytes, all second bytes and so on, compressed."""
    if not len(values):
        return b""
    data = values.astype(kind).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    if not packed:
        return np.zeros(0, kind)
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _schema(start: str, *columns: dict) -> str:
    return ", ".join([start, *(f"{name} binary" for names in columns for name in names)])


def _ask(frequent: dict[int, int], places: int):
    """Questions about the pairs of each block, dealt by their word, or by the pair if the word is frequent."""
    hot = np.array(sorted(frequent), np.int64).view(np.uint64)
    hot.sort()
    hot_counts = np.array([frequent[int(w)] for w in hot.view(np.int64)], np.int64)

    def questions(tokens, before, owners, docs, ids, learnt, part: int) -> pa.RecordBatch:
        words, known = tokens.copy(), np.full(len(tokens), -1, np.int64)
        if len(hot):
            nth = np.minimum(np.searchsorted(hot, tokens), len(hot) - 1)
            is_hot = hot[nth] == tokens
            words[is_hot] = mix(tokens[is_hot] * np.uint64(31) + before[is_hot])
            known[is_hot] = hot_counts[nth[is_hot]]
        # Equal pairs come to stand together. Should others with the same key part them, they are asked twice.
        keys = (words >> np.uint64(64 - WORD_BITS)) << np.uint64(64 - WORD_BITS)
        keys |= (before >> np.uint64(WORD_BITS + BLOCK_BITS)) << np.uint64(BLOCK_BITS)
        keys = np.sort(keys | np.arange(len(words), dtype=np.uint64))
        order = (keys & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)
        words, marks = words[order], (before[order] >> np.uint64(32)).astype(np.uint32)
        is_word = np.concatenate([[True], words[1:] != words[:-1]])
        is_pair = is_word | np.concatenate([[True], marks[1:] != marks[:-1]])
        at = np.flatnonzero(is_pair)
        times = np.add.reduceat(learnt[owners[order]].astype(np.int32), at)
        firsts = np.flatnonzero(is_word[at])
        words, known, marks = words[at[firsts]], known[order[at[firsts]]], marks[at]
        place = ((words >> np.uint64(64 - WORD_BITS)) * np.uint64(places)) >> np.uint64(WORD_BITS)
        borders = np.flatnonzero(np.diff(place, prepend=places, append=places))
        firsts = np.append(firsts, len(at))

        first_row, last_row = int(owners[0]), int(owners[-1])
        texts = slice(first_row, last_row + 1)
        first = int(ids[first_row])
        owners = owners[order] - first_row
        ends = np.append(at, len(order))
        carrier = int(mix(np.array([first + part], np.uint64))[0]) % (len(borders) - 1)
        rows = []
        for nth, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
            c, d = firsts[a], firsts[b]
            asked = (words[a:b], known[a:b], np.diff(firsts[a : b + 1]), marks[c:d], times[c:d])
            owned = (np.diff(ends[c : d + 1]), owners[ends[c] : ends[d]])
            names = (docs[texts], ids[texts]) if nth == carrier else (docs[:0], ids[:0])
            parts = zip((*asked, *owned, *names), (ASKED | OWNED | TEXTS).values())
            rows.append((first, part, place[a], *(_packed(values, kind) for values, kind in parts)))
        kinds = [pa.int64(), pa.int32(), pa.int32()] + [pa.binary()] * len(ASKED | OWNED | TEXTS)
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["first", "part", "place", *ASKED, *OWNED, *TEXTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                docs, ids = (pc.fill_null(batch.column(i), NO_ID).to_numpy() for i in (1, 3))
                learnt = batch.column(2).to_numpy(zero_copy_only=False)
                held, size = [], 0
                for tokens, owners in _tokens(batch.column(0)):
                    before = np.concatenate([[END], tokens[:-1]])
                    held.append((tokens, before, owners))
                    size += len(tokens)
                    if size >= 1 << (BLOCK_BITS - 1):
                        yield from flush(held, docs, ids, learnt)
                        held, size = [], 0
                if held:
                    yield from flush(held, docs, ids, learnt)

    def flush(held, docs, ids, learnt) -> Iterator[pa.RecordBatch]:
        tokens, before, owners = (np.concatenate(x) for x in zip(*held))
        for part, a in enumerate(range(0, len(tokens), 1 << BLOCK_BITS)):
            these = slice(a, a + (1 << BLOCK_BITS))
            yield questions(tokens[these], before[these], owners[these], docs, ids, learnt, part)

    return run


def _arrays(table: pa.Table, columns: dict) -> dict[str, list[np.ndarray]]:
    return {name: [_unpacked(x.as_py(), kind) for x in table[name]] for name, kind in columns.items()}


def _answer(total: float):
    """Answer all questions about the words of one place."""

    def run(questions: pa.Table) -> pa.Table:
        asked = _arrays(questions, ASKED)
        starts = [np.concatenate([[0], np.cumsum(sizes)]) for sizes in asked["sizes"]]
        counts = [np.empty(len(words), np.int64) for words in asked["words"]]
        codes = [np.empty(len(before), np.uint16) for before in asked["before"]]
        # Each question's words are sorted by their high bits, so a stretch of them is a slice of every question.
        high = [words >> np.uint64(64 - WORD_BITS) for words in asked["words"]]
        least, most = min(int(h[0]) for h in high), max(int(h[-1]) for h in high) + 1
        borders = np.array([least + (most - least) * k // STRETCHES for k in range(STRETCHES + 1)], np.uint64)
        cuts = [np.searchsorted(h, borders) for h in high]
        for k in range(STRETCHES):
            of_words = [slice(cut[k], cut[k + 1]) for cut in cuts]
            of_pairs = [slice(start[s.start], start[s.stop]) for start, s in zip(starts, of_words)]
            spans = [of_words] * 3 + [of_pairs] * 2
            stretch = [
                np.concatenate([x[s] for x, s in zip(asked[name], slices)]) for name, slices in zip(ASKED, spans)
            ]
            for into, slices, values in zip((counts, codes), (of_words, of_pairs), _look_up(total, *stretch)):
                ends = np.cumsum([s.stop - s.start for s in slices])
                for array, s, end in zip(into, slices, ends):
                    array[s] = values[end - (s.stop - s.start) : end]
        answers = questions.select(["first", "part", "sizes"])
        for name, arrays in (("counts", counts), ("codes", codes)):
            packed = [_packed(values, ANSWERED[name]) for values in arrays]
            answers = answers.append_column(name, pa.array(packed, pa.binary()))
        for name in OWNED | TEXTS:
            answers = answers.append_column(name, questions[name])
        return answers

    return run


def _look_up(total, words, known, sizes, before, times) -> tuple[np.ndarray, np.ndarray]:
    """How often each word was learnt, and the code of each pair's logarithm."""
    words, number = np.unique(words, return_inverse=True)
    counts = np.full(len(words), -1, np.int64)
    counts[number] = known
    word = np.repeat(number.astype(np.int32), sizes)
    pairs = (word.astype(np.uint64) << np.uint64(32)) | before

    learnt = np.bincount(word, times, minlength=len(words)).astype(np.int64)
    counts = np.where(counts >= 0, counts, learnt)
    share = STRENGTH * (counts + ADDED) / total
    learns = times > 0
    seen, which = np.unique(pairs[learns], return_inverse=True)
    together = np.bincount(which, times[learns], minlength=len(seen))
    trie = BigramTrie(len(words), seen, np.log10(together + share[(seen >> np.uint64(32)).astype(np.int64)]))
    return counts[number], quantised(trie.find(pairs, np.full(len(pairs), restored(UNSEEN))))


def _add_up(total: float):
    """Add up the answers to one block's questions by text."""

    def run(answers: pa.Table) -> pa.Table:
        docs, rows = (np.concatenate(arrays) for arrays in _arrays(answers, TEXTS).values())
        sums = np.zeros((4, len(docs)))
        for answer in answers.to_batches(max_chunksize=1):
            sizes, counts, codes, repeats, owners = (x for x, in _arrays(answer, ANSWERED | OWNED).values())
            unseen = np.log10(STRENGTH * (counts + ADDED) / total)
            logs = np.where(codes == UNSEEN, np.repeat(unseen, sizes), restored(codes))
            logs -= np.repeat(np.log10(counts + STRENGTH), sizes)
            by_word = (np.repeat(values, sizes) for values in (counts > 0, np.log10(counts + ADDED)))
            sums[0] += np.bincount(owners, minlength=len(docs))
            for total_of, values in zip(sums[1:], (*by_word, logs)):
                total_of += np.bincount(owners, np.repeat(values, repeats), minlength=len(docs))
        n_tokens, n_known, base, score = sums
        return pa.table(
            {
                "doc_id": docs,
                "row": rows,
                "n_tokens": n_tokens.astype(np.int64),
                "n_known": n_known.astype(np.int64),
                "base": base,
                "score": score,
            }
        )

    return run


def score_texts(
    df: DataFrame, learns: Column, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Learn a bigram model from the rows where ``learns`` holds, and score all rows.

    Tokens are the words, A-Z in lower case, and one end per text; a null or empty text
    is an end alone. Each row of the result has the row's ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that were learnt), ``train_tokens`` (tokens learnt in all),
    ``base_score`` (log10 probability by single words) and ``score`` (by the model).
    Without any row to learn from, every word is as likely as another. Rows that share an
    id, or have none, are scored as texts of their own.
    """
    rows = df.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
        F.coalesce(learns, F.lit(False)).alias("learns"),
    )
    counts = (
        rows.where("learns").select("text").mapInArrow(_count_words, "word long, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
    )
    counts = staged(counts, "word-counts")
    learnt, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total = learnt + ADDED * (vocabulary + 1)
    # At most 1 / FREQUENT words can have that share, and as many as there are places that size.
    least = min(learnt * FREQUENT, TOKENS_PER_PLACE)
    frequent = {r["word"]: r["n"] for r in counts.where(F.col("n") > least).collect()}
    places = max(1, -(-learnt // TOKENS_PER_PLACE))

    named = rows.select("text", "doc_id", "learns", F.monotonically_increasing_id().alias("row"))
    questions = named.mapInArrow(_ask(frequent, places), _schema(f"{BLOCK}, place int", ASKED, OWNED, TEXTS))
    answers = questions.groupBy("place").applyInArrow(_answer(total), _schema(BLOCK, ANSWERED, OWNED, TEXTS))
    sums = answers.groupBy("first", "part").applyInArrow(
        _add_up(total), "doc_id long, row long, n_tokens long, n_known long, base double, score double"
    )
    # A text may be longer than a block.
    scores = sums.groupBy("doc_id", "row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(learnt).cast("long").alias("train_tokens"),
        (F.sum("base") - F.sum("n_tokens") * float(np.log10(total))).alias("base_score"),
        F.sum("score").alias("score"),
    )
    return scores.drop("row").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of them are held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])

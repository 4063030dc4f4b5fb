"""Byte-pair encoding and decoding with a given vocabulary.

A merge joins two neighbouring parts into a token of the vocabulary. So where two
neighbouring bytes occur side by side in no token at all, no merge ever joins them, and
the text can be cut there: the fragments are encoded on their own and their tokens
concatenated.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

VOCABULARY = "word_bpe_49k.json"

# Words whose ids a task remembers, which bounds its memory to some 60 MB. Beyond that
# number it keeps those of the texts at hand, among them all frequent ones.
REMEMBERED = 300_000

TEXTS_AT_ONCE = 512
SEPARATOR = pa.scalar(" ", pa.large_string())


class Encoder:
    """Encodes texts like the tokenizer whose JSON definition it is given.

    Supports byte-level BPE vocabularies with word ends that lower-case and drop white
    space.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [s["type"] for s in spec["pre_tokenizer"]["pretokenizers"]]
        if model["type"] != "BPE" or steps != ["Split", "ByteLevel"]:
            raise ValueError("not a byte-level BPE vocabulary")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.suffix = model["end_of_word_suffix"] or ""
        # Fragments inside a word lack the word end, so they have a model without it.
        self.inner = Tokenizer(models.BPE(model["vocab"], merges))
        self.last = Tokenizer(models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix))
        self.normalize = Tokenizer.from_str(definition).normalizer.normalize_str
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        letters = pattern.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9")
        self.split_ascii = re.compile(letters, re.ASCII).findall
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.cut_special = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "(?!)"
        ).split
        self.byte_characters = dict(enumerate(_byte_characters()))
        self.joined = set()
        for token in model["vocab"]:
            token = token.removesuffix(self.suffix)
            self.joined.update(map(str.__add__, token, token[1:]))
        # Ids as packed integers: they join fast, and the garbage collector skips them.
        self.words: dict[str, bytes] = {}

    def _fragments(self, word: str) -> list[str]:
        """A word's bytes, cut wherever two neighbours share no token."""
        text = word.encode().decode("latin-1").translate(self.byte_characters)
        if self.joined.issuperset(map(str.__add__, text, text[1:])):
            return [text]
        cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.joined]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words."""
        cut = list(map(self._fragments, words))
        inner = _encode_all(self.inner, list({f for parts in cut for f in parts[:-1]}))
        last = _encode_all(self.last, list({parts[-1] for parts in cut}))
        for word, parts in zip(words, cut, strict=True):
            ids = last[parts[-1]]
            if len(parts) > 1:
                ids = b"".join(inner[f] for f in parts[:-1]) + ids
            self.words[word] = ids

    def _split(self, text: str) -> list[str]:
        """Words of a text without special tokens, in lower case."""
        if text.isascii():
            return self.split_ascii(text.lower())
        if unicodedata.is_normalized("NFC", text) and not SPECIAL_CASE.search(text):
            return self.split(text.lower())
        return self.split(self.normalize(text))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        parts = []
        for text in texts:
            pieces = self.cut_special(text) if "<" in text else [text]
            parts.append([p if p in self.special else self._split(p) for p in pieces])
        found = set().union(*(p for pieces in parts for p in pieces if isinstance(p, list)))
        if len(self.words) > REMEMBERED:
            self.words = {w: ids for w in found if (ids := self.words.get(w))}
        if new := found.difference(self.words):
            self._learn(list(new))
        result = []
        for pieces in parts:
            ids = [
                self.special[p] if isinstance(p, str) else b"".join(map(self.words.__getitem__, p))
                for p in pieces
            ]
            result.append(np.frombuffer(b"".join(ids), np.int32))
        return result


def _encode_all(tokenizer: Tokenizer, fragments: list[str]) -> dict[str, bytes]:
    """Token ids of each fragment, as packed integers."""
    encoding = tokenizer.encode(fragments, is_pretokenized=True, add_special_tokens=False)
    ids = np.array(encoding.ids, np.int32).tobytes()
    owners = np.array(encoding.word_ids, np.int64)
    ends = (4 * np.searchsorted(owners, np.arange(len(fragments)), "right")).tolist()
    return {f: ids[a:b] for f, a, b in zip(fragments, [0, *ends], ends)}


# Letters whose lower case depends on their place or has several characters.
SPECIAL_CASE = regex.compile("[Σİ]")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others are numbered from 256.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


@lru_cache(1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def read_definition(path: str) -> str:
    """The JSON definition of a tokenizer; it is shipped to the tasks with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


Batches = Iterator[pa.RecordBatch]


def _parts(batches: Batches) -> Batches:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _encoded(batches: Batches, definition: str) -> Batches:
    """Rows of (row, text) as (row, ids)."""
    encoder = _encoder(definition)
    for part in _parts(batches):
        ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
        ends = np.cumsum([0, *map(len, ids)])
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([part.column(0), tokens], ["row", "ids"])
    # Workers outlive their tasks.
    encoder.words.clear()


def _decoded(batches: Batches, definition: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Each part of the batches, whose second column holds ids, with its texts."""
    tokens = _tokens(definition)
    for part in _parts(batches):
        ids = part.column(1)
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))])
        words = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), tokens.take(ids.flatten()))
        yield part, pc.binary_join(words, SEPARATOR).cast(pa.string())


def _other_columns(df: DataFrame, *replaced: str) -> tuple[Column, list[Column]]:
    """Columns that pass through, as one struct, and each of them taken from it again."""
    names = [c for c in df.columns if c not in replaced]
    row = F.struct(*(F.col(f"`{c}`") for c in names)) if names else F.struct(F.lit(0))
    return row.alias("row"), [F.col("row")[c].alias(c) for c in names]


def encode_texts(
    df: DataFrame, definition: str, text: str = "text", into: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """Replace the column ``text`` by its token ids, an array of ints in ``into``.

    The ids are those of the whole text without added start or end tokens; special
    tokens spelled out in a text count as such. A null or empty text has no tokens.
    ``decoded`` names a column for the text that these ids stand for, as ``decode_tokens``
    gives it; one Python process then does both.
    """
    row, others = _other_columns(df, text, into, *([decoded] if decoded else []))
    rows = df.select(row, F.col(f"`{text}`").alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Batches) -> Batches:
        encoded = _encoded(batches, shared.value)
        if not decoded:
            yield from encoded
            return
        for part, texts in _decoded(encoded, shared.value):
            yield pa.RecordBatch.from_arrays([*part.columns, texts], ["row", "ids", "decoded"])

    results = {"ids": F.array().cast("array<int>")} | ({"decoded": F.lit("")} if decoded else {})
    schema = rows.select("row", *(value.alias(name) for name, value in results.items())).schema
    out = rows.mapInArrow(run, schema)
    return out.select(*others, F.col("ids").alias(into), *([F.col("decoded").alias(decoded)] if decoded else []))


def decode_tokens(
    df: DataFrame, definition: str, token_ids: str = "token_ids", into: str = "decoded"
) -> DataFrame:
    """Add the text that token ids stand for: their tokens, separated by a space.

    Null or no ids give an empty text. Other columns pass through; a column named
    ``into`` is replaced.
    """
    row, others = _other_columns(df, into)
    rows = df.select(row, F.col(f"`{token_ids}`").alias("ids"))
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Batches) -> Batches:
        for part, texts in _decoded(batches, shared.value):
            yield pa.RecordBatch.from_arrays([part.column(0), texts], ["row", "text"])

    schema = rows.select("row", F.lit("").alias("text")).schema
    return rows.mapInArrow(run, schema).select(*others, F.col("text").alias(into))


@lru_cache(1)
def _tokens(definition: str) -> pa.Array:
    """Tokens by id."""
    spec = json.loads(definition)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    return pa.array(tokens, pa.large_string())


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every document encoded and decoded: its token count and digests of both results.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    definition = read_definition(path)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    decoded = encode_texts(docs, definition, decoded="decoded")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

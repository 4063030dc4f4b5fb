"""A two-level n-gram trie in a few bits per entry.

Sorted integers are kept in Elias-Fano form: the low bits of each value side by side, and
the high bits as gaps in a bit string. The trie has a word in the first level and the
words before it in the second. A pointer per word says where its predecessors begin;
pointers never fall, so they are such a sequence, too. Predecessors are stored relative
to their word: spread over a range in proportion to their number, so that every stretch
of the second level is equally full and a search looks at one or two entries.
"""

from __future__ import annotations

import tempfile

import numpy as np

U = np.uint64

# Bits that tell a word's predecessors apart, beyond those that their number needs. An
# unseen pair is taken for a seen one with a chance of 2 ** -RELATIVE_BITS.
RELATIVE_BITS = 24

SEARCHED_AT_ONCE = 250_000  # bounds the memory of a search

# Logarithms are kept in steps of a 1024th, counted from -20.
STEPS, LEAST = 1024, -20.0


def quantised(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint((logs - LEAST) * STEPS), 0, 65535).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return codes / STEPS + LEAST


def mapped(array: np.ndarray) -> np.ndarray:
    """The array as a memory-mapped, nameless temporary file, gone once it is unused."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Position of the k-th set bit, given the number of set bits before each word."""
    word = np.searchsorted(before, k, "right") - 1
    rest = (k - before[word]).astype(np.int64)
    bits, place = words[word], np.zeros(len(k), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(bits & U((1 << width) - 1)).astype(np.int64)
        beyond = rest >= low
        rest -= low * beyond
        place += width * beyond
        bits = np.where(beyond, bits >> U(width), bits)
    return word * 64 + place


class MonotoneSequence:
    """Sorted unsigned integers with ``low_bits`` bits each, plus about two more."""

    def __init__(self, values: np.ndarray, low_bits: int):
        values = values.astype(U)
        self.size, self.low_bits = len(values), low_bits
        high = (values >> U(low_bits)).astype(np.int64)
        length = int(high[-1] if len(high) else 0) + len(values) + 2
        marks = np.zeros(-(-length // 64) * 64, np.uint8)
        marks[high + np.arange(len(values))] = 1
        words = np.packbits(marks, bitorder="little").view(U)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]
        self.words, self.ones = mapped(words), ones
        self.gaps, self.zeros = ~words, 64 * np.arange(len(words)) - ones
        self.n_gaps = 64 * len(words) - self.size
        low = values & U((1 << low_bits) - 1)
        self.lows = mapped(low.astype(np.uint32) if low_bits > 16 else low.astype(np.uint16))

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = _select(self.words, self.ones, index) - index
        return (high << self.low_bits) | self.lows[index].astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Where each value stands, or -1."""
        found = np.full(len(values), -1, np.int64)
        if not self.size:
            return found
        high = (values >> U(self.low_bits)).astype(np.int64)
        low = (values & U((1 << self.low_bits) - 1)).astype(self.lows.dtype)
        # Values with equal high bits stand between two gaps.
        inside = np.flatnonzero(high < self.n_gaps)
        last = np.clip(high - 1, 0, self.n_gaps - 1)
        at = np.where(high > 0, _select(self.gaps, self.zeros, last) - last, 0)
        end = np.zeros(len(values), np.int64)
        end[inside] = _select(self.gaps, self.zeros, high[inside]) - high[inside]
        end = np.minimum(end, self.size)
        left = np.flatnonzero(at < end)
        while len(left):
            hit = self.lows[at[left]] == low[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


class BigramTrie:
    """Values of pairs (word number, 32-bit mark of the word before)."""

    def __init__(self, n_words: int, pairs: np.ndarray, logs: np.ndarray):
        """``pairs`` holds word << 32 | mark, sorted and distinct; ``logs`` a value each."""
        owner = (pairs >> U(32)).astype(np.int64)
        pointers = np.searchsorted(owner, np.arange(n_words + 1))
        self.pointers = MonotoneSequence(pointers, 1)
        self.followers = MonotoneSequence(self._relative(pairs, pointers), RELATIVE_BITS)
        self.codes = mapped(quantised(logs))

    @staticmethod
    def _relative(pairs: np.ndarray, pointers: np.ndarray) -> np.ndarray:
        word = (pairs >> U(32)).astype(np.int64)
        first = pointers[word].astype(U)
        count = pointers[word + 1].astype(U) - first
        spread = ((pairs & U(0xFFFFFFFF)) * count) >> U(32 - RELATIVE_BITS)
        return (first << U(RELATIVE_BITS)) + spread

    def find(self, pairs: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """The value of each pair, or ``otherwise`` where it was never seen."""
        n_words = int((pairs >> U(32)).max()) + 1 if len(pairs) else 0
        pointers = self.pointers[np.arange(n_words + 1)]
        found = otherwise.copy()
        for a in range(0, len(pairs), SEARCHED_AT_ONCE):
            part = pairs[a : a + SEARCHED_AT_ONCE]
            word = (part >> U(32)).astype(np.int64)
            known = np.flatnonzero(pointers[word + 1] > pointers[word])
            at = self.followers.find(self._relative(part[known], pointers))
            found[a + known[at >= 0]] = restored(self.codes[at[at >= 0]])
        return found

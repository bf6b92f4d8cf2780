"""A full-text index (FM-index) over the words of a shard of documents.

The words are numbered and sorted by what follows them; the column of words
before each suffix is kept in a wavelet matrix, whose bits count how often a
number occurs before a place.  That finds all places of a phrase from its last
word to its first, without the text.  Every eighth place of a document is
stored; others are found by walking back to one.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8


class _Bits:
    """A bit array that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words))]).astype(np.int32)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & mask).astype(np.int64)


class _Wavelet:
    """Numbers as rows of bits, each row sorted stably by the one above."""

    def __init__(self, numbers: np.ndarray, largest: int):
        self.levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            bits = (numbers >> shift) & 1 != 0
            self.levels.append((shift, _Bits(bits), len(numbers) - int(bits.sum())))
            numbers = np.concatenate([numbers[~bits], numbers[bits]])

    def rank(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each number occurs before its place ``at``."""
        first = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one = (number >> shift) & 1 != 0
            at, first = (np.where(one, zeros + ones, x - ones) for x, ones in ((at, bits.ones(at)), (first, bits.ones(first))))
        return at - first

    def read(self, at: np.ndarray) -> np.ndarray:
        number = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one, ones = bits[at], bits.ones(at)
            number |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones, at - ones)
        return number


def suffix_order(numbers: np.ndarray) -> np.ndarray:
    """The places of ``numbers`` sorted by what starts there.

    Each pass doubles the compared length, for ties only.
    """
    n, size = len(numbers), int(numbers.max()) + 2
    packed, length = numbers + 1, 1
    while length < 4 and size ** (2 * length) < 1 << 62:
        packed = packed * size ** length + np.concatenate([packed[length:], np.zeros(length, np.int64)])
        length *= 2
    order = np.argsort(packed, kind="stable")
    sorted_keys = packed[order]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    slots = np.arange(n)
    places = order
    while True:
        new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
        rank[places] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        tied = ~(new & np.concatenate([new[1:], [True]]))
        if not tied.any():
            return order
        slots, places = slots[tied], places[tied]
        keys = rank[places] * (n + 1) + rank[np.minimum(places + length, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        places, sorted_keys = places[by_key], keys[by_key]
        order[slots] = places
        length *= 2


class PhraseIndex:
    """The index of documents given as arrays of word numbers."""

    def __init__(self, documents: list[np.ndarray], n_words: int):
        lengths = np.array([len(d) for d in documents])
        ends = np.cumsum(lengths + 1) - 1
        text = np.empty(int(ends[-1]) + 1, np.int64)
        text[ends] = np.arange(len(documents))
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = np.concatenate(documents) + len(documents)
        order = suffix_order(text)
        self.starts = ends - lengths
        text = np.maximum(text - len(documents) + 1, 0)  # all ends are number 0 from here on
        self.words = _Wavelet(text[order - 1], n_words)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_words + 1))])
        offset = order - self.starts[np.searchsorted(ends, order)]
        sampled = offset % SAMPLED == 0
        self.marks, self.places = _Bits(sampled), order[sampled]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last + 1 place, in sorted order, of each phrase.

        ``phrases`` holds a phrase in each row, ending in the last column; a
        number below 0 is a word that the documents don't have.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        for back in range(1, phrases.shape[1] + 1):
            word = phrases[:, -back] + 1
            high = np.where((word <= 0) & (back <= lengths), low, high)
            go = np.flatnonzero((back <= lengths) & (low < high))
            if not len(go):
                break
            word = word[go]
            low[go] = self.first[word] + self.words.rank(word, low[go])
            high[go] = self.first[word] + self.words.rank(word, high[go])
        return low, np.maximum(low, high)

    def locate(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document and the offset in it of places in sorted order."""
        place, back = np.empty(len(at), np.int64), np.zeros(len(at), np.int64)
        open_ = np.arange(len(at))
        at = at.copy()
        while len(open_):
            here = at[open_]
            known = self.marks[here]
            place[open_[known]] = self.places[self.marks.ones(here[known])] + back[open_[known]]
            open_, here = open_[~known], here[~known]
            word = self.words.read(here)
            at[open_] = self.first[word] + self.words.rank(word, here)
            back[open_] += 1
        document = np.searchsorted(self.starts, place, side="right") - 1
        return document, place - self.starts[document]

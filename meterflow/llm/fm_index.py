"""A compressed full-text index over word symbols, searched for many phrases at once.

The index holds the Burrows-Wheeler transform in a wavelet tree of packed bits. A phrase is found
by backward search: from its last word to its first, two rank queries a word narrow the range of
suffixes that begin with it. All queries advance together, one numpy operation a tree level.
"""

from __future__ import annotations

import numpy as np

#: The symbol that ends every indexed text; no phrase contains it.
END = 0


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; END symbols count as distinct, by position.

    Prefix doubling: each round sorts only the suffixes that still tie, by the rank of what follows.
    """
    n = len(symbols)
    first_key = np.where(symbols == END, np.arange(n), symbols.astype(np.int64) + n)
    order = np.argsort(first_key, kind="stable")
    sorted_key = first_key[order]
    slots = np.arange(n)
    rank = np.zeros(n + 1, dtype=np.int64)
    length = 1
    while True:
        new = np.ones(len(slots), dtype=bool)
        new[1:] = sorted_key[1:] != sorted_key[:-1]
        begins = np.flatnonzero(new)
        sizes = np.diff(np.append(begins, len(slots)))
        rank[order[slots]] = np.repeat(slots[begins], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order
        tied = order[slots]
        sorted_key = rank[tied] * (n + 1) + rank[np.minimum(tied + length, n)]
        by_key = np.argsort(sorted_key, kind="stable")
        order[slots] = tied[by_key]
        sorted_key = sorted_key[by_key]
        length *= 2


class BitRank:
    """Packed bits with counts of the ones before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        words.view(np.uint8)[: len(packed)] = packed
        self._words = words
        self._before = np.zeros(len(words), dtype=np.int64)
        np.cumsum(np.bitwise_count(words[:-1]), out=self._before[1:])

    def ones(self, position: np.ndarray) -> np.ndarray:
        """How many bits before each position are set."""
        word = position >> 6
        below = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)

    def at(self, position: np.ndarray) -> np.ndarray:
        return (self._words[position >> 6] >> (position & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """Symbols as one bit vector a level, the most significant bit first."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._shifts = range(max(int(n_symbols - 1).bit_length(), 1) - 1, -1, -1)
        self._levels: list[tuple[BitRank, int]] = []
        for shift in self._shifts:
            bits = (symbols >> shift) & 1 == 1
            self._levels.append((BitRank(bits), len(symbols) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self._begin = np.zeros(n_symbols, dtype=np.int64)
        begins = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1])[: len(symbols)])
        self._begin[symbols[begins]] = begins

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        for shift, (bits, zeros) in zip(self._shifts, self._levels):
            ones = bits.ones(position)
            position = np.where((symbol >> shift) & 1 == 1, zeros + ones, position - ones)
        return position - self._begin[symbol]

    def at(self, position: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(position), dtype=np.int64)
        for bits, zeros in self._levels:
            one, ones = bits.at(position), bits.ones(position)
            symbol = symbol * 2 + one
            position = np.where(one, zeros + ones, position - ones)
        return symbol


class FMIndex:
    """The index of ``symbols``: texts of symbols above END, each closed by END."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_every: int = 16):
        self.order = suffix_order(symbols)
        self._tree = WaveletTree(symbols[self.order - 1], n_symbols)
        self._smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=n_symbols))])
        begins_text = np.concatenate([[True], symbols[:-1] == END])
        sampled = (begins_text | (np.arange(len(symbols)) % sample_every == 0))[self.order]
        self._sampled = BitRank(sampled)
        self._samples = self.order[sampled]

    def drop_order(self) -> None:
        """Forget the full suffix order; ``locate`` then works from the samples alone."""
        del self.order

    def __len__(self) -> int:
        return int(self._smaller[-1])

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that begin with ``symbol`` and then what the given ranges stand for."""
        before = self._smaller[symbol]
        return before + self._tree.rank(symbol, low), before + self._tree.rank(symbol, high)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases given as rows, of which the first ``lengths`` symbols count."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self))
        for step in range(phrases.shape[1] if len(phrases) else 0):
            open_ = np.flatnonzero((lengths > step) & (low < high))
            symbol = phrases[open_, lengths[open_] - 1 - step]
            low[open_], high[open_] = self.extend(symbol, low[open_], high[open_])
        return low, np.maximum(low, high)

    def matches(self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Matching statistics of indexed passages: for each word, the first suffix row that begins with the rest of its passage.

        Passage k is ``symbols[ends[k] - lengths[k] : ends[k]]``. Each is read once from its last word to its first.
        """
        rows = np.zeros(len(symbols), dtype=np.int64)
        open_, low = np.arange(len(ends)), np.zeros(len(ends), dtype=np.int64)
        for step in range(int(lengths.max(initial=0))):
            more = lengths[open_] > step
            open_, low = open_[more], low[more]
            at = ends[open_] - 1 - step
            low = self._smaller[symbols[at]] + self._tree.rank(symbols[at], low)
            rows[at] = low
        return rows

    def starts_like_previous(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """For each suffix row: whether its first ``width`` symbols, all before END, are those of the row above."""
        rows = np.arange(1, len(symbols))
        here, above = self.order[1:], self.order[:-1]
        for _ in range(width):
            same = (symbols[here] == symbols[above]) & (symbols[here] != END)
            rows, here, above = rows[same], here[same] + 1, above[same] + 1
        alike = np.zeros(len(symbols), dtype=bool)
        alike[rows] = True
        return alike

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: step to the left until a sampled suffix, then add the steps."""
        position = np.zeros(len(rows), dtype=np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            done = self._sampled.at(rows)
            position[walking[done]] = self._samples[self._sampled.ones(rows[done])] + steps
            walking, rows = walking[~done], rows[~done]
            symbol = self._tree.at(rows)
            rows = self._smaller[symbol] + self._tree.rank(symbol, rows)
            steps += 1
        return position


def expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rows of the ranges, and for each row the index of its range."""
    sizes = high - low
    which = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which], which

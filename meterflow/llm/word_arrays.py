"""Texts of an Arrow column as flat numpy arrays: bytes, word bounds and 64-bit word keys.

Words are found on the UTF-8 bytes, so a word class is a table of 256 flags. Every byte of a
multi-byte character has its top bit set, which makes such a table exact for classes that take
either all or none of the characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporary arrays take about 40 times as much.
SLICE_BYTES = 2_000_000


def _byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Runs of anything but the six ASCII white-space characters.
NON_SPACE = ~_byte_table((0x20, 0x20), (0x09, 0x0D))
#: Runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def joined(self, keep: np.ndarray, separator: int = 0x20) -> tuple[np.ndarray, np.ndarray]:
        """The kept words of each text joined by one separator: all bytes, and the bounds of the texts."""
        chosen = np.flatnonzero(keep)
        size = self.end[chosen] - self.start[chosen] + 1
        stop = np.cumsum(size)
        source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(self.start[chosen] - (stop - size), size)
        out = self.data[np.minimum(source, max(len(self.data) - 1, 0))]
        out[stop - 1] = separator
        return out, np.concatenate([[0], stop])[np.searchsorted(chosen, self.first)]


def column_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts: first row, UTF-8 bytes, bounds of the texts.

    A null is an empty text. A run holds at most ``max_bytes``, or one longer text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, side="right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def split_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Find the words of texts given as bytes and bounds; ``lower`` folds A-Z first."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    touching = bounds[1:-1]
    touching = touching[(touching > 0) & (touching < len(data))]
    touching = touching[inside[touching] & inside[touching + 1]]
    begins[touching] = True
    ends[touching] = True
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends), np.searchsorted(start, bounds))


_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_KEYS = np.random.default_rng(20_240_517).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** count modulo 2**64, kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) <= count:
        known = np.full(max(count + 1, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on all others."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def run_keys(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of each run ``values[start:end]``, equal for equal runs wherever they lie."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, len(values))[: len(values)], out=total[1:])
    return mixed((total[end] - total[start]) * _powers(_INVERSE, len(values))[start])


def word_keys(words: Words) -> np.ndarray:
    """A 64-bit key of each word, the same in every text and task."""
    return run_keys(_BYTE_KEYS[words.data], words.start, words.end)

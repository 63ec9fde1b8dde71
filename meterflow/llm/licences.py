"""Licence scans: windows of documents compared with licence texts and notices by the Dice coefficient over word bigrams.

Windows run across line breaks and may begin and end inside a line. Two texts of a and b bigrams reach a
coefficient t only if they share t / (2 - t) times the bigrams of the larger. This bound on sizes rules
out most notices before any window is compared.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.llm.rows import map_texts
from meterflow.llm.word_arrays import ALPHANUMERIC, column_slices, run_keys, split_words, word_keys

MIN_DICE = 0.8
#: Common short notices and file headers by the SPDX name of their licence; the last one is no licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("reserved", "All rights reserved."),
)

_MATCH = pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("line", pa.int32())])
_NEW_LINE = 0x0A


def licence_texts() -> list[tuple[str, str]]:
    """NOTICES and the full licence texts that come with the package, as pairs of SPDX name and text."""
    full = sorted((file.name.removesuffix(".txt"), file.read_text()) for file in (files(__package__) / "licence_texts").iterdir())
    return [*NOTICES, *full]


def _bigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the word pairs of each text, the texts, and the lines they begin in, counted over all texts."""
    words = split_words(data, bounds, ALPHANUMERIC, lower=True)
    text = words.text_of
    at = np.flatnonzero(text[:-1] == text[1:])
    return run_keys(word_keys(words), at, at + 2), text[at], np.searchsorted(np.flatnonzero(data == _NEW_LINE), words.start[at])


def _like_windows(place: np.ndarray, pair: np.ndarray, times: np.ndarray, min_dice: float) -> Iterator[tuple[int, int, int, float]]:
    """Windows like one notice: first pair, end, shared pairs and coefficient; they don't overlap.

    ``place`` (ascending) and ``pair`` tell where a known pair occurs, ``times`` how often the notice has
    each. A window runs from a pair of the notice to the last one that is no farther than the notice is long.
    """
    used = times[pair] > 0
    place, pair, size = place[used], pair[used], int(times.sum())
    least = max(int(np.ceil(size * min_dice / (2 - min_dice) - 1e-9)), 1)
    if len(place) < least or (place[least - 1 :] - place[: len(place) - least + 1]).min() >= size:
        return
    # A pair counts in a window unless the window has it as often as the notice before that.
    by_pair = np.argsort(pair, kind="stable")
    back = np.arange(len(pair)) - times[pair[by_pair]]
    full = (back >= 0) & (pair[by_pair[np.maximum(back, 0)]] == pair[by_pair])
    first = np.searchsorted(place, place - size + 1)
    first[by_pair[full]] = np.maximum(first[by_pair[full]], by_pair[back[full]] + 1)
    shared = np.cumsum(np.bincount(first, minlength=len(place))) - np.arange(len(place))
    end = place[np.searchsorted(place, place + size) - 1] + 1
    dice = 2 * shared / (size + end - place)
    good = np.flatnonzero(dice >= min_dice)
    begins, at = place[good], 0
    while at < len(good):
        touching = np.searchsorted(begins, end[good[at]])
        best = good[at + int(np.argmax(dice[good[at:touching]]))]
        yield int(place[best]), int(end[best]), int(shared[best]), float(dice[best])
        at = int(np.searchsorted(begins, end[best]))


class LicenceScanner:
    """Finds in each text the windows that are like a licence text or notice."""

    def __init__(self, notices: Iterable[tuple[str, str]], min_dice: float = MIN_DICE):
        self.min_dice = min_dice
        pairs = [(name, _bigrams(np.frombuffer(text.encode(), dtype=np.uint8), np.array([0, len(text.encode())]))[0])
                 for name, text in notices]
        self.names = [name for name, keys in pairs if len(keys)]
        self._known = np.unique(np.concatenate([np.zeros(0, np.uint64), *[keys for _, keys in pairs]]))
        self._times = [np.bincount(np.searchsorted(self._known, keys), minlength=len(self._known)) for _, keys in pairs if len(keys)]
        self._longest = max((int(times.sum()) for times in self._times), default=0)

    def _matches(self, keys: np.ndarray, text: np.ndarray) -> list[tuple[int, int, float]]:
        """(first pair, notice, coefficient) in order of place; of windows that overlap, the one that explains most pairs best."""
        if not len(keys) or not self.names:
            return []
        # Texts lie so far apart that no window reaches from one into the next.
        place = np.arange(len(keys)) + text * self._longest
        pair = np.minimum(np.searchsorted(self._known, keys), len(self._known) - 1)
        known = np.flatnonzero(self._known[pair] == keys)
        found = [(-dice * shared, notice, begin, end, dice) for notice, times in enumerate(self._times)
                 for begin, end, shared, dice in _like_windows(place[known], pair[known], times, self.min_dice)]
        kept: list[tuple[int, int, int, float]] = []
        for _, notice, begin, end, dice in sorted(found):
            at = bisect(kept, (begin,))
            if (at == 0 or kept[at - 1][1] <= begin) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (begin, end, notice, dice))
        return [(int(np.searchsorted(place, begin)), notice, dice) for begin, _, notice, dice in kept]

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, data, bounds in column_slices(texts):
            keys, text, line = _bigrams(data, bounds)
            first_line = np.searchsorted(np.flatnonzero(data == _NEW_LINE), bounds)
            for pair, notice, dice in self._matches(keys, text):
                matches[row + text[pair]].append(
                    {"licence": self.names[notice], "dice": dice, "line": int(line[pair] - first_line[text[pair]])})
        return [pa.array(matches, pa.list_(_MATCH))]


def find_licences(docs: DataFrame, keep: list[str], notices: Iterable[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """Per row of ``docs`` (text): the ``keep`` columns in ``document`` and ``matches`` with the licences found, in order.

    ``notices`` are pairs of name and text, by default ``licence_texts()``. A match names the licence, the
    coefficient and the line it begins in, counted from 0. Matches don't overlap: a notice inside a full
    licence text is part of that. Of equally like notices the first counts. Null and empty texts, and notices
    of fewer than two words, match nothing.
    """
    scanner = LicenceScanner(licence_texts() if notices is None else notices, min_dice)
    return map_texts(docs, scanner, "matches array<struct<licence: string, dice: double, line: int>>", keep)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many licence texts and notices it holds, and the likest one with its line."""
    found = find_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
    best = F.try_element_at(F.sort_array(F.transform("matches", lambda m: F.struct(
        m["dice"].alias("dice"), (-m["line"]).alias("back"), m["licence"].alias("licence"))), asc=False), F.lit(1))
    return found.select("document.doc_id", F.size("matches").alias("n_notices"), best["licence"].alias("licence"),
                        best["dice"].alias("dice"), (-best["back"]).alias("line"))

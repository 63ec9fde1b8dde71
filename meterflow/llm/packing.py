"""Harmonic packing of tokenized documents into training sequences of a fixed capacity.

A piece of length l belongs to class k = capacity // l, and k pieces of class k fill one sequence.
Workers fill sequences of every class on their own, so nothing is shuffled. Documents are cut
where that lets their pieces fill a class's share of the capacity almost exactly.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from meterflow.llm.fm_index import expand
from meterflow.llm.word_arrays import NON_SPACE, column_slices, split_words, word_keys

CAPACITY = 2048
#: Closes every document.
END_ID = 1
#: Padding that a piece may leave in its share of a sequence; a piece that would leave more is cut.
MAX_SLACK = 12
#: Words whose ids a Python worker remembers from one text, and one task, to the next.
_REMEMBERED_WORDS = 300_000

_PIECES = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@lru_cache(maxsize=None)
def cut_lengths(length: int, capacity: int) -> tuple[int, ...]:
    """Piece lengths, at most ``capacity`` in all, that each fill their class's share of a sequence."""
    pieces = []
    while length:
        share = capacity // (capacity // length)
        if share - length > MAX_SLACK:
            pieces.append(capacity // (capacity // length + 1))
        else:
            pieces.append(length)
        length -= pieces[-1]
    return tuple(pieces)


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that drop white space, so that a text's ids are those of its words in a row.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[int, bytes] = {}

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by END_ID, and the bounds of the texts."""
        words = split_words(data, bounds, NON_SPACE)
        keys, at, which = np.unique(word_keys(words), return_index=True, return_inverse=True)
        lists = [self._known.get(k) for k in keys.tolist()]
        new = [i for i, ids in enumerate(lists) if ids is None]
        text, begin, end = data.tobytes(), words.start[at], words.end[at]
        encoded = self._tokenizer.encode_batch_fast(
            [text[begin[i] : end[i]].decode() for i in new], add_special_tokens=False)
        for i, word in zip(new, encoded):
            lists[i] = array("I", word.ids).tobytes()
        room = max(_REMEMBERED_WORDS - len(self._known), 0)
        self._known.update((int(keys[i]), lists[i]) for i in new[:room])
        lists.append(array("I", [END_ID]).tobytes())
        stop = np.cumsum([len(x) for x in lists]) // 4
        ids = np.frombuffer(b"".join(lists), dtype=np.uint32)
        order = np.insert(which, words.first[1:], len(keys))
        low = np.append(0, stop[:-1])
        positions, _ = expand(low[order], stop[order])
        ends = np.cumsum((stop - low)[order])[words.first[1:] + np.arange(len(bounds) - 1)]
        return ids[positions], np.append(0, ends)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


class SequenceFiller:
    """Collects pieces by class and gives out each sequence as it is full."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self._next = first_id
        self._open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        """A piece is (document, start, length, document's tokens, ids)."""
        share = self.capacity // piece[2]
        self._open[share].append(piece)
        if len(self._open[share]) == share:
            self._close(self._open.pop(share))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, length, tokens, ids in pieces:
            self.rows.append((document, start, length, tokens, self._next, offset, ids))
            offset += length
        self._next += 1

    def finish(self) -> None:
        """Pack what is left of all classes together, the longest pieces first, each where it first fits."""
        bins: list[list] = []
        for piece in sorted(chain.from_iterable(self._open.values()), key=lambda p: -p[2]):
            home = next((b for b in bins if b[0] + piece[2] <= self.capacity), None)
            if home is None:
                bins.append(home := [0, []])
            home[0] += piece[2]
            home[1].append(piece)
        self._open.clear()
        for _, pieces in bins:
            self._close(pieces)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text): where each was cut, its sequence and offset there, and its ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null text is an empty one: its only id is the
    closing one. Repeated rows are packed as often as they occur; other columns are ignored. Every
    sequence but the last few of a task lacks at most MAX_SLACK ids a piece.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select("doc_id", "text")
    schema = StructType([StructField("doc_id", rows.schema["doc_id"].dataType), *StructType.fromDDL(_PIECES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = _tokenizer(definition)
        filler = SequenceFiller(capacity, TaskContext.get().partitionId() << 40)
        kind = None

        def ready() -> pa.RecordBatch:
            columns = list(zip(*filler.rows))
            filler.rows = []
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        for batch in batches:
            kind = batch.column(0).type
            doc_ids = batch.column(0).to_pylist()
            for row, data, bounds in column_slices(batch.column(1)):
                ids, stops = tokenize(data, bounds)
                for i in range(len(bounds) - 1):
                    start, stop = 0, int(stops[i + 1] - stops[i])
                    raw = ids[stops[i] : stops[i + 1]].tobytes()
                    for length in chain([capacity] * (stop // capacity), cut_lengths(stop % capacity, capacity)):
                        filler.add((doc_ids[row + i], start, length, stop, raw[4 * start : 4 * (start + length)]))
                        start += length
                if filler.rows:
                    yield ready()
        filler.finish()
        if filler.rows:
            yield ready()

    return rows.mapInArrow(run, schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with a crc32 of their ids; the tokenizer defaults to one in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))

"""Alignment of two tokenizers' tokens over the same texts, by skipping diagonal runs.

Tokens are compared by the byte offsets where they end. As long as both tokenizers end their tokens together,
one-to-one stretches are jumped with probes of doubling length. Where they part, the side that is behind steps on
until both ends meet again, and the shift between the two sequences changes.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.llm.byte_level import WordSplitter, token_bytes
from meterflow.llm.fm_index import expand
from meterflow.llm.rows import map_texts
from meterflow.llm.word_arrays import column_slices
from meterflow.plans.workspace import new_run_dir
from meterflow.sources.tables import materialize

#: Units of text whose alignment a Python worker remembers from one text, and one task, to the next.
_REMEMBERED_UNITS = 150_000
#: Units that are encoded in one string; longer strings take longer a unit.
_ENCODED_UNITS = 200
#: Tokens that are compared one by one before whole probes are.
_SINGLE_STEPS = 4


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays that hold equal values; both must end with the same one."""
    # Two different values at the end stop every run there.
    left, right = [*a.tolist(), -1], [*b.tolist(), -2]
    i = j = 0
    runs = []
    while i < len(a):
        while left[i] != right[j]:
            if left[i] < right[j]:
                i += 1
            else:
                j += 1
        length = 1
        while length < _SINGLE_STEPS and left[i + length] == right[j + length]:
            length += 1
        probe = length if length == _SINGLE_STEPS else 0
        while probe:
            x = left[i + length : i + length + probe]
            if x and x == right[j + length : j + length + probe]:
                length += len(x)
                probe *= 2
            else:
                # The stretch ends within this probe: go on with half of it.
                probe //= 2
        runs.append((i, j, length))
        i += length
        j += length
    i, j, length = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    return expand(i, i + length)[0], expand(j, j + length)[0]


class AlignedUnit(NamedTuple):
    """Alignment of one unit of text: numbers of A and B ids, the groups as text, and four bytes a link."""

    n_a: int
    n_b: int
    groups: bytes
    links: bytes


def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
    sizes = np.zeros(max(tokens) + 1, dtype=np.int64)
    sizes[list(tokens)] = [len(t) for t in tokens.values()]
    return sizes


def _numbers(count: int, closing: str) -> np.ndarray:
    return np.array([f"{i}{closing}" for i in range(count)], dtype="S")


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a sentencepiece model (B).

    Each distinct unit of text is encoded and aligned once and remembered; both tokenizers end a token where it ends.
    """

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        self._splitter = WordSplitter(self._a)
        self.b_size = self._b.get_piece_size()
        vocabulary = self._a.get_vocab(with_added_tokens=False)
        self._a_bytes = dict(zip(vocabulary.values(), token_bytes(list(vocabulary))))
        self._b_bytes = {i: self._piece_bytes(i) for i in range(self.b_size)}
        self._token_sizes = _sizes(self._a_bytes), _sizes(self._b_bytes)
        # Written ids: within a group, and as the last of the group's A or B ids.
        self._written = [[_numbers(len(sizes), closing) for closing in (",", end)]
                         for sizes, end in zip(self._token_sizes, "|;")]
        self._lead = len(self._b.encode("x"))
        self._known: dict[str, AlignedUnit | None] = {}

    def _piece_bytes(self, piece: int) -> bytes:
        entry = self._b.id_to_piece(piece)
        return bytes([int(entry[3:5], 16)]) if self._b.is_byte(piece) else entry.replace("▁", " ").encode()

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text: numbers of A ids, B ids and groups, the groups' digest, and links ``a * b_size + b``."""
        joined, start, end, text_of = self._splitter.units(texts)
        units = [joined[s:e] for s, e in zip(start.tolist(), end.tolist())]
        counts = Counter(units)
        if len(self._known) > _REMEMBERED_UNITS:
            self._known.clear()
        known = self._known
        new = [u for u in counts if u not in known]
        # White space at the end of a unit would join that of the next one, so such units go alone.
        for part in [[u for u in new if not u[-1].isspace()], *[[u] for u in new if u[-1].isspace()]]:
            known.update(zip(part, self._align(part)))
        first = np.searchsorted(text_of, np.arange(len(texts) + 1)).tolist()
        for text, begin, stop in zip(texts, first, first[1:]):
            aligned = [known[u] for u in units[begin:stop]]
            if not text or None in aligned:
                yield 0, 0, 0, "", b""
                continue
            links = b"".join([u.links for u in aligned])
            digest = hashlib.sha256(b"".join([u.groups for u in aligned])[:-1]).hexdigest()
            yield sum([u.n_a for u in aligned]), sum([u.n_b for u in aligned]), len(links) // 4, digest, links
        # Most units are rare words that hardly come again.
        for unit in new:
            if counts[unit] == 1:
                del known[unit]

    def _align(self, units: list[str]) -> list[AlignedUnit | None]:
        """None for a unit whose bytes one of the tokenizers doesn't spell."""
        if not units:
            return []
        texts = ["".join(units[k : k + _ENCODED_UNITS]) for k in range(0, len(units), _ENCODED_UNITS)]
        a = [i for encoded in self._a.encode_batch_fast(texts, add_special_tokens=False) for i in encoded.ids]
        # No piece of B reaches from a letter into a space, so a letter in front leaves the units' own pieces as they are.
        b = [i for ids in self._b.encode(["x" + text for text in texts], num_threads=1) for i in ids[self._lead :]]
        spelled = [b"".join([side[i] for i in ids]) for side, ids in ((self._a_bytes, a), (self._b_bytes, b))]
        if not spelled[0] == "".join(texts).encode() == spelled[1]:
            half = len(units) // 2
            return [*self._align(units[:half]), *self._align(units[half:])] if half else [None]
        ids = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends = [np.cumsum(sizes[own]) for own, sizes in zip(ids, self._token_sizes)]
        last = common_ends(*ends)
        links = (ids[0][last[0]] * self.b_size + ids[1][last[1]]).astype("<u4").tobytes()
        written, begins = self._write(ids, last)
        unit_ends = np.cumsum([len(u.encode()) for u in units])
        a_first, b_first, group = (
            np.append(0, np.searchsorted(e, unit_ends, side="right")) for e in (*ends, ends[0][last[0]]))
        text_at, link_at = begins[a_first + b_first].tolist(), (4 * group).tolist()
        return [
            AlignedUnit(n_a, n_b, written[t:t_end], links[k:k_end])
            for n_a, n_b, t, t_end, k, k_end in zip(
                np.diff(a_first).tolist(), np.diff(b_first).tolist(), text_at, text_at[1:], link_at, link_at[1:])]

    def _write(self, ids: tuple, last: tuple) -> tuple[bytes, np.ndarray]:
        """All groups as ``a1,a2|b1;`` one after the other, and where each id begins."""
        out = np.zeros(len(ids[0]) + len(ids[1]), dtype=max(w.dtype for side in self._written for w in side))
        for side in (0, 1):
            closes = np.zeros(len(ids[side]), dtype=bool)
            closes[last[side]] = True
            group = np.cumsum(closes) - closes
            # A group's A ids come first: before them are the other side's ids of earlier groups only.
            before = np.append(0, last[1 - side] + 1)[group + side]
            within, closing = self._written[side]
            out[np.arange(len(closes)) + before] = np.where(closes, closing[ids[side]], within[ids[side]])
        return out.tobytes().replace(b"\0", b""), np.append(0, np.cumsum(np.char.str_len(out)))


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, count = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u4"), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(count)], names=["pair", "n"])


def align_tokens(docs: DataFrame, a_path: str, b_path: str, keep: list[str]) -> DataFrame:
    """Per row of ``docs`` (text): the ``keep`` columns in ``document``, and how its A and B tokens align.

    A is a byte-level tokenizer, applied to a space and the text, B a sentencepiece model that adds this space
    itself. The offsets where tokens of both end cut them into ``n_groups`` groups; the two tokens that end there are
    linked. An id pair's count is the number of its links in all of ``docs``. ``n_best`` links have the highest count
    of their B id, ties included; ``count_sum`` adds up the counts of all links. ``groups_sha256`` digests the ids of
    the groups. Texts that are null or empty, or that a tokenizer doesn't spell byte by byte, have no tokens.
    Repeated rows count each.
    """
    with open(a_path, encoding="utf-8") as file:
        definition = file.read()
    with open(b_path, "rb") as file:
        model = file.read()

    def aligned(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for row, _, bounds in column_slices(texts):
            rows.extend(_aligner(definition, model)([t or "" for t in texts.slice(row, len(bounds) - 1).to_pylist()]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]

    found = map_texts(docs, aligned, "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links binary", keep)
    found = materialize(found, new_run_dir(docs.sparkSession, "alignment"))
    # Linked tokens end with the same bytes, so one is the end of the other: there are fewer pairs than bytes in the vocabularies.
    counts = found.select("links").mapInArrow(_count_links, "pair bigint, n bigint").groupBy("pair").agg(
        F.sum("n").alias("n")).toPandas().sort_values("pair")
    b_size = _aligner(definition, model).b_size
    pair, count = counts["pair"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=np.int64)
    highest = np.zeros(b_size, dtype=np.int64)
    np.maximum.at(highest, pair % b_size, count)
    known = docs.sparkSession.sparkContext.broadcast((pair, count, count == highest[pair % b_size]))

    def rated(links: pa.Array) -> list[pa.Array]:
        pair, count, best = known.value
        raw = links.to_pylist()
        at = np.searchsorted(pair, np.frombuffer(b"".join(raw), dtype="<u4"))
        ends = np.cumsum([0, *[len(r) // 4 for r in raw]])
        return [pa.array(np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[ends])) for values in (best, count)]

    stored = [c for c in found.columns if c != "links"]
    result = map_texts(found, rated, "n_best bigint, count_sum bigint", stored, ["links"])
    return result.select("document.*", "n_best", "count_sum")


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document; each group has one link."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json",
                        f"{folder}/piece_bpe_32k.model", ["doc_id"])
    return docs.select("document.doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                       "n_best", "count_sum", "groups_sha256")

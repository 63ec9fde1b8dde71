"""Phrases that occur together more often than their parts would, mined with an FM-index a shard.

Scans for one, two and three words first count phrases by their hashes. Each leaves out what can't be part of a frequent
phrase: a hash's count is never below that of any phrase with it. A last scan indexes what is left of each shard in
both reading directions. Extending intervals of the two indexes to the right and to the left in turn lists every phrase
with its count in the shard, and the counts are added up over all shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meterflow.llm.components import cut_lineage
from meterflow.llm.fm_index import END, WaveletTree, expand, suffix_order
from meterflow.llm.word_arrays import Words, column_slices, mixed, split_words, word_keys

MIN_COUNT = 100
MAX_WORDS = 5
BEST_PHRASES = 2000
#: The language of documents without one.
NO_LANGUAGE = "und"
#: Phrases up to this length are first counted by their hashes.
_HASHED_WORDS = 3
#: Bits of a hash; they are most of what the first scans shuffle.
_HASH_BITS = 40
#: Flags that tell which hashes are frequent, as a power of two. With more frequent hashes than flags less is left out.
_FLAG_BITS = 26

#: Phrases don't reach over these signs; words are what spaces and tabs separate between them.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[list(b" \t")] = False


@dataclass(frozen=True)
class Shard:
    """Words of some texts: their keys, which differ by language, and whether the next word follows in the same phrase."""

    words: Words
    keys: np.ndarray
    followed: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray, language: np.ndarray) -> Shard:
        words = split_words(data, bounds, _WORD_BYTES, lower=True)
        text = words.text_of
        breaks = np.append(0, np.cumsum(_BREAKS[words.data]))
        followed = np.zeros(len(words), dtype=bool)
        followed[:-1] = (text[1:] == text[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]])
        return cls(words, mixed(word_keys(words) + language[text]), followed)

    def hashed(self, frequent: Sequence[Flags]) -> tuple[list[np.ndarray], np.ndarray]:
        """Where phrases of one, two, ... words begin that ``frequent`` flags, and the hashes of those one word longer.

        ``frequent`` has the flags of each length from one word on.
        """
        begins, possible, key = [], np.ones(len(self.keys), dtype=bool), self.keys
        for length, flags in enumerate(frequent, 1):
            begins.append(possible & flags(key))
            possible = begins[-1] & np.roll(begins[-1], -1) & self.followed
            key = mixed(key * np.uint64(3) + np.roll(self.keys, -length))
        return begins, key[possible] & np.uint64((1 << _HASH_BITS) - 1)


@dataclass(frozen=True)
class Flags:
    """Which keys may be frequent: of a frequent key the flag is always set."""

    bits: np.ndarray

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        word = (keys >> np.uint64(6)) & np.uint64(len(self.bits) - 1)
        return (self.bits[word] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[int, Shard]]:
    """From (lang, language key, text) rows: the first row of each shard, and the shard."""
    language = batch.column(1).to_numpy().view(np.uint64)
    for row, data, bounds in column_slices(batch.column(2)):
        yield row, Shard.of(data, bounds, language[row : row + len(bounds) - 1])


def _frequent(rows: DataFrame, shorter: list[Broadcast], min_count: int) -> Flags:
    """Flags of the phrases one word longer than ``shorter`` has flags for; at most 2 ** _FLAG_BITS bits reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shard in _shards(batch):
                key, n = np.unique(shard.hashed([f.value for f in shorter])[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n, pa.int32())], names=["key", "n"])

    frequent = rows.mapInArrow(count, "key bigint, n int").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    word = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit((1 << _FLAG_BITS - 6) - 1))
    flags = frequent.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(key & 63 AS INT)))").alias("bits")).toPandas()
    bits = np.zeros(1 << _FLAG_BITS - 6, dtype=np.int64)
    bits[flags["word"].to_numpy(dtype=np.int64)] = flags["bits"].to_numpy(dtype=np.int64)
    return Flags(bits.view(np.uint64))


class TwoWayIndex:
    """An FM-index of ``symbols`` and one of the same texts read backwards; each text is closed by END.

    A phrase is an interval of each index, with as many rows as it has occurrences.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._n_symbols = n_symbols
        self._smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=n_symbols)))
        self._order = suffix_order(symbols)
        backwards = np.append(symbols[:-1][::-1], END)
        # What comes before each suffix: the words to the left, and in the backward index those to the right.
        self._beside = symbols[self._order - 1], backwards[suffix_order(backwards) - 1]
        self._trees = [WaveletTree(beside, n_symbols) for beside in self._beside]

    def extend(self, low: tuple[np.ndarray, np.ndarray], size: np.ndarray, side: int) -> tuple[tuple, np.ndarray]:
        """The intervals of all phrases that are one symbol longer, on the left (``side`` 0) or on the right (1)."""
        row, phrase = expand(low[side], low[side] + size)
        longer, count = np.unique(phrase * self._n_symbols + self._beside[side][row], return_counts=True)
        phrase, symbol = np.divmod(longer, self._n_symbols)
        # The other index has a phrase's extensions next to each other, in the order of their symbols.
        before = np.cumsum(count) - count
        other = low[1 - side][phrase] + before - before[np.searchsorted(phrase, phrase)]
        word = symbol != END
        phrase, symbol, other, count = (x[word] for x in (phrase, symbol, other, count))
        own = self._smaller[symbol] + self._trees[side].rank(symbol, low[side][phrase])
        return ((own, other) if side == 0 else (other, own)), count

    def phrases(self, longest: int, wanted: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the length, where each phrase stands in one place, and its count.

        Only phrases that are ``wanted``, by length and place, are given out and extended.
        """
        begins, size = self._smaller[1:-1], np.diff(self._smaller)[1:]
        low = begins, begins
        for length in range(1, longest + 1):
            at = self._order[low[0]]
            keep = wanted(length, at)
            low, size = (low[0][keep], low[1][keep]), size[keep]
            yield length, at[keep], size
            low, size = self.extend(low, size, length % 2)


def _shard_phrases(shard: Shard, frequent: list[Flags], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and count of every phrase of a shard whose parts may all be frequent."""
    begins, _ = shard.hashed(frequent)
    kept = np.flatnonzero(begins[0])
    if not len(kept):
        return (np.zeros(0, dtype=np.int64),) * 3
    vocabulary, symbol = np.unique(shard.keys[kept], return_inverse=True)
    ends = ~begins[1][kept]
    place = np.arange(len(kept)) + np.cumsum(ends) - ends
    symbols = np.full(place[-1] + 2, END, dtype=np.int64)
    symbols[place] = symbol + 1
    word_at = np.zeros(len(symbols), dtype=np.int64)
    word_at[place] = kept

    def wanted(length: int, at: np.ndarray) -> np.ndarray:
        part = min(length, len(begins))
        return np.all([begins[part - 1][word_at[at] + i] for i in range(length - part + 1)], axis=0)

    found = [(word_at[at], np.full(len(at), length), count)
             for length, at, count in TwoWayIndex(symbols, len(vocabulary) + 1).phrases(longest, wanted)]
    return tuple(np.concatenate(column) for column in zip(*found))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS) -> DataFrame:
    """From rows (lang, text): lang, ``words``, ``phrase`` and ``n`` of all phrases with ``min_count`` occurrences.

    The phrase of no words, which is always there, counts all words of a language.
    """
    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").select(
        "lang", F.xxhash64("lang").alias("key"), "text")
    frequent: list[Broadcast] = []
    for _ in range(_HASHED_WORDS):
        frequent.append(docs.sparkSession.sparkContext.broadcast(_frequent(rows, frequent, min_count)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard in _shards(batch):
                first, length, n = _shard_phrases(shard, [f.value for f in frequent], longest)
                own = shard.words
                joined, _ = own.joined(np.ones(len(own), dtype=bool))
                stop = np.cumsum(own.end - own.start + 1)
                begin = (stop - (own.end - own.start + 1))[first].tolist()
                text = joined.tobytes()
                phrases = [text[a:b] for a, b in zip(begin, (stop[first + length - 1] - 1).tolist())]
                texts = len(own.first) - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.append(row + own.text_of[first], row + np.arange(texts)))),
                    pa.array(np.append(length, np.zeros(texts, dtype=np.int64)), pa.int32()),
                    pa.array([*phrases, *[b""] * texts], pa.binary()).cast(pa.string()),
                    pa.array(np.append(n, np.diff(own.first))),
                ], names=["lang", "words", "phrase", "n"])

    counts = rows.mapInArrow(count, "lang string, words int, phrase string, n bigint").groupBy("lang", "words", "phrase").agg(
        F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) | (F.col("words") == 0))


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, best: int = BEST_PHRASES) -> DataFrame:
    """The ``best`` phrases of two to MAX_WORDS words of each language in ``docs`` (lang, text), by score.

    Cutting a phrase of count ``a`` in two parts with counts ``l`` and ``r`` gives floor(1000 * a * n / (l * r)), where
    ``n`` counts all words of the language; a phrase's score is that of its lowest cut, of equal ones the first. Phrases
    that only occur within one longer phrase are left out. A null text is an empty one, a null language is its own.
    Repeated rows count each, and other columns are ignored.
    """
    counts = cut_lineage(phrase_counts(docs, min_count))
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    # If every occurrence lies within a longer phrase, this holds for one that has a single word more.
    inner = phrases.where("words > 2").select(
        "lang", "a", F.expr("explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))").alias("phrase"))
    free = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).withColumns({
        "first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("(1000 * CAST(a AS DECIMAL(17, 0)) * total) DIV (CAST(l AS DECIMAL(19, 0)) * r)")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    ranked = lowest.select("*", "lowest.*").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= best).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return mine_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))

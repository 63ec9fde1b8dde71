"""Benchmark decontamination: find test passages in training texts and mark what to remove.

Each batch of training texts gets an FM-index (``fm_index``). All phrases of the benchmark are
searched in it at once, their occurrences are located from sampled suffix positions, and
overlapping ones are merged into removal spans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.llm.fm_index import END, FMIndex, expand
from meterflow.llm.rows import covered_runs, list_array, map_texts, span_array
from meterflow.llm.word_arrays import ALPHANUMERIC, column_slices, run_keys, split_words, word_keys

#: Words in a row that make a phrase; a shorter item is one phrase.
PHRASE_WORDS = 13
#: A document is contaminated if at least one word in so many belongs to a benchmark phrase.
CONTAMINATED_ONE_IN = 20
#: Benchmark text sent to the tasks at once; a larger benchmark is searched in several steps.
BLOCK_BYTES = 32_000_000

_FINDINGS = "n_words bigint, spans array<struct<start: int, end: int>>, items array<string>"


@dataclass(frozen=True)
class Phrases:
    """Distinct benchmark phrases as rows of symbols; symbol k + 1 is the word ``vocabulary[k]``."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: np.ndarray


def cut_phrases(names: list[str | None], texts: list[str | None], phrase_words: int = PHRASE_WORDS) -> Phrases:
    """The phrases of benchmark items: every run of ``phrase_words`` words, or the whole of a shorter item."""
    data = [np.frombuffer((t or "").encode(), dtype=np.uint8) for t in texts]
    bounds = np.cumsum([0, *map(len, data)])
    words = split_words(np.concatenate([np.zeros(0, np.uint8), *data]), bounds, ALPHANUMERIC, lower=True)
    keys = word_keys(words)
    count = np.diff(words.first)
    per_item = np.where(count >= phrase_words, count - phrase_words + 1, np.minimum(count, 1))
    begin, item = expand(words.first[:-1], words.first[:-1] + per_item)
    length = np.minimum(count[item], phrase_words)
    _, chosen, phrase = np.unique(run_keys(keys, begin, begin + length), return_index=True, return_inverse=True)
    begin, length = begin[chosen], length[chosen]
    vocabulary = np.unique(keys)
    column = np.arange(phrase_words)
    inside = column < length[:, None]
    rows = np.searchsorted(vocabulary, keys[np.where(inside, begin[:, None] + column, 0)]) + 1 if len(keys) else inside
    pairs = np.unique(np.stack([phrase, item]), axis=1)
    return Phrases(
        vocabulary, np.where(inside, rows, END).astype(np.int64), length,
        np.searchsorted(pairs[0], np.arange(len(begin) + 1)), pairs[1], np.array(names, dtype=object),
    )


class PhraseFinder:
    """Finds phrases in batches of texts: word count, merged spans of words, and items found, for each text."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[(phrases.vocabulary & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def _symbols(self, keys: np.ndarray) -> np.ndarray:
        """END for words that no phrase has."""
        symbols = np.zeros(len(keys), dtype=np.int64)
        maybe = np.flatnonzero(self._maybe[(keys & np.uint64(0xFFFFF)).astype(np.int64)])
        if len(maybe):
            vocabulary = self.phrases.vocabulary
            at = np.minimum(np.searchsorted(vocabulary, keys[maybe]), len(vocabulary) - 1)
            symbols[maybe] = np.where(vocabulary[at] == keys[maybe], at + 1, END)
        return symbols

    def _passages(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of phrase words long enough to hold a phrase: the words' indexes and, in the index, their places."""
        inside = np.append(symbols != END, False)
        begins = inside & ~np.append(False, inside[:-1])
        text_begins = first[:-1][np.diff(first) > 0]
        begins[text_begins] = inside[text_begins]
        run = np.cumsum(begins)[inside] - 1
        word = np.flatnonzero(inside)
        keep = np.bincount(run)[run] >= self.phrases.lengths.min() if len(run) else np.zeros(0, dtype=bool)
        word, run = word[keep], run[keep]
        closed = np.append(False, run[1:] != run[:-1]) if len(run) else keep[:0]
        return word, np.arange(len(word)) + np.cumsum(closed)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        first, symbols = [np.zeros(1, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for _, data, bounds in column_slices(texts):
            words = split_words(data, bounds, ALPHANUMERIC, lower=True)
            first.append(words.first[1:] + first[-1][-1])
            symbols.append(self._symbols(word_keys(words)))
        first, symbols = np.concatenate(first), np.concatenate(symbols)
        start, phrase = self._occurrences(symbols, first)
        owner, begin, end = covered_runs(first, start, start + self.phrases.lengths[phrase])
        entry, hit = expand(self.phrases.first_item[phrase], self.phrases.first_item[phrase + 1])
        text = np.searchsorted(first, start[hit], side="right") - 1
        pairs = np.unique(np.stack([text, self.phrases.items[entry]]), axis=1)
        return [
            pa.array(np.diff(first)),
            span_array(begin, end, owner, len(texts)),
            list_array(pa.array(self.phrases.names[pairs[1]], pa.string()), pairs[0], len(texts)),
        ]

    def _occurrences(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and phrase of every occurrence."""
        nothing = np.zeros(0, dtype=np.int64)
        if not len(self.phrases.lengths):
            return nothing, nothing
        word, place = self._passages(symbols, first)
        if not len(word):
            return nothing, nothing
        indexed = np.full(place[-1] + 2, END, dtype=np.int64)
        indexed[place] = symbols[word]
        index = FMIndex(indexed, len(self.phrases.vocabulary) + 1)
        index.drop_order()
        rows, phrase = expand(*index.search(self.phrases.symbols, self.phrases.lengths))
        return word[np.searchsorted(place, index.locate(rows))], phrase


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], phrase_words: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Per row of ``docs`` (text): the ``keep`` columns in ``document``, ``n_words``, the merged ``spans`` of
    benchmark words (first word, end) and the ``items`` (benchmark item_id as text) found, each once.

    Words are runs of ASCII letters (case folded), digits and all characters beyond ASCII. A null or
    empty text has no words and no findings; nor has any text if the benchmark is empty. An item with
    a null id marks spans but is not listed. Texts are neither shuffled nor compared with each other.
    The benchmark is sent to the tasks in blocks of at most about ``block_bytes`` of text.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.col("text").alias("words"))
    total = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "words"), F.lit(blocks)) == block).collect()
        finder = PhraseFinder(cut_phrases([r[0] for r in rows], [r[1] for r in rows], phrase_words))
        if found is None:
            found = map_texts(docs, finder, _FINDINGS, [*keep, *(["text"] if blocks > 1 and "text" not in keep else [])])
        else:
            more = map_texts(found.withColumn("text", F.col("document.text")), finder, _FINDINGS, found.columns)
            found = more.select("document.document", "n_words", *[
                F.array_union(f"document.{c}", c).alias(c) for c in ("spans", "items")
            ])
    if blocks > 1:
        found = found.select(
            F.struct(*[F.col(f"document.`{c}`") for c in keep]).alias("document"), "n_words",
            _merged_spans(F.col("spans")).alias("spans"), "items",
        )
    return found.withColumn("items", F.array_distinct(F.array_compact("items")))


def _merged_spans(spans):
    """Spans of several blocks, where they overlap or touch, as one."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def n_covered(spans) -> F.Column:
    """Words covered by merged spans."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])


def is_contaminated(n_hit, n_words) -> F.Column:
    return (n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= n_words)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark phrases, items found, and whether it is contaminated."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), ["doc_id"])
    n_hit = n_covered(F.col("spans"))
    return found.select(
        "document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    found = find_benchmark_passages(docs, benchmark, docs.columns)
    clean = found.where(~is_contaminated(n_covered(F.col("spans")), F.col("n_words")))
    return clean.select("document.*")

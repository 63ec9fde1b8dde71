"""Substring dedup: remove passages of documents that an earlier document already has.

Passages that could repeat are found first: every window of words is known by its anchor, the run
of words in it with the smallest hash, and equal windows have equal anchors. Passages around anchors
that several documents have are dealt to shards by anchor, copies of a passage as one. Each shard builds
an FM-index of its passages and reads every passage backwards through it. The suffixes in the range found
for a window tell the smallest document that has it; the copies of the passage in later documents lose it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meterflow.llm.components import cut_lineage
from meterflow.llm.fm_index import END, FMIndex, expand
from meterflow.llm.groups import whole_groups
from meterflow.llm.rows import map_texts
from meterflow.llm.word_arrays import NON_SPACE, column_slices, run_keys, split_words, word_keys

WINDOW_WORDS = 50
ANCHOR_WORDS = 20
#: Windows in a passage, at most; longer ones with one anchor (periodic text) are cut.
_PASSAGE_WINDOWS = 256
#: An anchor with more different passages is too common for one index; its documents are searched by longer anchors.
MAX_INDEXED_PASSAGES = 20_000
_LONGER_ANCHORS = 15


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _find_anchors(anchor_words: int, texts: pa.Array) -> list[pa.Array]:
    """For each text its passages: anchor, key of all words, first word and end."""
    owners, anchors, contents, starts, ends = [], [], [], [], []
    for row, data, bounds in column_slices(texts):
        words = split_words(data, bounds, NON_SPACE)
        if len(words) < WINDOW_WORDS:
            continue
        begin = np.arange(len(words) - anchor_words + 1)
        keys = word_keys(words)
        anchor = _smallest_in_window(run_keys(keys, begin, begin + anchor_words), WINDOW_WORDS - anchor_words + 1)
        text = words.text_of
        window = np.flatnonzero(text[: len(anchor)] == text[WINDOW_WORDS - 1 :])
        if not len(window):
            continue
        anchor, text = anchor[window], text[window]
        within = window - words.first[text]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])) | (within % _PASSAGE_WINDOWS == 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(window)) - 1
        owners.append(row + text[first])
        anchors.append(anchor[first].view(np.int64))
        contents.append(run_keys(keys, window[first], window[last] + WINDOW_WORDS).view(np.int64))
        starts.append(within[first])
        ends.append(within[last] + WINDOW_WORDS)
    whole = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (owners, anchors, contents, starts, ends)]
    fields = pa.StructArray.from_arrays(
        [pa.array(whole[1]), pa.array(whole[2]), pa.array(whole[3], pa.int32()), pa.array(whole[4], pa.int32())],
        names=["anchor", "content", "start", "end"])
    first = pa.array(np.searchsorted(whole[0], np.arange(len(texts) + 1)), pa.int32())
    return [pa.ListArray.from_arrays(first, fields)]


def _passage_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, passages, and columns that aren't read) to one row a passage with its text."""
    for batch in batches:
        passages = batch.column(2)
        counts = pa.compute.list_value_length(passages).to_numpy()
        first, flat = np.append(0, np.cumsum(counts)), passages.flatten()
        for row, data, bounds in column_slices(batch.column(1)):
            stop = row + len(bounds) - 1
            part, words = flat.slice(first[row], first[stop] - first[row]), split_words(data, bounds, NON_SPACE)
            owner = np.repeat(np.arange(stop - row), counts[row:stop])
            at = words.first[owner]
            begin = words.start[at + part.field("start").to_numpy()].tolist()
            end = words.end[at + part.field("end").to_numpy() - 1].tolist()
            text = words.data.tobytes()
            yield pa.RecordBatch.from_arrays([
                part.field("anchor"), part.field("content"), batch.column(0).take(pa.array(owner + row)),
                pa.array([text[a:b] for a, b in zip(begin, end)], pa.binary()),
            ], names=["anchor", "content", "doc_id", "passage"])


def _search_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From different passages sorted by anchor: their word ranges, each with the smallest document that has its windows."""
    for table in whole_groups(batches, 1, single=True):
        slices = [split_words(data, bounds, NON_SPACE) for _, data, bounds in column_slices(table.column(3).combine_chunks())]
        vocabulary, word = np.unique(np.concatenate([word_keys(words) for words in slices]), return_inverse=True)
        lengths = np.concatenate([np.diff(words.first) for words in slices])
        ends = np.cumsum(lengths + 1) - 1
        symbols = np.full(len(word) + len(lengths), END, dtype=np.int64)
        symbols[np.arange(len(word)) + np.repeat(np.arange(len(lengths)), lengths)] = word + 1
        earliest = _earliest_documents(symbols, len(vocabulary) + 1, ends, lengths, np.repeat(table.column(2).to_numpy(), lengths + 1))
        window, owner = expand(ends - lengths, ends - WINDOW_WORDS + 1)
        found = earliest[window]
        begins = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])))
        last = np.append(begins[1:], len(window)) - 1
        owner, base = owner[begins], (ends - lengths)[owner[begins]]
        rows = pa.array(owner)
        yield pa.RecordBatch.from_arrays([
            table.column(0).combine_chunks().take(rows), table.column(1).combine_chunks().take(rows), pa.array(found[begins]),
            pa.array(window[begins] - base, pa.int32()), pa.array(window[last] - base + WINDOW_WORDS, pa.int32()),
        ], names=["anchor", "content", "earliest", "from", "to"])


def _earliest_documents(symbols: np.ndarray, n_symbols: int, ends: np.ndarray, lengths: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """For each word of the passages: the smallest document that has the window beginning there."""
    index = FMIndex(symbols, n_symbols)
    rows = index.matches(symbols, ends, lengths)
    begins = ~index.starts_like_previous(symbols, WINDOW_WORDS)
    smallest = np.minimum.reduceat(doc_id[index.order], np.flatnonzero(begins))
    return smallest[np.cumsum(begins)[rows] - 1]


def repeated_ranges(docs: DataFrame, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Word ranges (doc_id, text_key, start, end) of ``docs`` (doc_id not null, text_key, text) that an earlier document has.

    Other columns of ``docs`` are dealt along with the texts, so that a caller who joins the ranges to the same rows shares that exchange.
    """
    row = ["doc_id", "text_key"]
    passage = "struct<anchor: bigint, content: bigint, start: int, end: int>"
    found = cut_lineage(map_texts(docs, partial(_find_anchors, anchor_words), f"passages array<{passage}>", row))
    passages = found.select("document.*", F.inline("passages"))
    shared = cut_lineage(passages.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("anchor"))
    different = passages.join(shared, "anchor").groupBy("anchor", "content").agg(F.min(F.struct(*row, "start", "end")).alias("first"))
    # An anchor as long as the window has only passages of that window.
    splits = anchor_words < WINDOW_WORDS
    common = F.count("*").over(Window.partitionBy("anchor")) > MAX_INDEXED_PASSAGES if splits else F.lit(False)
    different = cut_lineage(different.select("anchor", "content", "first.*", common.alias("common")))
    wanted = different.where("NOT common").groupBy(*row).agg(F.collect_list(F.struct("anchor", "content", "start", "end")).alias("passages"))
    searched = (
        docs.join(wanted, row).select("doc_id", "text", "passages", *[c for c in docs.columns if c not in (*row, "text")])
        .mapInArrow(_passage_texts, "anchor bigint, content bigint, doc_id bigint, passage binary")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_search_passages, "anchor bigint, content bigint, earliest bigint, from int, to int")
    )
    ranges = passages.join(searched, ["anchor", "content"]).where("earliest < doc_id").select(
        *row, (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    if splits and not (common := different.where("common").select("anchor").distinct()).isEmpty():
        again = docs.join(passages.join(common, "anchor").select(*row), row, "left_semi")
        ranges = ranges.union(repeated_ranges(again, min(anchor_words + _LONGER_ANCHORS, WINDOW_WORDS)))
    return ranges


def _keep_words(texts: pa.Array, ranges: pa.Array) -> list[pa.Array]:
    """Word count, removed words, and the kept words joined by one space."""
    total, removed, kept = [], [], []
    first = np.append(0, np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(ranges), 0).to_numpy()))
    flat = ranges.flatten()
    start, end = flat.field("start").to_numpy().astype(np.int64), flat.field("end").to_numpy().astype(np.int64)
    for row, data, bounds in column_slices(texts):
        words = split_words(data, bounds, NON_SPACE)
        texts_here = len(bounds) - 1
        own = slice(first[row], first[row + texts_here])
        base = np.repeat(words.first[:-1], np.diff(first[row : row + texts_here + 1]))
        depth = np.bincount(start[own] + base, minlength=len(words) + 1) - np.bincount(end[own] + base, minlength=len(words) + 1)
        keep = np.cumsum(depth[: len(words)]) == 0
        out, stops = words.joined(keep)
        text = out.tobytes()
        before = np.append(0, np.cumsum(~keep))
        total.append(np.diff(words.first))
        removed.append(np.diff(before[words.first]))
        kept.extend(text[a : max(b - 1, a)] for a, b in zip(stops[:-1].tolist(), stops[1:].tolist()))
    return [pa.array(np.concatenate(total)), pa.array(np.concatenate(removed)), pa.array(kept, pa.binary()).cast(pa.string())]


def remove_repeats(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the ``keep`` columns in ``document``, ``n_words``, ``n_removed`` and ``kept``.

    A word goes if it lies in WINDOW_WORDS words in a row that also occur in a document with a smaller
    doc_id; ``kept`` has the others, joined by one space. Words are what white space separates. Rows
    that share a doc_id don't repeat each other. Rows with a null doc_id are kept whole and repeat nothing.
    """
    others = [c for c in keep if c not in ("doc_id", "text")]
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text",
        *[F.col(f"`{c}`").alias(f"other_{i}") for i, c in enumerate(others)])
    named = rows.where("doc_id IS NOT NULL")
    # The search deals the same columns by doc_id and text, so Spark reuses that exchange here.
    ranges = repeated_ranges(named).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"))
    found = named.join(ranges, ["doc_id", "text_key"], "left").select(*rows.columns, "ranges")
    unnamed = rows.where("doc_id IS NULL").withColumn("ranges", F.lit(None).cast(found.schema["ranges"].dataType))
    marked = map_texts(found.union(unnamed), _keep_words, "n_words bigint, n_removed bigint, kept string",
                       [c for c in rows.columns if c != "text_key" and (c != "text" or "text" in keep)], ["text", "ranges"])
    stored = {"doc_id": "doc_id", "text": "text"} | {c: f"other_{i}" for i, c in enumerate(others)}
    document = F.struct(*[F.col(f"document.{stored[c]}").cast(docs.schema[c].dataType).alias(c) for c in keep])
    return marked.select(document.alias("document"), "n_words", "n_removed", "kept")


def substring_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of what is kept."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that earlier documents have; rows that lose all their words go, others without repeats stay unchanged."""
    found = remove_repeats(docs, docs.columns).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("document.text"))
    changed = found.withColumn("document", F.col("document").withField("text", text)).select("n_removed", "document")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("document.text")).otherwise(F.col("document.n_chars"))
        changed = changed.withColumn("document", F.col("document").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)))
    return changed.select("document.*")

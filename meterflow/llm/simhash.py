"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints that differ in few bits are found through tables of masked fingerprints. The masks are
built so that whichever few bits differ, at least one mask leaves them all out (Pagh, 2016), so every
pair within the radius meets in some table, with certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.llm.components import cut_lineage, smallest_reachable
from meterflow.llm.groups import whole_groups
from meterflow.llm.rows import map_texts
from meterflow.llm.word_arrays import NON_SPACE, column_slices, split_words

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Groups up to this size are compared pair by pair; in larger ones each member looks up its neighbours.
_COMPARED_GROUP = 64
#: Hashes whose bits are counted at once; each takes about 600 bytes meanwhile.
_COUNTED_HASHES = 16_384


def _set_bits(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many of each text's hashes have each of the 64 bits set; ``owner`` is the (ascending) text of each hash."""
    counts = np.zeros((texts, 64), dtype=np.int64)
    for at in range(0, len(hashes), _COUNTED_HASHES):
        own = owner[at : at + _COUNTED_HASHES]
        begins = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        bits = np.unpackbits(hashes[at : at + _COUNTED_HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts[own[begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    return counts


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One unsigned 64-bit SimHash a text; bit k is set if more than half of the shingle hashes have it."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for row, data, bounds in column_slices(texts):
        words = split_words(data, bounds, NON_SPACE, lower=True)
        joined, _ = words.joined(np.ones(len(words), dtype=bool))
        ends = np.cumsum(words.end - words.start + 1) - 1
        starts = np.append(0, ends + 1)[:-1]
        count = np.diff(words.first)
        some = np.flatnonzero(count)
        last = np.minimum(words.first[:-1] + shingle_words, words.first[1:])[some] - 1
        shingles = np.maximum(count[some] - shingle_words + 1, 1)
        step = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles, shingles)
        begin = starts[np.repeat(words.first[:-1][some], shingles) + step].tolist()
        end = ends[np.repeat(last, shingles) + step].tolist()
        text, digest = joined.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in zip(begin, end)), np.uint64, len(begin))
        if len(some):
            set_ = _set_bits(hashes, np.repeat(np.arange(len(some)), shingles), len(some))
            out[row + some] = np.packbits(2 * set_ > shingles[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def covering_masks(radius: int) -> list[int]:
    """2 ** (radius + 1) - 1 masks of 64 bits, of which at least one is zero at any ``radius`` given bits.

    Each bit gets a non-zero code of radius + 1 binary digits. A mask is a non-zero selector of such
    digits and takes the bits whose selected digits have an odd sum. The codes of ``radius`` bits span
    too little to leave every selector an odd sum.
    """
    selectors = range(1, 2 ** (radius + 1))
    codes = [k % len(selectors) + 1 for k in range(64)]
    return [sum(1 << k for k, code in enumerate(codes) if (code & s).bit_count() % 2) for s in selectors]


def _pairs_within(values: np.ndarray, group: np.ndarray, outside: list[int], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one group with at most ``radius`` differing bits; ``outside`` are the bits not yet known equal."""
    left, right = [], []
    sizes = np.bincount(group)
    small = np.flatnonzero(sizes[group] <= _COMPARED_GROUP)
    for step in range(1, min(int(sizes.max()), _COMPARED_GROUP)):
        a, b = small[:-step], small[step:]
        near = (group[a] == group[b]) & (np.bitwise_count(values[a] ^ values[b]) <= radius)
        left.append(a[near])
        right.append(b[near])
    flips = [sum(1 << k for k in bits) for r in range(1, radius + 1) for bits in combinations(outside, r)]
    for g in np.flatnonzero(sizes > _COMPARED_GROUP):
        member = np.flatnonzero(group == g)
        member = member[np.argsort(values[member])]
        own = values[member]
        for flip in flips:
            at = np.minimum(np.searchsorted(own, own ^ np.uint64(flip)), len(own) - 1)
            found = (own[at] == own ^ np.uint64(flip)) & (at > np.arange(len(own)))
            left.append(member[found])
            right.append(member[at[found]])
    return np.concatenate([np.zeros(0, np.int64), *left]), np.concatenate([np.zeros(0, np.int64), *right])


def link_fingerprints(marked: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """From distinct fingerprints (node, print): links (a, b) of the nodes whose prints differ in ``radius`` bits at most."""
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m if m < 1 << 63 else m - (1 << 64))).alias("masked"))
                       for i, m in enumerate(masks)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 2):
            mask, masked, node = (table.column(k).to_numpy() for k in (0, 1, 2))
            values = table.column(3).to_numpy().view(np.uint64)
            for m in np.unique(mask):
                own = np.flatnonzero(mask == m)
                group = np.cumsum(np.append(True, masked[own][1:] != masked[own][:-1])) - 1
                outside = [k for k in range(64) if not masks[m] >> k & 1]
                a, b = _pairs_within(values[own], group, outside, radius)
                yield pa.RecordBatch.from_arrays([pa.array(node[own[a]]), pa.array(node[own[b]])], names=["a", "b"])

    dealt = marked.select(F.explode(tables).alias("table"), "node", "print").select("table.*", "node", "print")
    return dealt.repartition("mask", "masked").sortWithinPartitions("mask", "masked").mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``print`` (signed 64-bit SimHash) and the ``component_id``.

    That is the smallest doc_id that links of at most ``radius`` differing bits reach. Null and empty
    texts have print 0 and are linked like others. A row with a null doc_id gets a component like any
    other, but gives none its name; a component without ids has a null component_id.
    """
    def function(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(fingerprints(texts, shingle_words).view(np.int64))]

    prints = cut_lineage(map_texts(docs, function, "print bigint", ["doc_id"]).select("document.doc_id", "print"))
    marked = prints.groupBy("print").agg(F.min("doc_id").cast("bigint").alias("node")).where("node IS NOT NULL")
    components = smallest_reachable(link_fingerprints(marked, radius))
    named = marked.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "print", "left").select("doc_id", "print", "component_id")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id, unchanged.

    Groups are formed by the texts alone, so different texts that share a doc_id all stay. Rows
    without a doc_id can't be put in order, so all of them stay, too.
    """
    rows = docs.where("doc_id IS NOT NULL")
    text_key = F.xxhash64("text")

    def function(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(fingerprints(texts).view(np.int64))]

    marked = map_texts(rows.select("doc_id", text_key.alias("text_key"), "text"), function, "print bigint", ["doc_id", "text_key"])
    first = cut_lineage(marked.groupBy("print").agg(F.min("document").alias("first")))
    components = smallest_reachable(link_fingerprints(first.select(F.col("print").alias("node"), "print")))
    groups = first.join(components.withColumnRenamed("node", "print"), "print", "left").groupBy(
        F.coalesce("component", "print").alias("group")).agg(F.min("first").alias("first"))
    # A row that occurs several times is kept once.
    kept = rows.withColumn("_text_key", text_key).join(
        groups.select("first.doc_id", F.col("first.text_key").alias("_text_key")), ["doc_id", "_text_key"], "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_key"]).select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))

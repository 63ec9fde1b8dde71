"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Every slot of the filter is one word of bits, a bit a language. Combining the slots of an n-gram
with AND gives all languages that contain it. The bits set over a whole text are counted per
language, corrected for the hits that the filter gives by chance, and the largest count decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meterflow.llm.folds import in_fold
from meterflow.llm.rows import list_array, map_texts
from meterflow.llm.word_arrays import column_slices

#: Bytes in an n-gram; words are padded with one space on both sides.
GRAM_BYTES = 4
#: Labelled documents that each language is learned from, at most, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 400
#: A language gets the n-grams that at least this share of its sampled documents contain, up to MAX_GRAMS.
MIN_DOCUMENT_SHARE = 0.04
MAX_GRAMS = 20_000
SLOT_BITS = 19
UNDETERMINED = "und"
#: A text is in no language that was learned if even the best one contains a smaller share of its n-grams.
MIN_COVERED = 0.3
#: That share is uncertain by this much over the square root of the number of n-grams (neighbours overlap).
COVERED_MARGIN = 1.9

_SPACE = 0x20
_LETTERS = np.full(256, _SPACE, dtype=np.uint32)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_HASHES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def letter_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One n-gram for every letter of the texts, with the letter in its second place, and the first one of each text.

    ASCII letters are folded to lower case; other ASCII characters count as spaces.
    """
    texts = len(bounds) - 1
    padded = np.full(len(data) + 2 * texts + GRAM_BYTES, _SPACE, dtype=np.uint32)
    padded[np.arange(len(data)) + np.repeat(2 * np.arange(texts) + 1, np.diff(bounds))] = _LETTERS[data]
    size = len(data) + 2 * texts
    grams = padded[:size].copy()
    for k in range(1, GRAM_BYTES):
        grams |= padded[k : size + k] << np.uint32(8 * k)
    inner = padded[1 : size + 1] != _SPACE
    return grams[inner], np.searchsorted(np.flatnonzero(inner), bounds + 2 * np.arange(texts + 1))


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * h) >> np.uint32(32 - SLOT_BITS) for h in _HASHES]


@dataclass(frozen=True)
class LanguageFilter:
    """The filter, one plane of 64-bit slots for every 64 languages, and each language's rate of chance hits."""

    languages: list[str]
    planes: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        planes = np.zeros((len(languages) // 64 + 1, 1 << SLOT_BITS), dtype=np.uint64)
        chance = np.zeros(len(languages))
        for k, language in enumerate(languages):
            bit = np.uint64(1) << np.uint64(k % 64)
            for slots in _slots(grams[language]):
                planes[k // 64, slots] |= bit
            chance[k] = np.mean(planes[k // 64] & bit != 0) ** len(_HASHES)
        return cls(languages, planes, chance)

    def hits(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per text and language: n-grams that the language contains, less those expected by chance."""
        found = np.zeros((len(first) - 1, len(self.languages)))
        slots = _slots(grams)
        for plane, table in enumerate(self.planes):
            masks = table[slots[0]] & table[slots[1]] & table[slots[2]]
            for k in range(plane * 64, min(plane * 64 + 64, len(self.languages))):
                before = np.append(0, np.cumsum(masks >> np.uint64(k % 64) & np.uint64(1)))
                found[:, k] = before[first[1:]] - before[first[:-1]]
        return np.maximum(found - self.chance * np.diff(first)[:, None], 0) / (1 - self.chance)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        language = np.full(len(texts), UNDETERMINED, dtype=object)
        score, covered, size = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
        for row, data, bounds in column_slices(texts):
            grams, first = letter_grams(data, bounds)
            found = self.hits(grams, first) if self.languages else np.zeros((len(bounds) - 1, 1))
            best, total = found.argmax(axis=1), found.sum(axis=1)
            some = np.flatnonzero(np.diff(first) > 0) if self.languages else np.zeros(0, dtype=np.int64)
            plain = np.append(0, np.cumsum((_LETTERS[data] != _SPACE) & (data < 0x80)))
            unclear = plain[bounds[1:]][some] == plain[bounds[:-1]][some]
            some = some[[not u or any(map(str.isalpha, texts[row + i].as_py())) for i, u in zip(some.tolist(), unclear)]]
            language[row + some] = np.array(self.languages, dtype=object)[best[some]]
            score[row + some] = found[some, best[some]] / np.maximum(total[some], 1e-9)
            size[row + some] = np.diff(first)[some]
            covered[row + some] = found[some, best[some]] / size[row + some]
        return [pa.array(language, pa.string()), pa.array(np.minimum(score, 1.0)), pa.array(covered), pa.array(size)]


def _distinct_grams(texts: pa.Array) -> list[pa.Array]:
    rows, grams = [], []
    for row, data, bounds in column_slices(texts):
        all_grams, first = letter_grams(data, bounds)
        owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(first))
        pairs = np.unique(owner << np.uint64(32) | all_grams)
        rows.append(row + (pairs >> np.uint64(32)).astype(np.int64))
        grams.append((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64))
    return [list_array(pa.array(np.concatenate(grams)), np.concatenate(rows), len(texts))]


def learn_languages(labelled: DataFrame) -> LanguageFilter:
    """Learn the filter from rows (doc_id, lang, text); rows without a language are ignored.

    Each language is learned from at most SAMPLE_PER_LANGUAGE documents, so what reaches the driver is
    at most MAX_GRAMS n-grams a language, whatever the size of the table.
    """
    named = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        named.select("doc_id", "lang").withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= SAMPLE_PER_LANGUAGE).select("doc_id", "lang").distinct()
    )
    sample = named.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    grams = map_texts(sample, _distinct_grams, "grams array<bigint>", ["lang"]).select("document.lang", "grams")
    by_share = Window.partitionBy("lang").orderBy(F.desc("documents"), "gram")
    counts = (
        grams.select("lang", F.explode("grams").alias("gram")).groupBy("lang", "gram").agg(F.count("*").alias("documents"))
        .withColumn("place", F.row_number().over(by_share)).where(F.col("place") <= MAX_GRAMS)
    )
    sizes = {r.lang: r["count"] for r in grams.groupBy("lang").count().collect()}
    table = counts.select("lang", "gram", "documents").toPandas()
    table = table[table["documents"] >= MIN_DOCUMENT_SHARE * table["lang"].map(sizes)]
    return LanguageFilter.build({
        lang: table.loc[table["lang"] == lang, "gram"].to_numpy().astype(np.uint32) for lang in sizes
    })


def identify_languages(docs: DataFrame, model: LanguageFilter, keep: list[str]) -> DataFrame:
    """Per row of ``docs`` (text): the ``keep`` columns in ``document``, ``lang_pred``, ``score``, ``covered`` and ``n_grams``.

    The score is the best language's share of the corrected hits of all languages; ``covered`` is the share of
    the text's own n-grams that this language contains, however many others were learned. A text that is
    null or has no letter is ``und`` with score 0, as is every text when no language was learned. A
    text whose letters no language knows gets the alphabetically first language with score 0.
    """
    return map_texts(docs, model, "lang_pred string, score double, covered double, n_grams bigint", keep)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language from its text, having learned from four fifths of the labelled documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = in_fold("doc_id", 5, 0)
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
    return found.select("document.*", "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text may be in a language learned from the labelled ones; a null ``lang`` is filled in.

    Rows whose text is null, has no letter or clearly fits no language go. The shorter a text, the less it must fit; a null
    ``lang`` stays if no language has any of its n-grams. If no row is labelled, no language can be ruled out, and
    every text with a letter stays as it is.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, docs.columns)
    fits = F.col("covered") + COVERED_MARGIN / F.sqrt("n_grams") >= MIN_COVERED
    known = found.where((F.col("lang_pred") != UNDETERMINED) & fits)
    lang = F.coalesce("document.lang", F.when(F.col("covered") > 0, F.col("lang_pred")))
    return known.select(F.col("document").withField("lang", lang).alias("document")).select("document.*")

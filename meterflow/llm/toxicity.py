"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

The features of a text are the n-grams it contains. The value of one is the log of how much more
often toxic documents contain it than others. A logistic regression on the n-grams that tell the
two kinds apart most clearly gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.llm.folds import in_fold
from meterflow.llm.rows import list_array, map_texts
from meterflow.llm.word_arrays import column_slices

#: Lengths of the n-grams in bytes of text, with ASCII letters in lower case and white space as spaces.
GRAM_BYTES = (4, 6, 8)
#: N-grams in the regression, at most: those whose log-count ratio is clearest, in standard errors.
MAX_FEATURES = 2_000
MIN_CLEARNESS = 3.0
#: Labelled documents that the model is learned from, about, at most; a hash of the id chooses them.
MAX_LEARNED_DOCUMENTS = 6_000
RIDGE_PENALTY = 0.1
TOXIC_FROM = 0.7

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[0x41:0x5B] += np.uint64(32)
_FOLDED[0x09:0x0E] = 0x20
_MULTIPLIERS = dict(zip(GRAM_BYTES, np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)))
_COARSE_BITS = np.uint64(44)


def _grams(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length: that length, and the key of the n-gram at every byte; texts have a space around them."""
    texts = len(bounds) - 1
    folded = np.full(len(data) + 2 * texts + max(GRAM_BYTES), 0x20, dtype=np.uint64)
    folded[np.arange(len(data)) + np.repeat(2 * np.arange(texts) + 1, np.diff(bounds))] = _FOLDED[data]
    size = len(data) + 2 * texts
    packed = folded[:size].copy()
    for k in range(1, max(GRAM_BYTES)):
        packed |= folded[k : size + k] << np.uint64(8 * k)
        if k + 1 in GRAM_BYTES:
            yield k + 1, packed * _MULTIPLIERS[k + 1]


def _distinct_grams(data: np.ndarray) -> np.ndarray:
    """The n-gram keys of one text, each once."""
    size = len(data) + 2
    return np.unique(np.concatenate([
        keys[: max(size - length + 1, 0)] for length, keys in _grams(data, np.array([0, len(data)]))
    ]))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (toxic, text) rows: how many of a batch's documents, and of its toxic ones, contain each n-gram."""
    for batch in batches:
        toxic, keys, kinds = batch.column(0).to_numpy(), [], []
        for row, data, bounds in column_slices(batch.column(1)):
            for i in range(len(bounds) - 1):
                keys.append(_distinct_grams(data[bounds[i] : bounds[i + 1]]))
                kinds.append(np.full(len(keys[-1]), toxic[row + i]))
        if keys:
            gram, which = np.unique(np.concatenate(keys), return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(gram.view(np.int64)), pa.array(np.bincount(which, np.concatenate(kinds)).astype(np.int64)),
                pa.array(np.bincount(which)),
            ], names=["gram", "toxic", "documents"])


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram keys in order, a weight for each, and the constant of the regression."""

    grams: np.ndarray
    weights: np.ndarray
    constant: float

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a text and the place of an n-gram it contains."""
        coarse = np.zeros(1 << 20, dtype=bool)
        coarse[self.grams >> _COARSE_BITS] = True
        pairs = [np.zeros(0, dtype=np.int64)]
        for row, data, bounds in column_slices(texts) if len(self.grams) else ():
            ends = bounds[1:] + 2 * np.arange(1, len(bounds))
            for length, keys in _grams(data, bounds):
                at = np.flatnonzero(coarse[keys >> _COARSE_BITS])
                place = np.minimum(np.searchsorted(self.grams, keys[at]), len(self.grams) - 1)
                text = np.searchsorted(ends, at, side="right")
                found = self.grams[place] == keys[at]
                found &= at + length <= ends[np.minimum(text, len(ends) - 1)]
                pairs.append((row + text[found]) * len(self.grams) + place[found])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.grams), 1))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        text, place = self.features(texts)
        total = self.constant + np.bincount(text, self.weights[place], len(texts))
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))]


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression with a ridge penalty by Newton's method; the last weight is the constant."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.append(np.full(x.shape[1] - 1, RIDGE_PENALTY), 1e-3)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows (doc_id, text, toxic); a null label or id is ignored.

    At most about MAX_LEARNED_DOCUMENTS rows are used, and MAX_FEATURES n-grams reach the driver.
    Without both labels every text scores the share of toxic documents, or one half if there are none.
    """
    rows = labelled.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    slots = 1 << 20
    share = min(1.0, MAX_LEARNED_DOCUMENTS / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(slots)) < int(share * slots)).select(
        (F.col("toxic") > 0).cast("bigint").alias("toxic"), "text")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    nothing = np.zeros(0)
    if not toxic or not clean:
        return ToxicityModel(nothing.astype(np.uint64), nothing, float(np.log((toxic + 0.5) / (clean + 0.5))))
    with_toxic, with_clean = F.col("toxic") + 0.5, F.col("documents") - F.col("toxic") + 0.5
    ratio = F.log(with_toxic / (toxic + 1)) - F.log(with_clean / (clean + 1))
    clearest = (
        sample.mapInArrow(_count_grams, "gram bigint, toxic bigint, documents bigint")
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")).where("documents > 1")
        .select("gram", ratio.alias("ratio"), (F.abs(ratio) / F.sqrt(1 / with_toxic + 1 / with_clean)).alias("clearness"))
        .where(F.col("clearness") >= MIN_CLEARNESS).orderBy(F.desc("clearness"), "gram").limit(MAX_FEATURES).toPandas()
    )
    grams = clearest["gram"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(grams)
    model = ToxicityModel(grams[order], clearest["ratio"].to_numpy(dtype=float)[order], 0.0)

    def found(texts: pa.Array) -> list[pa.Array]:
        text, place = model.features(texts)
        return [list_array(pa.array(place, pa.int32()), text, len(texts))]

    fitted = map_texts(sample, found, "places array<int>", ["toxic"]).select("document.toxic", "places").toPandas()
    x = np.zeros((len(fitted), len(grams)))
    for i, places in enumerate(fitted["places"]):
        x[i, places] = model.weights[places]
    w = _fit(x, fitted["toxic"].to_numpy(dtype=float))
    return ToxicityModel(model.grams, w[:-1] * model.weights, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Per row of ``docs`` (text): the ``keep`` columns in ``document`` and ``score``, the chance of the label 1.

    A null or empty text scores the constant of the regression alone.
    """
    return map_texts(docs, model, "score double", keep)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's whole text, having learned from labelled documents in two of three folds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", in_fold("doc_id", 3, 1))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_fold("doc_id", 3, 1)).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    model = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = score_toxicity(docs, model, ["doc_id", "held_out"])
    return scored.select("document.*", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))

"""Text scores from a log-bilinear language model trained with noise-contrastive estimation.

The model predicts the next token from the two before it. It first chooses among the most frequent words
and classes of all others, and then among the words of the class, each of which has an output of its own;
only words too rare for the table that every task gets share one, by their counts. Hashes deal words to classes
of about equal size, so no choice is among many. As context, a rarer word stands for its first letters. Tasks train on all
training texts side by side, and their weights are averaged after each round. Words are counted over the
same texts, which also gives each text a plain unigram score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.llm.components import cut_lineage
from meterflow.llm.folds import in_fold
from meterflow.llm.rows import list_array, map_texts
from meterflow.llm.word_arrays import NON_SPACE, column_slices, split_words, word_keys

#: Words that are chosen without a class, and classes of all others.
OWN_OUTPUTS = 256
CLASSES = 768
#: Kinds of first letters that stand for the other words as context.
BEGINNINGS = 128
#: Words whose counts and outputs every task gets; the counts of all others are joined.
SHARED_COUNTS = 200_000
CONTEXT = 2
DIMENSIONS = 16
NOISE_SAMPLES = 64
#: Times that all texts are gone through, with an averaging of the weights after each.
ROUNDS = 1
_BATCH = 1024
#: Rows of weights that are averaged together.
_AVERAGED_ROWS = 4096
#: The token that ends every text, counted like a word.
END_KEY = np.uint64(1)
_OUTPUTS = 1 + OWN_OUTPUTS + CLASSES
#: Kinds of context: the first outputs, beginnings, and the place before a text.
_CONTEXTS = 1 + OWN_OUTPUTS + BEGINNINGS + 1


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and beginnings of all tokens, each text closed by END_KEY, and the bounds of the texts."""
    words = split_words(data, bounds, NON_SPACE, lower=True)
    second = words.data[np.minimum(words.start + 1, words.end - 1)].astype(np.int64)
    beginnings = (words.data[words.start].astype(np.int64) * 257 + second) * 40_503 % 65_521 % BEGINNINGS
    ends = words.first[1:]
    first = words.first + np.arange(len(words.first))
    return np.insert(word_keys(words), ends, END_KEY), np.insert(beginnings, ends, 0), first


def _classes(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(CLASSES)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_tokens(data, bounds) for _, data, bounds in column_slices(batch.column(0))]
        if parts:
            keys, count = np.unique(np.concatenate([p[0] for p in parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(_classes(keys), pa.int32()), pa.array(count)],
                                             names=["word", "class", "count"])


@dataclass
class LogBilinear:
    """Scores outputs by the product of their vector with a linear mix of the context's vectors.

    The rows of ``weights`` are the outputs, with their bias last, then the context's vectors, then the mix;
    ``squares`` has two sums of squared gradients a row: the mean over its vector, and its bias.
    """

    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def start(cls, share: np.ndarray) -> LogBilinear:
        """An untrained model whose outputs have the given shares of the corpus."""
        weights = 0.1 * np.random.default_rng(11).standard_normal((len(share) + _CONTEXTS + CONTEXT * DIMENSIONS, DIMENSIONS + 1))
        weights[: len(share), -1] = np.log(share)
        return cls(weights.astype(np.float32), np.full((len(weights), 2), 1e-8, dtype=np.float32))

    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Vectors and biases of the outputs, vectors of the context, and the mix."""
        mix = len(self.weights) - CONTEXT * DIMENSIONS
        outputs = mix - _CONTEXTS
        vectors = self.weights[:, :-1]
        return vectors[:outputs], self.weights[:outputs, -1], vectors[outputs:mix], vectors[mix:].reshape(CONTEXT, DIMENSIONS, DIMENSIONS)

    def fit(self, before: np.ndarray, token: np.ndarray, member: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Fit to tokens and what stood before them; noise is drawn by ``share``. Returns how often each row was used.

        ``member`` is the second choice, within a class, or -1 where the first one is a word.
        """
        random = np.random.default_rng(len(token))
        limits, expected = np.cumsum(share), np.log(NOISE_SAMPLES * share).astype(np.float32)
        used = np.zeros(len(self.weights))
        order = random.permutation(len(token))
        for at in range(0, len(order), _BATCH):
            own = order[at : at + _BATCH]
            noise = np.minimum(np.searchsorted(limits, random.random(NOISE_SAMPLES), side="right"), len(share) - 1)
            row, gradient = self._gradients(before[own], token[own], member[own], noise, expected)
            by_row = np.argsort(row)
            row = row[by_row]
            begins = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            gradient, some = np.add.reduceat(gradient[by_row], begins, axis=0), row[begins]
            squares = self.squares[some]
            squares[:, 0] += np.einsum("ij,ij->i", gradient[:, :-1], gradient[:, :-1]) / DIMENSIONS
            squares[:, 1] += gradient[:, -1] ** 2
            self.squares[some] = squares
            gradient[:, :-1] /= np.sqrt(squares[:, :1])
            gradient[:, -1] /= np.sqrt(squares[:, 1])
            self.weights[some] -= 0.1 * gradient
            used[some] += np.diff(np.append(begins, len(row)))
        return used

    def predict(self, before: np.ndarray) -> np.ndarray:
        _, _, context, mix = self._parts()
        return sum(context[before[:, i]] @ mix[i] for i in range(CONTEXT))

    def _gradients(self, before, token, member, noise, expected) -> tuple[np.ndarray, np.ndarray]:
        """Rows and gradients of the loss in telling tokens from noise: the unnormalised score stands for the log-probability."""
        output, bias, context, mix = self._parts()
        count, twice = len(token), np.flatnonzero(member >= 0)
        chosen, place = np.concatenate([token, member[twice]]), np.concatenate([np.arange(count), twice])
        seen, own, other = self.predict(before), output[chosen], output[noise]
        seen_by = seen[place]
        real = np.einsum("ij,ij->i", seen_by, own) + bias[chosen] - expected[chosen]
        fake = seen @ other.T + (bias[noise] - expected[noise])
        d_real = -1 / (1 + np.exp(np.clip(real, -15, 15))) / count
        # Both choices of a token see the same noise.
        choices = ((1 + (member >= 0)) / count).astype(np.float32)
        d_fake = choices[:, None] / (1 + np.exp(-np.clip(fake, -15, 15)))
        pull = d_real[:, None] * own
        d_seen = d_fake @ other + pull[:count]
        d_seen[twice] += pull[count:]
        rows = [chosen, noise, len(output) + before.T.ravel(), np.arange(len(self.weights) - CONTEXT * DIMENSIONS, len(self.weights))]
        sizes = np.cumsum([len(r) for r in rows])
        gradient = np.zeros((sizes[-1], DIMENSIONS + 1), dtype=np.float32)
        np.multiply(d_real[:, None], seen_by, out=gradient[: sizes[0], :-1])
        gradient[: sizes[0], -1] = d_real
        gradient[sizes[0] : sizes[1], :-1] = d_fake.T @ seen
        gradient[sizes[0] : sizes[1], -1] = d_fake.sum(axis=0)
        for i, m in enumerate(mix):
            gradient[sizes[1] + i * count : sizes[1] + (i + 1) * count, :-1] = d_seen @ m.T
            gradient[sizes[2] + i * DIMENSIONS : sizes[2] + (i + 1) * DIMENSIONS, :-1] = context[before[:, i]].T @ d_seen
        return np.concatenate(rows), gradient

    def _log_totals(self, seen: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Logs of the summed unnormalised probabilities of the outputs from ``begin`` to ``end``."""
        output, bias, _, _ = self._parts()
        total, step = np.empty(len(seen), dtype=np.float32), max(1, (1 << 21) // (end - begin))
        for at in range(0, len(seen), step):
            scores = seen[at : at + step] @ output[begin:end].T + bias[begin:end]
            top = scores.max(axis=1)
            scores -= top[:, None]
            total[at : at + step] = top + np.log(np.exp(scores, out=scores).sum(axis=1))
        return total

    def log_probabilities(self, before: np.ndarray, token: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Natural logs for the first choice, normalised over all its outputs.

        ``totals`` has a place for every pair of contexts, NaN until the pair first occurs, and keeps what was summed.
        """
        output, bias, _, _ = self._parts()
        pair = before[:, 0] * _CONTEXTS + before[:, 1]
        new = np.unique(pair[np.isnan(totals[pair])])
        totals[new] = self._log_totals(self.predict(np.stack(np.divmod(new, _CONTEXTS), axis=1)), 0, _OUTPUTS)
        return np.einsum("ij,ij->i", self.predict(before), output[token]) + bias[token] - totals[pair]

    def log_shares(self, before: np.ndarray, member: np.ndarray, classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Natural logs for the choice within a class; the outputs of class c are ``begins[c]:begins[c + 1]``.

        Each distinct pair of a context and a class is normalised once.
        """
        output, bias, _, _ = self._parts()
        choices, which = np.unique((classes * _CONTEXTS + before[:, 0]) * _CONTEXTS + before[:, 1], return_inverse=True)
        rest, last = np.divmod(choices, _CONTEXTS)
        own, first = np.divmod(rest, _CONTEXTS)
        seen = self.predict(np.stack([first, last], axis=1))
        bounds = np.searchsorted(own, np.arange(CLASSES + 1))
        totals = np.concatenate([np.zeros(0, np.float32), *[
            self._log_totals(seen[bounds[c] : bounds[c + 1]], begins[c], begins[c + 1]) for c in np.flatnonzero(np.diff(bounds))]])
        return np.einsum("ij,ij->i", seen[which], output[member]) + bias[member] - totals[which]


def _contexts(kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The kinds one and two places before each token; the last kind stands before a text."""
    before = np.full((len(kinds), CONTEXT), _CONTEXTS - 1, dtype=np.int64)
    place = np.arange(len(kinds)) - np.repeat(first[:-1], np.diff(first))
    for i in range(CONTEXT):
        inside = np.flatnonzero(place > i)
        before[inside, i] = kinds[inside - i - 1]
    return before


@dataclass
class TextScorer:
    """Word counts and outputs, and the trained weights.

    The outputs of class c are ``begins[c]:begins[c + 1]``, the first of them for all words without one of their own,
    whose summed counts ``class_totals`` has as logs.
    """

    words: np.ndarray
    counts: np.ndarray
    own_output: np.ndarray
    begins: np.ndarray
    class_totals: np.ndarray
    model: LogBilinear

    def outputs(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first choice for each token, the output of its word, and its count; -1 where only the joined table has it."""
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        shared, classes = self.words[at] == keys, _classes(keys)
        own = np.where(shared, self.own_output[at], self.begins[classes])
        return np.where(own < _OUTPUTS, own, 1 + OWN_OUTPUTS + classes), own, np.where(shared, self.counts[at], -1)

    def context_kinds(self, choice: np.ndarray, beginnings: np.ndarray) -> np.ndarray:
        return np.where(choice <= OWN_OUTPUTS, choice, 1 + OWN_OUTPUTS + beginnings)

    def examples(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What stood before each token, its first choice, and its output within a class or -1."""
        keys, beginnings, first = _tokens(data, bounds)
        choice, own, _ = self.outputs(keys)
        return _contexts(self.context_kinds(choice, beginnings), first), choice, np.where(own >= _OUTPUTS, own, -1)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        """Tokens, known ones, the sum of log10(count + 0.5), the model's part of the score, and words yet to be counted."""
        totals = np.full(_CONTEXTS**CONTEXT, np.nan, dtype=np.float32)
        numbers, rows, missing = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, data, bounds in column_slices(texts):
            keys, beginnings, first = _tokens(data, bounds)
            choice, own, count = self.outputs(keys)
            classes = _classes(keys)
            logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0)
            before, of_class = _contexts(self.context_kinds(choice, beginnings), first), np.flatnonzero(own >= _OUTPUTS)
            score = self.model.log_probabilities(before, choice, totals).astype(np.float64)
            score[of_class] += self.model.log_shares(before[of_class], own[of_class], classes[of_class], self.begins)
            score = score / np.log(10) - np.where(count < 0, self.class_totals[classes], 0)
            numbers.append([np.add.reduceat(x, first[:-1]) for x in (np.ones(len(keys)), count > 0, logs, score)])
            unknown = np.flatnonzero(count < 0)
            rows.append(row + np.searchsorted(first, unknown, side="right") - 1)
            missing.append(keys[unknown].view(np.int64))
        tokens, known, logs, score = (np.concatenate(x) for x in zip(*numbers))
        return [pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(logs), pa.array(score),
                list_array(pa.array(np.concatenate(missing)), np.concatenate(rows), len(texts))]


def count_words(docs: DataFrame) -> DataFrame:
    """Count all tokens of ``docs`` (text): word key, class and count."""
    counted = docs.select("text").mapInArrow(_count_words, "word bigint, class int, count bigint")
    return cut_lineage(counted.groupBy("word").agg(F.min("class").alias("class"), F.sum("count").alias("count")))


def _most_frequent(counts: DataFrame) -> DataFrame:
    """At most SHARED_COUNTS words, those above a count that is read off a histogram of logarithmic steps."""
    step = F.floor(F.log2("count") * 64).cast("int")
    total, lowest = 0, None
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += r["count"]
        if total > SHARED_COUNTS:
            break
        lowest = r.step
    return counts.where(F.lit(False) if lowest is None else step >= lowest)


def _train_round(training: DataFrame, scorer: TextScorer, share: np.ndarray) -> LogBilinear:
    """Train on all texts, every task from the same weights; a row's average counts each task as often as it used the row.

    Tasks hand on how far they moved the weights, which is small enough for half precision.
    """
    model, schema = scorer.model, "at bigint, moved binary, squares binary, used binary"
    names = ["at", "moved", "squares", "used"]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, used = LogBilinear(model.weights.copy(), model.squares.copy()), np.zeros(len(model.weights))
        for batch in batches:
            for _, data, bounds in column_slices(batch.column(0)):
                used += own.fit(*scorer.examples(data, bounds), share)
        for at in range(0, len(used) if used.any() else 0, _AVERAGED_ROWS):
            part = slice(at, at + _AVERAGED_ROWS)
            parts = (own.weights[part] - model.weights[part]).astype(np.float16), own.squares[part], used[part].astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([at]), *(pa.array([p.tobytes()]) for p in parts)], names=names)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for at, moved, squares, used in zip(*(c.to_pylist() for c in batch.columns)):
                used = np.frombuffer(used, dtype=np.float32).astype(np.float64)[:, None]
                parts = [np.frombuffer(moved, dtype=np.float16).reshape(len(used), -1) * used,
                         np.frombuffer(squares, dtype=np.float32).reshape(len(used), -1) * used, used]
                sums[at] = [a + b for a, b in zip(sums[at], parts)] if at in sums else parts
        for at, (moved, squares, used) in sums.items():
            parts = moved / np.maximum(used, 1), squares / np.maximum(used, 1), used
            yield pa.RecordBatch.from_arrays([pa.array([at]), *(pa.array([p.astype(np.float32).tobytes()]) for p in parts)], names=names)

    trained = LogBilinear(model.weights.copy(), model.squares.copy())
    for r in training.select("text").mapInArrow(fit, schema).repartition("at").mapInArrow(average, schema).collect():
        moved, squares, used = (np.frombuffer(r[n], dtype=np.float32) for n in names[1:])
        own = np.flatnonzero(used)
        trained.weights[r["at"] + own] += moved.reshape(len(used), -1)[own]
        trained.squares[r["at"] + own] = squares.reshape(len(used), -1)[own]
    return trained


def train_scorer(training: DataFrame, counts: DataFrame) -> TextScorer:
    """Train on ``training`` (text), whose words ``counts`` has."""
    top = _most_frequent(counts).toPandas().sort_values(["count", "word"], ascending=[False, True], ignore_index=True)
    sums = np.zeros((2, CLASSES))
    for r in counts.groupBy("class").agg(F.sum("count"), F.count("*")).collect():
        sums[:, r[0]] = r[1], r[2]
    np.subtract.at(sums[0], top["class"].to_numpy(dtype=np.int64), top["count"])
    np.subtract.at(sums[1], top["class"].to_numpy(dtype=np.int64), 1)
    keys = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    # END_KEY has output 0 and is listed even if no text was counted.
    is_end = keys == END_KEY
    keys, count = np.append(keys[~is_end], END_KEY), np.append(top["count"][~is_end], top["count"][is_end].sum()).astype(np.int64)
    own = np.append(np.arange(1, len(keys)), 0)
    members = np.flatnonzero(own > OWN_OUTPUTS)
    classes = top["class"][~is_end].to_numpy(dtype=np.int64)[members]
    members, classes = members[np.argsort(classes, kind="stable")], np.sort(classes)
    begins = _OUTPUTS + np.arange(CLASSES + 1) + np.searchsorted(classes, np.arange(CLASSES + 1))
    own[members] = _OUTPUTS + np.arange(len(members)) + classes + 1
    frequency = np.full(begins[-1], 0.5)
    frequency[own] += count
    frequency[begins[:-1]] += sums[0]
    frequency[1 + OWN_OUTPUTS : _OUTPUTS] = np.add.reduceat(frequency, begins[:-1])
    share = frequency / frequency.sum()
    order = np.argsort(keys)
    scorer = TextScorer(keys[order], count[order], own[order], begins, np.log10(sums[0] + 0.5 * (sums[1] + 1)), LogBilinear.start(share))
    tokens = int(count.sum() + sums[0].sum())
    for _ in range(ROUNDS if tokens else 0):
        scorer.model = _train_round(training, scorer, share)
    return scorer


def score_texts(docs: DataFrame, training: DataFrame, keep: list[str]) -> DataFrame:
    """Per row of ``docs`` (text): the ``keep`` columns in ``document``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed unigram) and ``score`` (the model), both log10 probabilities of the whole text.

    A null text is an empty one, which is its end token alone. Without training texts all words are
    unknown. Words that are not among the SHARED_COUNTS most frequent get their counts by a join.
    """
    counts = count_words(training)
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scorer = train_scorer(training, counts)
    scored = cut_lineage(map_texts(
        docs, scorer, "n_tokens bigint, n_known bigint, logs double, score double, missing array<bigint>", keep
    ).withColumn("row", F.monotonically_increasing_id()))
    joined = scored.select("row", F.explode("missing").alias("word")).join(counts.select("word", "count"), "word", "left")
    rest = joined.groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more_logs"))
    added = F.coalesce("more_logs", F.lit(0.0))
    per_token = F.log10(F.lit(train_tokens + 0.5 * (distinct + 1)))
    return scored.drop("missing").join(rest, "row", "left").select(
        "document", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + added - F.col("n_tokens") * per_token).alias("base_score"), (F.col("score") + added).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document, having learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", in_fold("doc_id", 5, 1))
    scored = score_texts(docs, docs.where("NOT held_out"), ["doc_id", "held_out"])
    return scored.select("document.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")

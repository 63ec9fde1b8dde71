"""Token counts of whole texts by rank-synchronous merging of byte pairs.

A batch of texts is cut into words. Its distinct words are held as ragged arrays of symbols, and in each round
every word merges its pair of lowest rank, all words at the same time. What is left are the tokens.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F

from meterflow.llm.byte_level import SPECIAL, TEXT_END, PairMerges, WordSplitter
from meterflow.llm.rows import map_texts
from meterflow.llm.word_arrays import column_slices, mixed, run_keys

#: Texts of more tokens than this don't fit the context that they are meant for.
TOKEN_LIMIT = 512


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of ``definition`` gives them, without adding special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._splitter = WordSplitter(Tokenizer.from_str(definition))
        self._merges = PairMerges(definition)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        counts = [np.zeros(0, dtype=np.int64)]
        for row, _, bounds in column_slices(texts):
            joined, codes, start, end = self._splitter.words(texts.slice(row, len(bounds) - 1))
            keys = run_keys(mixed(codes.astype(np.uint64) + np.uint64(1)), start, end)
            _, at, which = np.unique(keys, return_index=True, return_inverse=True)
            words = [joined[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]
            tokens = self._merges.count([b"" if w in (TEXT_END, SPECIAL) else w.encode() for w in words])
            tokens[[i for i, w in enumerate(words) if w == SPECIAL]] = 1
            total = np.append(0, np.cumsum(tokens[which]))
            ends = total[np.flatnonzero(codes[start] == ord(TEXT_END))]
            counts.append(np.diff(ends, prepend=0))
        return np.concatenate(counts)


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, keep: list[str]) -> DataFrame:
    """Per row of ``docs`` (text): the ``keep`` columns in ``document``, ``n_bytes`` of UTF-8 and ``n_tokens``.

    The tokenizer must be a byte-level one. A special token's text counts as that one token. A null text is an empty
    one and has none. No text is cut, however long; repeated rows are counted each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def function(texts: pa.Array) -> list[pa.Array]:
        sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0)
        return [sizes.cast(pa.int64()), pa.array(_counter(definition)(texts))]

    return map_texts(docs, function, "n_bytes bigint, n_tokens bigint", keep)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than TOKEN_LIMIT."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, ["doc_id"])
    return counted.select("document.*", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))

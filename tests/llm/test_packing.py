"""Packing keeps every token exactly once, at little padding; small texts are made up for the tests."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterflow.llm.packing import CAPACITY, cut_lengths, packed_documents, packed_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check(docs, pieces, most_padding) -> None:
    tokenizer = Tokenizer.from_file(PATH)
    ids = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in docs}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.length))
        by_sequence[p.sequence_id].append((p.offset, p.length))
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4").tobytes())
    for parts, total in [*((v, len(ids[k])) for k, v in by_doc.items()), *((v, None) for v in by_sequence.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == total if total else end <= CAPACITY
    assert by_doc.keys() == ids.keys()
    assert 1 - sum(map(len, ids.values())) / (CAPACITY * len(by_sequence)) < most_padding


@pytest.mark.parametrize(("folder", "most_padding"), [("sf0.01", 0.03), ("odd", 0.03)])
def test_every_token_is_packed_once(spark, data_root, folder, most_padding):
    at = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{at}/documents.parquet").select("doc_id", "text").collect()
    _check(docs, packed_documents(spark, at).collect(), most_padding)


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n"), (None, "It's NOT a test, is it?"), (5, "Ünïcode　straße I'LL 12ab ΑΣ " * 3000)]
    docs = spark.createDataFrame(texts, "doc_id int, text string").selectExpr("*", "1 AS length")
    _check(texts, packed_pieces(docs).collect(), 1)
    assert packed_pieces(docs.limit(0)).count() == 0


def test_cut_lengths():
    for length in range(1, CAPACITY):
        pieces = cut_lengths(length, CAPACITY)
        assert sum(pieces) == length and len(pieces) <= 6

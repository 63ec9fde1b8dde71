"""Token alignment against a plain comparison of all offsets; small texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterflow.llm.byte_level import token_bytes
from meterflow.llm.token_alignment import align_tokens, common_ends, document_token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
A = Tokenizer.from_file(PATHS[0])
A.encode_special_tokens = True
B = SentencePieceProcessor(model_file=PATHS[1])
SIGNS = [*"aab  \n\t'st!.1é日 　", "<|endoftext|>", "<s>", "the ", "tion", "▁" * 2]


def piece_bytes(i):
    piece = B.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if B.is_byte(i) else piece.replace("▁", " ").encode()


def groups(text):
    """The groups of one text: lists of A and B ids."""
    if not text:
        return []
    a, b = A.encode(" " + text, add_special_tokens=False), B.encode(text)
    spelled = token_bytes(a.tokens), [piece_bytes(i) for i in b]
    if not b"".join(spelled[0]) == b"".join(spelled[1]) == (" " + text).encode():
        return []
    ends = [list(accumulate(map(len, side))) for side in spelled]
    common = sorted(set(ends[0]) & set(ends[1]))
    found = [([], []) for _ in common]
    for side, ids in enumerate((a.ids, b)):
        for i, end in zip(ids, ends[side]):
            found[bisect_left(common, end)][side].append(i)
    return found


def expected(texts):
    aligned = [groups(t) for t in texts]
    counts = Counter((a[-1], b[-1]) for text in aligned for a, b in text)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for text in aligned:
        links = [(a[-1], b[-1]) for a, b in text]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in text)
        yield (sum(len(a) for a, _ in text), sum(len(b) for _, b in text), len(text),
               sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links),
               hashlib.sha256(written.encode()).hexdigest() if text else "")


def test_every_document(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        got = {r.doc_id: r for r in document_token_alignment(spark, f"{data_root}/{folder}").collect()}
        assert len(got) == len(docs)
        for doc, want in zip(docs, expected([d.text for d in docs])):
            row = got[doc.doc_id]
            assert (row.n_a, row.n_b, row.n_groups, row.n_best, row.count_sum, row.groups_sha256) == want
            assert row.n_links == row.n_groups


def test_odd_texts(spark):
    made = random.Random(3)
    texts = [None, "", " ", "a ", "a▁b", "a" * 5000, "日本 語　 　x ", "\x00"]
    texts += ["".join(made.choices(SIGNS, k=made.randint(0, 30))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts * 2)], "n_best int, text string, links string")
    got = {r.document.n_best: tuple(r)[1:] for r in align_tokens(docs, *PATHS, ["n_best", "links"]).selectExpr(
        "document", "n_a", "n_b", "n_groups", "n_best", "count_sum", "groups_sha256").collect()}
    assert [got[i] for i in range(len(got))] == list(expected(texts * 2))
    assert align_tokens(docs.limit(0), *PATHS, ["n_best"]).count() == 0


def test_runs_of_every_length_and_shift():
    made = np.random.default_rng(5)
    for _ in range(300):
        a, b = (np.unique(np.append(made.integers(0, 60, made.integers(0, 60)), 60)) for _ in range(2))
        i, j = common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
    assert [len(x) for x in common_ends(np.arange(1000), np.arange(1000))] == [1000, 1000]
    assert [len(x) for x in common_ends(np.zeros(0, int), np.zeros(0, int))] == [0, 0]

"""Token counts against the tokenizer library; small texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from meterflow.llm.token_counts import TOKEN_LIMIT, TokenCounter, count_tokens, document_token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
ODD = [None, "", " ", "  a", "it's 'sfoo ''s !'s 'lly 're I'LL", "\t\n\n x \n", "a <|endoftext|><|endoftext|>  b<|endof", "text|>",
       "a" * 3001, "日本語のテキスト " * 300, "é é ½ ²٣ x　　y\u0085q\x1c​", "'", "😀👩‍👧"]


def expected(texts):
    return [len(e.ids) for e in LIBRARY.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_every_document_counts_as_in_the_library(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
        got = {r.doc_id: r for r in document_token_counts(spark, f"{data_root}/{folder}").collect()}
        assert len(got) == len(docs)
        for doc, tokens in zip(docs, expected([d.text for d in docs])):
            row = got[doc.doc_id]
            assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((doc.text or "").encode()), tokens, tokens > TOKEN_LIMIT)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD * 2)], "doc_id int, text string, n_tokens int")
    got = sorted((r.document.n_tokens, r.n_tokens) for r in count_tokens(docs, PATH, ["n_tokens"]).collect())
    assert [n for _, n in got] == expected(ODD * 2)
    assert count_tokens(docs.limit(0), PATH, ["doc_id"]).count() == 0


def test_random_texts():
    signs = [*"aab  \n\t'strevmld!.1é日 　", "<|endoftext|>"]
    made = random.Random(7)
    texts = ["".join(made.choices(signs, k=made.randint(0, 40))) for _ in range(3000)]
    with open(PATH, encoding="utf-8") as file:
        assert TokenCounter(file.read())(pa.array(texts)).tolist() == expected(texts)

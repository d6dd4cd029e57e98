"""Token ids and counts against the tokenizers library."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import types as T
from tokenizers import Tokenizer

from jobsift.llm import tokenize

TEXTS = [
    (1, "It's the 2nd  time:\n\n\tnaïve café — 12345 ½, ΑΣ ΣΑ"),
    (2, ""),
    (3, None),
    (None, "no identifier"),
    (5, "same row"),
    (5, "same row"),
    (6, "before<|endoftext|> after <|endoftext|>"),
    (7, "=" * 5000 + " " + "ab" * 3000),
    (8, "漢字かな " * 300),
    (9, "the cat and the dog " * 2000),
    (10, "   "),
]


@pytest.fixture(scope="module")
def docs(spark):
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("ids", T.StringType())])
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], schema)


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def rows(found):
    return sorted(found, key=repr)


def test_ids_and_round_trip(docs):
    definition = tokenize.tokenizer_file("byte_bpe_50k.json")
    own = library("byte_bpe_50k.json")
    found = tokenize.decode(tokenize.encode(docs, definition, lexicon_words=5), definition).collect()
    expected = [(i, own.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in TEXTS]
    assert rows((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in found) == rows(expected)


def test_all_documents_as_the_library(spark, sf0001):
    definition = tokenize.tokenizer_file("byte_bpe_50k.json")
    own = library("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    digest = lambda ids: hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    found = {r.doc_id: hashlib.sha256(r.ids).hexdigest() for r in tokenize.encode(docs, definition).collect()}
    assert found == {r.doc_id: digest(own.encode(r.text, add_special_tokens=False).ids) for r in docs.collect()}


def test_counts(docs):
    own = library("word_bpe_49k.json")
    found = tokenize.count_tokens(docs, tokenize.tokenizer_file("word_bpe_49k.json"), counted_pieces=3).collect()
    expected = [(i, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    assert rows(tuple(r) for r in found) == rows(expected)


def test_broken_bytes_and_empty_tables(spark, docs):
    definition = tokenize.tokenizer_file("byte_bpe_50k.json")
    own = library("byte_bpe_50k.json")
    ids = own.encode("é漢", add_special_tokens=False).ids
    halves = [(1, np.array(ids[:-1], "<u4").tobytes()), (2, np.array(ids[-1:], "<u4").tobytes()), (3, None)]
    found = tokenize.decode(spark.createDataFrame(halves, "doc_id long, ids binary"), definition).collect()
    assert {r.doc_id: r.text for r in found} == {1: own.decode(ids[:-1]), 2: own.decode(ids[-1:]), 3: ""}
    none = docs.limit(0)
    assert tokenize.encode(none, definition).collect() == []
    assert tokenize.count_tokens(none, definition).collect() == []

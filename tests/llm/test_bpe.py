"""Encoding and decoding compared with the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotledger.llm import bpe

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def own(path):
    return bpe.BpeTokenizer(bpe.read_vocabulary(path))


ODD_TEXTS = [
    "",
    " \n\t ",
    "It's we'll THEY'RE 'S",
    "<|endoftext|>a<|startoftext|> <|EndOfText|> <|endoftext",
    "ΟΔΟΣ ΣΣ İstanbul été ﬁn",
    "a\x1cb\x1d\x1ec \x85 d e f​g",
    "x" * 5000 + " " + "ab" * 3000,
    "\U0001f600\U0001f1eb\U0001f1f7 100½² ___ ### $$$",
    "word " * 2000,
]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_odd_texts_equal_the_library(own, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == ids
    assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_random_texts_equal_the_library(own, library):
    rng = random.Random(5)
    alphabet = "aeinrstth  \n'.<|>0189éßñ́中ع 　_-" + "".join(map(chr, range(0x1A, 0x21)))
    for _ in range(500):
        text = "".join(rng.choices(alphabet, k=rng.randrange(200)))
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_columns_hold_what_the_tokenizer_gives(spark, path, library, data_dir):
    vocabulary = bpe.read_vocabulary(path)
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text")
    docs = docs.unionByName(spark.createDataFrame([(None,), ("",)], "text string"))
    encoded = docs.withColumn("ids", bpe.token_ids(F.col("text"), vocabulary))
    rows = encoded.select(
        "text", "ids", bpe.decoded_text(F.col("ids"), vocabulary).alias("decoded"),
        bpe.packed_token_ids(F.col("text"), vocabulary).alias("packed"),
    ).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert bytes(row.packed) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_round_trip_digests(spark, path, library):
    rows = [(i, t) for i, t in enumerate([None, *ODD_TEXTS, "word, word. word!", "word, word. word!"])]
    texts = spark.createDataFrame(rows, "n_tokens int, text string")
    found = texts.select("text", bpe.round_trip(F.col("text"), bpe.read_vocabulary(path)).alias("r")).select("text", "r.*").collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), decoded)]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]

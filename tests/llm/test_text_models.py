"""Language mixtures and the quality classifier: held-out accuracy and odd texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lotledger.llm import languages, quality


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text is not null")


def odd_texts(spark):
    return spark.createDataFrame([(None,), ("",), (" 12 !?\n",), ("é",), ("a" * 100_000,)], "text string")


def test_language_of_held_out_texts_and_mixtures(spark, docs):
    model = languages.fit(docs.where("doc_id % 4 <> 2"))
    found = docs.where("doc_id % 4 = 2").select("lang", languages.text_languages(F.col("text"), model).alias("f"))
    rows = found.collect()
    assert sum(r.lang == r.f.lang for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.f.score <= 1 for r in rows)
    english, german = (docs.where(f"lang = '{x}' and n_chars > 3000").first().text for x in ("en", "de"))
    shares = model.shares(english[:2000] + " " + german[:2000])
    assert set(shares) == {"en", "de"}
    assert all(abs(s - 0.5) < 0.15 for s in shares.values())


def test_texts_without_letters_have_no_language(spark, docs):
    model = languages.fit(docs.limit(50))
    rows = odd_texts(spark).select(languages.text_languages(F.col("text"), model).alias("f")).collect()
    assert [r.f.lang for r in rows[:3]] == ["und"] * 3
    assert all(r.f.lang in model.languages for r in rows[3:])
    assert languages.fit(docs.limit(0)).shares("text") == {}


def test_quality_of_held_out_texts(spark, docs, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels.where("doc_id % 4 <> 2"), quality.Training(epochs=6))
    rows = docs.join(labels.where("doc_id % 4 = 2"), "doc_id").select(
        "label", quality.quality_score(F.col("text"), model).alias("score")
    ).collect()
    assert sum((r.score >= 0.7) == (r.label == 1) for r in rows) >= 0.95 * len(rows)
    scores = odd_texts(spark).select(quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)

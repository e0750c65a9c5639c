"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps;
:func:`run` writes every stage's result to the shared checkpoint folder and
hands it to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import jobs, languages, quality
from lotledger.llm.near_duplicates import near_duplicate_groups
from lotledger.sources.workspace import job_root


def good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier finds good."""
    return docs.where(quality.quality_score(F.col("text"), jobs.quality_model(spark, docs, location)) >= jobs.GOOD)


def documents_with_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in a known language; texts without letters go. ``lang`` stays as it was delivered."""
    model = languages.fit(docs.where(~jobs.held_out()))
    return docs.where(languages.text_languages(F.col("text"), model)["lang"] != languages.UNDETERMINED)


def distinct_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates.

    Of rows that repeat an id one stays. Rows without an id stay once per
    text, and go where a row with an id has the same text.
    """
    groups = near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")).checkpoint()
    single = docs.join(first.where("rows = 1"), "doc_id", "left_semi")
    repeated = docs.join(first.where("rows > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    digest = F.sha2("text", 256)
    named = docs.where("doc_id is not null").select(digest.alias("digest"))
    unnamed = docs.where("doc_id is null").dropDuplicates(["text"])
    unnamed = unnamed.join(named, F.sha2(unnamed["text"], 256) == named["digest"], "left_anti")
    return single.unionByName(repeated.select(*docs.columns)).unionByName(unnamed).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return jobs.packed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("language", documents_with_language),
    ("near_duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents table of ``location``."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    root = f"{job_root(spark, 'corpus')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs

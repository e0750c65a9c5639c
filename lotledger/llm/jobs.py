"""Ready-to-run jobs over the document, page and vector tables of a folder.

Each takes a Spark session and the folder, and applies one operator with its
production settings to the whole table. The tokenizer's vocabulary file is
found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm import bpe, infill, languages, near_duplicates, packing, quality, secrets, shards, vectors

VOCABULARY = "word_bpe_49k.json"
#: A document counts as good from this score on.
GOOD = 0.7
SEQUENCE_TOKENS = 2048
SHARDS = 16


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content."""
    return bpe.read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def held_out() -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def quality_model(spark: SparkSession, docs: DataFrame, location: str) -> quality.QualityModel:
    labels = spark.read.parquet(f"{location}/labels.parquet").where(~held_out())
    return quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its main language, that one's share of the text, and all its languages."""
    docs = _documents(spark, location)
    model = languages.fit(docs.where(~held_out()))
    found = docs.select("doc_id", languages.text_languages(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.languages").alias("languages"),
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Per document: the probability that its text is good."""
    docs = _documents(spark, location)
    score = quality.quality_score(F.col("text"), quality_model(spark, docs, location))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Per document: the number of its tokens, and digests of their ids and of what they decode to."""
    encoded = _documents(spark, location).select("doc_id", bpe.round_trip(F.col("text"), vocabulary()).alias("encoded"))
    return encoded.select("doc_id", "encoded.*")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its group of near-duplicates on four-word shingles, and whether it is the one to keep."""
    how = near_duplicates.Similarity(words=4)
    groups = near_duplicates.near_duplicate_groups(_documents(spark, location), how=how)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its shard of nearly equal bytes, and its place there."""
    cut = shards.balanced_shards(_documents(spark, location), SHARDS)
    return cut.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """Per piece of a document: its tokens' checksum, and its place in a training sequence."""
    pieces = packing.token_pieces(docs, vocabulary(), SEQUENCE_TOKENS)
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), SEQUENCE_TOKENS)


def training_sequences(spark: SparkSession, location: str) -> DataFrame:
    """:func:`packed_documents` of the whole document table."""
    return packed_documents(_documents(spark, location))


def similar_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    table = spark.read.parquet(f"{location}/embeddings.parquet")
    return vectors.nearest_neighbours(table, F.col("vec_id") % 50 == 0, 5)


def _listed(spans: Column) -> Column:
    """Spans as one text: ``kind:start:end``, joined by commas."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def documents_with_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Per document: how many secrets of each kind its text shows openly, and the places of these and of the encoded ones."""
    found = _documents(spark, location).select("doc_id", secrets.secrets(F.col("text")).alias("all"))
    shown = F.filter("all", lambda s: s["depth"] == 0)
    kinds = F.transform(shown, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("bigint").alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(shown), 256).alias("base_sha256"), _listed(F.col("all")).alias("spans"))


def infilled_documents(spark: SparkSession, location: str) -> DataFrame:
    """Per document: its fill-in-the-middle form, and digests of the output and of the text rebuilt from it."""
    changed = _documents(spark, location).select("doc_id", infill.infilled(F.col("text"), F.col("doc_id")).alias("f"))
    changed = changed.select("doc_id", "f.*")
    return changed.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )

"""The stages of the corpus pipeline: what each drops, and that the rest arrives whole.

The prose is made up for the tests.
"""

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = "river stone lamp garden window copper signal harbor meadow engine ladder candle".split()


def prose(seed: int, length: int = 60) -> str:
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 31 + i) % 97}" for i in range(length))


def test_one_row_of_each_group_stays_with_all_its_columns(spark):
    rows = [
        (1, prose(1), "x"),
        (2, prose(1) + " end", "x"),  # near copy of 1
        (3, prose(3), None),
        (3, prose(3), None),  # repeated row
        (None, prose(4), "x"),
        (None, prose(4), "x"),  # repeated row without an id
        (None, prose(3), "x"),  # copy of 3
        (5, None, "x"),
        (6, "", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, prose(1)), (3, prose(3)), (None, prose(4)), (5, None), (6, "")], key=str)


def test_empty_table_passes_every_filtering_stage(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_every_kept_document_is_packed_whole(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    ends = packed.groupBy("doc_id").agg(F.sum("length").alias("tokens"), F.max(F.col("start") + F.col("length")).alias("end"))
    assert ends.where("tokens <> end").isEmpty()
    assert ends.join(docs.where("text rlike '[a-zA-Z]'"), "doc_id", "left_anti").isEmpty()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()

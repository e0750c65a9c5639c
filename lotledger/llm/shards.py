"""Contiguous shards of nearly equal bytes.

Rows are sorted by id over range partitions. Each partition's total is summed
up first; the running sum of these totals gives every partition its start, and
a running sum inside the partition gives every row its place in one global
sequence of bytes. Cutting that sequence at equal targets gives the shards.
Only one row per partition is ever brought together.

A row belongs to the shard in which its middle byte lies, so a shard's size
is off its target by less than the rows at its two ends. Rows with equal ids
follow each other by their text; rows with a null id come first. A table
smaller than the number of shards leaves some shards empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.workspace import shared_root


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 plus one for its end; a null text has only its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def balanced_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0."""
    spark = docs.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(text_column)
    rows = docs.select(
        F.col(id_column).alias("id"),
        text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    # Written once: a second range repartition could cut elsewhere, and the starts would not fit.
    placed = (
        rows.repartitionByRange(parts, "id", "text_crc32", "size")
        .sortWithinPartitions("id", "text_crc32", "size")
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.shiftright("row", 33))
        .checkpoint()
    )
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("part").alias("of"),
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    ).checkpoint()
    within = Window.partitionBy("part").orderBy("row")
    before = F.col("start") + F.sum("size").over(within) - F.col("size")
    middle = (before + F.col("size") / 2) * shards / F.col("total")
    cut = (
        placed.join(F.broadcast(starts), F.col("part") == F.col("of"))  # a row per partition
        .withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
        .withColumn("place", F.col("first") + F.row_number().over(within) - 1)
        .select("id", "size", "text_crc32", "shard", "place")
    )
    heads = cut.groupBy(F.col("shard").alias("in")).agg(F.min("place").alias("head"))
    return cut.join(F.broadcast(heads), F.col("shard") == F.col("in")).select(  # a row per shard
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("place") - F.col("head")).alias("slot")
    )

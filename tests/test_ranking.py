"""Skew-safe numbering and top-1 choice against Spark's window functions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lotledger.operators.ranking import best_of, number_within_groups, unpack


def _rows(spark):
    # Made-up rows: group 0 holds a third of them; a null group forms its own group.
    n = 30_000
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 97 == 1, F.lit(None)).otherwise(F.col("id") % 50).alias("g"),
        (F.col("id") * 7919 % 1000).alias("score"),
        F.col("id").alias("uid"),
    ).repartition(6)


def test_numbering_matches_row_number_on_sampled_bounds(spark):
    df = _rows(spark)
    order = [F.col("score").desc(), F.col("uid").asc()]
    got = number_within_groups(df, ["g"], order, name="rn", partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    diff = got.select("uid", "rn").exceptAll(want.select("uid", "rn"))
    assert diff.count() == 0
    assert got.count() == want.count()


def test_best_of_matches_the_first_row_of_the_window(spark):
    df = _rows(spark)
    picked = unpack(
        df.groupBy("g").agg(best_of([F.col("score"), -F.col("uid")], [F.col("uid")]).alias("best")), "best", ["uid"]
    )
    first = (
        df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("score").desc(), F.col("uid").asc())))
        .where("rn = 1")
        .select("g", "uid")
    )
    assert picked.exceptAll(first).count() == 0 and first.exceptAll(picked).count() == 0

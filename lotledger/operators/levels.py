"""Lasting changes in how much an account uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.accounts import ACCOUNT_KEY
from lotledger.operators.ranking import task_count
from lotledger.operators.stats import PERIOD
from lotledger.operators.usage import account_uses

#: Decimals to which uses are compared, so that sums of the same readings in another order stay equal.
USE_DECIMALS = 3


def consumption_level_changes(hist: DataFrame) -> DataFrame:
    """Per account with two or more periods: when its use most likely moved to a new level (Pettitt's test).

    A split of the periods scores the pairs, one from either side, in which use
    rose, less those in which it fell. From one split to the next the score
    grows by how many periods lie above the one passed, less how many lie
    below. Both follow from its ranks, so no pairs are formed. A small
    ``p_value`` means that chance hardly explains the change. Of equal scores
    the earliest counts.
    """
    account = Window.partitionBy(*ACCOUNT_KEY)
    in_order = account.orderBy(*PERIOD)
    uses = account_uses(hist).withColumn("use", F.round("use", USE_DECIMALS)).repartition(task_count(hist), *ACCOUNT_KEY)
    above_less_below = F.rank().over(account.orderBy(F.desc("use"))) - F.rank().over(account.orderBy("use"))
    placed = uses.select(
        "*", above_less_below.alias("step"), F.row_number().over(in_order).alias("place"), F.count("*").over(account).alias("periods")
    ).where("periods > 1")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = placed.withColumn("score", F.abs(F.sum("step").over(so_far)))
    # The last place has nothing behind it.
    best = F.max(F.when(F.col("place") < F.col("periods"), F.struct("score", (-F.col("place")).alias("before"))))
    split = scored.withColumn("best", best.over(account)).withColumn("behind", F.col("place") + F.col("best.before"))
    found = split.groupBy(*ACCOUNT_KEY).agg(
        F.first("periods").cast("int").alias("periods"),
        F.max(F.when(F.col("behind") == 1, F.struct(*PERIOD))).alias("change"),
        F.percentile(F.when(F.col("behind") <= 0, F.col("use")), 0.5).alias("use_before"),
        F.percentile(F.when(F.col("behind") > 0, F.col("use")), 0.5).alias("use_after"),
        F.first("best.score").cast("double").alias("score"),
    )
    n = F.col("periods").cast("double")
    chance = 2 * F.exp(-6 * F.col("score") * F.col("score") / (n * n * n + n * n))
    return found.select(
        *ACCOUNT_KEY,
        "periods",
        F.col("change.reading_year").alias("change_year"),
        F.col("change.reading_period").alias("change_period"),
        "use_before",
        "use_after",
        F.least(F.lit(1.0), chance).alias("p_value"),
    )

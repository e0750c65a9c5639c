"""Distinct billed accounts of any span of reading periods, from one stored summary per period.

Counts of periods cannot be added, since most accounts are billed in each of
them. A sketch of the accounts can: united sketches estimate the accounts of
all their periods together. A sketch has a fixed size, whatever it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.accounts import ACCOUNT_KEY
from lotledger.operators.stats import PERIOD

#: Binary logarithm of a sketch's registers: 16,384 of them give a standard error below 1%.
SKETCH_BITS = 14


def billed_account_sketches(hist: DataFrame) -> DataFrame:
    """Per reading period with billed readings: a sketch of its billed accounts."""
    billed = hist.where("billed = 1 and reading_year is not null and reading_period is not null")
    return billed.groupBy(*PERIOD).agg(F.hll_sketch_agg(F.xxhash64(*ACCOUNT_KEY), SKETCH_BITS).alias("accounts"))


def billed_accounts_any_span(sketches: DataFrame) -> DataFrame:
    """For every first and last period: about how many accounts were billed from one to the other.

    ``sketches`` come from :func:`billed_account_sketches`. Their number is that of the
    calendar's periods, so putting them in order is small work. Each first
    period then unites the sketches of those that follow, one after the other.
    """
    year, period = PERIOD
    numbered = sketches.withColumn("place", F.row_number().over(Window.orderBy(*PERIOD)))
    first = numbered.select(F.col("place").alias("first"), F.col(year).alias("from_year"), F.col(period).alias("from_period"))
    reached = numbered.select("*", F.explode(F.sequence(F.lit(1), "place")).alias("first"))
    up_to_here = Window.partitionBy("first").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = F.hll_union_agg("accounts").over(up_to_here)
    spans = reached.select("first", year, period, F.hll_sketch_estimate(united).cast("double").alias("approx_accounts"))
    return spans.join(first, "first").select(
        "from_year", "from_period", F.col(year).alias("to_year"), F.col(period).alias("to_period"), "approx_accounts"
    )

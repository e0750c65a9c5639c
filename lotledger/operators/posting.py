"""How the billed totals of reading periods grew as readings were posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.text import utc_date
from lotledger.operators.accounts import ACCOUNT_KEY
from lotledger.operators.ranking import task_count
from lotledger.operators.stats import PERIOD


def period_totals_as_posted(hist: DataFrame) -> DataFrame:
    """Per reading period and month in which billed readings of it were posted: its totals at the end of that month.

    ``share`` tells how much of the period had arrived by then. Readings that
    were sent twice count once. Totals are summed up per period and month
    before they are accumulated, so a period has one row per month.
    """
    billed = hist.where("billed = 1 and reading_period is not null")
    billed = billed.repartition(task_count(hist), *ACCOUNT_KEY, "posted_at").distinct()
    per_month = billed.groupBy(*PERIOD, F.trunc(utc_date("posted_at"), "month").alias("posted_month")).agg(
        F.count("*").alias("new_readings"), F.sum("consumption").alias("new_consumption")
    )
    period = Window.partitionBy(*PERIOD)
    by_then = period.orderBy("posted_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    readings = F.sum("new_readings").over(by_then)
    return per_month.select(
        *PERIOD,
        "posted_month",
        "new_readings",
        readings.alias("readings"),
        F.sum("new_consumption").over(by_then).alias("consumption"),
        (readings / F.sum("new_readings").over(period)).alias("share"),
    )

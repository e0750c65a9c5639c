"""Consumption by cost center and calendar month, and estimates for accounts that were not read.

Readings that were sent twice count once. All totals start from one row per
account and period, or account and day, so a bulk account's readings are summed
up before they are joined or ordered. Readings are dealt to tasks by what they are
summed up by, so repeats are dropped and sums taken in the same tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.codes import UNKNOWN_COST_CENTER, cost_center
from lotledger.operators.accounts import ACCOUNT_KEY, accounts_in_force, lot_accounts
from lotledger.operators.ranking import best_of, task_count
from lotledger.operators.stats import PERIOD

#: Significant digits to which values are grouped when the median of very many is taken.
MEDIAN_DIGITS = 3


def account_cost_centers(master: DataFrame) -> DataFrame:
    """Per account: the cost center of its master row, the newest if there are several."""
    newest = best_of([F.col("connect_date"), F.col("ub_master_id")], [F.col("billing_cycle")])
    return master.groupBy(*ACCOUNT_KEY).agg(cost_center(newest["billing_cycle"]).alias("cost_center"))


def _with_cost_center(totals: DataFrame, master: DataFrame) -> DataFrame:
    joined = totals.join(account_cost_centers(master), list(ACCOUNT_KEY), "left")
    return joined.withColumn("cost_center", F.coalesce("cost_center", F.lit(UNKNOWN_COST_CENTER)))


def consumption_by_cost_center(hist: DataFrame, master: DataFrame) -> DataFrame:
    """Per reading period and cost center: billed accounts and their billed consumption."""
    tasks = task_count(hist)
    billed = hist.where("billed = 1 and reading_period is not null").repartition(tasks, *PERIOD, *ACCOUNT_KEY).distinct()
    per_account = billed.groupBy(*PERIOD, *ACCOUNT_KEY).agg(F.sum("consumption").alias("consumption"))
    return (
        _with_cost_center(per_account.repartition(tasks, *ACCOUNT_KEY), master)
        .groupBy(*PERIOD, "cost_center")
        .agg(F.count("*").alias("billed_accounts"), F.sum("consumption").alias("consumption"))
    )


def consumption_subtotals(hist: DataFrame, master: DataFrame) -> DataFrame:
    """Billed consumption per period and cost center, with subtotals per period, year and cost center and the grand total.

    ``level`` names what a row adds up; the columns that it spans are null.
    Every subtotal comes from the few rows per period and cost center, so the
    readings are read and summed once.
    """
    year, period = PERIOD
    levels = {
        "period and cost center": [year, period, "cost_center"],
        "period": [year, period],
        "year and cost center": [year, "cost_center"],
        "year": [year],
        "cost center": ["cost_center"],
        "total": [],
    }
    columns = [year, period, "cost_center"]
    totals = consumption_by_cost_center(hist, master).groupingSets([[F.col(c) for c in cols] for cols in levels.values()], *columns)
    # A bit of the grouping id is set for each column that a row spans.
    spanned = {sum(1 << i for i, c in enumerate(reversed(columns)) if c not in cols): name for name, cols in levels.items()}
    names = F.create_map(*[F.lit(x) for pair in spanned.items() for x in pair])
    summed = totals.agg(F.grouping_id().cast("int").alias("spanned"), F.sum("consumption").alias("consumption"))
    return summed.select(names[F.col("spanned")].alias("level"), *columns, "consumption")


def consumption_by_calendar_month(hist: DataFrame, master: DataFrame) -> DataFrame:
    """Per calendar month and cost center: water used, whenever it was read.

    What an account used between two read dates is spread evenly over the
    days after the first up to and including the second. Its first reading
    counts on its own day. All rows together add up to all consumption.
    """
    tasks = task_count(hist)
    read = hist.where("read_date is not null and consumption is not null").repartition(tasks, *ACCOUNT_KEY, "read_date").distinct()
    per_day = read.groupBy(*ACCOUNT_KEY, "read_date").agg(F.sum("consumption").alias("consumption")).repartition(tasks, *ACCOUNT_KEY)
    before = F.lag("read_date").over(Window.partitionBy(*ACCOUNT_KEY).orderBy("read_date"))
    spans = per_day.withColumn("first", F.coalesce(F.date_add(before, 1), F.col("read_date")))
    month = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("read_date", "month"), F.expr("interval 1 month")))
    shares = _with_cost_center(spans, master).withColumn("month", month)
    days = F.datediff(F.least("read_date", F.last_day("month")), F.greatest("first", "month")) + 1
    share = F.col("consumption") * days / (F.datediff("read_date", "first") + 1)
    return shares.groupBy("month", "cost_center").agg(F.sum(share).alias("consumption"))


def account_uses(hist: DataFrame) -> DataFrame:
    """Per account and reading period with a figure: its ``use``, billed or not."""
    read = hist.where("reading_period is not null and consumption is not null")
    read = read.repartition(task_count(hist), *ACCOUNT_KEY, *PERIOD).distinct()
    return read.groupBy(*ACCOUNT_KEY, *PERIOD).agg(F.sum("consumption").alias("use"))


def _overall_median(values: DataFrame, value: Column) -> Column:
    """The median of very many values, each taken to ``MEDIAN_DIGITS`` digits; it depends on the values alone."""
    size = F.when(value == 0, 1.0).otherwise(F.pow(F.lit(10.0), F.floor(F.log10(F.abs(value))) - (MEDIAN_DIGITS - 1)))
    grouped = values.groupBy((F.round(value / size) * size).alias("value")).agg(F.count("*").alias("times"))
    return grouped.agg(F.percentile("value", 0.5, F.col("times"))).scalar()


def estimated_consumption(
    hist: DataFrame, master: DataFrame, reading_year: int, reading_period: int, as_of: dt.date | str
) -> DataFrame:
    """Per account in force on ``as_of``: an estimate of its use in the period, and the actual use if it was read.

    The estimate is the median of the account's uses in earlier periods, or of
    all accounts' if it has none, times how much the same period of earlier
    years usually differs from an account's median. Later readings and those
    of the period itself have no part in it.
    """
    uses = account_uses(hist)
    year, period = (F.col(c) for c in PERIOD)
    earlier = uses.where((year < reading_year) | ((year == reading_year) & (period < reading_period)))
    medians = earlier.groupBy(*ACCOUNT_KEY).agg(F.percentile("use", 0.5).alias("usual"))
    same_season = earlier.where(period == reading_period).join(medians.where("usual > 0"), list(ACCOUNT_KEY))
    season = _overall_median(same_season, F.col("use") / F.col("usual"))
    overall = _overall_median(earlier, F.col("use"))
    actual = uses.where((year == reading_year) & (period == reading_period)).select(*ACCOUNT_KEY, F.col("use").alias("actual"))
    accounts = accounts_in_force(lot_accounts(master), as_of).select(*ACCOUNT_KEY).distinct()
    known = accounts.join(medians, list(ACCOUNT_KEY), "left").join(actual, list(ACCOUNT_KEY), "left")
    estimate = F.coalesce("usual", overall, F.lit(0.0)) * F.coalesce(season, F.lit(1.0))
    return known.select(*ACCOUNT_KEY, estimate.alias("estimate"), "actual")

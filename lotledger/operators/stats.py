"""Counts and distributions over readings, accounts and meters.

Reading-history statistics first reduce the history to one row per
(period, account) with its row count; everything after that works on
this much smaller table, so a bulk account's millions of readings are
combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.text import account_number, utc_date, whole_days_between, whole_years_between
from lotledger.operators.accounts import ACCOUNT_KEY, as_date
from lotledger.operators.meters import attach_model

PERIOD = ("reading_year", "reading_period")

# Relative standard deviation asked of the distinct-count sketch; the
# estimate then lies within 5% of the exact count with near certainty.
DISTINCT_SKETCH_RSD = 0.01

# Accuracy asked of the quantile sketch: rank error at most rows / accuracy.
QUANTILE_SKETCH_ACCURACY = 10_000


def billed_by_period_account(hist: DataFrame) -> DataFrame:
    """Per (year, period, account) with a billed reading: rows and last posting."""
    return (
        hist.where(
            (F.col("billed") == 1) & F.col("reading_year").isNotNull() & F.col("reading_period").isNotNull()
        )
        .groupBy(*PERIOD, *ACCOUNT_KEY)
        .agg(F.count(F.lit(1)).alias("billed_rows"), F.max("posted_at").alias("last_posted_at"))
    )


def account_lots(master: DataFrame) -> DataFrame:
    """Distinct (account key, lot) pairs recorded in the account master."""
    return master.where(F.col("lot_no").isNotNull()).select(*ACCOUNT_KEY, "lot_no").distinct()


def billed_lots_by_period(hist: DataFrame, master: DataFrame) -> DataFrame:
    """Per (year, period, lot) reached by a billed account: distinct billed accounts."""
    per_account = billed_by_period_account(hist).select(*PERIOD, *ACCOUNT_KEY)
    return (
        per_account.join(account_lots(master), list(ACCOUNT_KEY), "inner")
        .groupBy(*PERIOD, "lot_no")
        .agg(F.count(F.lit(1)).alias("billed_accounts"))
    )


def period_counts_from_accounts(per_account: DataFrame, master: DataFrame) -> DataFrame:
    """Per period: billed rows, billed accounts and billed lots, from per-account totals.

    Every account has one place without a lot, which carries its totals, and
    one for each of its lots, so the totals are read only once.
    """
    no_lot = F.lit(None).cast("bigint")
    places = master.select(*ACCOUNT_KEY, F.explode(F.array("lot_no", no_lot)).alias("lot_no")).distinct()
    per_lot = (
        per_account.join(places, list(ACCOUNT_KEY), "left")
        .groupBy(*PERIOD, "lot_no")
        .agg(F.sum("billed_rows").alias("rows"), F.count(F.lit(1)).alias("accounts"))
    )
    totals = F.col("lot_no").isNull()
    return per_lot.groupBy(*PERIOD).agg(
        F.sum(F.when(totals, F.col("rows"))).cast("long").alias("billed_rows"),
        F.sum(F.when(totals, F.col("accounts"))).cast("long").alias("billed_accounts"),
        F.count("lot_no").alias("billed_lots"),
    )


def meter_count_by_period(hist: DataFrame, master: DataFrame) -> DataFrame:
    """Per reading year and period: billed rows, distinct billed accounts and lots."""
    return period_counts_from_accounts(billed_by_period_account(hist), master)


def approx_billed_accounts_by_period(hist: DataFrame, rsd: float = DISTINCT_SKETCH_RSD) -> DataFrame:
    """Per period: an estimate of distinct billed accounts, from a mergeable sketch."""
    return (
        hist.where(
            (F.col("billed") == 1) & F.col("reading_year").isNotNull() & F.col("reading_period").isNotNull()
        )
        .groupBy(*PERIOD)
        .agg(
            F.approx_count_distinct(F.struct(*ACCOUNT_KEY), rsd).cast("double").alias("approx_accounts")
        )
    )


def approx_read_lag_quantiles(hist: DataFrame, accuracy: int = QUANTILE_SKETCH_ACCURACY) -> DataFrame:
    """Per reading year: exact row count and sketched median and 95th percentile of posting lag."""
    lag = whole_days_between(F.col("read_date"), utc_date("posted_at"))
    q = F.percentile_approx(lag, [0.5, 0.95], accuracy)
    return (
        hist.where(F.col("read_date").isNotNull())
        .groupBy("reading_year")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "reading_year",
            "rows",
            F.col("_q")[0].cast("double").alias("lag_p50"),
            F.col("_q")[1].cast("double").alias("lag_p95"),
        )
    )


def top_read_accounts(hist: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most reading rows; ties by customer, then sequence.

    Counting combines map-side; the top ``k`` is taken per partition and
    merged, so only ``k`` rows per task reach the final step.
    """
    counts = hist.groupBy(*ACCOUNT_KEY).agg(F.count(F.lit(1)).alias("reading_rows"))
    order = [F.col("reading_rows").desc(), F.col("cust_no").asc(), F.col("cust_sequence").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), *ACCOUNT_KEY, "reading_rows"
    )


def meter_installs_by_year(con: DataFrame) -> DataFrame:
    """Per calendar year: connections installed and removed (one scan)."""
    events = con.select(
        F.explode(
            F.array(
                F.struct(F.year("install_date").alias("year"), F.lit(1).alias("i"), F.lit(0).alias("r")),
                F.struct(F.year("remove_date").alias("year"), F.lit(0).alias("i"), F.lit(1).alias("r")),
            )
        ).alias("ev")
    ).where(F.col("ev.year").isNotNull())
    return events.groupBy(F.col("ev.year").cast("int").alias("year")).agg(
        F.sum("ev.i").cast("long").alias("installs"), F.sum("ev.r").cast("long").alias("removals")
    )


def meter_age_profile(best: DataFrame, device_type: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Meters in service (best meter, tier 1, installed by ``as_of``) by type and whole years of age.

    ``best`` is one row per lot with ``install_date``, ``meter_tier`` and
    ``ub_device_type_id`` (see :func:`lotledger.operators.meters.best_meter`).
    """
    d = as_date(as_of)
    in_service = best.where((F.col("meter_tier") == 1) & (F.col("install_date") <= d))
    return (
        attach_model(in_service, device_type)
        .groupBy("meter_type", whole_years_between(F.col("install_date"), d).alias("age_years"))
        .agg(F.count(F.lit(1)).alias("meters"))
    )


def billed_account_numbers(per_account: DataFrame) -> DataFrame:
    """Add ``billed_account_no`` to per-account rows."""
    return per_account.withColumn("billed_account_no", account_number("cust_no", "cust_sequence"))

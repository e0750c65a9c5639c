"""Service-interval questions answered without pairing rows inside a lot.

A lot can hold a great many accounts (a master-metered complex), so no
function here joins a lot's accounts with each other. Instead, interval
ends are turned into per-lot day histograms (at most one row per lot and
distinct date, however many accounts share it), running counts are taken
over those, and each account looks its answer up by equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.codes import cost_center
from lotledger.operators.accounts import ACCOUNT_KEY
from lotledger.operators.ranking import task_count


def _valid_tenancies(master: DataFrame) -> DataFrame:
    return master.where(
        F.col("lot_no").isNotNull()
        & F.col("connect_date").isNotNull()
        & (F.col("final_date").isNull() | (F.col("final_date") >= F.col("connect_date")))
    ).select("ub_master_id", "lot_no", F.col("connect_date").alias("s"), F.col("final_date").alias("e"))


def overlapping_tenancies(master: DataFrame) -> DataFrame:
    """Accounts sharing at least one day with another account on the same lot.

    Intervals run from ``connect_date`` to ``final_date`` inclusive; a null
    end runs forever; accounts without a start, or ending before they
    start, are left out. ``overlaps`` counts the other accounts met, and
    ``latest_overlap_end`` is the last day shared with any of them (null
    when a shared span never ends).

    For account i on a lot, with starts s and ends e:
    overlaps = #{j: s_j <= e_i} - #{j: e_j < s_i} - 1, since every interval
    ending before s_i also starts before e_i. The last shared day is e_i
    when some other account starts by e_i and ends on or after it,
    otherwise the latest end date before e_i; for an open-ended account it
    is open when another open-ended account exists, else the lot's latest
    end date.
    """
    t = _valid_tenancies(master)
    events = t.select("lot_no", F.col("s").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")).unionByName(
        t.where(F.col("e").isNotNull()).select(
            "lot_no", F.col("e").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")
        )
    )
    per_day = events.groupBy("lot_no", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    upto = Window.partitionBy("lot_no").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("lot_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole_lot = Window.partitionBy("lot_no")
    running = per_day.select(
        "lot_no",
        "day",
        F.sum("starts").over(whole_lot).alias("lot_tenancies"),
        (F.sum("starts").over(whole_lot) - F.sum("ends").over(whole_lot)).alias("open_tenancies"),
        F.max(F.when(F.col("ends") > 0, F.col("day"))).over(whole_lot).alias("last_end_day"),
        F.sum("starts").over(upto).alias("starts_upto"),
        (F.sum("ends").over(upto) - F.col("ends")).alias("ends_before"),
        F.max(F.when(F.col("ends") > 0, F.col("day"))).over(before).alias("prev_end_day"),
    )
    at_end = running.select(
        "lot_no",
        F.col("day").alias("e"),
        F.col("starts_upto").alias("starts_by_end"),
        F.col("ends_before").alias("ends_before_end"),
        F.col("prev_end_day"),
    )
    at_start = running.select(
        "lot_no",
        F.col("day").alias("s"),
        F.col("ends_before").alias("ends_before_start"),
        "lot_tenancies",
        "open_tenancies",
        "last_end_day",
    )
    # Joined on lot and day, never on the lot alone, so that a lot with very many accounts is spread.
    joined = t.join(at_start, ["lot_no", "s"]).join(at_end, ["lot_no", "e"], "left")
    open_ended = F.col("e").isNull()
    starts_by_end = F.when(open_ended, F.col("lot_tenancies")).otherwise(F.col("starts_by_end"))
    overlaps = starts_by_end - F.coalesce(F.col("ends_before_start"), F.lit(0)) - 1
    # Other accounts that start by e_i and end on or after it.
    covering = F.col("starts_by_end") - F.col("ends_before_end") - 1
    latest = (
        F.when(open_ended & (F.col("open_tenancies") > 1), F.lit(None).cast("date"))
        .when(open_ended, F.col("last_end_day"))
        .when(covering > 0, F.col("e"))
        .otherwise(F.col("prev_end_day"))
    )
    return (
        joined.select("ub_master_id", "lot_no", overlaps.cast("long").alias("overlaps"), latest.alias("latest_overlap_end"))
        .where(F.col("overlaps") > 0)
    )


def readings_outside_tenancy(hist: DataFrame, master: DataFrame) -> DataFrame:
    """Accounts read on days outside every one of their own service intervals.

    Readings are first reduced to one row per account and read date with
    its number of rows, so a bulk account's readings shrink to one row per
    day before they meet the (few) master rows of that account.
    """
    tasks = task_count(hist)
    per_day = (
        hist.where(F.col("read_date").isNotNull())
        .select(*ACCOUNT_KEY, "read_date")
        .repartition(tasks, *ACCOUNT_KEY, "read_date")
        .groupBy(*ACCOUNT_KEY, "read_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .repartition(tasks, *ACCOUNT_KEY)
    )
    intervals = master.select(*ACCOUNT_KEY, "connect_date", "final_date")
    inside = (
        (F.col("connect_date").isNull() | (F.col("read_date") >= F.col("connect_date")))
        & (F.col("final_date").isNull() | (F.col("read_date") <= F.col("final_date")))
    )
    per_day_verdict = (
        per_day.join(intervals, list(ACCOUNT_KEY), "inner")
        .groupBy(*ACCOUNT_KEY, "read_date", "_rows")
        .agg(F.max(inside.cast("int")).alias("_inside"))
        .where(F.col("_inside") == 0)
    )
    return per_day_verdict.groupBy(*ACCOUNT_KEY).agg(
        F.sum("_rows").cast("long").alias("outside_rows"),
        F.min("read_date").alias("first_outside"),
        F.max("read_date").alias("last_outside"),
    )


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of each month from ``first``'s month to ``last``'s month."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _first_month_start_on_or_after(c: Column) -> Column:
    start = F.trunc(c, "month")
    return F.when(start == c, start).otherwise(F.add_months(start, 1))


def in_force_counts_monthly(
    master: DataFrame, first: dt.date = dt.date(2019, 1, 1), last: dt.date = dt.date(2026, 6, 1)
) -> DataFrame:
    """Per month start from ``first`` to ``last``: lots with an account in force, by cost center.

    Each account is expanded only into the month starts its own interval
    contains (at most the months of the span), never crossed with all
    dates. A lot takes the cost center of its newest account in force on
    that date (latest connect date, then highest id).

    "Newest" is settled once, before the expansion: accounts are sorted by
    connect date and id across the cluster (range partitions on a unique
    key, so no date or lot lands in one task) and numbered in that order.
    Picking the newest account per lot and month is then ``max_by`` over
    that number, whose buffer is fixed-width, so Spark runs the large
    aggregation as a hash aggregate, combined map-side.
    """
    lo, hi = F.lit(dt.date(first.year, first.month, 1)), F.lit(dt.date(last.year, last.month, 1))
    accounts = master.where(F.col("lot_no").isNotNull() & F.col("connect_date").isNotNull())
    ordered = (
        accounts.select("lot_no", "ub_master_id", "connect_date", "final_date", "billing_cycle")
        .orderBy("connect_date", "ub_master_id")
        .withColumn("_newness", F.monotonically_increasing_id())
    )
    start = F.greatest(_first_month_start_on_or_after(F.col("connect_date")), lo)
    end = F.least(F.coalesce(F.trunc("final_date", "month"), hi), hi)
    months = ordered.where(start <= end).select(
        "lot_no",
        "_newness",
        "billing_cycle",
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("as_of"),
    )
    shown = months.groupBy("as_of", "lot_no").agg(F.max_by("billing_cycle", "_newness").alias("billing_cycle"))
    return (
        shown.select("as_of", cost_center(F.col("billing_cycle")).alias("cost_center"))
        .groupBy("as_of", "cost_center")
        .agg(F.count(F.lit(1)).alias("lots"))
    )

"""Readings fit for billing, and those that a clerk must look at first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.accounts import ACCOUNT_KEY
from lotledger.operators.ranking import task_count


def _account_problems(readings: DataFrame, master: DataFrame, lot: DataFrame, tasks: int) -> DataFrame:
    """Per account and read date of ``readings``: what its account records say against them."""
    days = readings.select(*ACCOUNT_KEY, "read_date").repartition(tasks, *ACCOUNT_KEY, "read_date").distinct()
    days = days.repartition(tasks, *ACCOUNT_KEY)
    lots = lot.select("lot_no", F.lit(True).alias("has_lot")).distinct()
    records = (
        master.join(lots, "lot_no", "left")
        .groupBy(*ACCOUNT_KEY, "connect_date", "final_date")
        .agg(F.count("has_lot").alias("lots"))
    )
    too_early = F.coalesce(F.col("read_date") < F.col("connect_date"), F.lit(False))
    too_late = F.coalesce(F.col("read_date") > F.col("final_date"), F.lit(False))
    return (
        days.join(records, list(ACCOUNT_KEY), "left")
        .groupBy(*ACCOUNT_KEY, "read_date")
        .agg(
            F.max(F.col("lots").isNull()).alias("no_account"),
            F.max(F.col("lots") > 0).alias("has_lot"),
            F.min(too_early | too_late).alias("outside"),
        )
    )


def screened_readings(hist: DataFrame, master: DataFrame, lot: DataFrame) -> DataFrame:
    """Each distinct reading with its number of ``copies`` and its ``problems``, an empty list if it is fit for use.

    Problems: ``NO_PERIOD``, ``NO_DATE`` and ``NO_USE`` (no such value),
    ``NEGATIVE_USE``, ``NO_ACCOUNT`` (unknown account), ``NO_LOT`` (its account
    stands on no known lot) and ``OUTSIDE_TENANCY`` (read on a day on which the
    account was not in service).
    """
    tasks = task_count(hist)
    # Structs are equal, and so meet in a join, also where fields of both are null.
    day = F.struct(*ACCOUNT_KEY, "read_date").alias("_day")
    readings = hist.select("*", day).repartition(tasks, "_day").groupBy(*hist.columns, "_day").agg(F.count("*").alias("copies"))
    about = _account_problems(hist, master, lot, tasks).select(day, "no_account", "has_lot", "outside").repartition(tasks, "_day")
    checks = {
        "NEGATIVE_USE": F.col("consumption") < 0,
        "NO_ACCOUNT": F.col("no_account"),
        "NO_DATE": F.col("read_date").isNull(),
        "NO_LOT": ~F.col("no_account") & ~F.col("has_lot"),
        "NO_PERIOD": F.col("reading_period").isNull(),
        "NO_USE": F.col("consumption").isNull(),
        "OUTSIDE_TENANCY": ~F.col("no_account") & F.col("outside"),
    }
    problems = F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in checks.items()]))
    return readings.join(about, "_day", "left").select(*hist.columns, "copies", problems.alias("problems"))

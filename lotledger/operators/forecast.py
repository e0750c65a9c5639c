"""Forecasts of billed consumption per cost center."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.usage import consumption_by_cost_center
from lotledger.sources.workspace import stored

#: Reading periods of a year, and thus periods forecast at once.
PERIODS_A_YEAR = 12


def _number(year: Column | int, period: Column | int) -> Column | int:
    """Running number of a reading period."""
    return year * PERIODS_A_YEAR + period - 1


def consumption_forecast(hist: DataFrame, master: DataFrame, from_year: int, from_period: int) -> DataFrame:
    """Per cost center and each of the twelve periods from the given one: its forecast, and the actual figure if known.

    The forecast is the median figure of the latest twelve periods with any
    before the given one, times how much the period usually differs from the
    median of its year. Medians keep single misread meters out. Figures from
    the given period on have no part in it.
    """
    start = _number(from_year, from_period)
    # Stored, since the few figures are needed several times and come from all readings.
    figures = stored(
        consumption_by_cost_center(hist, master).select(
            "cost_center", _number(F.col("reading_year"), F.col("reading_period")).alias("number"), "consumption"
        )
    )
    years_ago = F.floor((start - 1 - F.col("number")) / PERIODS_A_YEAR)
    season = F.pmod("number", F.lit(PERIODS_A_YEAR))
    earlier = figures.where((F.col("number") < start) & F.col("consumption").isNotNull()).select(
        "cost_center", "consumption", years_ago.alias("years_ago"), season.alias("season")
    )
    years = earlier.groupBy("cost_center", "years_ago").agg(F.percentile("consumption", 0.5).alias("usual"))
    levels = years.groupBy("cost_center").agg(F.min_by("usual", "years_ago").alias("level"))
    seasons = (
        earlier.join(years.where("usual > 0"), ["cost_center", "years_ago"])
        .groupBy("cost_center", "season")
        .agg(F.percentile(F.col("consumption") / F.col("usual"), 0.5).alias("factor"))
    )
    ahead = levels.select("*", F.explode(F.sequence(F.lit(start), F.lit(start + PERIODS_A_YEAR - 1))).alias("number"))
    return (
        ahead.withColumn("season", season)
        .join(seasons, ["cost_center", "season"], "left")
        .join(figures, ["cost_center", "number"], "left")
        .select(
            "cost_center",
            F.floor(F.col("number") / PERIODS_A_YEAR).cast("int").alias("reading_year"),
            (F.col("season") + 1).cast("int").alias("reading_period"),
            (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
            F.col("consumption").alias("actual"),
        )
    )

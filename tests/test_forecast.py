"""Forecasts of a year's consumption: how good they are, and that they never look ahead."""

from __future__ import annotations

import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from lotledger.operators.forecast import consumption_forecast
from lotledger.operators.usage import consumption_by_cost_center
from lotledger.plans import jobs
from lotledger.sources import load_tables


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecasts_are_as_good_as_last_year_and_the_median(spark, data_dir, tables):
    t = load_tables(spark, os.path.join(data_dir, tables))
    figures = {
        (r.cost_center, r.reading_year, r.reading_period): r.consumption
        for r in consumption_by_cost_center(t.ub_meter_hist, t.ub_master).collect()
        if r.consumption is not None
    }
    earlier: dict[str, list[float]] = {}
    for (center, year, period), value in figures.items():
        if (year, period) < (2025, 3):
            earlier.setdefault(center, []).append(value)
    found = jobs.consumption_forecast(spark, os.path.join(data_dir, tables)).collect()
    assert len(found) == 12 * len(earlier)
    assert all(math.isfinite(r.forecast) for r in found)
    known = [r for r in found if r.actual is not None]
    assert all(r.actual == pytest.approx(figures[r.cost_center, r.reading_year, r.reading_period]) for r in known)

    def error(guess):
        return statistics.mean(abs(guess(r) - r.actual) for r in known)

    last_year = error(lambda r: figures.get((r.cost_center, r.reading_year - 1, r.reading_period), 0.0))
    median = error(lambda r: statistics.median(earlier[r.cost_center]))
    assert error(lambda r: r.forecast) <= min(last_year, median) * 1.1


def test_forecasts_use_earlier_periods_only(spark, sf0001):
    t = load_tables(spark, sf0001)
    late = F.col("reading_year") * 12 + F.col("reading_period") >= 2025 * 12 + 3
    changed = t.ub_meter_hist.withColumn("consumption", F.when(late, 1e6).otherwise(F.col("consumption")))

    def forecasts(hist):
        return {tuple(r)[:3]: r.forecast for r in consumption_forecast(hist, t.ub_master, 2025, 3).collect()}

    assert forecasts(changed) == pytest.approx(forecasts(t.ub_meter_hist))
    assert forecasts(t.ub_meter_hist.limit(0)) == {}

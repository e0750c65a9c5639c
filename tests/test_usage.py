"""Estimates of consumption: how good they are, and that they never look ahead."""

from __future__ import annotations

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from lotledger.operators import usage
from lotledger.plans import jobs
from lotledger.sources import load_tables
from lotledger.sources.schemas import SCHEMAS

POSTED = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_estimates_are_about_as_good_as_each_accounts_median(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    uses = usage.account_uses(load_tables(spark, folder).ub_meter_hist).where("reading_year < 2026 or reading_period < 2").collect()
    earlier: dict[tuple, list[float]] = {}
    for r in uses:
        earlier.setdefault((r.cust_no, r.cust_sequence), []).append(r.use)
    overall = statistics.median(r.use for r in uses)
    found = jobs.estimated_consumption(spark, folder).collect()
    assert len(found) == len({(r.cust_no, r.cust_sequence) for r in found})
    assert all(r.estimate is not None for r in found)
    read = [(r, statistics.median(earlier.get((r.cust_no, r.cust_sequence), [overall]))) for r in found if r.actual is not None]
    assert read
    error = statistics.mean(abs(r.estimate - r.actual) for r, _ in read)
    assert error <= 1.1 * statistics.mean(abs(median - r.actual) for r, median in read)


def _reading(cust, year, period, value):
    return (cust, 0, year, period, 0, dt.date(year, period, 1), value, POSTED)


def test_estimates_use_earlier_periods_only(spark):
    earlier = [_reading(1, 2025, p, float(p)) for p in (1, 3, 5)] + [_reading(2, 2024, 2, 10.0), _reading(2, 2024, 3, 5.0)]
    late = [_reading(1, 2026, 2, 777.0), _reading(1, 2026, 3, 888.0), _reading(4, 2027, 2, 999.0)]
    accounts = [(i, i, 0, 1, None, 1, dt.date(2020, 1, 1), None) for i in (1, 2, 3)]
    master = spark.createDataFrame(
        accounts, "ub_master_id long, cust_no long, cust_sequence int, lot_no long, acct_status string, "
        "billing_cycle int, connect_date date, final_date date"
    )

    def estimates(rows):
        hist = spark.createDataFrame([*rows, *rows], SCHEMAS["ub_meter_hist"])
        found = usage.estimated_consumption(hist, master, 2026, 2, "2026-02-01").collect()
        return {r.cust_no: (r.estimate, r.actual) for r in found}

    # Account 2 used 4/3 of its median in the second period of 2024; account 3 takes the median of all uses.
    season = 1.33
    assert estimates(earlier + late) == {
        1: (pytest.approx(3 * season), 777.0), 2: (pytest.approx(7.5 * season), None), 3: (pytest.approx(5 * season), None)
    }
    assert {k: v[0] for k, v in estimates(earlier).items()} == {k: v[0] for k, v in estimates(earlier + late).items()}
    assert estimates([]) == {1: (0.0, None), 2: (0.0, None), 3: (0.0, None)}


def test_calendar_months_add_up(spark, sf0001):
    hist = load_tables(spark, sf0001).ub_meter_hist
    used = hist.where("read_date is not null and consumption is not null").distinct().agg(F.sum("consumption")).first()[0]
    months = jobs.consumption_by_calendar_month(spark, sf0001).agg(F.sum("consumption")).first()[0]
    assert months == pytest.approx(used)

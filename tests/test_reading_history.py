"""Level changes, spans of periods and the screening of readings."""

from __future__ import annotations

import datetime as dt

import pytest

from lotledger.operators import levels, spans
from lotledger.plans import jobs
from lotledger.sources import load_tables
from lotledger.sources.schemas import SCHEMAS

POSTED = dt.datetime(2026, 1, 1)


def _reading(cust, month, use, billed=1):
    year, period = 2020 + month // 12, month % 12 + 1
    return (cust, 0, year, period, billed, dt.date(year, period, 1), use, POSTED)


def test_finds_a_planted_leak(spark):
    leak = [_reading(1, m, 5.0 + m % 3 + (4.0 if m >= 20 else 0.0)) for m in range(40)]
    steady = [_reading(2, m, 7.0) for m in range(10)]
    single = [_reading(3, 0, 7.0)]
    found = levels.consumption_level_changes(spark.createDataFrame(leak + leak[:5] + steady + single, SCHEMAS["ub_meter_hist"]))
    rows = {r.cust_no: r for r in found.collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].periods, rows[1].change_year, rows[1].change_period) == (40, 2021, 9)
    assert (rows[1].use_before, rows[1].use_after) == (6.0, 10.0)
    assert rows[1].p_value < 0.001
    # Without any change the first split stands, and chance explains it.
    assert (rows[2].change_year, rows[2].change_period, rows[2].p_value) == (2020, 2, 1.0)


def test_accounts_of_a_span_are_counted_once(spark, sf001):
    hist = load_tables(spark, sf001).ub_meter_hist
    billed = hist.where("billed = 1 and reading_period is not null").select("reading_year", "reading_period", "cust_no", "cust_sequence")
    accounts: dict[tuple, set] = {}
    for r in billed.distinct().collect():
        accounts.setdefault((r.reading_year, r.reading_period), set()).add((r.cust_no, r.cust_sequence))
    found = {tuple(r)[:4]: r.approx_accounts for r in jobs.billed_accounts_any_span(spark, sf001).collect()}
    periods = sorted(accounts)
    want = {}
    for i, first in enumerate(periods):
        seen: set = set()
        for last in periods[i:]:
            seen |= accounts[last]
            want[*first, *last] = len(seen)
    assert found.keys() == want.keys()
    assert all(found[span] == pytest.approx(exact, rel=0.05) for span, exact in want.items())


def test_repeated_readings_change_no_sketch(spark):
    rows = [_reading(c, m, 1.0) for c in range(50) for m in range(3)] + [_reading(99, 0, 1.0, billed=0)]
    once, twice = (
        sorted(map(tuple, spans.billed_accounts_any_span(spans.billed_account_sketches(spark.createDataFrame(r, SCHEMAS["ub_meter_hist"]))).collect()))
        for r in (rows, rows + rows)
    )
    assert once == twice
    assert [round(r[4]) for r in once] == [50] * 6

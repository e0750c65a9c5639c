"""Jobs over all readings deal them to tasks of bounded size, and read them once."""

import datetime as dt

import pytest

from lotledger.operators import forecast, intervals, levels, posting, ranking, replacements, screening, throughput, usage
from lotledger.sources.schemas import SCHEMAS


@pytest.fixture
def tables(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(30 * i) for i in range(20)]
    hist = [(c, 0, d.year, d.month, 1, d, 2.0, dt.datetime(d.year, d.month, d.day)) for c in (1, 2) for d in days]
    rows = {"ub_meter_hist": hist, "ub_master": [(1, 1, 0, 7, "ACTIVE", 3, dt.date(2024, 3, 1), None)]}
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


JOBS = {
    "calendar months": lambda t: usage.consumption_by_calendar_month(t["ub_meter_hist"], t["ub_master"]),
    "cost centers": lambda t: usage.consumption_by_cost_center(t["ub_meter_hist"], t["ub_master"]),
    "screening": lambda t: screening.screened_readings(t["ub_meter_hist"], t["ub_master"], t["lot"]),
    "tenancy": lambda t: intervals.readings_outside_tenancy(t["ub_meter_hist"], t["ub_master"]),
    "levels": lambda t: levels.consumption_level_changes(t["ub_meter_hist"]),
    "posting": lambda t: posting.period_totals_as_posted(t["ub_meter_hist"]),
    "throughput": lambda t: throughput.meter_throughput(*[t[n] for n in ("ub_meter_hist", "ub_master", "ub_meter_con", "ub_device", "ub_device_type")]),
    "replacements": lambda t: replacements.meter_replacement_effect(*[t[n] for n in ("ub_meter_hist", "ub_master", "ub_meter_con", "ub_device", "ub_device_type")]),
}


@pytest.mark.parametrize("job", JOBS)
def test_tasks_grow_in_number_with_the_readings(tables, monkeypatch, job):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 3)
    plan = JOBS[job](tables)._jdf.queryExecution().optimizedPlan().toString()
    assert ", 14" in "".join(line for line in plan.splitlines() if "RepartitionByExpression" in line)


def test_forecast_reads_the_readings_once(tables):
    found = forecast.consumption_forecast(tables["ub_meter_hist"], tables["ub_master"], 2025, 1)
    assert "cust_no" not in found._jdf.queryExecution().optimizedPlan().toString()

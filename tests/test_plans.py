"""Physical plans: work stays in the JVM, nothing pairs all rows, filters reach the scans."""

from __future__ import annotations

import os

import pytest

from lotledger.plans import jobs, reports
from lotledger.sources.tables import load_tables

# The jobs deliver these reports and return what was delivered; the plans of interest are those of the reports.
REPORTS = {
    "billed_connection_summary": lambda t: reports.billed_connection_summary(t, 2026, 2),
    "billed_connection_summary_per_lot": lambda t: reports.billed_connection_summary(t, 2026, 2, one_row_per_lot=True),
    "meter_inventory": reports.meter_inventory,
    "meter_inventory_as_of": lambda t: reports.meter_inventory_as_of(t, jobs.AS_OF),
    "billed_connection_summary_for_address": lambda t: reports.billed_connection_summary(t, 2026, 2, jobs.SAMPLE_ADDRESS),
    "meter_inventory_for_address": lambda t: reports.meter_inventory(t, jobs.SAMPLE_ADDRESS),
    "meter_inventory_as_of_for_address": lambda t: reports.meter_inventory_as_of(t, jobs.AS_OF, jobs.SAMPLE_ADDRESS),
}

CHECKS = (
    "overlapping_tenancies",
    "readings_outside_tenancy",
    "in_force_counts_monthly",
    "billed_lots_by_period",
    "meter_count_by_period",
    "consumption_spikes",
    "duplicate_readings",
    "ranked_meters",
    "account_tenancy_order",
)

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", [*REPORTS, *CHECKS])
def test_no_python_and_no_pairing(spark, sf0001, name):
    result = REPORTS[name](load_tables(spark, sf0001)) if name in REPORTS else getattr(jobs, name)(spark, sf0001)
    plan = _plan(result)
    for op in PYTHON_OPERATORS:
        assert op not in plan, f"{name} evaluates Python: {op}"
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_period_filter_reaches_the_reading_scan(spark, sf0001):
    plan = _plan(REPORTS["billed_connection_summary"](load_tables(spark, sf0001)))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:") and "reading_period" in line]
    assert any("EqualTo(reading_year,2026)" in p and "EqualTo(reading_period,2)" in p for p in pushed), pushed


def test_reports_read_only_the_columns_they_use(spark, sf0001):
    plan = _plan(reports.meter_inventory(load_tables(spark, sf0001)))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "ub_meter_con_id" in line]
    assert schemas
    for read_schema in schemas:
        assert "service_point" not in read_schema and "location" not in read_schema


def test_period_counts_scan_the_reading_history_once(spark, sf0001):
    plan = _plan(jobs.meter_count_by_period(spark, sf0001))
    assert sum(line.startswith("Location:") and "ub_meter_hist" in line for line in plan.splitlines()) == 1


def test_partitioned_readings_prune_to_one_period(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from lotledger.sources import sinks

    root = str(tmp_path / "readings")
    sinks.store_readings_partitioned(load_tables(spark, sf0001).ub_meter_hist, root)
    stored = sinks.read_partitioned_readings(spark, root)
    plan = _plan(stored.where((F.col("reading_year") == 2026) & (F.col("reading_period") == 2)))
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters:")]
    assert any("reading_year" in p and "reading_period" in p for p in partition_filters), plan
    assert os.path.isdir(root)

"""Properties of the three reports over small generated tables.

Every table here is made up by the test. Each example runs several Spark
jobs, so only a few examples are drawn per property.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotledger.functions.codes import cost_center
from lotledger.operators import accounts
from lotledger.plans import reports
from lotledger.sources.schemas import SCHEMAS
from lotledger.sources.tables import Tables

LOTS = list(range(1, 7))
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

dates = st.one_of(st.none(), st.dates(min_value=dt.date(2018, 1, 1), max_value=dt.date(2027, 1, 1)))
statuses = st.sampled_from(["ACTIVE", "Active ", "active", "FINAL", "", None])
lot_refs = st.one_of(st.none(), st.sampled_from(LOTS + [99]))  # 99: a lot that does not exist


@st.composite
def table_rows(draw):
    lot = [
        (
            n,
            draw(st.sampled_from(["RES", "COM", None])),
            draw(st.sampled_from(["10", "200", None])),
            draw(st.sampled_from(["N", None])),
            draw(st.sampled_from(["OAK ST", "Sewer Rd", "HYDRANT WAY", "ELM ST"])),
            draw(st.sampled_from([None, "", "  ", "APT 1"])),
            draw(st.sampled_from(["BAYTON", None])),
            "CA",
            "09001",
        )
        for n in LOTS
    ]
    masters = draw(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 2), lot_refs, statuses,
                                      st.one_of(st.none(), st.integers(1, 12)), dates, dates),
                            min_size=1, max_size=14))
    master = [(i + 1, *row) for i, row in enumerate(masters)]
    devices = [(n, draw(st.sampled_from([1, 2, 3])), draw(st.sampled_from(["A1", "B-S", "hydrant 9", None])),
                draw(st.sampled_from([0, 1, None]))) for n in range(1, 9)]
    cons = draw(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(LOTS + [99])), st.integers(1, 9),
                                   st.dates(min_value=dt.date(2010, 1, 1), max_value=dt.date(2026, 1, 1)), dates,
                                   st.sampled_from(["Active", "ACTIVE", "Inactive", None])),
                         min_size=1, max_size=12))
    con = [(i + 1 if i % 5 else None, lot_no, dev, inst, rem, status, None, None)
           for i, (lot_no, dev, inst, rem, status) in enumerate(cons)]
    reads = draw(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 2), st.sampled_from([1, 2]),
                                    st.sampled_from([0, 1, 1])), min_size=1, max_size=16))
    hist = [(c, s, 2026, p, b, dt.date(2026, p, 10), 5.0, dt.datetime(2026, p, 20)) for c, s, p, b in reads]
    device_type = [(1, "Acme", "M1", "5/8", "Disc"), (2, "Borel", "M2", "2", "Turbine")]
    return {"lot": lot, "ub_master": master, "ub_meter_hist": hist, "ub_meter_con": con,
            "ub_device": devices, "ub_device_type": device_type}


def _tables(spark, rows, shuffled=False):
    frames = {}
    for name, data in rows.items():
        df = spark.createDataFrame(data, SCHEMAS[name])
        if shuffled:
            df = df.repartition(3).orderBy(F.rand(7))
        frames[name] = df
    return Tables(**frames)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=table_rows())
def test_reports_ignore_input_order_and_partitioning(spark, rows):
    plain, shuffled = _tables(spark, rows), _tables(spark, rows, shuffled=True)
    for build in (
        lambda t: reports.billed_connection_summary(t, 2026, 2),
        lambda t: reports.billed_connection_summary(t, 2026, 2, one_row_per_lot=True),
        lambda t: reports.meter_inventory(t),
        lambda t: reports.meter_inventory_as_of(t, dt.date(2026, 4, 1)),
    ):
        assert _bag(build(plain)) == _bag(build(shuffled))


@SETTINGS
@given(rows=table_rows())
def test_inventories_hold_each_lot_once(spark, rows):
    t = _tables(spark, rows)
    for report in (reports.meter_inventory(t), reports.meter_inventory_as_of(t, dt.date(2026, 4, 1))):
        lots = [r.lot_no for r in report.select("lot_no").collect()]
        assert len(lots) == len(set(lots))
    per_lot = [r.lot_no for r in reports.billed_connection_summary(t, 2026, 2, one_row_per_lot=True).collect()]
    assert len(per_lot) == len(set(per_lot))


@SETTINGS
@given(rows=table_rows())
def test_billed_summary_has_a_row_per_billed_account_and_known_lot(spark, rows):
    t = _tables(spark, rows)
    billed = {(c, s) for c, s, y, p, b, *_ in rows["ub_meter_hist"] if (y, p, b) == (2026, 2, 1)}
    known = {r[0] for r in rows["lot"]}
    pairs = {(c, s, lot) for _, c, s, lot, *_ in rows["ub_master"] if (c, s) in billed and lot in known}
    assert reports.billed_connection_summary(t, 2026, 2).count() == len(pairs)
    assert reports.billed_connection_summary(t, 2026, 2, one_row_per_lot=True).count() == len({p[2] for p in pairs})


@SETTINGS
@given(rows=table_rows())
def test_an_address_filter_keeps_a_subset(spark, rows):
    t = _tables(spark, rows)
    full = reports.meter_inventory(t)
    everything = set(_bag(full))
    for r in full.where(F.col("city").isNotNull()).collect():
        typed = f"  {r.service_address} {r.city} {r.state} {r.zip_code}  ".lower()
        found = _bag(reports.meter_inventory(t, service_address=typed))
        assert found and set(found) <= everything
        assert all(row[2] == r.lot_no or row[3].upper() == r.service_address.upper() for row in found)
        break


@SETTINGS
@given(rows=table_rows())
def test_cost_center_fallback_never_changes_the_inventory(spark, rows):
    """The documented fallback (latest ACTIVE account's cycle when the shown one has none) is a no-op."""
    t = _tables(spark, rows)
    lot_accounts = accounts.lot_accounts(t.ub_master)
    shown = accounts.preferred_account(lot_accounts).select("lot_no", F.col("billing_cycle").alias("shown_cycle"))
    active = accounts.latest_active_account(lot_accounts).select("lot_no", F.col("billing_cycle").alias("active_cycle"))
    long_form = shown.join(active, "lot_no", "left").select(
        "lot_no", cost_center(F.coalesce("shown_cycle", "active_cycle")).alias("long_form")
    )
    report = reports.meter_inventory(t).select("lot_no", "cost_center")
    joined = report.join(long_form, "lot_no", "left").collect()
    for r in joined:
        assert r.cost_center == (r.long_form or "Unknown"), r

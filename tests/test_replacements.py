"""Use before and after a meter's replacement comes from readings within a year of it."""

from __future__ import annotations

import datetime as dt

from lotledger.operators import replacements
from lotledger.sources.schemas import SCHEMAS

DAY = dt.date(2022, 6, 1)


def _row(table, **values):
    return tuple(values.get(name) for name in SCHEMAS[table].names)


def _reading(cust, days, use):
    date = DAY + dt.timedelta(days)
    return _row("ub_meter_hist", cust_no=cust, cust_sequence=0, reading_year=date.year, reading_period=1, billed=1, read_date=date,
                consumption=use, posted_at=dt.datetime(2024, 1, 1))


def test_only_readings_near_an_exchange_are_matched_with_devices(spark, monkeypatch):
    readings = [(-365, 90.0), (-364, 1.0), (0, 3.0), (1, 5.0), (365, 7.0), (366, 90.0), (5, None)]
    rows = {
        # The lot of account 2 kept its meter; account 1 has one reading twice.
        "ub_meter_hist": [_reading(c, days, use) for c in (1, 2) for days, use in readings] + [_reading(1, 0, 3.0)],
        "ub_master": [_row("ub_master", ub_master_id=c, cust_no=c, cust_sequence=0, lot_no=c) for c in (1, 2)],
        "ub_meter_con": [
            _row("ub_meter_con", ub_meter_con_id=i, lot_no=lot, ub_device_id=i, install_date=start, remove_date=end)
            for i, lot, start, end in ((1, 1, dt.date(2000, 1, 1), DAY), (2, 1, DAY, None), (3, 2, dt.date(2000, 1, 1), None))
        ],
        "ub_device": [_row("ub_device", ub_device_id=i, serial_no=f"M{i}", ub_device_type_id=i, active=1) for i in (1, 2, 3)],
        "ub_device_type": [_row("ub_device_type", ub_device_type_id=1, model_no="T-1")],
    }
    tables = [spark.createDataFrame(found, SCHEMAS[name]) for name, found in rows.items()]
    matched = []
    match = replacements.readings_by_device
    monkeypatch.setattr(replacements, "readings_by_device", lambda hist, *rest: matched.append(hist) or match(hist, *rest))
    assert [tuple(r) for r in replacements.meter_replacement_effect(*tables).collect()] == [(1, "T-1", 1, 2.0, 6.0)]
    assert {(r.cust_no, (r.read_date - DAY).days) for r in matched[0].collect()} == {(1, -364), (1, 0), (1, 1), (1, 365)}

"""The three reports on the eight-lot tables, row by row and in order."""

from __future__ import annotations

import pytest

from lotledger.plans.reports import billed_connection_summary, meter_inventory, meter_inventory_as_of
from tests.golden import golden_tables

TYPE1 = ("Acme", "M1", "5/8", "Disc")
TYPE2 = ("Borel", "M2", "2", "Turbine")
NO_TYPE = (None, None, None, None)


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_billed_summary_repeats_lots_with_several_billed_accounts(tables):
    got = _rows(billed_connection_summary(tables, 2026, 2))
    lot2 = (2, "20  ELM ST APT 2", "BAYTON", "CA", "09001", "03/01/2015", "000022-001", "02/11/2026", None,
            "01/02/2025", "A5", *TYPE2)
    assert got == [
        (1, "10 N OAK ST", "BAYTON", "CA", "09001", "01/15/2020", "000011-000", "01/15/2020", None,
         "01/20/2020", "A2", *TYPE1),
        lot2,
        lot2,
        (3, "30 W PINE ST", None, "CA", "09002", "06/01/2021", "000033-001", "06/01/2021", None,
         None, None, *NO_TYPE),
        (4, "DOCK RD", "BAYTON", "CA", "09002", "05/05/2010", None, None, None, None, None, *NO_TYPE),
        (5, "50 E Sewer Rd", "BAYTON", "CA", "09002", "09/09/2019", "000055-000", "09/09/2019", None,
         "09/11/2019", "Hydrant9", *TYPE2),
    ]


def test_billed_summary_one_row_per_lot(tables):
    got = _rows(billed_connection_summary(tables, 2026, 2, one_row_per_lot=True))
    assert [r[0] for r in got] == [1, 2, 3, 4, 5]


def test_meter_inventory(tables):
    got = _rows(meter_inventory(tables))
    assert got == [
        ("Marina", "RES", 1, "10 N OAK ST", "BAYTON", "CA", "09001", "01/15/2020", "000011-000",
         "01/15/2020", None, "01/20/2020", "A2", *TYPE1),
        ("Ord Community", None, 4, "DOCK RD", "BAYTON", "CA", "09002", "05/05/2010", "000044-000",
         "05/05/2010", "03/31/2026", "05/06/2010", "A7", *TYPE1),
        ("Ord Community", "RES", 2, "20  ELM ST APT 2", "BAYTON", "CA", "09001", "03/01/2015",
         "000022-001", "02/11/2026", None, "03/02/2015", "A4", *TYPE1),
        ("Ord Community", "RES", 8, "80 N YEW ST", "BAYTON", "CA", "09003", "08/08/2018", "000088-001",
         "04/02/2026", None, "08/09/2018", "A11", *TYPE1),
        ("Unknown", "COM", 3, "30 W PINE ST", None, "CA", "09002", "06/01/2021", "000033-001",
         "06/01/2021", None, "06/02/2021", "A6", *TYPE2),
        ("Unknown", "IRR", 7, "70 N FIR ST", "BAYTON", "CA", "09003", None, None, None, None,
         "07/07/2017", None, *NO_TYPE),
    ]


def test_meter_inventory_as_of(tables):
    got = _rows(meter_inventory_as_of(tables, "2026-04-01"))
    assert got == [
        ("Marina", "RES", 1, "10 N OAK ST", "BAYTON", "CA", "09001", "01/15/2020", "000011-000",
         "01/15/2020", None, "01/20/2020", "A2", *TYPE1),
        ("Marina", "RES", 8, "80 N YEW ST", "BAYTON", "CA", "09003", "08/08/2018", "000088-000",
         "08/08/2018", "04/01/2026", "08/09/2018", "A11", *TYPE1),
        ("Ord Community", "RES", 2, "20  ELM ST APT 2", "BAYTON", "CA", "09001", "03/01/2015",
         "000022-001", "02/11/2026", None, "03/02/2015", "A4", *TYPE1),
        ("Unknown", "COM", 3, "30 W PINE ST", None, "CA", "09002", "06/01/2021", "000033-001",
         "06/01/2021", None, "06/02/2021", "A6", *TYPE2),
        ("Unknown", "RES", 6, "60 S ASH ST", "BAYTON", "CA", "09003", "04/01/2026", "000066-000",
         "04/01/2026", None, None, None, *NO_TYPE),
    ]


@pytest.mark.parametrize(
    ("typed", "lots"),
    [
        (None, None),
        ("", None),
        ("   ", None),
        (" 10 n oak st bayton ca 09001 ", [1]),
        ("20  ELM ST APT 2 BAYTON CA 09001", [2, 2]),
        ("20 ELM ST APT 2 BAYTON CA 09001", []),
        ("30 W PINE ST CA 09002", []),
    ],
)
def test_address_filter_on_billed_summary(tables, typed, lots):
    everything = [r[0] for r in billed_connection_summary(tables, 2026, 2).collect()]
    got = [r[0] for r in billed_connection_summary(tables, 2026, 2, typed).collect()]
    assert got == (everything if lots is None else lots)


def test_address_filter_on_inventories(tables):
    assert [r[2] for r in meter_inventory(tables, " 10 n oak st bayton ca 09001 ").collect()] == [1]
    assert [r[2] for r in meter_inventory_as_of(tables, "2026-04-01", "80 n yew st bayton ca 09003").collect()] == [8]
    assert meter_inventory(tables, "30 W PINE ST CA 09002").count() == 0

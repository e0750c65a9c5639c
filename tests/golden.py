"""An eight-lot set of tables in which every lot exercises a report rule.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from lotledger.sources.schemas import SCHEMAS
from lotledger.sources.tables import Tables


def d(text: str | None) -> dt.date | None:
    return None if text is None else dt.date.fromisoformat(text)


LOT_ROWS = [
    (1, "RES", "10", "N", "OAK ST", None, "BAYTON", "CA", "09001"),
    (2, "RES", "20", None, "ELM ST", "APT 2", "BAYTON", "CA", "09001"),  # two inner spaces
    (3, "COM", "30", "W", "PINE ST", "  ", None, "CA", "09002"),  # blank unit, null city
    (4, None, None, None, "DOCK RD", None, "BAYTON", "CA", "09002"),  # null category
    (5, "COM", "50", "E", "Sewer Rd", None, "BAYTON", "CA", "09002"),  # sewer site
    (6, "RES", "60", "S", "ASH ST", None, "BAYTON", "CA", "09003"),  # no eligible meter
    (7, "IRR", "70", "N", "FIR ST", None, "BAYTON", "CA", "09003"),  # meter, no account
    (8, "RES", "80", "N", "YEW ST", None, "BAYTON", "CA", "09003"),  # status and dates disagree
]

MASTER_ROWS = [
    (1, 11, 0, 1, "ACTIVE", 4, d("2020-01-15"), None),
    (2, 22, 0, 2, "FINAL", 5, d("2015-03-01"), d("2026-02-10")),
    (3, 22, 1, 2, "Active ", 5, d("2026-02-11"), None),
    (4, 33, 0, 3, "ACTIVE", 2, d("2021-06-01"), None),
    (5, 33, 1, 3, "ACTIVE", None, d("2021-06-01"), None),  # wins the tie on id
    (6, 33, 2, 3, "ACTIVE", 3, None, None),  # null date loses
    (7, 44, 0, 4, "FINAL", 10, d("2010-05-05"), d("2026-03-31")),
    (8, 55, 0, 5, "ACTIVE", 1, d("2019-09-09"), None),
    (9, 66, 0, 6, "ACTIVE", 11, d("2026-04-01"), None),
    (10, 88, 0, 8, "FINAL", 1, d("2018-08-08"), d("2026-04-01")),
    (11, 88, 1, 8, "ACTIVE", 6, d("2026-04-02"), None),
    (12, 99, 0, None, "ACTIVE", 1, d("2020-01-01"), None),  # no lot
    (13, 11, 1, 1, "FINAL", 7, d("2023-01-01"), d("2023-06-30")),
]

POSTED = dt.datetime(2026, 3, 5, 12, 0, 0)

HIST_ROWS = [
    (11, 0, 2026, 2, 1, d("2026-02-20"), 10.0, POSTED),
    (11, 0, 2026, 2, 1, d("2026-02-20"), 10.0, POSTED),  # repeated reading
    (22, 0, 2026, 2, 1, d("2026-02-20"), 5.0, POSTED),
    (22, 1, 2026, 2, 1, d("2026-02-21"), 6.0, POSTED),  # second billed account on lot 2
    (33, 0, 2026, 2, 1, d("2026-02-21"), 7.0, POSTED),  # billed, not the account shown
    (44, 0, 2026, 2, 1, d("2026-02-22"), 8.0, POSTED),
    (55, 0, 2026, 2, 1, d("2026-02-22"), 9.0, POSTED),
    (66, 0, 2026, 2, 0, d("2026-02-22"), 1.0, POSTED),  # not billed
    (88, 0, 2026, 1, 1, d("2026-01-22"), 2.0, POSTED),  # other period
    (88, 0, 2025, 2, 1, d("2025-02-22"), 3.0, POSTED),  # other year
    (99, 0, 2026, 2, 1, d("2026-02-23"), 4.0, POSTED),
]

CON_ROWS = [
    (101, 1, 1, d("2022-02-02"), None, "Active", None, None),
    (102, 1, 2, d("2020-01-20"), None, "Active", None, None),  # id beats install date
    (103, 1, 3, d("2024-01-01"), None, "Active", None, None),  # sewer serial
    (201, 2, 4, d("2015-03-02"), d("2025-01-01"), "Active", None, None),  # tier 2
    (202, 2, 5, d("2025-01-02"), None, "Inactive", None, None),  # tier 3
    (301, 3, 6, d("2021-06-02"), None, "Active", None, None),  # inactive device
    (401, 4, 7, d("2010-05-06"), d("2026-03-31"), "Inactive", None, None),  # tier 4
    (501, 5, 8, d("2019-09-10"), None, "Active", None, None),
    (502, 5, 9, d("2019-09-11"), None, "Active", None, None),  # hydrant serial
    (601, 6, 9, d("2026-04-01"), None, "Active", None, None),  # hydrant serial
    (602, 6, 999, d("2026-04-01"), None, "Active", None, None),  # unknown device
    (None, 6, 1, d("2026-04-01"), None, "Active", None, None),  # null id
    (701, 7, 10, d("2017-07-07"), None, None, None, None),  # null status
    (801, 8, 11, d("2018-08-09"), None, "Active", None, None),
]

DEVICE_ROWS = [
    (1, 1, "A1", 1),
    (2, 1, "A2", 1),
    (3, 1, "a3-s1", 1),
    (4, 1, "A4", 1),
    (5, 2, "A5", 1),
    (6, 2, "A6", 0),
    (7, 1, "A7", 1),
    (8, 1, "A8", 1),
    (9, 2, "Hydrant9", 1),
    (10, 9, None, 1),  # null serial, unknown model
    (11, 1, "A11", 1),
]

DEVICE_TYPE_ROWS = [
    (1, "Acme", "M1", "5/8", "Disc"),
    (2, "Borel", "M2", "2", "Turbine"),
]

ROWS = {
    "lot": LOT_ROWS,
    "ub_master": MASTER_ROWS,
    "ub_meter_hist": HIST_ROWS,
    "ub_meter_con": CON_ROWS,
    "ub_device": DEVICE_ROWS,
    "ub_device_type": DEVICE_TYPE_ROWS,
}


def golden_tables(spark: SparkSession) -> Tables:
    return Tables(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()})

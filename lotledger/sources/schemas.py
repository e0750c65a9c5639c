"""Declared schemas of the six billing and metering tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TABLE_NAMES: tuple[str, ...] = (
    "lot",
    "ub_master",
    "ub_meter_hist",
    "ub_meter_con",
    "ub_device",
    "ub_device_type",
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "lot": _schema(
        ("lot_no", LongType()),
        ("misc_2", StringType()),
        ("street_number", StringType()),
        ("street_directional", StringType()),
        ("street_name", StringType()),
        ("addr_2", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("zip", StringType()),
    ),
    "ub_master": _schema(
        ("ub_master_id", LongType()),
        ("cust_no", LongType()),
        ("cust_sequence", IntegerType()),
        ("lot_no", LongType()),
        ("acct_status", StringType()),
        ("billing_cycle", IntegerType()),
        ("connect_date", DateType()),
        ("final_date", DateType()),
    ),
    "ub_meter_hist": _schema(
        ("cust_no", LongType()),
        ("cust_sequence", IntegerType()),
        ("reading_year", IntegerType()),
        ("reading_period", IntegerType()),
        ("billed", IntegerType()),
        ("read_date", DateType()),
        ("consumption", DoubleType()),
        ("posted_at", TimestampType()),
    ),
    "ub_meter_con": _schema(
        ("ub_meter_con_id", LongType()),
        ("lot_no", LongType()),
        ("ub_device_id", LongType()),
        ("install_date", DateType()),
        ("remove_date", DateType()),
        ("con_status", StringType()),
        ("location", StringType()),
        ("service_point", StringType()),
    ),
    "ub_device": _schema(
        ("ub_device_id", LongType()),
        ("ub_device_type_id", LongType()),
        ("serial_no", StringType()),
        ("active", IntegerType()),
    ),
    "ub_device_type": _schema(
        ("ub_device_type_id", LongType()),
        ("manufacturer", StringType()),
        ("model_no", StringType()),
        ("device_size", StringType()),
        ("meter_type", StringType()),
    ),
}

# The column that identifies a row of each table; readings have none.
TABLE_KEYS: dict[str, str | None] = {
    "lot": "lot_no",
    "ub_master": "ub_master_id",
    "ub_meter_hist": None,
    "ub_meter_con": "ub_meter_con_id",
    "ub_device": "ub_device_id",
    "ub_device_type": "ub_device_type_id",
}

# Columns that must never be null; rows breaking this fail the schema.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "lot": ("lot_no",),
    "ub_master": ("ub_master_id", "cust_no", "cust_sequence"),
    "ub_meter_hist": ("cust_no", "cust_sequence", "reading_year", "posted_at"),
    "ub_meter_con": ("ub_device_id", "install_date"),
    "ub_device": ("ub_device_id",),
    "ub_device_type": ("ub_device_type_id", "model_no"),
}

"""Data-quality checks: orphans, repeated keys and rows, impossible intervals.

Checks that count per key aggregate before they join, so a key holding a
large share of rows (a bulk account, a master-metered lot) is reduced
map-side and the join sees one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.codes import is_active_status
from lotledger.functions.text import account_number, utc_date, whole_days_between
from lotledger.operators.accounts import ACCOUNT_KEY, as_date
from lotledger.operators.addresses import lot_addresses
from lotledger.sources import publish
from lotledger.sources.schemas import TABLE_KEYS
from lotledger.sources.tables import Tables

# Readings posted more than this many days after they were read are late.
LATE_READING_DAYS = 30

READING_COLUMNS = (
    "cust_no",
    "cust_sequence",
    "reading_year",
    "reading_period",
    "billed",
    "read_date",
    "consumption",
    "posted_at",
)


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    """The keys of a table that holds each once, marked; a plain side that Spark can split in a join."""
    return df.select(key).where(F.col(key).isNotNull()).withColumn(flag, F.lit(True))


def unmatched_readings(hist: DataFrame, master: DataFrame) -> DataFrame:
    """Accounts with readings but no account-master record, with reading totals."""
    per_account = hist.groupBy(*ACCOUNT_KEY).agg(
        F.count(F.lit(1)).alias("reading_rows"),
        F.sum(F.when(F.col("billed") == 1, 1).otherwise(0)).cast("long").alias("billed_rows"),
        F.min("read_date").alias("first_read_date"),
        F.max("read_date").alias("last_read_date"),
    )
    return per_account.join(master.select(*ACCOUNT_KEY), list(ACCOUNT_KEY), "left_anti")


def orphan_accounts(master: DataFrame, lot: DataFrame) -> DataFrame:
    """Accounts whose lot number names no lot."""
    return (
        master.where(F.col("lot_no").isNotNull())
        .join(lot.select("lot_no"), "lot_no", "left_anti")
        .select(
            "ub_master_id",
            "lot_no",
            account_number("cust_no", "cust_sequence").alias("account_no"),
            "acct_status",
        )
    )


def orphan_connections(con: DataFrame, lot: DataFrame, device: DataFrame) -> DataFrame:
    """Connections naming a lot or a device that does not exist, with which one."""
    flagged = (
        con.select("ub_meter_con_id", "lot_no", "ub_device_id")
        .join(_known(lot, "lot_no", "_lot_known"), "lot_no", "left")
        .join(_known(device, "ub_device_id", "_device_known"), "ub_device_id", "left")
        .select(
            "ub_meter_con_id",
            "lot_no",
            "ub_device_id",
            (F.col("lot_no").isNotNull() & F.col("_lot_known").isNull()).alias("unknown_lot"),
            F.col("_device_known").isNull().alias("unknown_device"),
        )
    )
    return flagged.where(F.col("unknown_lot") | F.col("unknown_device"))


def orphan_devices(device: DataFrame, device_type: DataFrame) -> DataFrame:
    """Devices whose model id names no model."""
    return (
        device.where(F.col("ub_device_type_id").isNotNull())
        .join(device_type.select("ub_device_type_id"), "ub_device_type_id", "left_anti")
        .select("ub_device_id", "ub_device_type_id", "serial_no")
    )


def duplicate_account_keys(master: DataFrame) -> DataFrame:
    """Customer number and sequence pairs held by more than one account record."""
    return (
        master.groupBy(*ACCOUNT_KEY)
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.countDistinct("lot_no").alias("lots"),
            F.min("ub_master_id").alias("min_ub_master_id"),
            F.max("ub_master_id").alias("max_ub_master_id"),
        )
        .where(F.col("accounts") >= 2)
    )


def invalid_account_intervals(master: DataFrame) -> DataFrame:
    """Accounts that end before they start, with by how many days."""
    return master.where(F.col("final_date") < F.col("connect_date")).select(
        "ub_master_id",
        "lot_no",
        "connect_date",
        "final_date",
        whole_days_between("final_date", "connect_date").alias("days_negative"),
    )


def invalid_meter_intervals(con: DataFrame) -> DataFrame:
    """Connections removed before they were installed."""
    return con.where(F.col("remove_date") < F.col("install_date")).select(
        "ub_meter_con_id", "lot_no", "ub_device_id", "install_date", "remove_date"
    )


def status_date_conflicts(master: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Accounts whose status word and dates disagree on ``as_of``.

    ``ACTIVE_ENDED``: says ACTIVE but ended before the date.
    ``OPEN_NOT_ACTIVE``: any other status, no end date, started by the date.
    """
    d = as_date(as_of)
    active = is_active_status("acct_status")
    conflict = (
        F.when(active & (F.col("final_date") < d), F.lit("ACTIVE_ENDED"))
        .when(~active & F.col("final_date").isNull() & (F.col("connect_date") <= d), F.lit("OPEN_NOT_ACTIVE"))
    )
    return (
        master.where(F.col("lot_no").isNotNull())
        .select("ub_master_id", "lot_no", "acct_status", conflict.alias("conflict"))
        .where(F.col("conflict").isNotNull())
    )


def devices_on_several_lots(con: DataFrame) -> DataFrame:
    """Devices recorded as installed (no removal date) on two or more connections."""
    return (
        con.where(F.col("remove_date").isNull())
        .groupBy("ub_device_id")
        .agg(F.count(F.lit(1)).alias("open_connections"), F.countDistinct("lot_no").alias("lots"))
        .where(F.col("open_connections") >= 2)
    )


def duplicate_addresses(lot: DataFrame) -> DataFrame:
    """Full addresses (normalised key) shared by two or more lots."""
    return (
        lot_addresses(lot)
        .where(F.col("address_key").isNotNull())
        .groupBy("address_key")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.min("lot_no").alias("min_lot_no"),
            F.max("lot_no").alias("max_lot_no"),
        )
        .where(F.col("lots") >= 2)
    )


def reading_dedup(hist: DataFrame) -> DataFrame:
    """The reading history with exact repeats removed (nulls equal to nulls)."""
    return hist.select(*READING_COLUMNS).dropDuplicates()


def duplicate_readings(hist: DataFrame) -> DataFrame:
    """Reading rows occurring more than once, with their number of copies."""
    return (
        hist.groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def reading_lag_days() -> Column:
    """Whole days from the read date to the UTC calendar date of posting."""
    return whole_days_between(F.col("read_date"), utc_date("posted_at"))


def late_readings(hist: DataFrame, days: int = LATE_READING_DAYS) -> DataFrame:
    """Readings posted more than ``days`` days after they were read, repeats kept."""
    return (
        hist.where(F.col("read_date").isNotNull())
        .select(*READING_COLUMNS, reading_lag_days().alias("lag_days"))
        .where(F.col("lag_days") > days)
    )


def table_profile(df: DataFrame, name: str, key: str | None) -> DataFrame:
    """One row: rows, rows with a null key, rows with a repeated key, repeated rows.

    The table is aggregated once to its distinct rows with their copy
    counts; the key figures are then taken from that much smaller result.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = [
        F.sum("_copies").cast("long").alias("rows"),
        F.sum(F.col("_copies") - 1).cast("long").alias("repeated_rows"),
    ]
    if key is None:
        return copies.agg(*totals).select(
            F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
            F.lit(0).cast("long").alias("null_key_rows"),
            F.lit(0).cast("long").alias("duplicate_key_rows"),
            F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"),
        )
    per_key = copies.groupBy(key).agg(
        F.sum("_copies").alias("_key_rows"), F.sum(F.col("_copies") - 1).alias("_key_repeats")
    )
    return per_key.agg(
        F.sum("_key_rows").cast("long").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_key_rows")).otherwise(0)).cast("long").alias("null_key_rows"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("_key_rows") > 1), F.col("_key_rows")).otherwise(0))
        .cast("long")
        .alias("duplicate_key_rows"),
        F.sum("_key_repeats").cast("long").alias("repeated_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("null_key_rows", F.lit(0)).alias("null_key_rows"),
        F.coalesce("duplicate_key_rows", F.lit(0)).alias("duplicate_key_rows"),
        F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"),
    )


def profile_tables(tables: Tables) -> DataFrame:
    """One profile row per table (see :func:`table_profile`)."""
    profiles = [table_profile(df, name, TABLE_KEYS[name]) for name, df in tables.as_dict().items()]
    result = profiles[0]
    for p in profiles[1:]:
        result = result.unionByName(p)
    return result


def bad_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or held by more than one row."""
    repeated = (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    with_null = df.where(F.col(key).isNull())
    with_repeat = df.join(repeated.select(key), key, "left_semi")
    return with_null.unionByName(with_repeat)


def quarantine_bad_keys(tables: Tables, root: str) -> dict[str, str]:
    """Write each keyed table's null- and repeated-key rows under ``root``.

    Returns the folder written for each table. The tables themselves are
    not changed; downstream reports rely on keys being unique, and the
    quarantine shows which rows break that.
    """
    written = {}
    for name, df in tables.as_dict().items():
        key = TABLE_KEYS[name]
        if key is not None:
            written[name] = publish.publish(bad_key_rows(df, key), root, label=f"quarantine_{name}")
    return written

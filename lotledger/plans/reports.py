"""The three end-to-end reports: billed summary, meter inventory, as-of inventory.

Each report reduces every side to one row per lot first (address, account
choice, meter choice), then joins the sides on ``lot_no``. The per-lot
sides come out of aggregations already hash-partitioned by lot, so the
joins between them add no shuffle beyond one for the lot table; the small
model table is broadcast after a size check. The only global sort is the
final ``orderBy``.

How the three differ:

===================  =======================  ======================  =======================
rule                 billed summary           meter inventory         as-of inventory
===================  =======================  ======================  =======================
a lot needs          an account billed in     an eligible meter       an account in force
                     the period                                       on the date
one row per          billed account and lot   lot                     lot
account shown        newest ACTIVE            ACTIVE first, newest    newest in force, any
                                                                      status
meter shown          valid active, highest    best tier, then         as meter inventory
                     connection id            highest id              (meter optional)
serials dropped      ``-S``                   ``-S``, ``HYDRANT``     as meter inventory
addresses dropped    none                     SEWER, HYDRANT sites    as meter inventory
===================  =======================  ======================  =======================
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.codes import cost_center
from lotledger.functions.text import us_date
from lotledger.operators.accounts import (
    as_date,
    billed_accounts,
    billed_lots,
    lot_account_facts,
    lot_accounts,
    pick_as_of,
    pick_latest_active,
    pick_preferred,
)
from lotledger.operators.addresses import exclude_addresses, filter_address, lot_addresses
from lotledger.operators.meters import attach_model, connection_devices, lot_meter_facts
from lotledger.sources.tables import Tables

BILLED_SUMMARY_COLUMNS: tuple[str, ...] = (
    "lot_no",
    "service_address",
    "city",
    "state",
    "zip_code",
    "first_connection_date",
    "latest_active_account",
    "latest_account_start_date",
    "latest_account_end_date",
    "meter_install_date",
    "meter_serial_number",
    "meter_manufacturer",
    "meter_model",
    "meter_size",
    "meter_type",
)

INVENTORY_COLUMNS: tuple[str, ...] = (
    "cost_center",
    "st_category",
    "lot_no",
    "service_address",
    "city",
    "state",
    "zip_code",
    "first_connection_date",
    "latest_account",
    "latest_account_start_date",
    "latest_account_end_date",
    "meter_install_date",
    "meter_serial_number",
    "meter_manufacturer",
    "meter_model",
    "meter_size",
    "meter_type",
)

# Column headings of the delivered reports, as the business reads them.
DISPLAY_LABELS: dict[str, str] = {
    "cost_center": "Cost Center",
    "st_category": "ST Category",
    "lot_no": "Lot no",
    "service_address": "Service Address",
    "city": "City",
    "state": "State",
    "zip_code": "Zip Code",
    "first_connection_date": "First Connection Date",
    "latest_active_account": "Latest Active Account",
    "latest_account": "Latest Account",
    "latest_account_start_date": "Latest Account Start Date",
    "latest_account_end_date": "Latest Account End Date",
    "meter_install_date": "Meter Install Date",
    "meter_serial_number": "Meter Serial Number",
    "meter_manufacturer": "Meter Manufacturer",
    "meter_model": "Meter Model",
    "meter_size": "Meter Size",
    "meter_type": "Meter Type",
}


def display_labels(columns: tuple[str, ...]) -> dict[str, str]:
    """Headings for a report's columns, in column order."""
    return {c: DISPLAY_LABELS[c] for c in columns}


def _account_columns(shown: str, account_label: str) -> list[Column]:
    return [
        F.col(f"{shown}.account_no").alias(account_label),
        us_date(F.col(f"{shown}.connect_date")).alias("latest_account_start_date"),
        us_date(F.col(f"{shown}.final_date")).alias("latest_account_end_date"),
    ]


def _meter_columns() -> list[Column]:
    return [
        us_date(F.col("meter.install_date")).alias("meter_install_date"),
        F.col("meter.serial_no").alias("meter_serial_number"),
        F.col("manufacturer").alias("meter_manufacturer"),
        F.col("model_no").alias("meter_model"),
        F.col("device_size").alias("meter_size"),
        F.col("meter_type").alias("meter_type"),
    ]


def _with_meter_model(df: DataFrame, meter_struct: str, tables: Tables) -> DataFrame:
    return attach_model(
        df.withColumnRenamed(meter_struct, "meter").withColumn(
            "ub_device_type_id", F.col("meter.ub_device_type_id")
        ),
        tables.ub_device_type,
    )


def _at_address(tables: Tables, service_address: str | None) -> Tables:
    """The tables with only the accounts and connections of the lots at a typed address, if one is given."""
    if not (service_address or "").strip():
        return tables
    lots = filter_address(lot_addresses(tables.lot), service_address).select("lot_no")
    return Tables(
        reader=tables.table,
        ub_master=tables.ub_master.join(lots, "lot_no", "left_semi"),
        ub_meter_con=tables.ub_meter_con.join(lots, "lot_no", "left_semi"),
    )


#: Most copies of a row that one array stands for while rows are repeated.
COPIES_AT_ONCE = 10_000


def _repeated(report: DataFrame, copies: str) -> DataFrame:
    """Each row as often as column ``copies`` says, in place; the column goes."""
    names = [c for c in report.columns if c != copies]
    blocks = F.sequence(F.lit(0), F.floor((F.col(copies) - 1) / COPIES_AT_ONCE).cast("int"))
    in_block = F.least(F.lit(COPIES_AT_ONCE), F.col(copies) - F.col("_block") * COPIES_AT_ONCE).cast("int")
    return (
        report.select("*", F.explode(blocks).alias("_block"))
        .select(*names, F.explode(F.array_repeat(F.lit(True), in_block)).alias("_copy"))
        .select(*names)
    )


def order_by_lot(report: DataFrame) -> DataFrame:
    """Ascending by lot, address, city, state and zip."""
    return report.orderBy("lot_no", "service_address", "city", "state", "zip_code")


def order_by_cost_center(report: DataFrame) -> DataFrame:
    """Ascending by cost center, category, then lot, address, city, state, zip; nulls first."""
    return report.orderBy(
        F.col("cost_center").asc_nulls_first(),
        F.col("st_category").asc_nulls_first(),
        "lot_no",
        "service_address",
        "city",
        "state",
        "zip_code",
    )


def billed_connection_summary(
    tables: Tables,
    reading_year: int,
    reading_period: int,
    service_address: str | None = None,
    *,
    one_row_per_lot: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Lots billed in a reading period with address, first connection, account and meter.

    The population is every distinct (billed account, lot) pair whose lot
    exists, so a lot with k billed accounts appears k times, in identical
    rows; ``one_row_per_lot=True`` gives each lot once. The account shown
    is the lot's newest ACTIVE account, which need not be the billed one;
    the meter is the valid active connection with the highest id. Each lot
    is joined and sorted once; its row is repeated only then.
    """
    tables = _at_address(tables, service_address)
    billed = billed_accounts(tables.ub_meter_hist, reading_year, reading_period)
    population = billed_lots(billed, tables.ub_master).groupBy("lot_no").agg(F.count(F.lit(1)).alias("copies"))
    addresses = filter_address(lot_addresses(tables.lot), service_address)
    accounts = lot_account_facts(lot_accounts(tables.ub_master), {"shown": pick_latest_active()})
    meters = lot_meter_facts(
        connection_devices(tables.ub_meter_con, tables.ub_device), best=False, latest_valid=True
    )
    joined = (
        population.join(addresses, "lot_no", "inner")
        .join(accounts, "lot_no", "left")
        .join(meters, "lot_no", "left")
    )
    report = _with_meter_model(joined, "latest_valid_meter", tables).select(
        "lot_no",
        "service_address",
        "city",
        "state",
        F.col("zip").alias("zip_code"),
        us_date("first_connection_date").alias("first_connection_date"),
        *_account_columns("shown", "latest_active_account"),
        *_meter_columns(),
        "copies",
    )
    if ordered:
        report = order_by_lot(report)
    return report.drop("copies") if one_row_per_lot else _repeated(report, "copies")


def _inventory_select(joined: DataFrame, tables: Tables) -> DataFrame:
    return _with_meter_model(joined, "best_meter", tables).select(
        cost_center(F.col("shown.billing_cycle")).alias("cost_center"),
        "st_category",
        "lot_no",
        "service_address",
        "city",
        "state",
        F.col("zip").alias("zip_code"),
        us_date("first_connection_date").alias("first_connection_date"),
        *_account_columns("shown", "latest_account"),
        *_meter_columns(),
    )


def inventory_addresses(tables: Tables, service_address: str | None = None) -> DataFrame:
    """Lot addresses an inventory may show: typed-address match, no sewer or hydrant site."""
    return exclude_addresses(filter_address(lot_addresses(tables.lot), service_address))


def meter_inventory(
    tables: Tables, service_address: str | None = None, *, ordered: bool = True
) -> DataFrame:
    """Every lot with an eligible meter, with cost center, address, account and meter.

    The account shown is the lot's newest ACTIVE account, or else its
    newest account of any status; its billing cycle gives the cost center.
    """
    tables = _at_address(tables, service_address)
    accounts = lot_account_facts(lot_accounts(tables.ub_master), {"shown": pick_preferred()})
    meters = lot_meter_facts(connection_devices(tables.ub_meter_con, tables.ub_device), best=True)
    joined = (
        inventory_addresses(tables, service_address)
        .join(meters.where(F.col("best_meter").isNotNull()), "lot_no", "inner")
        .join(accounts, "lot_no", "left")
    )
    report = _inventory_select(joined, tables)
    return order_by_cost_center(report) if ordered else report


def meter_inventory_as_of(
    tables: Tables,
    as_of: dt.date | str | Column | None = None,
    service_address: str | None = None,
    *,
    ordered: bool = True,
) -> DataFrame:
    """Lots with an account in force on ``as_of`` (today when None), with meter if any.

    The account shown is the newest account in force on the date, whatever
    its status. Meters and the first connection date ignore the date: a
    past date does not rewind the meter history.
    """
    tables = _at_address(tables, service_address)
    accounts = lot_account_facts(lot_accounts(tables.ub_master), {"shown": pick_as_of(as_date(as_of))})
    meters = lot_meter_facts(connection_devices(tables.ub_meter_con, tables.ub_device), best=True)
    joined = (
        inventory_addresses(tables, service_address)
        .join(accounts.where(F.col("shown").isNotNull()), "lot_no", "inner")
        .join(meters, "lot_no", "left")
    )
    report = _inventory_select(joined, tables)
    return order_by_cost_center(report) if ordered else report


def report_step(tables: Tables, report: str, step: str, **params) -> DataFrame:
    """One named intermediate step of a report, for troubleshooting.

    ``report`` is ``billed``, ``inventory`` or ``as_of``; ``step`` names a
    stage such as ``addresses``, ``accounts`` or ``meters``. The returned
    DataFrame is the same lazy plan the report itself uses.
    """
    address = params.get("service_address")
    con_devices = connection_devices(tables.ub_meter_con, tables.ub_device)
    accounts = lot_accounts(tables.ub_master)
    steps = {
        ("billed", "billed_accounts"): lambda: billed_accounts(
            tables.ub_meter_hist, params["reading_year"], params["reading_period"]
        ),
        ("billed", "billed_lots"): lambda: billed_lots(
            billed_accounts(tables.ub_meter_hist, params["reading_year"], params["reading_period"]),
            tables.ub_master,
        ),
        ("billed", "addresses"): lambda: filter_address(lot_addresses(tables.lot), address),
        ("billed", "accounts"): lambda: lot_account_facts(accounts, {"shown": pick_latest_active()}),
        ("billed", "meters"): lambda: lot_meter_facts(con_devices, best=False, latest_valid=True),
        ("inventory", "addresses"): lambda: inventory_addresses(tables, address),
        ("inventory", "accounts"): lambda: lot_account_facts(accounts, {"shown": pick_preferred()}),
        ("inventory", "meters"): lambda: lot_meter_facts(con_devices, best=True),
        ("as_of", "addresses"): lambda: inventory_addresses(tables, address),
        ("as_of", "accounts"): lambda: lot_account_facts(
            accounts, {"shown": pick_as_of(as_date(params.get("as_of")))}
        ),
        ("as_of", "meters"): lambda: lot_meter_facts(con_devices, best=True),
    }
    if (report, step) not in steps:
        known = ", ".join(f"{r}/{s}" for r, s in steps)
        raise ValueError(f"unknown report step {report}/{step}; known: {known}")
    if report == "billed" and step in ("billed_accounts", "billed_lots"):
        missing = [name for name in ("reading_year", "reading_period") if name not in params]
        if missing:
            raise ValueError(f"report step {report}/{step} needs {' and '.join(missing)}")
    return steps[report, step]()

"""Rollups and exception lists built on the three reports.

Rollups take the unsorted report plans, so no sort is paid for rows that
are only counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.accounts import (
    as_date,
    billed_accounts,
    billed_lots,
    lot_account_facts,
    lot_accounts,
    pick_as_of,
)
from lotledger.operators.meters import connection_devices, latest_valid_meter
from lotledger.plans.reports import (
    billed_connection_summary,
    inventory_addresses,
    meter_inventory,
    meter_inventory_as_of,
)
from lotledger.sources.tables import Tables


def inventory_counts_by_cost_center(tables: Tables) -> DataFrame:
    """Inventoried metered lots per cost center and category as stored."""
    return (
        meter_inventory(tables, ordered=False)
        .groupBy("cost_center", "st_category")
        .agg(F.count(F.lit(1)).alias("lots"))
    )


def meter_counts_by_model(tables: Tables) -> DataFrame:
    """Inventoried metered lots per meter manufacturer, model, size and type."""
    return (
        meter_inventory(tables, ordered=False)
        .groupBy("meter_manufacturer", "meter_model", "meter_size", "meter_type")
        .agg(F.count(F.lit(1)).alias("lots"))
    )


def lots_without_meter(tables: Tables, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Lots with an account in force on ``as_of`` but no eligible meter."""
    return (
        meter_inventory_as_of(tables, as_of, ordered=False)
        .where(F.col("meter_install_date").isNull())
        .select("lot_no", "service_address", "latest_account", "cost_center")
    )


def meters_without_account(tables: Tables) -> DataFrame:
    """Inventoried metered lots that no account record names."""
    return (
        meter_inventory(tables, ordered=False)
        .join(tables.ub_master.select("lot_no"), "lot_no", "left_anti")
        .select("lot_no", "service_address", "meter_install_date", "meter_serial_number")
    )


def billed_lots_without_valid_meter(tables: Tables, reading_year: int, reading_period: int) -> DataFrame:
    """Lots billed in the period that have no valid active meter."""
    valid = latest_valid_meter(connection_devices(tables.ub_meter_con, tables.ub_device)).select("lot_no")
    return (
        billed_connection_summary(tables, reading_year, reading_period, one_row_per_lot=True, ordered=False)
        .join(valid, "lot_no", "left_anti")
        .select("lot_no", "service_address", "latest_active_account")
    )


def unbilled_metered_lots(
    tables: Tables, reading_year: int, reading_period: int, as_of: dt.date | str | Column | None = None
) -> DataFrame:
    """Lots in force on ``as_of`` with an eligible meter, yet billed to nobody in the period.

    Reconciles the as-of inventory with the billed summary: a lot on this
    list has a meter and an account in force, but no account recorded on
    it had a billed reading in the reading year and period, so a read or a
    bill may have been missed. Only lot numbers of the billed side are
    shuffled against the inventory.
    """
    billed = billed_lots(billed_accounts(tables.ub_meter_hist, reading_year, reading_period), tables.ub_master)
    return (
        meter_inventory_as_of(tables, as_of, ordered=False)
        .where(F.col("meter_install_date").isNotNull())
        .join(billed.select("lot_no"), "lot_no", "left_anti")
        .select("lot_no", "service_address", "latest_account", "cost_center", "meter_serial_number")
    )


def inventory_change_between_dates(
    tables: Tables, first: dt.date | str | Column, second: dt.date | str | Column
) -> DataFrame:
    """Lots whose as-of inventory row appears, disappears or changes account between two dates.

    Both dates' account choices come out of one aggregation of the account
    table; membership needs the lot and its address as in the as-of
    inventory (the meter is optional there, so it cannot change membership).
    """
    accounts = lot_account_facts(
        lot_accounts(tables.ub_master),
        {"at1": pick_as_of(as_date(first)), "at2": pick_as_of(as_date(second))},
        first_connection=False,
    ).where(F.col("at1").isNotNull() | F.col("at2").isNotNull())
    joined = inventory_addresses(tables).select("lot_no").join(accounts, "lot_no", "inner")
    a1, a2 = F.col("at1.account_no"), F.col("at2.account_no")
    change = (
        F.when(F.col("at1").isNull(), F.lit("ADDED"))
        .when(F.col("at2").isNull(), F.lit("DROPPED"))
        .when(~a1.eqNullSafe(a2), F.lit("ACCOUNT_CHANGED"))
    )
    return (
        joined.select("lot_no", change.alias("change"), a1.alias("account_d1"), a2.alias("account_d2"))
        .where(F.col("change").isNotNull())
    )

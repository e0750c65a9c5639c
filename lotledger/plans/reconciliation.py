"""Why the three reports list different lots, and where they disagree about one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import contains_none
from lotledger.operators.addresses import EXCLUDED_ADDRESS_FRAGMENTS, lot_addresses
from lotledger.plans import reports
from lotledger.sources.tables import Tables


def _shown(report: DataFrame, account: str, name: str) -> DataFrame:
    """Per listed lot: the account and serial number that the report shows, as struct ``name``."""
    shown = F.struct(F.col(account).alias("account"), F.col("meter_serial_number").alias("serial"))
    return report.select("lot_no", shown.alias(name))


def _different(field: str) -> Column:
    """How many different values of ``field`` the reports listing a lot show; a missing value is one too."""
    values = [F.when(F.col(r).isNotNull(), F.struct(F.col(f"{r}.{field}"))) for r in ("billed", "inventory", "as_of")]
    return F.size(F.array_distinct(F.array_compact(F.array(*values))))


def report_reconciliation(tables: Tables, reading_year: int, reading_period: int, as_of: dt.date | str) -> DataFrame:
    """Per lot: which reports list it, why the others do not, and how many accounts and meters they show for it.

    The reports themselves are run and joined by lot, so the answer always
    follows their rules. A reason is the first that applies: ``NO_ACCOUNT`` or
    ``NOT_BILLED`` for the billed summary, ``EXCLUDED_SITE`` (a sewer or hydrant
    address) or ``NO_METER`` for the inventory, ``EXCLUDED_SITE`` or
    ``NOT_IN_FORCE`` for the inventory of a date.
    """
    billed = reports.billed_connection_summary(tables, reading_year, reading_period, one_row_per_lot=True, ordered=False)
    inventory = reports.meter_inventory(tables, ordered=False)
    in_force = reports.meter_inventory_as_of(tables, as_of, ordered=False)
    held = tables.ub_master.select("lot_no").distinct().withColumn("has_account", F.lit(True))
    lots = (
        lot_addresses(tables.lot)
        .select("lot_no", (~contains_none("service_address", EXCLUDED_ADDRESS_FRAGMENTS)).alias("excluded"))
        .join(held, "lot_no", "left")
        .join(_shown(billed, "latest_active_account", "billed"), "lot_no", "left")
        .join(_shown(inventory, "latest_account", "inventory"), "lot_no", "left")
        .join(_shown(in_force, "latest_account", "as_of"), "lot_no", "left")
    )

    def reason(report: str, first: Column, name: str, otherwise: str) -> Column:
        return F.when(F.col(report).isNull(), F.when(first, name).otherwise(otherwise))

    return lots.select(
        "lot_no",
        F.col("billed").isNotNull().alias("in_billed"),
        F.col("inventory").isNotNull().alias("in_inventory"),
        F.col("as_of").isNotNull().alias("in_as_of"),
        reason("billed", F.col("has_account").isNull(), "NO_ACCOUNT", "NOT_BILLED").alias("billed_reason"),
        reason("inventory", F.col("excluded"), "EXCLUDED_SITE", "NO_METER").alias("inventory_reason"),
        reason("as_of", F.col("excluded"), "EXCLUDED_SITE", "NOT_IN_FORCE").alias("as_of_reason"),
        _different("account").alias("accounts_shown"),
        _different("serial").alias("serials_shown"),
    )

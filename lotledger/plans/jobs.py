"""Ready-to-run jobs: each takes a Spark session and the folder holding the tables.

Every job reads the six tables from ``location`` (see
:func:`lotledger.sources.load_tables`), runs one report, operator or check
with the business defaults below, and returns a lazy DataFrame with the
job's published columns. Jobs that write (report delivery, partitioned
readings, quarantines) publish under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import cost_center as cost_center_of
from lotledger.functions.codes import meter_tier as meter_tier_of
from lotledger.functions.codes import status_priority as status_priority_of
from lotledger.functions.text import account_number as account_number_of
from lotledger.functions.text import service_address as service_address_of
from lotledger.functions.text import us_date as us_date_of
from lotledger.operators import accounts, addresses, consumption, graph, history, intervals, meters, quality, stats
from lotledger.operators import forecast, levels, posting, replacements, screening, spans, survival, throughput, usage
from lotledger.operators import similar_addresses as address_pairs
from lotledger.plans import reconciliation, reports, rollups
from lotledger.sources import publish, sinks
from lotledger.sources import tables as source_tables
from lotledger.sources.tables import Tables
from lotledger.sources.workspace import job_root, stored

# Business defaults: the reading period of the billed summary, the date of
# the as-of inventory, and the two dates the change report compares.
READING_YEAR = 2026
READING_PERIOD = 2
AS_OF = dt.date(2026, 4, 1)
CHANGE_FROM = dt.date(2026, 1, 1)
CHANGE_TO = dt.date(2026, 4, 1)

# The master-metered complex, a typed address that names a real lot.
SAMPLE_ADDRESS = " 2200 n harbor view blvd master metered complex bayton ca 95001 "

# First day of the reading period whose missing readings are estimated.
PERIOD_START = dt.date(2026, 2, 1)

# First of the twelve reading periods whose billed consumption is forecast.
FORECAST_YEAR = 2025
FORECAST_PERIOD = 3

# Span of the monthly in-force counts: the months the readings cover.
MONTHLY_FROM = dt.date(2019, 1, 1)
MONTHLY_TO = dt.date(2026, 6, 1)


def _t(spark: SparkSession, location: str) -> Tables:
    return source_tables.load_tables(spark, location)


# Addresses


def lot_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: category, one-line service address, city, state and zip."""
    return addresses.lot_addresses(_t(spark, location).lot).drop("address_key")


def lot_address_keys(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: the normalised full-address key a typed address is matched on."""
    return addresses.lot_addresses(_t(spark, location).lot).select("lot_no", "address_key")


def service_address(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: the one-line service address built from its parts."""
    lot = _t(spark, location).lot
    return lot.select(
        "lot_no",
        service_address_of("street_number", "street_directional", "street_name", "addr_2").alias("service_address"),
    )


def filter_address(spark: SparkSession, location: str, address: str | None = SAMPLE_ADDRESS) -> DataFrame:
    """Lots whose full address matches a typed address."""
    found = addresses.filter_address(addresses.lot_addresses(_t(spark, location).lot), address)
    return found.select("lot_no", "service_address")


def exclude_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Lots whose street address names neither a sewer nor a hydrant site."""
    kept = addresses.exclude_addresses(addresses.lot_addresses(_t(spark, location).lot))
    return kept.select("lot_no", "service_address")


def duplicate_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Full addresses shared by more than one lot."""
    return quality.duplicate_addresses(_t(spark, location).lot)


# Accounts


def account_number(spark: SparkSession, location: str) -> DataFrame:
    """Per account: its ``xxxxxx-xxx`` account number."""
    master = _t(spark, location).ub_master
    return master.select("ub_master_id", account_number_of("cust_no", "cust_sequence").alias("account_no"))


def us_date(spark: SparkSession, location: str) -> DataFrame:
    """Per account: its connect and final dates as ``MM/dd/yyyy`` text, as the reports print them."""
    master = _t(spark, location).ub_master
    return master.select(
        "ub_master_id",
        us_date_of("connect_date").alias("connect_date_text"),
        us_date_of("final_date").alias("final_date_text"),
    )


def lot_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Accounts attached to a lot, with account numbers."""
    return accounts.lot_accounts(_t(spark, location).ub_master)


def active_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Accounts on a lot whose status says ACTIVE, whatever their dates."""
    active = accounts.active_accounts(accounts.lot_accounts(_t(spark, location).ub_master))
    return active.select("ub_master_id", "lot_no", "account_no", "billing_cycle", "connect_date", "final_date")


def accounts_in_force(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Accounts on a lot in force on the date, any status."""
    found = accounts.accounts_in_force(accounts.lot_accounts(_t(spark, location).ub_master), as_of)
    return found.select(
        "ub_master_id", "lot_no", "account_no", "acct_status", "billing_cycle", "connect_date", "final_date"
    )


def status_priority(spark: SparkSession, location: str) -> DataFrame:
    """Per account: 0 when ACTIVE, else 1."""
    master = _t(spark, location).ub_master
    return master.select("ub_master_id", status_priority_of("acct_status").alias("status_priority"))


def cost_center(spark: SparkSession, location: str) -> DataFrame:
    """Per account: the cost center of its billing cycle."""
    master = _t(spark, location).ub_master
    return master.select("ub_master_id", "billing_cycle", cost_center_of("billing_cycle").alias("cost_center"))


def first_connection(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: earliest connect date of any account."""
    return accounts.first_connection(_t(spark, location).ub_master)


def active_account_count(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: number of ACTIVE accounts."""
    return accounts.active_account_count(accounts.lot_accounts(_t(spark, location).ub_master))


def active_account_list(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: ACTIVE account numbers as one sorted, comma-separated text."""
    return accounts.active_account_list(accounts.lot_accounts(_t(spark, location).ub_master))


def latest_active_account(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: its newest ACTIVE account."""
    return accounts.latest_active_account(accounts.lot_accounts(_t(spark, location).ub_master))


def preferred_account(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: newest ACTIVE account, else newest of any status."""
    return accounts.preferred_account(accounts.lot_accounts(_t(spark, location).ub_master))


def account_as_of(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per lot: the newest account in force on the date."""
    return accounts.account_as_of(accounts.lot_accounts(_t(spark, location).ub_master), as_of)


def account_tenancy_order(spark: SparkSession, location: str) -> DataFrame:
    """Per account on a lot: its place in the lot's sequence of tenancies."""
    return accounts.account_tenancy_order(_t(spark, location).ub_master)


def duplicate_account_keys(spark: SparkSession, location: str) -> DataFrame:
    """Customer number and sequence pairs held by several account records."""
    return quality.duplicate_account_keys(_t(spark, location).ub_master)


def orphan_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Accounts naming a lot that does not exist."""
    t = _t(spark, location)
    return quality.orphan_accounts(t.ub_master, t.lot)


def invalid_account_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Accounts that end before they start."""
    return quality.invalid_account_intervals(_t(spark, location).ub_master)


def status_date_conflicts(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Accounts whose status word and dates disagree on the date."""
    return quality.status_date_conflicts(_t(spark, location).ub_master, as_of)


def overlapping_tenancies(spark: SparkSession, location: str) -> DataFrame:
    """Accounts whose service interval overlaps another's on the same lot."""
    return intervals.overlapping_tenancies(_t(spark, location).ub_master)


def in_force_counts_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Per month start over the reading span: lots with an account in force, by cost center."""
    return intervals.in_force_counts_monthly(_t(spark, location).ub_master, MONTHLY_FROM, MONTHLY_TO)


# Readings and billing


def billed_readings(spark: SparkSession, location: str) -> DataFrame:
    """Billed readings of the reading period."""
    return accounts.billed_readings(_t(spark, location).ub_meter_hist, READING_YEAR, READING_PERIOD)


def billed_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Distinct accounts billed in the reading period."""
    return accounts.billed_accounts(_t(spark, location).ub_meter_hist, READING_YEAR, READING_PERIOD)


def resolve_account_lots(spark: SparkSession, location: str) -> DataFrame:
    """Every account-master row with a lot for each account billed in the period."""
    t = _t(spark, location)
    billed = accounts.billed_accounts(t.ub_meter_hist, READING_YEAR, READING_PERIOD)
    return accounts.resolve_account_lots(billed, t.ub_master).select(
        "ub_master_id", "cust_no", "cust_sequence", "lot_no"
    )


def billed_lots(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (billed account, lot) pairs of the period."""
    t = _t(spark, location)
    billed = accounts.billed_accounts(t.ub_meter_hist, READING_YEAR, READING_PERIOD)
    return accounts.billed_lots(billed, t.ub_master)


def restrict_to_lots(spark: SparkSession, location: str) -> DataFrame:
    """Accounts on lots billed in the period, each once."""
    t = _t(spark, location)
    billed = accounts.billed_accounts(t.ub_meter_hist, READING_YEAR, READING_PERIOD)
    lots = accounts.billed_lots(billed, t.ub_master)
    on_lots = t.ub_master.where(F.col("lot_no").isNotNull())
    return accounts.restrict_to_lots(on_lots, lots).select(
        "ub_master_id", "lot_no", "acct_status", "connect_date", "final_date"
    )


def first_connection_billed_lots(spark: SparkSession, location: str) -> DataFrame:
    """First connection date of the lots billed in the period only."""
    t = _t(spark, location)
    billed = accounts.billed_accounts(t.ub_meter_hist, READING_YEAR, READING_PERIOD)
    lots = accounts.billed_lots(billed, t.ub_master)
    return accounts.restrict_to_lots(accounts.first_connection(t.ub_master), lots)


def unmatched_readings(spark: SparkSession, location: str) -> DataFrame:
    """Accounts with readings but no account-master record."""
    t = _t(spark, location)
    return quality.unmatched_readings(t.ub_meter_hist, t.ub_master)


def readings_outside_tenancy(spark: SparkSession, location: str) -> DataFrame:
    """Accounts read on days outside their own service intervals."""
    t = _t(spark, location)
    return intervals.readings_outside_tenancy(t.ub_meter_hist, t.ub_master)


def billed_lots_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Every period's billed lots with their number of billed accounts."""
    t = _t(spark, location)
    return stats.billed_lots_by_period(t.ub_meter_hist, t.ub_master)


def meter_count_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Per period: billed reading rows, billed accounts and billed lots."""
    t = _t(spark, location)
    return stats.meter_count_by_period(t.ub_meter_hist, t.ub_master)


def billed_consumption_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Per period: billed rows, accounts and consumption."""
    return consumption.billed_consumption_by_period(_t(spark, location).ub_meter_hist)


def consumption_spikes(spark: SparkSession, location: str) -> DataFrame:
    """Account periods whose billed consumption jumps above the account's recent median."""
    return consumption.consumption_spikes(_t(spark, location).ub_meter_hist)


def approx_billed_accounts_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Per period: a sketched count of distinct billed accounts."""
    return stats.approx_billed_accounts_by_period(_t(spark, location).ub_meter_hist)


def approx_read_lag_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per reading year: sketched median and 95th percentile of posting lag."""
    return stats.approx_read_lag_quantiles(_t(spark, location).ub_meter_hist)


def top_read_accounts(spark: SparkSession, location: str) -> DataFrame:
    """The twenty accounts with the most reading rows."""
    return stats.top_read_accounts(_t(spark, location).ub_meter_hist, 20)


def reading_dedup(spark: SparkSession, location: str) -> DataFrame:
    """The reading history without exact repeats, written as a table and read back."""
    root = job_root(spark, "reading_dedup")
    deduped = quality.reading_dedup(_t(spark, location).ub_meter_hist)
    publish.publish(deduped, root, label="readings")
    return publish.read_latest(spark, root, label="readings")


def duplicate_readings(spark: SparkSession, location: str) -> DataFrame:
    """Reading rows that occur more than once, with their copies."""
    return quality.duplicate_readings(_t(spark, location).ub_meter_hist)


def late_readings(spark: SparkSession, location: str) -> DataFrame:
    """Readings posted more than 30 days after they were read."""
    return quality.late_readings(_t(spark, location).ub_meter_hist)


def readings_partitioned_store(spark: SparkSession, location: str) -> DataFrame:
    """The reading history rewritten partitioned by year and period, read back."""
    root = job_root(spark, "readings_partitioned_store")
    sinks.store_readings_partitioned(_t(spark, location).ub_meter_hist, root)
    return sinks.read_partitioned_readings(spark, root)


# Meters


def meter_tier(spark: SparkSession, location: str) -> DataFrame:
    """Per connection with an id: its preference tier."""
    con = _t(spark, location).ub_meter_con
    return con.where(F.col("ub_meter_con_id").isNotNull()).select(
        "ub_meter_con_id", "lot_no", meter_tier_of("remove_date", "con_status").alias("meter_tier")
    )


def connections_with_keys(spark: SparkSession, location: str) -> DataFrame:
    """Connections carrying both a connection id and a lot."""
    return meters.connections_with_keys(_t(spark, location).ub_meter_con)


def connection_devices(spark: SparkSession, location: str) -> DataFrame:
    """Connections with their device's serial, model and active flag."""
    t = _t(spark, location)
    return meters.connection_devices(t.ub_meter_con, t.ub_device)


def exclude_serials(spark: SparkSession, location: str) -> DataFrame:
    """Devices whose serial marks neither a sewer nor a hydrant meter."""
    return meters.exclude_serials(_t(spark, location).ub_device)


def valid_active_meters(spark: SparkSession, location: str) -> DataFrame:
    """Connections that count as valid active meters for the billed summary."""
    t = _t(spark, location)
    valid = meters.valid_active_meters(meters.connection_devices(t.ub_meter_con, t.ub_device))
    return valid.select("ub_meter_con_id", "lot_no", "ub_device_id", "install_date", "serial_no")


def attach_meter_details(spark: SparkSession, location: str) -> DataFrame:
    """Every connection with serial and model details."""
    t = _t(spark, location)
    return meters.attach_meter_details(t.ub_meter_con, t.ub_device, t.ub_device_type)


def ranked_meters(spark: SparkSession, location: str) -> DataFrame:
    """Eligible connections numbered within their lot by tier, then highest id."""
    t = _t(spark, location)
    ranked = meters.ranked_meters(meters.connection_devices(t.ub_meter_con, t.ub_device))
    return ranked.select("ub_meter_con_id", "lot_no", "ub_device_id", "install_date", "meter_tier", "rn")


def best_meter(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: its best eligible connection."""
    t = _t(spark, location)
    best = meters.best_meter(meters.connection_devices(t.ub_meter_con, t.ub_device))
    return best.select("lot_no", "ub_meter_con_id", "ub_device_id", "install_date", "meter_tier")


def latest_valid_meter(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: its valid active connection with the highest id."""
    t = _t(spark, location)
    latest = meters.latest_valid_meter(meters.connection_devices(t.ub_meter_con, t.ub_device))
    return latest.select("lot_no", "ub_meter_con_id", "ub_device_id", "install_date", "serial_no")


def orphan_connections(spark: SparkSession, location: str) -> DataFrame:
    """Connections naming a lot or device that does not exist."""
    t = _t(spark, location)
    return quality.orphan_connections(t.ub_meter_con, t.lot, t.ub_device)


def orphan_devices(spark: SparkSession, location: str) -> DataFrame:
    """Devices naming a meter model that does not exist."""
    t = _t(spark, location)
    return quality.orphan_devices(t.ub_device, t.ub_device_type)


def invalid_meter_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Connections removed before they were installed."""
    return quality.invalid_meter_intervals(_t(spark, location).ub_meter_con)


def devices_on_several_lots(spark: SparkSession, location: str) -> DataFrame:
    """Devices recorded as installed on more than one connection."""
    return quality.devices_on_several_lots(_t(spark, location).ub_meter_con)


def meter_installs_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Per calendar year: connections installed and removed."""
    return stats.meter_installs_by_year(_t(spark, location).ub_meter_con)


def meter_age_profile(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Meters in service by type and whole years of age."""
    t = _t(spark, location)
    best = meters.best_meter(meters.connection_devices(t.ub_meter_con, t.ub_device))
    return stats.meter_age_profile(best, t.ub_device_type, as_of)


def lot_device_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Lots linked through devices that moved between them."""
    return graph.lot_device_clusters(_t(spark, location).ub_meter_con)


def address_entity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Lots that are probably one place: same address or shared customer number."""
    t = _t(spark, location)
    return graph.address_entity_clusters(t.lot, t.ub_master)


# Reports


def _delivered(spark: SparkSession, name: str, report: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Deliver a report under its business headings; return the delivered rows, in order, by column name."""
    labels = reports.display_labels(columns)
    delivery = sinks.write_report(sinks.label_columns(report, labels), job_root(spark, name))
    names = {label: column for column, label in labels.items()}
    return sinks.label_columns(sinks.read_in_order(spark, delivery.parquet_path), names)


def _checked(spark: SparkSession, location: str) -> Tables:
    """The six tables, each one's schema checked now, whether the report uses it or not."""
    t = _t(spark, location)
    t.as_dict()
    return t


def billed_connection_summary(spark: SparkSession, location: str) -> DataFrame:
    """Billed summary for the reading period: one row per billed account and lot."""
    report = reports.billed_connection_summary(_checked(spark, location), READING_YEAR, READING_PERIOD)
    return _delivered(spark, "billed_connection_summary", report, reports.BILLED_SUMMARY_COLUMNS)


def billed_connection_summary_per_lot(spark: SparkSession, location: str) -> DataFrame:
    """Billed summary with one row per billed lot."""
    report = reports.billed_connection_summary(
        _checked(spark, location), READING_YEAR, READING_PERIOD, one_row_per_lot=True
    )
    return _delivered(spark, "billed_connection_summary_per_lot", report, reports.BILLED_SUMMARY_COLUMNS)


def billed_connection_summary_for_address(
    spark: SparkSession, location: str, address: str | None = SAMPLE_ADDRESS
) -> DataFrame:
    """Billed summary for one typed service address."""
    return reports.billed_connection_summary(_t(spark, location), READING_YEAR, READING_PERIOD, address)


def meter_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Meter inventory of every lot with an eligible meter."""
    report = reports.meter_inventory(_checked(spark, location))
    return _delivered(spark, "meter_inventory", report, reports.INVENTORY_COLUMNS)


def meter_inventory_for_address(
    spark: SparkSession, location: str, address: str | None = SAMPLE_ADDRESS
) -> DataFrame:
    """Meter inventory for one typed service address."""
    return reports.meter_inventory(_t(spark, location), address)


def meter_inventory_as_of(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Inventory of lots with an account in force on the date."""
    report = reports.meter_inventory_as_of(_checked(spark, location), as_of)
    return _delivered(spark, "meter_inventory_as_of", report, reports.INVENTORY_COLUMNS)


def meter_inventory_as_of_for_address(
    spark: SparkSession, location: str, as_of: dt.date = AS_OF, address: str | None = SAMPLE_ADDRESS
) -> DataFrame:
    """As-of inventory for one typed service address."""
    return reports.meter_inventory_as_of(_t(spark, location), as_of, address)


def write_report(spark: SparkSession, location: str) -> DataFrame:
    """Deliver the meter inventory (Parquet, plus a labelled CSV copy) and read it back."""
    root = job_root(spark, "write_report")
    report = reports.meter_inventory(_t(spark, location))
    sinks.write_report(
        report, root, csv_copy=True, csv_labels=reports.display_labels(reports.INVENTORY_COLUMNS)
    )
    return sinks.read_report(spark, root)


def label_columns(spark: SparkSession, location: str) -> DataFrame:
    """The meter inventory under the column headings the business reads."""
    report = reports.meter_inventory(_t(spark, location))
    return sinks.label_columns(report, reports.display_labels(reports.INVENTORY_COLUMNS))


def report_step(spark: SparkSession, location: str) -> DataFrame:
    """The billed summary's account step: per lot, first connection and newest ACTIVE account."""
    step = reports.report_step(_t(spark, location), "billed", "accounts")
    return step.select(
        "lot_no",
        "first_connection_date",
        F.col("shown.account_no").alias("latest_active_account"),
        F.col("shown.connect_date").alias("latest_account_start_date"),
        F.col("shown.final_date").alias("latest_account_end_date"),
    )


def load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Per table: rows, null keys, repeated keys and repeated rows; bad-key rows quarantined."""
    t = _t(spark, location)
    quality.quarantine_bad_keys(t, job_root(spark, "load_tables"))
    return quality.profile_tables(t)


# Rollups


def inventory_counts_by_cost_center(spark: SparkSession, location: str) -> DataFrame:
    """Inventoried lots per cost center and category."""
    return rollups.inventory_counts_by_cost_center(_t(spark, location))


def meter_counts_by_model(spark: SparkSession, location: str) -> DataFrame:
    """Inventoried lots per meter manufacturer, model, size and type."""
    return rollups.meter_counts_by_model(_t(spark, location))


def lots_without_meter(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Lots with an account in force but no eligible meter."""
    return rollups.lots_without_meter(_t(spark, location), as_of)


def meters_without_account(spark: SparkSession, location: str) -> DataFrame:
    """Metered lots that no account names."""
    return rollups.meters_without_account(_t(spark, location))


def billed_lots_without_valid_meter(spark: SparkSession, location: str) -> DataFrame:
    """Lots billed in the period without a valid active meter."""
    return rollups.billed_lots_without_valid_meter(_t(spark, location), READING_YEAR, READING_PERIOD)


def unbilled_metered_lots(spark: SparkSession, location: str) -> DataFrame:
    """Metered lots in force on the as-of date that nobody was billed for in the reading period."""
    return rollups.unbilled_metered_lots(_t(spark, location), READING_YEAR, READING_PERIOD, AS_OF)


def inventory_change_between_dates(spark: SparkSession, location: str) -> DataFrame:
    """Lots whose as-of inventory membership or account changed between two dates."""
    return rollups.inventory_change_between_dates(_t(spark, location), CHANGE_FROM, CHANGE_TO)


# Histories and consumption


def service_history(spark: SparkSession, location: str) -> DataFrame:
    """Per lot and run of days: the account that held it and the meter that served it."""
    t = _t(spark, location)
    return history.service_history(t.ub_master, t.ub_meter_con, t.ub_device)


def meter_throughput(spark: SparkSession, location: str) -> DataFrame:
    """Per meter: readings and volume measured over its life."""
    t = _t(spark, location)
    return throughput.meter_throughput(t.ub_meter_hist, t.ub_master, t.ub_meter_con, t.ub_device, t.ub_device_type)


def consumption_by_cost_center(spark: SparkSession, location: str) -> DataFrame:
    """Per reading period and cost center: billed accounts and consumption."""
    t = _t(spark, location)
    return usage.consumption_by_cost_center(t.ub_meter_hist, t.ub_master)


def consumption_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """Billed consumption per period and cost center, with marked subtotals."""
    t = _t(spark, location)
    return usage.consumption_subtotals(t.ub_meter_hist, t.ub_master)


def consumption_by_calendar_month(spark: SparkSession, location: str) -> DataFrame:
    """Per calendar month and cost center: water used in that month."""
    t = _t(spark, location)
    return usage.consumption_by_calendar_month(t.ub_meter_hist, t.ub_master)


def estimated_consumption(spark: SparkSession, location: str) -> DataFrame:
    """Per account in force at the start of the reading period: its estimated and its actual use."""
    t = _t(spark, location)
    return usage.estimated_consumption(t.ub_meter_hist, t.ub_master, READING_YEAR, READING_PERIOD, PERIOD_START)


def consumption_level_changes(spark: SparkSession, location: str) -> DataFrame:
    """Per account: when its use most likely moved to a lasting new level, and how sure that is."""
    return levels.consumption_level_changes(_t(spark, location).ub_meter_hist)


def period_totals_as_posted(spark: SparkSession, location: str) -> DataFrame:
    """Per reading period: its billed totals at the end of every month in which readings of it were posted."""
    return posting.period_totals_as_posted(_t(spark, location).ub_meter_hist)


def billed_accounts_any_span(spark: SparkSession, location: str) -> DataFrame:
    """About how many accounts were billed in any span of reading periods, from stored summaries of the periods."""
    root = job_root(spark, "billed_accounts_any_span")
    publish.publish(spans.billed_account_sketches(_t(spark, location).ub_meter_hist), root)
    return spans.billed_accounts_any_span(publish.read_latest(spark, root))


def clean_reading_history(spark: SparkSession, location: str) -> DataFrame:
    """Readings held back for a clerk, with the reasons; the others are published as the clean history."""
    t = _t(spark, location)
    root = job_root(spark, "clean_reading_history")
    screened = stored(screening.screened_readings(t.ub_meter_hist, t.ub_master, t.lot))
    publish.publish(screened.where("size(problems) = 0").select(*t.ub_meter_hist.columns), root, label="accepted")
    publish.publish(screened.where("size(problems) > 0"), root, label="quarantine")
    return publish.read_latest(spark, root, label="quarantine")


def meter_survival_by_model(spark: SparkSession, location: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per meter model and age: the share of meters still in service."""
    t = _t(spark, location)
    return survival.meter_survival_by_model(t.ub_meter_con, t.ub_device, t.ub_device_type, as_of)


def similar_addresses(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: other lots whose address is probably the same place keyed in differently."""
    return address_pairs.similar_addresses(_t(spark, location).lot)


def meter_replacement_effect(spark: SparkSession, location: str) -> DataFrame:
    """Per model of replaced meters: what the same customers' use measured before and after."""
    t = _t(spark, location)
    return replacements.meter_replacement_effect(t.ub_meter_hist, t.ub_master, t.ub_meter_con, t.ub_device, t.ub_device_type)


def consumption_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Per cost center: billed consumption of a year ahead, with the actual figures so far."""
    t = _t(spark, location)
    return forecast.consumption_forecast(t.ub_meter_hist, t.ub_master, FORECAST_YEAR, FORECAST_PERIOD)


def report_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Per lot: which of the three reports list it, why the others do not, and whether they agree."""
    return reconciliation.report_reconciliation(_t(spark, location), READING_YEAR, READING_PERIOD, AS_OF)

"""Delivering reports and rewriting the reading history for fast period reads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.sources import publish
from lotledger.sources.schemas import SCHEMAS
from lotledger.sources.tables import conform

# CSV as most readers expect it (RFC 4180): a header line, quotes doubled
# inside quoted fields, outer spaces kept. An empty string is written as
# "" and a null as an empty field, so the two stay apart in the file.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "encoding": "UTF-8",
}


@dataclass(frozen=True)
class Delivery:
    """Where one delivered report went."""

    parquet_path: str
    csv_path: str | None


def label_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``labels``, in that order, renamed to the labels.

    Labels may contain spaces (``Lot no``); Parquet and CSV both keep them.
    """
    return df.select([F.col(f"`{name}`").alias(label) for name, label in labels.items()])


def write_report(
    df: DataFrame,
    root: str,
    *,
    csv_labels: Mapping[str, str] | None = None,
    csv_copy: bool = False,
) -> Delivery:
    """Deliver ``df`` as a new version of the report under ``root``.

    The Parquet copy keeps names, types and text exactly. With ``csv_copy``
    a CSV copy with a header line is delivered next to it, its columns
    renamed by ``csv_labels`` when given. Readers of the report
    (:func:`read_report`) see only the newest delivery, so a rerun replaces
    the report instead of adding a second copy.
    """
    parquet_path = publish.publish(df, root, label="report")
    csv_path = None
    if csv_copy:
        # Taken from the Parquet copy: the report runs once, and both copies hold the same rows.
        written = read_in_order(df.sparkSession, parquet_path)
        shown = label_columns(written, csv_labels) if csv_labels else written
        csv_path = publish.publish(shown, root, label="report_csv", fmt="csv", options=CSV_OPTIONS)
    return Delivery(parquet_path, csv_path)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest delivered report under ``root``, from its Parquet copy."""
    return publish.read_latest(spark, root, label="report")


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a Parquet folder in the order in which they were written.

    Part files are named in the order of the partitions, so a sorted report
    comes back sorted, however many equal rows it holds.
    """
    return spark.read.parquet(path).orderBy("_metadata.file_name", "_metadata.row_index")


READING_PARTITION_COLUMNS = ("reading_year", "reading_period")


def store_readings_partitioned(readings: DataFrame, root: str) -> str:
    """Rewrite the reading history partitioned by reading year and period.

    The schema is checked before anything is written. Each year and period
    becomes its own folder, so a period report reads one folder instead of
    the whole history. Rows with a null year or period keep their own
    partition. Returns the folder of the new version.
    """
    checked = conform(readings, "ub_meter_hist")
    # Range-partition on the period, then the account and posting time: each
    # period's rows land in a few neighbouring tasks (so each period folder
    # gets few files), while a large period or a hot account is still split
    # over many tasks instead of going to one.
    laid_out = checked.repartitionByRange(*READING_PARTITION_COLUMNS, "cust_no", "cust_sequence", "posted_at")
    return publish.publish(laid_out, root, label="readings", partition_by=READING_PARTITION_COLUMNS)


def read_partitioned_readings(spark: SparkSession, root: str) -> DataFrame:
    """The newest partitioned reading table under ``root``, with declared types."""
    table = publish.read_latest(spark, root, label="readings", schema=SCHEMAS["ub_meter_hist"])
    return table.select(SCHEMAS["ub_meter_hist"].fieldNames())

"""Reading the six tables straight from the billing database over JDBC.

Each table is read by its qualified name (``database.schema.table``). Large
tables are split into parallel range reads on a numeric column, so no
single connection streams a whole table; the bounds only shape the split,
rows outside them are still read by the first and last partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.schemas import TABLE_NAMES
from lotledger.sources.tables import Tables, conform

#: The largest table; never read over a single connection.
READING_HISTORY = "ub_meter_hist"


@dataclass(frozen=True)
class RangeSplit:
    """How to split one table's read into parallel range queries."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


def jdbc_read_options(
    url: str,
    qualified_name: str,
    split: RangeSplit | None = None,
    *,
    fetch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Reader options for one table, including the partitioned-read settings."""
    options = {"url": url, "dbtable": qualified_name, "fetchsize": str(fetch_size)}
    if split is not None:
        options.update(
            partitionColumn=split.column,
            lowerBound=str(split.lower_bound),
            upperBound=str(split.upper_bound),
            numPartitions=str(split.num_partitions),
        )
    options.update(properties or {})
    return options


def load_tables_jdbc(
    spark: SparkSession,
    url: str,
    schema: str,
    partitioning: Mapping[str, RangeSplit] | None = None,
    *,
    properties: Mapping[str, str] | None = None,
) -> Tables:
    """Read the six tables named ``<schema>.<table>`` from the database at ``url``.

    ``partitioning`` maps a table name to its :class:`RangeSplit`; tables not
    named there are read over one connection (suitable for the small
    device and model tables). The reading history must have a split. A table
    is opened, and checked against its declared schema, on first use.
    """
    splits = dict(partitioning or {})
    unknown = sorted(set(splits) - set(TABLE_NAMES))
    if unknown:
        raise ValueError(f"unknown tables in partitioning: {', '.join(unknown)}")
    if READING_HISTORY not in splits:
        raise ValueError(f"{READING_HISTORY} needs a split: one connection would stream the whole reading history")

    def read(name: str) -> DataFrame:
        options = jdbc_read_options(url, f"{schema}.{name}", splits.get(name), properties=properties)
        return conform(spark.read.format("jdbc").options(**options).load(), name)

    return Tables(reader=read)

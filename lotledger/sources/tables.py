"""Reading the six source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


class Tables:
    """The six tables every report reads, as lazy DataFrames.

    Built either from six DataFrames (``Tables(lot=..., ub_master=..., ...)``)
    or from a ``reader`` that opens one table by name. With a reader each
    table is opened on first use only, so a job over two tables never lists
    or checks the files of the other four.
    """

    __slots__ = ("_frames", "_reader")

    def __init__(self, reader: Callable[[str], DataFrame] | None = None, **frames: DataFrame) -> None:
        unknown = sorted(set(frames) - set(TABLE_NAMES))
        if unknown:
            raise TypeError(f"unknown tables: {', '.join(unknown)}")
        missing = sorted(set(TABLE_NAMES) - set(frames))
        if reader is None and missing:
            raise TypeError(f"missing tables: {', '.join(missing)}")
        self._frames: dict[str, DataFrame] = dict(frames)
        self._reader = reader

    def table(self, name: str) -> DataFrame:
        """The DataFrame of table ``name``, opened now if not yet opened."""
        if name not in self._frames:
            if name not in TABLE_NAMES:
                raise KeyError(name)
            self._frames[name] = self._reader(name)
        return self._frames[name]

    @property
    def lot(self) -> DataFrame:
        return self.table("lot")

    @property
    def ub_master(self) -> DataFrame:
        return self.table("ub_master")

    @property
    def ub_meter_hist(self) -> DataFrame:
        return self.table("ub_meter_hist")

    @property
    def ub_meter_con(self) -> DataFrame:
        return self.table("ub_meter_con")

    @property
    def ub_device(self) -> DataFrame:
        return self.table("ub_device")

    @property
    def ub_device_type(self) -> DataFrame:
        return self.table("ub_device_type")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name``.

    Raises :class:`SchemaMismatch` naming every missing column and every
    column stored with another type. Returns exactly the declared columns, in
    declared order.
    """
    declared: StructType = SCHEMAS[name]
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(
        [F.col(stored[f.name.lower()].name).alias(f.name) for f in declared.fields]
    )


def table_path(location: str, name: str) -> str:
    """Where table ``name`` is stored under ``location``: one Parquet file or folder."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table from ``location`` and check it against its schema."""
    return conform(spark.read.parquet(table_path(location, name)), name)


def read_catalog_table(spark: SparkSession, qualified_name: str, name: str) -> DataFrame:
    """Read one table from the session catalog (``catalog.schema.table``)."""
    return conform(spark.table(qualified_name), name)


def load_tables(spark: SparkSession, location: str) -> Tables:
    """The six tables stored under ``location``.

    A table's files are listed and its schema checked when a job first
    uses it; nothing is read beyond Parquet footers until an action runs.
    Column pruning and filter pushdown reach each scan through the plans.
    """
    return Tables(reader=lambda name: read_table(spark, location, name))


def load_catalog_tables(spark: SparkSession, namespace: str) -> Tables:
    """Scan the six tables from a catalog namespace such as ``billing.dbo``."""
    return Tables(reader=lambda name: read_catalog_table(spark, f"{namespace}.{name}", name))

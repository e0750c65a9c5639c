"""Reading the source tables and delivering results."""

from lotledger.sources.jdbc import RangeSplit, jdbc_read_options, load_tables_jdbc
from lotledger.sources.schemas import REQUIRED_COLUMNS, SCHEMAS, TABLE_KEYS, TABLE_NAMES
from lotledger.sources.sinks import (
    Delivery,
    label_columns,
    read_partitioned_readings,
    read_report,
    store_readings_partitioned,
    write_report,
)
from lotledger.sources.tables import (
    SchemaMismatch,
    Tables,
    conform,
    load_catalog_tables,
    load_tables,
    read_table,
    table_path,
)
from lotledger.sources.workspace import job_root, shared_root

__all__ = [
    "REQUIRED_COLUMNS",
    "SCHEMAS",
    "TABLE_KEYS",
    "TABLE_NAMES",
    "Delivery",
    "RangeSplit",
    "SchemaMismatch",
    "Tables",
    "conform",
    "jdbc_read_options",
    "job_root",
    "label_columns",
    "load_catalog_tables",
    "load_tables",
    "load_tables_jdbc",
    "read_partitioned_readings",
    "read_report",
    "read_table",
    "shared_root",
    "store_readings_partitioned",
    "table_path",
    "write_report",
]

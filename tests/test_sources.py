"""Reading tables with declared schemas, JDBC read options, and report delivery."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lotledger.sources import jdbc, sinks
from lotledger.sources.schemas import SCHEMAS
from lotledger.plans import jobs, reports
from lotledger.sources.tables import SchemaMismatch, Tables, conform, load_tables
from lotledger.sources.workspace import job_root


def test_jdbc_options_split_large_tables_only():
    split = jdbc.RangeSplit("ub_master_id", 1, 1_000_000, 64)
    opts = jdbc.jdbc_read_options("jdbc:example://host/db", "billing.dbo.ub_master", split)
    assert opts["dbtable"] == "billing.dbo.ub_master"
    assert (opts["partitionColumn"], opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == (
        "ub_master_id", "1", "1000000", "64")
    plain = jdbc.jdbc_read_options("jdbc:example://host/db", "billing.dbo.ub_device_type")
    assert "partitionColumn" not in plain and plain["fetchsize"] == "10000"


def test_jdbc_refuses_to_read_the_history_over_one_connection(spark):
    split = jdbc.RangeSplit("cust_no", 1, 1_000_000, 64)
    with pytest.raises(ValueError, match="ub_meter_hist needs a split"):
        jdbc.load_tables_jdbc(spark, "jdbc:example://host/db", "billing.dbo", {"ub_master": split})
    with pytest.raises(ValueError, match="unknown tables in partitioning: readings"):
        jdbc.load_tables_jdbc(spark, "jdbc:example://host/db", "billing.dbo", {"readings": split})


def test_conform_rejects_missing_columns_and_every_other_type(spark):
    lot = spark.createDataFrame([(1, "RES", "10", None, "OAK ST", None, "BAYTON", "CA", "09001")],
                                "lot_no bigint, misc_2 string, street_number string, street_directional string, "
                                "street_name string, addr_2 string, city string, state string, zip string")
    assert conform(lot, "lot").columns == lot.columns
    for column, kind in (("lot_no", "int"), ("street_number", "double")):
        with pytest.raises(SchemaMismatch, match=f"column {column} is {kind}"):
            conform(lot.withColumn(column, F.col(column).cast(kind)), "lot")
    with pytest.raises(SchemaMismatch, match="missing column zip"):
        conform(lot.drop("zip"), "lot")
    with pytest.raises(SchemaMismatch, match="column city is int"):
        conform(lot.withColumn("city", F.lit(5)), "lot")


def test_tables_open_only_what_is_used(spark, sf0001, tmp_path):
    opened = []

    def reader(name):
        opened.append(name)
        return spark.createDataFrame([], SCHEMAS[name])

    t = Tables(reader=reader)
    t.lot.count()
    t.lot.count()
    assert opened == ["lot"]
    with pytest.raises(TypeError):
        Tables(lot=spark.createDataFrame([], SCHEMAS["lot"]))
    # A folder holding only some tables still serves jobs over those tables.
    for name in ("lot",):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert load_tables(spark, str(tmp_path)).lot.count() > 0


def test_csv_copy_keeps_blanks_empty_and_null_apart(spark, tmp_path):
    # Made-up rows: padded text, an empty string, a null and a quoted comma must all survive.
    rows = [(1, "  padded  "), (2, ""), (3, None), (4, 'a "b", c')]
    df = spark.createDataFrame(rows, "lot_no bigint, service_address string").coalesce(1)
    root = str(tmp_path / "report")
    delivery = sinks.write_report(
        df, root, csv_copy=True, csv_labels={"lot_no": "Lot no", "service_address": "Service Address"}
    )
    parts = sorted(f for f in os.listdir(delivery.csv_path) if f.endswith(".csv"))
    text = "".join(open(os.path.join(delivery.csv_path, f), encoding="utf-8").read() for f in parts)
    assert text.splitlines() == ["Lot no,Service Address", "1,  padded  ", '2,""', "3,", '4,"a ""b"", c"']
    assert sorted(map(tuple, sinks.read_report(spark, root).collect()), key=repr) == sorted(rows, key=repr)
    sinks.write_report(df, root)
    assert sinks.read_report(spark, root).count() == len(rows)


def test_partitioned_readings_round_trip_with_few_files_per_period(spark, data_dir, tmp_path):
    from lotledger.sources.tables import load_tables

    hist = load_tables(spark, os.path.join(data_dir, "sf0.01")).ub_meter_hist
    root = str(tmp_path / "readings")
    folder = sinks.store_readings_partitioned(hist, root)
    stored = sinks.read_partitioned_readings(spark, root)
    assert stored.exceptAll(hist).count() == 0 and hist.exceptAll(stored).count() == 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for year_dir in os.listdir(folder):
        if not year_dir.startswith("reading_year="):
            continue
        for period_dir in os.listdir(os.path.join(folder, year_dir)):
            files = [f for f in os.listdir(os.path.join(folder, year_dir, period_dir)) if f.endswith(".parquet")]
            # A period's rows sit in neighbouring range partitions, not scattered over all of them.
            assert 1 <= len(files) <= max(2, partitions // 4), (year_dir, period_dir, len(files))


def test_report_step_says_what_is_wrong(spark, sf0001):
    tables = load_tables(spark, sf0001)
    with pytest.raises(ValueError, match="needs reading_year and reading_period"):
        reports.report_step(tables, "billed", "billed_accounts")
    with pytest.raises(ValueError, match="unknown report step billed/nothing"):
        reports.report_step(tables, "billed", "nothing")


def test_reports_deliver_a_labelled_folder_and_return_it_in_order(spark, sf0001):
    tables = load_tables(spark, sf0001)
    for job, columns, report in (
        ("meter_inventory", reports.INVENTORY_COLUMNS, reports.meter_inventory(tables)),
        ("billed_connection_summary", reports.BILLED_SUMMARY_COLUMNS, reports.billed_connection_summary(tables, 2026, 2)),
    ):
        returned = getattr(jobs, job)(spark, sf0001)
        expected = list(map(tuple, report.collect()))
        assert returned.columns == list(columns)
        assert list(map(tuple, returned.collect())) == expected
        delivered = sinks.read_report(spark, job_root(spark, job))
        assert delivered.columns == list(reports.display_labels(columns).values())
        assert sorted(map(tuple, delivered.collect()), key=repr) == sorted(expected, key=repr)


def test_repeated_rows_of_a_lot_keep_their_number_and_place(spark, monkeypatch):
    monkeypatch.setattr(reports, "COPIES_AT_ONCE", 3)
    rows = spark.createDataFrame([(1, 1), (2, 7), (3, 3), (4, 4)], "lot_no bigint, copies bigint").coalesce(1)
    assert [r.lot_no for r in reports._repeated(rows, "copies").collect()] == [1] + [2] * 7 + [3] * 3 + [4] * 4

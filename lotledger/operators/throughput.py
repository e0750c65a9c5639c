"""Volume measured by each meter over its life.

Readings name an account, not a meter. A reading belongs to a meter if exactly
one could have measured it: one device installed on the account's lots on that
day. How many devices a lot had on a day, and which one if it was one, are
running sums over the days on which meters came or went. Lots, accounts and
meters thus never meet pairwise, however many of them share a lot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.accounts import ACCOUNT_KEY
from lotledger.operators.meters import connection_devices, eligible_meters, model_lookup
from lotledger.operators.ranking import task_count


def _presence(con: DataFrame, device: DataFrame) -> DataFrame:
    """Per lot and device, the days on which it measured: ``first`` to before ``after`` (null: still there), none overlapping."""
    spans = (
        eligible_meters(connection_devices(con, device))
        .select(
            "lot_no", "ub_device_id", F.date_add("install_date", 1).alias("first"), F.date_add("remove_date", 1).alias("after")
        )
        .where("after is null or after > first")
        .groupBy("lot_no", "ub_device_id", "first")
        .agg(F.when(F.count("*") == F.count("after"), F.max("after")).alias("after"))
    )
    never = F.lit("9999-12-31").cast("date")
    before = Window.partitionBy("lot_no", "ub_device_id").orderBy("first")
    reached = F.max(F.coalesce("after", never)).over(before.rowsBetween(Window.unboundedPreceding, -1))
    stays = spans.withColumn("fresh", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    stays = stays.withColumn("stay", F.sum("fresh").over(before))
    return stays.groupBy("lot_no", "ub_device_id", "stay").agg(
        F.min("first").alias("first"), F.when(F.count("*") == F.count("after"), F.max("after")).alias("after")
    )


def _single_devices(asked: DataFrame, presence: DataFrame, tasks: int) -> DataFrame:
    """For the ``asked`` lots and days: ``devices`` there, and their id if it is one."""
    one, device = F.lit(1), F.col("ub_device_id").cast("decimal(38,0)")
    events = (
        presence.select("lot_no", F.col("first").alias("read_date"), one.alias("came"), device.alias("ids"))
        .unionByName(
            presence.where("after is not null").select("lot_no", F.col("after").alias("read_date"), (-one).alias("came"), (-device).alias("ids"))
        )
        .unionByName(asked.withColumn("came", F.lit(0)).withColumn("ids", F.lit(0).cast("decimal(38,0)")))
    )
    per_day = events.repartition(tasks, "lot_no", "read_date").groupBy("lot_no", "read_date").agg(
        F.sum("came").alias("came"), F.sum("ids").alias("ids"), F.bool_or(F.col("came") == 0).alias("asked")
    ).repartition(tasks, "lot_no")
    so_far = Window.partitionBy("lot_no").orderBy("read_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select("lot_no", "read_date", "asked", F.sum("came").over(so_far).alias("devices"), F.sum("ids").over(so_far).alias("ids"))
    # The sum of the ids of one device is its id.
    return running.where("asked and devices > 0").select(
        "lot_no", "read_date", "devices", F.when(F.col("devices") == 1, F.col("ids").cast("bigint")).alias("ub_device_id")
    )


def readings_by_device(hist: DataFrame, master: DataFrame, con: DataFrame, device: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per account and read date: its distinct ``readings``, their ``consumption``, and the one device that can have measured them, or null.

    ``tasks`` is the number of parts to deal readings into, by default as many as suit ``hist``.
    """
    tasks, account_day = tasks or task_count(hist), (*ACCOUNT_KEY, "read_date")
    per_day = hist.repartition(tasks, *account_day).distinct().groupBy(*account_day).agg(
        F.count("*").alias("readings"), F.sum("consumption").alias("consumption")
    )
    lots = master.where("lot_no is not null").select(*ACCOUNT_KEY, "lot_no").distinct()
    days = hist.where("read_date is not null").select(*account_day).repartition(tasks, *account_day).distinct()
    asked = days.repartition(tasks, *ACCOUNT_KEY).join(lots, list(ACCOUNT_KEY))
    found = _single_devices(asked.select("lot_no", "read_date"), _presence(con, device), tasks)
    # An account on several lots has one candidate if each lot has the same one, or none.
    same = (F.max("devices") == 1) & (F.min("ub_device_id") == F.max("ub_device_id"))
    on_lots = asked.repartition(tasks, "lot_no", "read_date").join(found, ["lot_no", "read_date"])
    decided = on_lots.repartition(tasks, *account_day).groupBy(*account_day).agg(
        F.when(same, F.min("ub_device_id")).alias("ub_device_id")
    )
    return per_day.join(decided, [*ACCOUNT_KEY, "read_date"], "left")


def meter_throughput(
    hist: DataFrame, master: DataFrame, con: DataFrame, device: DataFrame, device_type: DataFrame
) -> DataFrame:
    """Per device with readings: their number, total consumption and latest date, with the device's model.

    Readings that no device, or more than one, can have measured are summed up
    in a row without a device, so all rows together hold every distinct reading.
    """
    measured = readings_by_device(hist, master, con, device).groupBy("ub_device_id").agg(
        F.sum("readings").alias("readings"), F.sum("consumption").alias("consumption"), F.max("read_date").alias("last_read_date")
    )
    models = device.select("ub_device_id", "ub_device_type_id").join(model_lookup(device_type), "ub_device_type_id", "left")
    return measured.join(models, "ub_device_id", "left").select(
        "ub_device_id", "model_no", "device_size", "readings", "consumption", "last_read_date"
    )

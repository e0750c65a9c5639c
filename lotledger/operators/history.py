"""Who held a lot and which meter served it, for any past day.

An interval that covers a day competes with all others that cover it. Pairing
a lot's intervals with each other, or listing every day of each, would not do
for a lot with very many accounts. Here the days on which anything changes at
a lot are numbered, and an interval is cut into blocks whose lengths are
powers of two: at most two of each length. A block keeps only its best
interval, and a day's best is the best of the few blocks that hold it. All
steps are aggregates and equi-joins, so a busy lot is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.accounts import lot_accounts
from lotledger.operators.meters import connection_devices, eligible_meters
from lotledger.operators.ranking import best_of

ACCOUNT = ("ub_master_id", "account_no")
METER = ("ub_meter_con_id", "ub_device_id", "serial_no")


def _levels() -> Column:
    """Block lengths, as powers of two, that a lot with ``days`` numbered days can use."""
    return F.sequence(F.lit(0), F.ceil(F.log2("days")).cast("int"))


def _block_best(intervals: DataFrame, days: DataFrame, best: Column) -> DataFrame:
    """The best interval of every block: ``lot_no``, ``level``, ``block`` and ``best``."""
    first = days.select("lot_no", F.col("day").alias("from_day"), F.col("place").alias("a"), "days")
    after = days.select("lot_no", F.col("day").alias("end_day"), F.col("place").alias("b"))
    placed = intervals.join(first, ["lot_no", "from_day"]).join(after, ["lot_no", "end_day"], "left")
    placed = placed.withColumn("b", F.coalesce("b", "days")).withColumn("level", F.explode(_levels()))
    length = F.pow(F.lit(2), F.col("level"))
    placed = placed.withColumn("a", F.ceil(F.col("a") / length)).withColumn("b", F.floor(F.col("b") / length))
    # Of the blocks of one length inside the interval, those at its ends are kept if no longer block holds them.
    ends = F.array(F.when(F.col("a") % 2 == 1, F.col("a")), F.when(F.col("b") % 2 == 1, F.col("b") - 1))
    blocks = placed.where("a < b").withColumn("block", F.explode(F.array_compact(ends)))
    return blocks.groupBy("lot_no", "level", "block").agg(best.alias("best"))


def service_history(master: DataFrame, con: DataFrame, device: DataFrame) -> DataFrame:
    """Per lot and longest run of days with the same account and meter: the run, the account and the meter.

    On a day a lot shows its newest account in force, as
    :func:`~lotledger.operators.accounts.account_as_of` does, and of the
    eligible meters installed on that day the one with the highest connection
    id, then device id. ``valid_to`` is null for a run that never ends; days
    with neither account nor meter have no row.
    """
    accounts = (
        lot_accounts(master)
        .where("connect_date is not null and (final_date is null or final_date >= connect_date)")
        .select("lot_no", *ACCOUNT, F.col("connect_date").alias("from_day"), F.date_add("final_date", 1).alias("end_day"))
    )
    meters = (
        eligible_meters(connection_devices(con, device))
        .where("install_date is not null and (remove_date is null or remove_date >= install_date)")
        .select("lot_no", *METER, F.col("install_date").alias("from_day"), F.date_add("remove_date", 1).alias("end_day"))
    )
    changes = accounts.select("lot_no", "from_day", "end_day").unionByName(meters.select("lot_no", "from_day", "end_day"))
    changes = changes.select("lot_no", F.explode(F.array("from_day", "end_day")).alias("day")).where("day is not null").distinct()
    lot = Window.partitionBy("lot_no")
    in_order = lot.orderBy("day")
    days = changes.select(
        "lot_no",
        "day",
        (F.row_number().over(in_order) - 1).alias("place"),
        F.lead("day").over(in_order).alias("next_day"),
        F.count("*").over(lot).alias("days"),
    )
    account = best_of([F.col("from_day"), F.col("ub_master_id")], [F.col("account_no")])
    meter = best_of([F.col("ub_meter_con_id"), F.col("ub_device_id")], [F.col("serial_no")])
    held_by = days.select("lot_no", "day", "next_day", "place", F.explode(_levels()).alias("level"))
    held_by = held_by.withColumn("block", F.floor(F.col("place") / F.pow(F.lit(2), F.col("level"))))
    on = ["lot_no", "level", "block"]
    shown = (
        held_by.join(_block_best(accounts, days, account).withColumnRenamed("best", "account"), on, "left")
        .join(_block_best(meters, days, meter).withColumnRenamed("best", "meter"), on, "left")
        .groupBy("lot_no", "day", "next_day")
        .agg(F.max("account").alias("account"), F.max("meter").alias("meter"))
    )
    # A run starts where account or meter differ from those of the days before.
    seen = F.struct(F.col("account._k1"), F.col("meter._k0"), F.col("meter._k1"))
    runs = shown.withColumn("seen", seen).withColumn("starts", ~F.lag("seen").over(in_order).eqNullSafe(F.col("seen")))
    runs = runs.where("starts").withColumn("until", F.lead("day").over(in_order))
    return runs.where("account is not null or meter is not null").select(
        "lot_no",
        F.col("day").alias("valid_from"),
        F.date_sub("until", 1).alias("valid_to"),
        F.col("account._k1").alias("ub_master_id"),
        F.col("account.account_no").alias("account_no"),
        F.col("meter._k0").alias("ub_meter_con_id"),
        F.col("meter._k1").alias("ub_device_id"),
        F.col("meter.serial_no").alias("serial_no"),
    )

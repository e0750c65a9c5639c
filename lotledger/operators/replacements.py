"""What the same customers' use measures before and after a meter is replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.accounts import ACCOUNT_KEY
from lotledger.operators.meters import connection_devices, eligible_meters, model_lookup
from lotledger.operators.ranking import task_count
from lotledger.operators.throughput import readings_by_device
from lotledger.sources.workspace import stored

#: Days before and after an exchange whose readings are compared.
COMPARED_DAYS = 365

EXCHANGE = ("lot_no", "day", "old_device", "new_device")


def meter_exchanges(con: DataFrame, device: DataFrame) -> DataFrame:
    """Lots and days on which one meter went and another came, and no others did."""
    meters = eligible_meters(connection_devices(con.distinct(), device))
    went = meters.where("remove_date is not null").select("lot_no", F.col("remove_date").alias("day"), F.col("ub_device_id").alias("old"))
    came = meters.select("lot_no", F.col("install_date").alias("day"), F.col("ub_device_id").alias("new"))
    per_day = went.unionByName(came, allowMissingColumns=True).groupBy("lot_no", "day").agg(
        F.count("old").alias("went"), F.count("new").alias("came"), F.max("old").alias("old_device"), F.max("new").alias("new_device")
    )
    return per_day.where("went = 1 and came = 1 and old_device <> new_device").select(*EXCHANGE)


def _readings_near_exchanges(hist: DataFrame, master: DataFrame, exchanges: DataFrame, tasks: int) -> DataFrame:
    """Readings with a consumption, taken within a year of an exchange on a lot of their account.

    Accounts and readings meet by quarter, so the readings of a bulk account
    spread over many tasks. Each lot has one row a quarter, so the accounts and
    exchanges of a large lot never meet pairwise; readings between two exchanges
    may thus stay in.
    """
    start, end = F.trunc(F.date_sub("day", COMPARED_DAYS), "quarter"), F.date_add("day", COMPARED_DAYS)
    quarters = exchanges.select("lot_no", "day", F.explode(F.sequence(start, end, F.expr("interval 3 months"))).alias("quarter"))
    lots = quarters.groupBy("lot_no", "quarter").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    account_quarter = [*ACCOUNT_KEY, "quarter"]
    # Dealt into as many parts as the readings; otherwise Spark would deal these into its default number.
    on_lots = master.join(lots, "lot_no").repartition(tasks, *account_quarter)
    accounts = on_lots.groupBy(*account_quarter).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    dealt = hist.where("consumption is not null").withColumn("quarter", F.trunc("read_date", "quarter")).repartition(tasks, *account_quarter)
    near = (F.datediff("read_date", "first") > -COMPARED_DAYS) & (F.datediff("read_date", "last") <= COMPARED_DAYS)
    return dealt.join(accounts, account_quarter).where(near).select(*hist.columns)


def meter_replacement_effect(
    hist: DataFrame, master: DataFrame, con: DataFrame, device: DataFrame, device_type: DataFrame
) -> DataFrame:
    """Per model of the old meter: the median use before and after its replacement, over exchanges and their accounts.

    An account counts if it was read on both meters, within a year of the
    exchange. Readings find their exchange through the device that measured
    them, so the accounts and exchanges of a large lot never meet pairwise.
    Only readings near an exchange are matched with devices, which takes many steps.
    """
    tasks, account_day = task_count(hist), [*ACCOUNT_KEY, "read_date"]
    exchanges = stored(meter_exchanges(con, device))
    near = stored(_readings_near_exchanges(hist, master, exchanges, tasks))
    measured = readings_by_device(near, master, con, device, tasks).where("ub_device_id is not null")
    readings = near.repartition(tasks, *account_day).distinct().join(measured.select(*account_day, "ub_device_id"), account_day)
    meters = exchanges.withColumn("ub_device_id", F.explode(F.array("old_device", "new_device")))
    after, on_old = F.datediff("read_date", "day"), F.col("ub_device_id") == F.col("old_device")
    before_use = F.when(on_old & (after > -COMPARED_DAYS) & (after <= 0), F.col("consumption"))
    after_use = F.when(~on_old & (after > 0) & (after <= COMPARED_DAYS), F.col("consumption"))
    use = readings.join(meters, "ub_device_id").select(*EXCHANGE, *ACCOUNT_KEY, before_use.alias("before"), after_use.alias("after"))
    usual = use.where("before is not null or after is not null").groupBy(*EXCHANGE, *ACCOUNT_KEY).agg(
        F.percentile("before", 0.5).alias("before"), F.percentile("after", 0.5).alias("after")
    )
    on_lot = master.select(*ACCOUNT_KEY, "lot_no")
    compared = usual.where("before is not null and after is not null").join(on_lot, [*ACCOUNT_KEY, "lot_no"], "left_semi")
    types = device.select(F.col("ub_device_id").alias("old_device"), "ub_device_type_id")
    models = model_lookup(device_type).select("ub_device_type_id", "model_no", F.lit(True).alias("known"))
    return (
        compared.join(types, "old_device", "left")
        .join(models, "ub_device_type_id", "left")
        .groupBy(F.when(F.col("known"), F.col("ub_device_type_id")).alias("ub_device_type_id"), "model_no")
        .agg(
            F.count("*").alias("comparisons"),
            F.percentile("before", 0.5).alias("use_before"),
            F.percentile("after", 0.5).alias("use_after"),
        )
    )

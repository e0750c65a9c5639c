"""How long meters stay in service, per model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.accounts import as_date
from lotledger.operators.meters import connection_devices, eligible_meters, model_lookup


def meter_lives(con: DataFrame, device: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per installation up to ``as_of``: its device's type, its age in days, and whether it was removed at that age.

    A meter still in service has the age it reached on ``as_of``. Rows that
    were stored twice count once; those removed before they were installed do
    not count.
    """
    day = as_date(as_of)
    installed = eligible_meters(connection_devices(con.distinct(), device)).where(
        (F.col("install_date") <= day) & (F.col("remove_date").isNull() | (F.col("remove_date") >= F.col("install_date")))
    )
    ended = F.coalesce(F.col("remove_date") <= day, F.lit(False))
    age = F.datediff(F.when(ended, F.col("remove_date")).otherwise(day), "install_date")
    return installed.select("ub_device_type_id", age.alias("age_days"), ended.alias("ended"))


def meter_survival_by_model(
    con: DataFrame, device: DataFrame, device_type: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Per model and age at which meters were removed: the share still in service (Kaplan-Meier estimate).

    Meters still in service count among those at risk up to their present age,
    so young models are not judged by their early failures alone. Devices of
    unknown models form one group. Lives are counted per model and age before
    anything is ordered; a model has at most one row per day of age.
    """
    models = model_lookup(device_type)
    known = meter_lives(con, device, as_of).join(
        models.select("ub_device_type_id", "model_no", F.lit(True).alias("known")), "ub_device_type_id", "left"
    )
    per_age = known.groupBy(
        F.when(F.col("known"), F.col("ub_device_type_id")).alias("ub_device_type_id"), "model_no", "age_days"
    ).agg(F.count("*").alias("lives"), F.count_if("ended").alias("removed"))
    by_age = Window.partitionBy("ub_device_type_id", "model_no").orderBy("age_days")
    this_age_on = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = per_age.withColumn("at_risk", F.sum("lives").over(this_age_on)).where("removed > 0")
    staying = F.product(1 - F.col("removed") / F.col("at_risk"))
    survival = staying.over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("ub_device_type_id", "model_no", "age_days", "at_risk", "removed", survival.alias("survival"))

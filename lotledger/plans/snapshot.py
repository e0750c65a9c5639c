"""Keeping a stored meter inventory current by merging each run into it by lot.

The stored table lives under a root as published versions (see
:mod:`lotledger.sources.publish`). A merge compares the stored rows with a
fresh inventory on ``lot_no``:

* lots only in the fresh inventory are inserted,
* lots in both whose row differs are updated,
* lots only in the stored table are deleted,
* unchanged lots are carried over as they are.

The merged table is written as a new version and committed only when
complete, so a run that stops part-way leaves the previous table in
place, and running again gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.sources import publish
from lotledger.sources.workspace import shared_root

SNAPSHOT_LABEL = "inventory"


@dataclass(frozen=True)
class MergeResult:
    """Where the merged table went and how many lots each action touched."""

    path: str
    inserted: int
    updated: int
    deleted: int
    unchanged: int


def _row_changed(columns: list[str]) -> F.Column:
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    return differs


def merge_actions(current: DataFrame, stored: DataFrame | None, key: str = "lot_no") -> DataFrame:
    """Every lot of either side with its action: INSERT, UPDATE, DELETE or KEEP.

    Carries the row to store (the fresh row, or the stored one for KEEP);
    DELETE rows carry the stored row for the record.
    """
    columns = current.columns
    if stored is None:
        return current.withColumn("_action", F.lit("INSERT"))
    old = stored.select(columns)
    joined = current.alias("new").join(old.alias("old"), F.col(f"new.{key}") == F.col(f"old.{key}"), "full_outer")
    action = (
        F.when(F.col(f"old.{key}").isNull(), F.lit("INSERT"))
        .when(F.col(f"new.{key}").isNull(), F.lit("DELETE"))
        .when(_row_changed([c for c in columns if c != key]), F.lit("UPDATE"))
        .otherwise(F.lit("KEEP"))
    )
    picked = [
        F.when(F.col(f"new.{key}").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
        for c in columns
    ]
    return joined.select(*picked, action.alias("_action"))


def read_snapshot(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored inventory under ``root``, or None when none was ever stored."""
    if publish.latest_version(spark, root, SNAPSHOT_LABEL) is None:
        return None
    return publish.read_latest(spark, root, label=SNAPSHOT_LABEL, schema=schema)


def merge_snapshot(current: DataFrame, root: str, key: str = "lot_no") -> MergeResult:
    """Merge a fresh inventory into the stored one under ``root`` by ``key``.

    The actions are computed once and checkpointed, so the counts and the
    written table come from the same comparison and the stored version is
    never read while the new one is written.
    """
    spark = current.sparkSession
    shared_root(spark)
    stored = read_snapshot(spark, root, current.schema)
    actions = merge_actions(current, stored, key).checkpoint()
    counts = {r["_action"]: r["n"] for r in actions.groupBy("_action").agg(F.count(F.lit(1)).alias("n")).collect()}
    merged = actions.where(F.col("_action") != "DELETE").drop("_action")
    path = publish.publish(merged, root, label=SNAPSHOT_LABEL)
    return MergeResult(
        path=path,
        inserted=counts.get("INSERT", 0),
        updated=counts.get("UPDATE", 0),
        deleted=counts.get("DELETE", 0),
        unchanged=counts.get("KEEP", 0),
    )

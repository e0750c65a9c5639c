"""Choosing and numbering rows within groups, safely for very large groups.

Billing data is skewed: one master-metered lot or one bulk account can hold
a large share of all rows. Both helpers here therefore avoid putting a whole
group into one task:

* :func:`best_of` picks one row per group as an aggregate, so Spark combines
  rows map-side before the shuffle and a hot group arrives as one partial
  result per task.
* :func:`number_within_groups` numbers every row of a group by spreading
  the group over range partitions and adding per-partition offsets.

Where groups are small but very many, combining rows before the shuffle saves
nothing, and a task would hold all rows that it reads. :func:`task_count` tells
into how many parts such a table is to be dealt first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.sources.workspace import shared_root

# A side of a join may be broadcast when it holds at most this many rows.
BROADCAST_ROW_LIMIT = 100_000

# Rows that one task groups, sorts or joins at a time.
ROWS_PER_TASK = 500_000


def best_of(keys: Sequence[Column], payload: Sequence[Column], *, when: Column | None = None) -> Column:
    """Aggregate that keeps the row with the largest ``keys``, with its ``payload``.

    ``keys`` are compared left to right, larger wins, and a null key loses
    to any value (so "latest date, nulls last" is just the date). Put a
    unique column last in ``keys`` to make the choice deterministic. Rows
    where ``when`` is false are ignored; a group with no such row gives
    null. Use inside ``groupBy(...).agg(...)``; the result is a struct
    whose fields are the keys (named ``_k0``, ``_k1``, ...) and the payload.
    """
    fields = [k.alias(f"_k{i}") for i, k in enumerate(keys)] + list(payload)
    candidate = F.struct(*fields)
    if when is not None:
        candidate = F.when(when, candidate)
    return F.max(candidate)


def unpack(df: DataFrame, struct_col: str, names: Sequence[str], prefix: str = "") -> DataFrame:
    """Replace a struct made by :func:`best_of` with its named payload fields."""
    keep = [c for c in df.columns if c != struct_col]
    picked = [F.col(f"{struct_col}.{n}").alias(f"{prefix}{n}") for n in names]
    return df.select(*keep, *picked)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap even when
    the answer is no; a larger side is returned unmarked and joined by
    shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def task_count(df: DataFrame) -> int:
    """Parts of about ``ROWS_PER_TASK`` rows in a stored table; counting its rows reads only the files' footers."""
    return 1 + df.count() // ROWS_PER_TASK


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    *,
    name: str = "rn",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group, following ``order``.

    ``group_cols`` plus ``order`` should be a total order (end ``order``
    with a unique column); rows that tie get consecutive numbers in no
    stated order. A null group value forms a group of its own. Equivalent to ``row_number()`` over a window partitioned
    by the group, but a group never has to fit in one task: rows are
    range-partitioned on the full sort key, numbered by position inside
    their partition, and shifted by the count of the group's rows in
    earlier partitions. Only the per-partition counts (at most one row per
    group and partition) go through a window.

    The positioned rows are checkpointed once (to the session's shared
    checkpoint folder) before they are used twice, for the per-partition
    counts and for the rows those counts shift: two separate range
    repartitions would each sample the data for their bounds and could
    cut it differently, and the offsets would then not fit the rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = [F.col(c).asc() for c in group_cols] + list(order)
    shared_root(spark)
    ranged = (
        df.repartitionByRange(n, *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_pos"), 33))
        .checkpoint()
    )
    starts = ranged.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    starts = starts.select(
        F.col("_part").alias("_s_part"),
        *[F.col(c).alias(f"_s_{c}") for c in group_cols],
        "_first",
        "_before",
    )
    same = F.col("_part") == F.col("_s_part")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    numbered = ranged.join(starts, same, "inner").withColumn(
        name, (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    )
    helpers = ["_pos", "_part", "_s_part", "_first", "_before", *[f"_s_{c}" for c in group_cols]]
    return numbered.drop(*helpers)

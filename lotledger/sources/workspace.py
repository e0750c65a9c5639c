"""Where jobs keep the tables and checkpoints they write.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
it is read from the running session and never replaced. Only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for ``checkpoint()``.

    Raises when a cluster session does not name one: a folder local to the
    driver machine would not be visible to executors on other hosts.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_SETTING, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    active = sc.getCheckpointDir()
    if active:
        return active.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder every executor can reach before running this job"
        )
    local = tempfile.mkdtemp(prefix="lotledger-")
    sc.setCheckpointDir(local)
    return local


def job_root(spark: SparkSession, job: str) -> str:
    """The folder a job publishes to: ``<shared root>/lotledger/<job>``."""
    return f"{shared_root(spark)}/lotledger/{job}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table of its own under the shared root and read back.

    Like ``checkpoint()`` it cuts the lineage and survives lost executors. It
    also leaves behind what the optimizer has inferred about the columns, which
    in a loop over joins grows from step to step.
    """
    path = f"{shared_root(df.sparkSession)}/lotledger/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

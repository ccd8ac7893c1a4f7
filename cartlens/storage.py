"""Where jobs keep what they write: checkpoints, frozen state and sinks.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``, so
written state survives the loss of any executor. A session that runs within
one machine and names no folder gets a fresh local one; a cluster session
without a shared folder is refused, as executors could not read each other's
files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir")
        if not configured and not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="cartlens-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never used folder path under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Later jobs read the written copy, so they neither recompute it from a
    source that may have changed nor depend on executors that may be lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Like ``freeze``, as Parquet files: later reads take only the columns they use.

    Spark deletes a finished job's shuffle files when the driver's garbage
    collector finds its plan unused. Asking for a collection here empties the
    executors' disks before the next job fills them."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    df.sparkSession._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)

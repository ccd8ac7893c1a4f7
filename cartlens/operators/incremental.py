"""Idempotent batch loads of delivered files into a cleaned table.

The load folder holds ``rows/run_id=<id>/`` (the kept rows of one run) and
``registry/`` (one row per loaded file with the run that loaded it). A run
writes its rows first and its registry entries last; the table is the rows
of runs that reached the registry, so a run interrupted before its registry
write leaves nothing visible, and rerunning it loads the same files again
exactly once. Loaded rows are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.landing import KEPT_COLUMNS, clean_files, lines_of
from cartlens.operators.splitting import ts_literal


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def registry(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/registry"
    if not _exists(spark, path):
        return spark.createDataFrame([], "file_name string, run_id string, loaded_at timestamp_ntz")
    return spark.read.parquet(path)


def loaded_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The cleaned table: rows of committed runs only."""
    rows_path = f"{state_dir}/rows"
    reg = registry(spark, state_dir)
    if not _exists(spark, rows_path):
        return spark.createDataFrame([], "file_name string, line_no bigint, user_id string, product_id string, "
                                         "timestamp timestamp_ntz, quantity bigint, price double")
    rows = spark.read.parquet(rows_path)
    committed = reg.select("run_id", "file_name").distinct()
    return rows.join(committed, ["run_id", "file_name"], "left_semi").select(*KEPT_COLUMNS)


def load_run(
    files: DataFrame, lines: DataFrame, state_dir: str, run_time: dt.datetime,
    fail_before_commit: bool = False,
) -> DataFrame:
    """Load every file received at or before ``run_time`` that no committed
    run loaded; return the whole cleaned table afterwards."""
    spark = files.sparkSession
    state_dir = state_dir.rstrip("/")
    done = registry(spark, state_dir).select("file_name")
    new = files.filter(F.col("received_at") <= ts_literal(run_time)).join(done, "file_name", "left_anti")
    new = new.select("file_name", "received_at").cache()
    if new.limit(1).count() > 0:
        run_id = uuid.uuid4().hex
        kept, _ = clean_files(new, lines_of(new, lines))
        kept.orderBy("timestamp").write.mode("overwrite").parquet(f"{state_dir}/rows/run_id={run_id}")
        if fail_before_commit:
            new.unpersist()
            raise RuntimeError("load stopped before its registry entries were written")
        entries = new.select("file_name", F.lit(run_id).alias("run_id"), ts_literal(run_time).alias("loaded_at"))
        entries.write.mode("append").parquet(f"{state_dir}/registry")
    new.unpersist()
    return loaded_table(spark, state_dir)

"""A Spark session configured for these jobs.

Adaptive execution re-plans joins and shuffles from measured sizes: it
coalesces small shuffle partitions, splits skewed join partitions (a
wholesale account can hold a large share of all rows) and turns joins with a
measured-small side into broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cartlens") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()

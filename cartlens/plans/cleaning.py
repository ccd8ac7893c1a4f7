"""Jobs over the typed purchase log: validation, cleaning, ordering, CSV.

The clean log is the row set every later job starts from: complete rows with
a unit price above zero, repeated rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators import cleaning as C
from cartlens.operators.ordering import with_position
from cartlens.schema import PURCHASE_COLUMNS
from cartlens.sources.csv import read_purchase_csv, reread_purchase_csv
from cartlens.sources.tables import read_purchases
from cartlens.storage import fresh_path

# Tie-free order of the clean log by time (identical rows are interchangeable).
TIME_ORDER = ["timestamp", "user_id", "product_id", "quantity", "price"]
# Order in which per-user histories are read.
USER_TIME_ORDER = ["user_id", "timestamp", "product_id", "quantity", "price"]


def clean_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log as a lazy DataFrame (validated, filtered, not written)."""
    return C.clean_purchases(read_purchases(spark, base_dir))


def write_sorted(df: DataFrame, order: list, path: str) -> DataFrame:
    """Write ``df`` range-partitioned and sorted by ``order`` to ``path``
    (replacing what is there) and return the written copy."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_purchases(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Validate and clean the purchase log and write it ordered by time."""
    path = output or fresh_path(spark, "clean-log")
    return write_sorted(clean_log(spark, base_dir), TIME_ORDER, path)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.drop_incomplete(read_purchases(spark, base_dir))


def filter_positive_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.filter_positive_price(read_purchases(spark, base_dir))


def _positioned(spark: SparkSession, base_dir: str, order: list, output: str | None, name: str) -> DataFrame:
    ranked = with_position(clean_log(spark, base_dir), order)
    path = output or fresh_path(spark, name)
    ranked.select("position", *PURCHASE_COLUMNS).write.mode("overwrite").parquet(path)  # Already in order.
    return spark.read.parquet(path)


def sort_by_time(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The clean log in time order with each row's 1-based position."""
    return _positioned(spark, base_dir, TIME_ORDER, output, "by-time")


def sort_by_user_time(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The clean log in user, then time order with each row's position."""
    return _positioned(spark, base_dir, USER_TIME_ORDER, output, "by-user-time")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV at ``path`` (replacing what is there):
    timestamps with all six fractional digits, fields neither trimmed nor
    padded, quotes doubled inside quoted fields. Part files follow the order
    of ``df``'s partitions, so a sorted frame is written in order."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_transactions_csv(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean log as headed CSV, microseconds kept, and read it back
    with the delivery reading rules."""
    path = output or fresh_path(spark, "transactions-csv")
    write_csv(clean_log(spark, base_dir), path)
    return reread_purchase_csv(spark, path)


def preprocess_transactions(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The whole cleaning step from CSV to CSV.

    Reads the purchase CSV at ``input_path`` (header names checked against
    the five purchase fields, missing-value tokens as NULL, unparseable
    values rejected), keeps complete rows with a positive unit price, orders
    them by time and writes them as headed CSV to ``output_path``. Returns
    the written copy, read back with the same rules. The sort is a range
    partitioned shuffle, so no task holds more than its share of the log."""
    clean = C.clean_purchases(read_purchase_csv(spark, input_path))
    write_csv(clean.orderBy(*TIME_ORDER), output_path)
    return reread_purchase_csv(spark, output_path)


__all__ = [
    "TIME_ORDER", "USER_TIME_ORDER", "clean_log", "clean_purchases", "drop_incomplete",
    "filter_positive_price", "preprocess_transactions", "sort_by_time", "sort_by_user_time", "write_csv",
    "write_sorted", "write_transactions_csv",
]


# Reference SQL (DuckDB) for the clean log; used by the tests.
CLEAN_LOG_SQL = """
SELECT user_id, product_id, timestamp, quantity, price FROM purchases
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
  AND quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
"""

DROP_INCOMPLETE_SQL = """
SELECT * FROM purchases
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
  AND quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
"""

FILTER_POSITIVE_PRICE_SQL = """
SELECT * FROM purchases WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
"""

SORT_BY_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY timestamp, user_id, product_id, quantity, price) AS position, *
FROM ({CLEAN_LOG_SQL}) c
"""

SORT_BY_USER_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY user_id, timestamp, product_id, quantity, price) AS position, *
FROM ({CLEAN_LOG_SQL}) c
"""

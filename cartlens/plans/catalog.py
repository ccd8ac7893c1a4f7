"""Jobs that compare the clean log with the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import catalog as K
from cartlens.plans.cleaning import clean_log
from cartlens.sources.tables import read_table


def catalog_price_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.catalog_price_mismatch(clean_log(spark, base_dir), read_table(spark, base_dir, "products"))


def unknown_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.unknown_products(clean_log(spark, base_dir), read_table(spark, base_dir, "products"))


def pair_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.pair_coverage(clean_log(spark, base_dir))


# Reference SQL (DuckDB) of the catalogue jobs; used by the tests.
_CLEAN = """
clean AS (SELECT user_id, product_id, timestamp, quantity, price FROM purchases
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
    AND quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0)
"""

CATALOG_PRICE_MISMATCH_SQL = f"""
WITH {_CLEAN}
SELECT c.*, p.price AS catalog_price, c.price - p.price AS difference
FROM clean c JOIN products p ON c.product_id = p.product_id WHERE c.price <> p.price
"""

UNKNOWN_PRODUCTS_SQL = f"""
WITH {_CLEAN}
SELECT product_id, count(*) AS rows, count(DISTINCT user_id) AS users, min(timestamp) AS first_seen,
  max(timestamp) AS last_seen
FROM clean WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
"""

PAIR_COVERAGE_SQL = f"""
WITH {_CLEAN}, pu AS (SELECT user_id, count(DISTINCT product_id) AS k FROM clean GROUP BY user_id),
np AS (SELECT count(DISTINCT product_id) AS products FROM clean),
pr AS (SELECT count(*) AS pairs FROM (SELECT DISTINCT user_id, product_id FROM clean))
SELECT (SELECT count(*) FROM pu) AS users, products, pairs,
  pairs / ((SELECT count(*) FROM pu) * products) AS coverage,
  (SELECT count(*) FROM clean) / pairs AS mean_rows_per_pair,
  (SELECT count(*) FROM pu WHERE k = products) AS users_buying_all
FROM np, pr
"""

"""Jobs on products bought together, bought again and not bought yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import baskets as B
from cartlens.operators.splitting import temporal_split
from cartlens.plans import features
from cartlens.plans.cleaning import clean_log
from cartlens.sources.tables import read_table


def basket_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.basket_cooccurrence(clean_log(spark, base_dir))


def repurchase_interval_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.repurchase_intervals(clean_log(spark, base_dir))


def recommend_new_products(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For every user of the training period and every user who asked for a basket, up to ``n`` products that the user
    has not bought, learned from the training period."""
    train = temporal_split(clean_log(spark, base_dir), features.TRAIN_FRACTION).train
    return B.recommend_new(train.select("user_id", "product_id").distinct(), read_table(spark, base_dir, "basket_requests").select("user_id").distinct(), n)


# Reference SQL (DuckDB); used by the tests.
BASKET_COOCCURRENCE_SQL = "WITH " + features._SPLIT_CTE + """,
o AS (SELECT DISTINCT user_id, timestamp, product_id FROM clean),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, timestamp FROM o)),
p AS (SELECT product_id, count(*) AS n FROM o GROUP BY product_id),
ab AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM o a JOIN o b ON a.user_id = b.user_id AND a.timestamp = b.timestamp AND a.product_id < b.product_id GROUP BY ALL)
SELECT ab.*, orders / n.n AS support, orders::DOUBLE * n.n / (pa.n::DOUBLE * pb.n) AS lift
FROM ab, n JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b
"""

REPURCHASE_INTERVAL_BY_PRODUCT_SQL = "WITH " + features._SPLIT_CTE + """,
o AS (SELECT DISTINCT user_id, product_id, timestamp FROM clean),
g AS (SELECT user_id, product_id, (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY user_id, product_id ORDER BY timestamp))) / 86400000000.0 AS d FROM o)
SELECT product_id, count(*) AS intervals, count(DISTINCT user_id) AS users, avg(d) AS mean_days, min(d) AS min_days,
  quantile_cont(d, 0.25) AS q25_days, quantile_cont(d, 0.5) AS q50_days, quantile_cont(d, 0.75) AS q75_days, max(d) AS max_days
FROM g WHERE d IS NOT NULL GROUP BY product_id
"""

"""Profiling jobs over the raw purchase log, as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import profiling as P
from cartlens.sources.tables import read_purchases


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_purchases(spark, base_dir)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.column_profile(_raw(spark, base_dir))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.describe_columns(_raw(spark, base_dir))


def approx_describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_describe_columns(_raw(spark, base_dir))


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.missing_values(_raw(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.duplicate_rows(_raw(spark, base_dir))


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.quality_summary(_raw(spark, base_dir))


def price_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.price_consistency(_raw(spark, base_dir))


def price_consistency_ok(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.price_consistency_ok(_raw(spark, base_dir))


def user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.user_activity(_raw(spark, base_dir))


def product_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.product_activity(_raw(spark, base_dir))


def daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.daily_activity(_raw(spark, base_dir))


def approx_daily_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_daily_distinct(_raw(spark, base_dir))


def profile_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.profile_findings(_raw(spark, base_dir))


def quantity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.quantity_histogram(_raw(spark, base_dir))


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.price_histogram(_raw(spark, base_dir))


def price_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.price_density(_raw(spark, base_dir))


def quantity_price_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.quantity_price_points(_raw(spark, base_dir))


def first_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.first_transactions(_raw(spark, base_dir))


def top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_users(_raw(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_products(_raw(spark, base_dir))


def latest_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.latest_days(_raw(spark, base_dir))


def activity_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.activity_concentration(_raw(spark, base_dir))


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.product_price_history(_raw(spark, base_dir))


# Reference SQL (DuckDB) of the profiling jobs; used by the tests. A price
# is present when it is neither NULL nor NaN.
_PRICE = "CASE WHEN NOT isnan(price) THEN price END"

COLUMN_PROFILE_SQL = f"""
SELECT 1 AS position, 'user_id' AS column_name, 'string' AS data_type, count(user_id) AS non_missing FROM purchases
UNION ALL SELECT 2, 'product_id', 'string', count(product_id) FROM purchases
UNION ALL SELECT 3, 'timestamp', 'timestamp_ntz', count(timestamp) FROM purchases
UNION ALL SELECT 4, 'quantity', 'bigint', count(quantity) FROM purchases
UNION ALL SELECT 5, 'price', 'double', count({_PRICE}) FROM purchases
"""

_MISSING = f"""
SELECT count(*) - count(user_id) AS u, count(*) - count(product_id) AS p, count(*) - count(timestamp) AS t,
  count(*) - count(quantity) AS q, count(*) - count({_PRICE}) AS pr FROM purchases
"""

MISSING_VALUES_SQL = f"""
WITH m AS ({_MISSING})
SELECT 'user_id' AS column_name, u AS missing FROM m UNION ALL SELECT 'product_id', p FROM m
UNION ALL SELECT 'timestamp', t FROM m UNION ALL SELECT 'quantity', q FROM m
UNION ALL SELECT 'price', pr FROM m UNION ALL SELECT 'total', u + p + t + q + pr FROM m
"""

# GROUP BY puts NULL with NULL and NaN with NaN, as the copy rule wants.
_COPIES = """
SELECT sum(n) AS rows, sum(n - 1) AS duplicate_rows
FROM (SELECT count(*) AS n FROM purchases GROUP BY user_id, product_id, timestamp, quantity, price)
"""

DUPLICATE_ROWS_SQL = f"SELECT rows, duplicate_rows FROM ({_COPIES})"

QUALITY_SUMMARY_SQL = f"""
WITH m AS ({_MISSING}), c AS ({_COPIES})
SELECT c.rows, 5 AS columns, m.u + m.p + m.t + m.q + m.pr AS missing_values, c.duplicate_rows,
  (SELECT count(DISTINCT user_id) FROM purchases) AS unique_users,
  (SELECT count(DISTINCT product_id) FROM purchases) AS unique_products,
  (SELECT min(timestamp) FROM purchases) AS min_timestamp,
  (SELECT max(timestamp) FROM purchases) AS max_timestamp
FROM m, c
"""

_PRICES_PER_PRODUCT = f"""
SELECT product_id, count(DISTINCT {_PRICE}) AS n FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRICE_CONSISTENCY_SQL = f"""
SELECT n AS distinct_prices_per_product, count(*) AS product_count FROM ({_PRICES_PER_PRODUCT}) GROUP BY n
"""

PRICE_CONSISTENCY_OK_SQL = f"""
SELECT coalesce(bool_and(n = 1), true) AS price_consistency_ok FROM ({_PRICES_PER_PRODUCT})
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS transactions, count(DISTINCT product_id) AS unique_products,
  coalesce(sum(quantity), 0) AS total_quantity,
  coalesce(round_even(sum({_PRICE}::DECIMAL(18, 2)), 2), 0)::DOUBLE AS total_spend
FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id
"""

PRODUCT_ACTIVITY_SQL = """
SELECT product_id, count(*) AS transactions, count(DISTINCT user_id) AS unique_users,
  coalesce(sum(quantity), 0) AS total_quantity
FROM purchases WHERE product_id IS NOT NULL GROUP BY product_id
"""

DAILY_ACTIVITY_SQL = """
SELECT timestamp::DATE AS date, count(*) AS transactions, count(DISTINCT user_id) AS distinct_users,
  count(DISTINCT product_id) AS distinct_products
FROM purchases WHERE timestamp IS NOT NULL GROUP BY 1
"""

QUANTITY_HISTOGRAM_SQL = """
WITH b AS (SELECT min(quantity) AS lo, max(quantity) AS hi FROM purchases),
g AS (SELECT unnest(range(lo, hi + 1)) AS quantity FROM b WHERE lo IS NOT NULL),
c AS (SELECT quantity, count(*) AS rows FROM purchases WHERE quantity IS NOT NULL GROUP BY quantity)
SELECT g.quantity, coalesce(c.rows, 0) AS rows FROM g LEFT JOIN c USING (quantity)
"""

PRICE_HISTOGRAM_SQL = f"""
WITH p AS (SELECT price FROM purchases WHERE {_PRICE} IS NOT NULL),
b0 AS (SELECT min(price) AS lo, max(price) AS hi FROM p),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
      FROM b0 WHERE lo IS NOT NULL),
g AS (SELECT unnest(range(1, 16)) AS bin, lo, (hi - lo) / 15 AS w, hi FROM b)
SELECT bin::INTEGER AS bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end,
  (SELECT count(*) FROM p WHERE p.price >= lo + (bin - 1) * w AND (p.price < lo + bin * w OR (bin = 15))) AS rows
FROM g
"""

QUANTITY_PRICE_POINTS_SQL = f"""
SELECT quantity, price, count(*) AS rows FROM purchases
WHERE quantity IS NOT NULL AND {_PRICE} IS NOT NULL GROUP BY quantity, price
"""

FIRST_TRANSACTIONS_SQL = """
SELECT (row_number() OVER (ORDER BY timestamp NULLS LAST, user_id NULLS LAST, product_id NULLS LAST,
  quantity NULLS LAST, price NULLS LAST))::INTEGER AS rank, user_id, product_id, timestamp, quantity, price
FROM purchases
ORDER BY rank LIMIT 5
"""

TOP_USERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY transactions DESC, user_id))::INTEGER AS rank, *
FROM ({USER_ACTIVITY_SQL}) ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY transactions DESC, product_id))::INTEGER AS rank, *
FROM ({PRODUCT_ACTIVITY_SQL}) ORDER BY rank LIMIT 10
"""

LATEST_DAYS_SQL = f"SELECT * FROM ({DAILY_ACTIVITY_SQL}) ORDER BY date DESC LIMIT 5"

PRODUCT_PRICE_HISTORY_SQL = f"""
SELECT product_id, price, count(*) AS rows, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
  count(*) OVER (PARTITION BY product_id) AS prices_for_product
FROM purchases WHERE product_id IS NOT NULL AND {_PRICE} IS NOT NULL GROUP BY product_id, price
"""

_EPOCH_DAYS = "epoch_us(timestamp) / 86400000000.0"

DESCRIBE_COLUMNS_SQL = f"""
SELECT 'quantity' AS column_name, count(quantity) AS count, avg(quantity) AS mean, stddev_samp(quantity) AS std,
  min(quantity)::DOUBLE AS min, quantile_cont(quantity, 0.25) AS q25, quantile_cont(quantity, 0.5) AS q50,
  quantile_cont(quantity, 0.75) AS q75, max(quantity)::DOUBLE AS max FROM purchases
UNION ALL
SELECT 'price', count({_PRICE}), avg({_PRICE}), stddev_samp({_PRICE}), min({_PRICE}),
  quantile_cont({_PRICE}, 0.25), quantile_cont({_PRICE}, 0.5), quantile_cont({_PRICE}, 0.75), max({_PRICE})
FROM purchases
UNION ALL
SELECT 'timestamp', count(timestamp), avg({_EPOCH_DAYS}), NULL, min({_EPOCH_DAYS}),
  quantile_cont({_EPOCH_DAYS}, 0.25), quantile_cont({_EPOCH_DAYS}, 0.5), quantile_cont({_EPOCH_DAYS}, 0.75),
  max({_EPOCH_DAYS}) FROM purchases
"""

PROFILE_FINDINGS_SQL = f"""
WITH q AS ({QUALITY_SUMMARY_SQL}), ok AS ({PRICE_CONSISTENCY_OK_SQL})
SELECT rows, columns, missing_values, duplicate_rows, unique_users, unique_products,
  CASE WHEN microsecond(min_timestamp) % 1000000 = 0 THEN strftime(min_timestamp, '%Y-%m-%d %H:%M:%S')
       ELSE strftime(min_timestamp, '%Y-%m-%d %H:%M:%S.%f') END AS min_timestamp,
  CASE WHEN microsecond(max_timestamp) % 1000000 = 0 THEN strftime(max_timestamp, '%Y-%m-%d %H:%M:%S')
       ELSE strftime(max_timestamp, '%Y-%m-%d %H:%M:%S.%f') END AS max_timestamp,
  price_consistency_ok,
  (SELECT avg(quantity) FROM purchases) AS quantity_mean,
  (SELECT min(quantity) FROM purchases) AS quantity_min,
  (SELECT max(quantity) FROM purchases) AS quantity_max,
  (SELECT avg({_PRICE}) FROM purchases) AS price_mean,
  (SELECT min({_PRICE}) FROM purchases) AS price_min,
  (SELECT max({_PRICE}) FROM purchases) AS price_max
FROM q, ok
"""


def _concentration_sql(key: str, entity: str) -> str:
    return f"""
SELECT '{entity}' AS entity, count(*) AS entities, sum(n) AS rows,
  any_value({key}) FILTER (WHERE rk = 1) AS top_entity,
  max(n) / sum(n) AS top_share,
  sum(n) FILTER (WHERE rk <= (count_all + 9) // 10) / sum(n) AS top_decile_share,
  median(n)::DOUBLE AS median_rows
FROM (SELECT {key}, n, row_number() OVER (ORDER BY n DESC, {key}) AS rk, count(*) OVER () AS count_all
      FROM (SELECT {key}, count(*) AS n FROM purchases WHERE {key} IS NOT NULL GROUP BY {key}))
"""


ACTIVITY_CONCENTRATION_SQL = (
    _concentration_sql("user_id", "user") + " UNION ALL " + _concentration_sql("product_id", "product")
)

PRICE_DENSITY_SQL = f"""
WITH p AS (SELECT price FROM purchases WHERE {_PRICE} IS NOT NULL),
s AS (SELECT count(*) AS n, min(price) AS lo, max(price) AS hi, stddev_samp(price) AS sd FROM p),
k AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h,
        (CASE WHEN lo = hi THEN 1.0 ELSE hi - lo END) / 15 AS w FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT unnest(range(0, 200)) AS point, * FROM k)
SELECT point::INTEGER AS point, lo + point * (hi - lo) / 199 AS price,
  n * w / (n * h * sqrt(2 * pi())) * (SELECT sum(exp(-pow(lo + point * (hi - lo) / 199 - p.price, 2) / (2 * h * h)))
                                      FROM p) AS density
FROM g
"""

"""Jobs on customers: segments, retention and unusual purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import customers as C
from cartlens.plans import features
from cartlens.plans.cleaning import clean_log


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of the users of the training period, for targeting baskets."""
    return C.rfm_segments(features.user_features(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cohort_retention(clean_log(spark, base_dir))


def purchase_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.purchase_outliers(clean_log(spark, base_dir))


# Reference SQL (DuckDB); used by the tests.
RFM_SEGMENTS_SQL = "WITH " + features._USER_FEATURES_CTE + """,
u AS (SELECT user_id, days_since_last_purchase AS recency_days, total_transactions::BIGINT AS frequency, round_even(user_total_spend, 2) AS monetary FROM uf),
s AS (SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score FROM u)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM s
"""

COHORT_RETENTION_SQL = "WITH " + features._SPLIT_CTE + """,
f AS (SELECT user_id, date_trunc('month', min(timestamp))::DATE AS cohort FROM clean GROUP BY user_id),
m AS (SELECT unnest(generate_series((SELECT min(cohort) FROM f)::TIMESTAMP, (SELECT max(timestamp) FROM clean), INTERVAL 1 MONTH))::DATE AS month),
c AS (SELECT cohort, count(*) AS cohort_users FROM f GROUP BY cohort),
a AS (SELECT cohort, date_trunc('month', timestamp)::DATE AS month, count(DISTINCT user_id) AS active_users, sum(quantity * price) AS spend
  FROM clean JOIN f USING (user_id) GROUP BY ALL)
SELECT c.cohort, date_diff('month', c.cohort, m.month)::INT AS month_number, cohort_users, coalesce(active_users, 0) AS active_users,
  coalesce(active_users, 0) / cohort_users AS retention, coalesce(spend, 0) AS spend
FROM c JOIN m ON m.month >= c.cohort LEFT JOIN a ON a.cohort = c.cohort AND a.month = m.month
"""

PURCHASE_OUTLIERS_SQL = "WITH " + features._SPLIT_CTE + """,
q AS (SELECT product_id, quantile_disc(quantity, 0.25) AS q1, quantile_disc(quantity, 0.75) AS q3,
  quantile_disc(price, 0.25) AS p1, quantile_disc(price, 0.75) AS p3 FROM clean GROUP BY product_id),
r AS (SELECT product_id, (q1 - 3 * (q3 - q1))::BIGINT AS quantity_low, (q3 + 3 * (q3 - q1))::BIGINT AS quantity_high,
  p1 - 3 * (p3 - p1) AS price_low, p3 + 3 * (p3 - p1) AS price_high FROM q),
o AS (SELECT c.*, quantity < quantity_low OR quantity > quantity_high AS far_quantity,
  price < price_low - 0.001 OR price > price_high + 0.001 AS far_price, quantity_low, quantity_high, price_low, price_high FROM clean c JOIN r USING (product_id))
SELECT user_id, product_id, timestamp, quantity, price,
  CASE WHEN far_quantity AND far_price THEN 'both' WHEN far_quantity THEN 'quantity' ELSE 'price' END AS unusual,
  quantity_low, quantity_high, price_low, price_high
FROM o WHERE far_quantity OR far_price
"""

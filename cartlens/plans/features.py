"""Time split and frozen feature jobs over the clean log.

Each job starts from the clean log, splits it by time and, where it needs
features, fits the builder on the training rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import days_between
from cartlens.operators import features as FE
from cartlens.operators import splitting as S
from cartlens.operators.sequences import with_lag_days
from cartlens.plans.cleaning import clean_log
from cartlens.schema import FEATURE_TABLE_COLUMNS, PURCHASE_COLUMNS, USER_FEATURE_COLUMNS
from cartlens.sources.csv import read_table_csv, write_table_csv
from cartlens.storage import fresh_path

TRAIN_FRACTION = 0.8


def _split(spark: SparkSession, base_dir: str, train_fraction: float = TRAIN_FRACTION) -> S.TimeSplit:
    return S.temporal_split(clean_log(spark, base_dir), train_fraction)


def temporal_split(spark: SparkSession, base_dir: str, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    return _split(spark, base_dir, train_fraction).labelled()


def reference_date(spark: SparkSession, base_dir: str) -> DataFrame:
    split = _split(spark, base_dir)
    ref = S.latest_timestamp(split.train)
    return spark.createDataFrame([(ref, split.cutoff)], "reference_date timestamp_ntz, cutoff timestamp_ntz")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    split = _split(spark, base_dir)
    return S.split_summary(split, S.latest_timestamp(split.train), len(FEATURE_TABLE_COLUMNS))


def split_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.split_coverage(clean_log(spark, base_dir), TRAIN_FRACTION)


def _train_pairs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dt.datetime]:
    train = _split(spark, base_dir).train
    ref = S.latest_timestamp(train)
    return FE.pair_aggregates(train, ref), ref


def last_train_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    train = _split(spark, base_dir).train
    return train.groupBy("user_id").agg(F.max("timestamp").alias("last_train_ts"))


def user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs, _ = _train_pairs(spark, base_dir)
    return FE.user_aggregates(pairs).select(
        "user_id",
        F.col("total_transactions").cast("long"),
        "user_total_spend",
        "user_avg_order_value",
        F.col("unique_products").cast("long"),
        "user_avg_quantity",
        "first_purchase",
        "last_purchase",
    )


def user_trailing_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs, _ = _train_pairs(spark, base_dir)
    return FE.user_aggregates(pairs).select(
        "user_id",
        F.col("purchases_last_30d").cast("long"),
        F.col("spend_last_30d").cast("double"),
        F.col("purchases_last_90d").cast("long"),
        F.col("spend_last_90d").cast("double"),
    )


def user_features(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs, ref = _train_pairs(spark, base_dir)
    return FE.user_feature_table(pairs, ref).select("user_id", *USER_FEATURE_COLUMNS)


def user_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.defaults_of(user_features(spark, base_dir))


def pair_features(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs, ref = _train_pairs(spark, base_dir)
    return FE.pair_feature_table(pairs, ref)


def fit_features_state(spark: SparkSession, base_dir: str) -> DataFrame:
    model = FE.FeatureBuilder().fit(_split(spark, base_dir).train)
    return FE.fit_state_summary(model)


def transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction features of both splits, each computed within its split
    and bridged from the training state."""
    split = _split(spark, base_dir)
    model = FE.FeatureBuilder().fit(split.train)
    last = model.last_train_timestamp()
    cols = ["split", *PURCHASE_COLUMNS, *FE.TRANSACTION_FEATURE_COLUMNS]
    train = FE.transaction_features(split.train, last).withColumn("split", F.lit("train"))
    test = FE.transaction_features(split.test, last).withColumn("split", F.lit("test"))
    return train.select(cols).unionByName(test.select(cols))


def purchase_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    out = with_lag_days(clean_log(spark, base_dir), lags=1)
    return out.select(*PURCHASE_COLUMNS, F.col("days_since_lag_1").alias("days_since_prev_purchase"))


def purchase_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    out = with_lag_days(clean_log(spark, base_dir), lags=3)
    return out.select(*PURCHASE_COLUMNS, "days_since_lag_1", "days_since_lag_2", "days_since_lag_3")


def transform_features(spark: SparkSession, base_dir: str) -> DataFrame:
    split = _split(spark, base_dir)
    model = FE.FeatureBuilder().fit(split.train)
    return model.transform(split.test).select(*FEATURE_TABLE_COLUMNS)


def fit_transform_features(spark: SparkSession, base_dir: str) -> DataFrame:
    split = _split(spark, base_dir)
    return FE.FeatureBuilder().fit(split.train).transform(split.train).select(*FEATURE_TABLE_COLUMNS)


def store_features(clean: DataFrame, root: str, csv: bool = False) -> DataFrame:
    """Split a clean log by time, fit once on training and write the train and
    test feature tables to their own folders under ``root``, as Parquet or CSV,
    replacing earlier ones; a report of the splits is written beside them.
    Returns both written tables with their split."""
    spark = clean.sparkSession
    split = S.temporal_split(clean, TRAIN_FRACTION)
    model = FE.FeatureBuilder().fit(split.train)
    tables = {}
    for name, rows in (("train", split.train), ("test", split.test)):
        path, features = f"{root}/{name}", model.transform(rows).select(*FEATURE_TABLE_COLUMNS)
        if csv:
            write_table_csv(features, path)
            tables[name] = read_table_csv(spark, path, features.schema)
        else:
            features.write.mode("overwrite").parquet(path)
            tables[name] = spark.read.schema(features.schema).parquet(path)
    written = S.TimeSplit(split.cutoff, tables["train"], tables["test"])
    S.split_summary(written, model.reference_date, len(FEATURE_TABLE_COLUMNS)).write.mode("overwrite").parquet(f"{root}/report")
    return tables["train"].select(F.lit("train").alias("split"), "*").unionByName(tables["test"].select(F.lit("test").alias("split"), "*"))


def build_feature_store(spark: SparkSession, base_dir: str, output: str | None = None, csv: bool = False) -> DataFrame:
    """Clean the purchase log and write its train and test feature tables."""
    return store_features(clean_log(spark, base_dir), (output or fresh_path(spark, "feature-store")).rstrip("/"), csv)


FULL_HISTORY_COLUMNS = [
    "total_transactions", "total_spend", "avg_order_value", "unique_products", "avg_quantity",
    "days_since_last_purchase", "customer_lifetime_days", "avg_days_between_purchases",
    "purchases_last_30d", "spend_last_30d", "purchases_last_90d", "spend_last_90d",
]


def full_history_feature_groups(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """User features over the whole clean log anchored at its latest row,
    written with the transaction and user-product groups of the same run."""
    root = (output or fresh_path(spark, "full-history")).rstrip("/")
    clean = clean_log(spark, base_dir)
    anchor = S.latest_timestamp(clean)
    pairs = FE.pair_aggregates(clean, anchor)
    users = FE.user_feature_table(pairs, anchor)
    renamed = users.select(
        "user_id",
        F.col("total_transactions").cast("long").alias("total_transactions"),
        F.col("user_total_spend").alias("total_spend"),
        F.col("user_avg_order_value").alias("avg_order_value"),
        F.col("unique_products").cast("long").alias("unique_products"),
        F.col("user_avg_quantity").alias("avg_quantity"),
        "days_since_last_purchase",
        "customer_lifetime_days",
        "avg_days_between_purchases",
        F.col("purchases_last_30d").cast("long").alias("purchases_last_30d"),
        "spend_last_30d",
        F.col("purchases_last_90d").cast("long").alias("purchases_last_90d"),
        "spend_last_90d",
    )
    FE.transaction_features(clean, None).write.mode("overwrite").parquet(f"{root}/transactions")
    FE.pair_feature_table(pairs, anchor).write.mode("overwrite").parquet(f"{root}/user_product")
    renamed.write.mode("overwrite").parquet(f"{root}/user")
    return spark.read.parquet(f"{root}/user")


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.product_features(_split(spark, base_dir).train)


def repurchase_labels(spark: SparkSession, base_dir: str, horizon_days: int = 30) -> DataFrame:
    clean = clean_log(spark, base_dir)
    cutoff = S.split_cutoff(clean, TRAIN_FRACTION)
    return FE.repurchase_labels(clean, cutoff, horizon_days)


# Reference SQL (DuckDB) of the split and feature jobs; used by the tests.
# ``_SPLIT_CTE`` names the clean log, its cutoff, both splits and the
# reference date R. The 0.8 fraction makes the cutoff offset
# ceil(4 * span / 5) microseconds.
_SPLIT_CTE = """
clean AS (
  SELECT user_id, product_id, timestamp, quantity, price FROM purchases
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
    AND quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0),
cut AS (
  SELECT make_timestamp(epoch_us(min(timestamp))
         + ((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) * 4 + 4) // 5) AS cutoff FROM clean),
train AS (SELECT c.* FROM clean c, cut WHERE c.timestamp < cut.cutoff),
test AS (SELECT c.* FROM clean c, cut WHERE c.timestamp >= cut.cutoff),
ref AS (SELECT max(timestamp) AS r FROM train)
"""

_DAYS = "/ 86400000000.0"

_USER_FEATURES_CTE = _SPLIT_CTE + f""",
uf AS (
  SELECT user_id,
    count(*)::DOUBLE AS total_transactions,
    sum(quantity * price) AS user_total_spend,
    avg(quantity * price) AS user_avg_order_value,
    count(DISTINCT product_id)::DOUBLE AS unique_products,
    avg(quantity) AS user_avg_quantity,
    (epoch_us(any_value(r)) - epoch_us(max(timestamp))) {_DAYS} AS days_since_last_purchase,
    (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) {_DAYS} AS customer_lifetime_days,
    CASE WHEN count(*) > 1 THEN (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) {_DAYS} / (count(*) - 1)
    END AS avg_days_between_purchases,
    count(*) FILTER (WHERE timestamp >= r - INTERVAL 30 DAY)::DOUBLE AS purchases_last_30d,
    coalesce(sum(quantity * price) FILTER (WHERE timestamp >= r - INTERVAL 30 DAY), 0) AS spend_last_30d,
    count(*) FILTER (WHERE timestamp >= r - INTERVAL 90 DAY)::DOUBLE AS purchases_last_90d,
    coalesce(sum(quantity * price) FILTER (WHERE timestamp >= r - INTERVAL 90 DAY), 0) AS spend_last_90d,
    max(timestamp) AS last_train_ts
  FROM train, ref GROUP BY user_id),
pf AS (
  SELECT user_id, product_id,
    count(*) AS up_purchase_count,
    sum(quantity * price) AS up_total_spend,
    avg(quantity) AS up_avg_quantity,
    (epoch_us(any_value(r)) - epoch_us(max(timestamp))) {_DAYS} AS up_days_since_last_purchase,
    max({{'t': timestamp, 'q': quantity}}).q AS up_last_quantity
  FROM train, ref GROUP BY user_id, product_id),
dflt AS (
  SELECT avg(total_transactions) AS total_transactions, avg(user_total_spend) AS user_total_spend,
    avg(user_avg_order_value) AS user_avg_order_value, avg(unique_products) AS unique_products,
    avg(user_avg_quantity) AS user_avg_quantity, avg(days_since_last_purchase) AS days_since_last_purchase,
    avg(customer_lifetime_days) AS customer_lifetime_days,
    avg(avg_days_between_purchases) AS avg_days_between_purchases,
    avg(purchases_last_30d) AS purchases_last_30d, avg(spend_last_30d) AS spend_last_30d,
    avg(purchases_last_90d) AS purchases_last_90d, avg(spend_last_90d) AS spend_last_90d
  FROM uf)
"""

TEMPORAL_SPLIT_SQL = "WITH " + _SPLIT_CTE + """
SELECT c.*, CASE WHEN c.timestamp < cutoff THEN 'train' ELSE 'test' END AS split, cutoff FROM clean c, cut
"""

REFERENCE_DATE_SQL = "WITH " + _SPLIT_CTE + "SELECT r AS reference_date, cutoff FROM ref, cut"

SPLIT_SUMMARY_SQL = "WITH " + _SPLIT_CTE + """
SELECT 'train' AS split, (SELECT count(*) FROM train) AS rows, cutoff, r AS reference_date, 27 AS feature_columns
FROM cut, ref
UNION ALL
SELECT 'test', (SELECT count(*) FROM test), cutoff, r, 27 FROM cut, ref
"""

LAST_TRAIN_TIMESTAMP_SQL = "WITH " + _SPLIT_CTE + """
SELECT user_id, max(timestamp) AS last_train_ts FROM train GROUP BY user_id
"""

USER_TOTALS_SQL = "WITH " + _SPLIT_CTE + """
SELECT user_id, count(*) AS total_transactions, sum(quantity * price) AS user_total_spend,
  avg(quantity * price) AS user_avg_order_value, count(DISTINCT product_id) AS unique_products,
  avg(quantity) AS user_avg_quantity, min(timestamp) AS first_purchase, max(timestamp) AS last_purchase
FROM train GROUP BY user_id
"""

USER_TRAILING_ACTIVITY_SQL = "WITH " + _USER_FEATURES_CTE + """
SELECT user_id, purchases_last_30d::BIGINT AS purchases_last_30d, spend_last_30d,
  purchases_last_90d::BIGINT AS purchases_last_90d, spend_last_90d FROM uf
"""

_USER_COLS = ", ".join(USER_FEATURE_COLUMNS)

USER_FEATURES_SQL = "WITH " + _USER_FEATURES_CTE + f"SELECT user_id, {_USER_COLS} FROM uf"

USER_DEFAULTS_SQL = "WITH " + _USER_FEATURES_CTE + "SELECT * FROM dflt"

PAIR_FEATURES_SQL = "WITH " + _USER_FEATURES_CTE + "SELECT * FROM pf"

FIT_FEATURES_STATE_SQL = "WITH " + _USER_FEATURES_CTE + """
SELECT r AS reference_date, (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM uf) AS users,
  (SELECT count(*) FROM pf) AS pairs FROM ref
"""

_TX_COLS = """total_value, day_of_week, month, is_weekend, days_since_prev_purchase"""


def _tx_sql(split: str) -> str:
    return f"""
  SELECT '{split}' AS split, s.user_id, s.product_id, s.timestamp, s.quantity, s.price,
    s.quantity * s.price AS total_value,
    (isodow(s.timestamp) - 1)::INTEGER AS day_of_week,
    month(s.timestamp)::INTEGER AS month,
    CASE WHEN isodow(s.timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend,
    coalesce(
      (epoch_us(s.timestamp) - epoch_us(lag(s.timestamp) OVER (
        PARTITION BY s.user_id ORDER BY s.timestamp, s.product_id, s.quantity, s.price))) {_DAYS},
      CASE WHEN uf.last_train_ts < s.timestamp AND lag(s.timestamp) OVER (
        PARTITION BY s.user_id ORDER BY s.timestamp, s.product_id, s.quantity, s.price) IS NULL
      THEN (epoch_us(s.timestamp) - epoch_us(uf.last_train_ts)) {_DAYS} END) AS days_since_prev_purchase
  FROM {split} s LEFT JOIN uf ON s.user_id = uf.user_id"""


TRANSACTION_FEATURES_SQL = "WITH " + _USER_FEATURES_CTE + _tx_sql("train") + " UNION ALL " + _tx_sql("test")


def _feature_table_sql(split: str) -> str:
    return "WITH " + _USER_FEATURES_CTE + _feature_rows_sql(split)


def _feature_rows_sql(split: str) -> str:
    filled = ", ".join(f"coalesce(uf.{c}, dflt.{c}) AS {c}" for c in USER_FEATURE_COLUMNS)
    return f""", tx AS ({_tx_sql(split)})
SELECT tx.user_id, tx.product_id, tx.timestamp, tx.quantity, tx.price, {_TX_COLS.replace('days_since', 'tx.days_since')},
  {filled},
  pf.up_purchase_count, pf.up_total_spend, pf.up_avg_quantity, pf.up_days_since_last_purchase, pf.up_last_quantity
FROM tx CROSS JOIN dflt
LEFT JOIN uf ON tx.user_id = uf.user_id
LEFT JOIN pf ON tx.user_id = pf.user_id AND tx.product_id = pf.product_id
"""


BUILD_FEATURE_STORE_SQL = f"""
SELECT 'train' AS split, * FROM ({_feature_table_sql("train")}) UNION ALL SELECT 'test', * FROM ({_feature_table_sql("test")})
"""
TRANSFORM_FEATURES_SQL = _feature_table_sql("test")
FIT_TRANSFORM_FEATURES_SQL = _feature_table_sql("train")

_GAPS_CTE = _SPLIT_CTE + f""",
lagged AS (
  SELECT *,
    lag(timestamp, 1) OVER w AS t1, lag(timestamp, 2) OVER w AS t2, lag(timestamp, 3) OVER w AS t3
  FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, product_id, quantity, price))
"""

PURCHASE_GAPS_SQL = "WITH " + _GAPS_CTE + f"""
SELECT user_id, product_id, timestamp, quantity, price,
  (epoch_us(timestamp) - epoch_us(t1)) {_DAYS} AS days_since_prev_purchase FROM lagged
"""

PURCHASE_LAGS_SQL = "WITH " + _GAPS_CTE + f"""
SELECT user_id, product_id, timestamp, quantity, price,
  (epoch_us(timestamp) - epoch_us(t1)) {_DAYS} AS days_since_lag_1,
  (epoch_us(timestamp) - epoch_us(t2)) {_DAYS} AS days_since_lag_2,
  (epoch_us(timestamp) - epoch_us(t3)) {_DAYS} AS days_since_lag_3 FROM lagged
"""

FULL_HISTORY_FEATURE_GROUPS_SQL = "WITH " + _SPLIT_CTE + f""", anchor AS (SELECT max(timestamp) AS r FROM clean)
SELECT user_id,
  count(*) AS total_transactions, sum(quantity * price) AS total_spend, avg(quantity * price) AS avg_order_value,
  count(DISTINCT product_id) AS unique_products, avg(quantity) AS avg_quantity,
  (epoch_us(any_value(r)) - epoch_us(max(timestamp))) {_DAYS} AS days_since_last_purchase,
  (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) {_DAYS} AS customer_lifetime_days,
  CASE WHEN count(*) > 1 THEN (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) {_DAYS} / (count(*) - 1)
  END AS avg_days_between_purchases,
  count(*) FILTER (WHERE timestamp >= r - INTERVAL 30 DAY) AS purchases_last_30d,
  coalesce(sum(quantity * price) FILTER (WHERE timestamp >= r - INTERVAL 30 DAY), 0) AS spend_last_30d,
  count(*) FILTER (WHERE timestamp >= r - INTERVAL 90 DAY) AS purchases_last_90d,
  coalesce(sum(quantity * price) FILTER (WHERE timestamp >= r - INTERVAL 90 DAY), 0) AS spend_last_90d
FROM clean, anchor GROUP BY user_id
"""

PRODUCT_FEATURES_SQL = "WITH " + _SPLIT_CTE + """, p AS (
  SELECT product_id, count(*) AS transactions, count(DISTINCT user_id) AS unique_users,
    sum(quantity) AS total_quantity, sum(quantity * price) AS revenue,
    max({'t': timestamp, 'p': price}).p AS last_price
  FROM train GROUP BY product_id)
SELECT *, (rank() OVER (ORDER BY transactions DESC))::INTEGER AS sales_rank,
  (rank() OVER (ORDER BY last_price DESC))::INTEGER AS price_rank FROM p
"""

REPURCHASE_LABELS_SQL = "WITH " + _SPLIT_CTE + """
SELECT user_id, product_id, any_value(cutoff) AS as_of,
  CASE WHEN count(*) FILTER (WHERE timestamp >= cutoff AND timestamp < cutoff + INTERVAL 30 DAY) > 0
  THEN 1 ELSE 0 END AS label
FROM clean, cut GROUP BY user_id, product_id
HAVING count(*) FILTER (WHERE timestamp < cutoff) > 0
"""

SPLIT_COVERAGE_SQL = "WITH " + _SPLIT_CTE + """,
tu AS (SELECT user_id, count(*) AS n, max(timestamp) AS last FROM train GROUP BY user_id),
tp AS (SELECT DISTINCT user_id, product_id FROM train),
ties AS (SELECT count(*) AS n FROM clean GROUP BY user_id, timestamp)
SELECT
  (SELECT count(*) FROM train) AS train_rows,
  (SELECT count(*) FROM test) AS test_rows,
  (SELECT count(*) FROM tu) AS train_users,
  (SELECT count(*) FROM tp) AS train_pairs,
  (SELECT count(*) FROM test t WHERE NOT EXISTS (SELECT 1 FROM tu WHERE tu.user_id = t.user_id))
    AS test_rows_unseen_user,
  (SELECT count(*) FROM test t WHERE NOT EXISTS (
     SELECT 1 FROM tp WHERE tp.user_id = t.user_id AND tp.product_id = t.product_id)) AS test_rows_unseen_pair,
  (SELECT count(*) FROM tu WHERE n = 1) AS one_purchase_users,
  (SELECT count(*) FROM tu, ref WHERE tu.last < r - INTERVAL 30 DAY) AS idle_30d_users,
  (SELECT coalesce(sum(n), 0) FROM ties WHERE n > 1) AS tied_rows,
  (SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean)) AS duplicate_rows
"""

__all__ = [
    "FULL_HISTORY_COLUMNS", "TRAIN_FRACTION", "build_feature_store", "days_between", "fit_features_state",
    "fit_transform_features", "full_history_feature_groups", "last_train_timestamp", "pair_features",
    "product_features", "purchase_gaps", "purchase_lags", "reference_date", "repurchase_labels",
    "split_coverage", "split_summary", "temporal_split", "transaction_features", "transform_features",
    "user_defaults", "user_features", "user_totals", "user_trailing_activity",
]

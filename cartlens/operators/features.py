"""Frozen user, user-product and transaction features.

``FeatureBuilder.fit`` reads the training split only and freezes: the
reference date (latest training timestamp), each user's last training
timestamp, the user table (twelve features), the pair table (five features)
and the per-feature user defaults. ``FeatureModel.transform`` applies that
state to any split without refitting, so test rows never change a fitted
value.

Every per-key table comes from one aggregate per key: the 30- and 90-day
trailing totals are conditional aggregates of the same ``groupBy`` rather
than filtered re-aggregations joined back, and the last quantity of a pair is
a ``max`` over ``(timestamp, quantity)`` rather than a global sort.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.expressions import day_of_week, days_between, is_weekend, total_value
from cartlens.operators.sequences import ROW_ORDER, with_previous_timestamps
from cartlens.operators.splitting import latest_timestamp, ts_literal
from cartlens.operators.ordering import with_dense_free_rank
from cartlens.schema import (
    FEATURE_TABLE_COLUMNS,
    PAIR_FEATURE_COLUMNS,
    PURCHASE_COLUMNS,
    TRANSACTION_FEATURE_COLUMNS,
    USER_FEATURE_COLUMNS,
)
from cartlens.storage import freeze, keep

TRAILING_DAYS = (30, 90)


def _since(anchor: dt.datetime, days: int) -> Column:
    return F.col("timestamp") >= ts_literal(anchor) - F.make_dt_interval(F.lit(days))


def pair_aggregates(rows: DataFrame, anchor: dt.datetime, horizons=TRAILING_DAYS) -> DataFrame:
    """One row per (user_id, product_id) of ``rows``: row count, spend,
    quantity sum, first purchase, the latest (timestamp, quantity), and the
    trailing counts and spend over each horizon before ``anchor``.

    This is the only pass over the purchase rows: its shuffle is keyed by the
    pair and combined map-side, so even an account holding a large share of
    all rows is spread over as many groups as it has products. User totals
    are then summed from this much smaller table.
    """
    tv = total_value()
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(tv).alias("spend"),
        F.sum("quantity").alias("qty"),
        F.min("timestamp").alias("first_ts"),
        F.max(F.struct("timestamp", "quantity")).alias("latest"),
    ]
    for h in horizons:
        recent = _since(anchor, h)
        aggs.append(F.count_if(recent).alias(f"n_{h}d"))
        aggs.append(F.sum(F.when(recent, tv)).alias(f"spend_{h}d"))
    return rows.groupBy("user_id", "product_id").agg(*aggs)


def _time(anchor: dt.datetime | Column) -> Column:
    return anchor if isinstance(anchor, Column) else ts_literal(anchor)


def user_aggregates(pairs: DataFrame, horizons=TRAILING_DAYS, keys=("user_id",)) -> DataFrame:
    """Per user totals from ``pair_aggregates`` output (trailing values are
    0 when the user has no row in the horizon)."""
    aggs = [
        F.sum("n").alias("total_transactions"),
        F.sum("spend").alias("user_total_spend"),
        (F.sum("spend") / F.sum("n")).alias("user_avg_order_value"),
        F.count(F.lit(1)).alias("unique_products"),
        (F.sum("qty") / F.sum("n")).alias("user_avg_quantity"),
        F.min("first_ts").alias("first_purchase"),
        F.max(F.col("latest")["timestamp"]).alias("last_purchase"),
    ]
    for h in horizons:
        aggs.append(F.sum(f"n_{h}d").alias(f"purchases_last_{h}d"))
        aggs.append(F.coalesce(F.sum(f"spend_{h}d"), F.lit(0.0)).alias(f"spend_last_{h}d"))
    return pairs.groupBy(*keys).agg(*aggs)


def user_feature_table(pairs: DataFrame, anchor: dt.datetime | Column, keys=("user_id",)) -> DataFrame:
    """The twelve user features (all double) plus ``last_train_ts``, from
    ``pair_aggregates`` output anchored at ``anchor``: one time, or a column
    among ``keys``."""
    a = user_aggregates(pairs, keys=keys)
    lifetime = days_between("first_purchase", "last_purchase")
    n = F.col("total_transactions")
    feats = {
        "total_transactions": n,
        "user_total_spend": F.col("user_total_spend"),
        "user_avg_order_value": F.col("user_avg_order_value"),
        "unique_products": F.col("unique_products"),
        "user_avg_quantity": F.col("user_avg_quantity"),
        "days_since_last_purchase": days_between(F.col("last_purchase"), _time(anchor)),
        "customer_lifetime_days": lifetime,
        "avg_days_between_purchases": F.when(n > 1, lifetime / (n - 1)),
        "purchases_last_30d": F.col("purchases_last_30d"),
        "spend_last_30d": F.col("spend_last_30d"),
        "purchases_last_90d": F.col("purchases_last_90d"),
        "spend_last_90d": F.col("spend_last_90d"),
    }
    return a.select(
        *keys,
        *[feats[c].cast("double").alias(c) for c in USER_FEATURE_COLUMNS],
        F.col("last_purchase").alias("last_train_ts"),
    )


def pair_feature_table(pairs: DataFrame, anchor: dt.datetime | Column, keys=("user_id", "product_id")) -> DataFrame:
    """The five pair features per (user_id, product_id), from
    ``pair_aggregates`` output; the last quantity is the largest among rows
    sharing the latest timestamp."""
    return pairs.select(
        *keys,
        F.col("n").alias("up_purchase_count"),
        F.col("spend").alias("up_total_spend"),
        (F.col("qty") / F.col("n")).alias("up_avg_quantity"),
        days_between(F.col("latest")["timestamp"], _time(anchor)).alias("up_days_since_last_purchase"),
        F.col("latest")["quantity"].alias("up_last_quantity"),
    )


def defaults_of(users: DataFrame) -> DataFrame:
    """Unweighted mean over users of each user feature, NULLs skipped."""
    return users.agg(*[F.avg(c).alias(c) for c in USER_FEATURE_COLUMNS])


def _transaction_columns(rows: DataFrame) -> DataFrame:
    """Replaces ``_prev_ts_1``, and ``last_train_ts`` if there, by the transaction features. They follow from the other
    columns, so this comes after joins, which then have less to shuffle."""
    gap = days_between(F.col("_prev_ts_1"), F.col("timestamp"))
    if "last_train_ts" in rows.columns:
        bridge = F.when(
            F.col("timestamp") > F.col("last_train_ts"),
            days_between(F.col("last_train_ts"), F.col("timestamp")),
        )
        gap = F.coalesce(gap, bridge)
    return rows.withColumns(
        {
            "total_value": total_value(),
            "day_of_week": day_of_week(),
            "month": F.month("timestamp").cast("int"),
            "is_weekend": is_weekend(),
            "days_since_prev_purchase": gap.cast("double"),
        }
    ).drop("_prev_ts_1", "last_train_ts")


def transaction_features(rows: DataFrame, last_train_ts: DataFrame | None = None,
                         bucket_unit: str = "day", order=ROW_ORDER) -> DataFrame:
    """Value, calendar features and days since the user's previous row.

    Each user's rows are ordered by timestamp, product, quantity and price, or by ``order``. A
    user's first row is bridged to ``last_train_ts`` (columns ``user_id``,
    ``last_train_ts``) when that lies strictly earlier; otherwise it is NULL.
    """
    out = with_previous_timestamps(rows, lags=1, order=order, bucket_unit=bucket_unit)
    if last_train_ts is not None:
        out = out.join(last_train_ts.select("user_id", "last_train_ts"), "user_id", "left")
    return _transaction_columns(out)


@dataclass
class FeatureModel:
    """State frozen by ``FeatureBuilder.fit``; transforms never refit."""

    reference_date: dt.datetime
    users: DataFrame  # user_id, twelve features, last_train_ts
    pairs: DataFrame  # user_id, product_id, five features
    defaults: dict = field(default_factory=dict)
    train_rows: int = 0

    def last_train_timestamp(self) -> DataFrame:
        return self.users.select("user_id", "last_train_ts")

    def user_features(self) -> DataFrame:
        return self.users.select("user_id", *USER_FEATURE_COLUMNS)

    def user_defaults(self) -> DataFrame:
        spark = self.users.sparkSession
        schema = ", ".join(f"{c} double" for c in USER_FEATURE_COLUMNS)
        return spark.createDataFrame([tuple(self.defaults[c] for c in USER_FEATURE_COLUMNS)], schema)

    def save(self, path: str) -> None:
        """Writes the state to a new folder. The last file written is the one that ``load`` reads first, so a
        model that was saved in part can't be loaded."""
        self.users.write.parquet(f"{path}/users")
        self.pairs.write.parquet(f"{path}/pairs")
        facts = self.user_defaults().withColumns(
            {"reference_date": ts_literal(self.reference_date), "train_rows": F.lit(self.train_rows).cast("bigint")})
        facts.coalesce(1).write.parquet(f"{path}/facts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureModel:
        """A saved model; nothing but its own folder is read."""
        facts = spark.read.parquet(f"{path}/facts").first()
        return cls(facts["reference_date"], spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/pairs"),
                   {c: facts[c] for c in USER_FEATURE_COLUMNS}, facts["train_rows"])

    def transform(self, rows: DataFrame, bucket_unit: str = "day", order=ROW_ORDER) -> DataFrame:
        """The 27-column feature table for ``rows`` (any split); extra input
        columns are carried along after the features."""
        tx = with_previous_timestamps(rows, lags=1, order=order, bucket_unit=bucket_unit)
        # One join by user brings both the bridge timestamp and the features. It comes last, as its columns are the most to shuffle.
        tx = _transaction_columns(tx.join(self.pairs, ["user_id", "product_id"], "left").join(self.users, "user_id", "left"))
        filled = {
            c: F.coalesce(F.col(c), F.lit(self.defaults[c]).cast("double")) for c in USER_FEATURE_COLUMNS
        }
        tx = tx.withColumns(filled)
        extra = [c for c in rows.columns if c not in FEATURE_TABLE_COLUMNS]
        return tx.select(*FEATURE_TABLE_COLUMNS, *extra)


class FeatureBuilder:
    """Fits user and pair features on training rows (clean log)."""

    def fit(self, train: DataFrame) -> FeatureModel:
        train = train.select(*PURCHASE_COLUMNS)
        reference_date = latest_timestamp(train)  # raises on an empty split
        aggregates = keep(pair_aggregates(train, reference_date), "pair-totals")
        users = keep(user_feature_table(aggregates, reference_date), "user-features")
        pairs = pair_feature_table(aggregates, reference_date)
        row = users.agg(
            *[F.avg(c).alias(c) for c in USER_FEATURE_COLUMNS],
            F.sum("total_transactions").cast("long").alias("_rows"),
        ).first()
        defaults = {c: row[c] for c in USER_FEATURE_COLUMNS}
        return FeatureModel(reference_date, users, pairs, defaults, int(row["_rows"] or 0))

    def fit_transform(self, train: DataFrame) -> DataFrame:
        return self.fit(train).transform(train)


def product_features(train: DataFrame) -> DataFrame:
    """Per product of the training rows: volume, buyers, revenue, latest
    price (highest among rows tied on the latest timestamp) and ranks."""
    per_product = freeze(train.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(total_value()).alias("revenue"),
        F.max(F.struct("timestamp", "price"))["price"].alias("last_price"),
    ))
    ranked = with_dense_free_rank(per_product, "transactions", "sales_rank")
    ranked = with_dense_free_rank(ranked, "last_price", "price_rank")
    return ranked.select(
        "product_id", F.col("transactions").cast("long"), F.col("unique_users").cast("long"), "total_quantity",
        "revenue", "last_price", "sales_rank", "price_rank",
    )


def repurchase_labels(clean: DataFrame, as_of: dt.datetime, horizon_days: int = 30) -> DataFrame:
    """Per pair with a row before ``as_of``: 1 when it has a row in
    ``[as_of, as_of + horizon_days)``, else 0. One pair-keyed aggregation."""
    d = ts_literal(as_of)
    end = d + F.make_dt_interval(F.lit(horizon_days))
    ts = F.col("timestamp")
    return (
        clean.filter(ts < end)
        .groupBy("user_id", "product_id")
        .agg(
            F.count_if(ts < d).alias("_before"),
            F.count_if(ts >= d).alias("_inside"),
        )
        .filter(F.col("_before") > 0)
        .select(
            "user_id",
            "product_id",
            d.alias("as_of"),
            F.when(F.col("_inside") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("label"),
        )
    )


def fit_state_summary(model: FeatureModel) -> DataFrame:
    spark = model.users.sparkSession
    users = model.users.count()
    pairs = model.pairs.count()
    return spark.createDataFrame(
        [(model.reference_date, model.train_rows, users, pairs)],
        "reference_date timestamp_ntz, train_rows bigint, users bigint, pairs bigint",
    )


__all__ = [
    "TRANSACTION_FEATURE_COLUMNS",
    "FeatureBuilder",
    "FeatureModel",
    "PAIR_FEATURE_COLUMNS",
    "defaults_of",
    "pair_aggregates",
    "product_features",
    "repurchase_labels",
    "pair_feature_table",
    "transaction_features",
    "user_aggregates",
    "user_feature_table",
]

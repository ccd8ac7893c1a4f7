"""Time-based train/test split.

The cutoff lies at a fraction of the time span, not of the rows:
``cutoff = min + ceil(fraction * (max - min))`` in exact microseconds. Rows
before it are training rows; rows at or after it are test rows. The cutoff is
computed by one global aggregate and then used as a literal, so the split
filters reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.expressions import days_between


def _micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


@dataclass(frozen=True)
class TimeSplit:
    cutoff: dt.datetime
    train: DataFrame
    test: DataFrame

    def labelled(self) -> DataFrame:
        """Both splits in one table with ``split`` and ``cutoff`` columns."""
        return label_split(self.train.unionByName(self.test), self.cutoff)


def split_cutoff(clean: DataFrame, train_fraction: float = 0.8) -> dt.datetime:
    """The cutoff timestamp of a time split of ``clean``."""
    if not 0 < train_fraction < 1:
        raise ValueError("train_fraction must lie strictly between 0 and 1")
    row = clean.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("cannot split an empty purchase log")
    lo, hi = row["lo"], row["hi"]
    span = _micros(hi - lo)
    frac = Fraction(str(train_fraction))
    offset = -((-span * frac.numerator) // frac.denominator)  # exact ceiling
    return lo + dt.timedelta(microseconds=offset)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-free literal. It is made from text, as a datetime literal would be
    shifted by the difference between Python's and the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def temporal_split(clean: DataFrame, train_fraction: float = 0.8) -> TimeSplit:
    cutoff = split_cutoff(clean, train_fraction)
    c = ts_literal(cutoff)
    return TimeSplit(
        cutoff=cutoff,
        train=clean.filter(F.col("timestamp") < c),
        test=clean.filter(F.col("timestamp") >= c),
    )


def label_split(df: DataFrame, cutoff: dt.datetime) -> DataFrame:
    c = ts_literal(cutoff)
    return df.withColumns(
        {
            "split": F.when(F.col("timestamp") < c, F.lit("train")).otherwise(F.lit("test")),
            "cutoff": c,
        }
    )


def latest_timestamp(df: DataFrame) -> dt.datetime:
    """Latest timestamp of ``df``; raises on an empty input."""
    value = df.agg(F.max("timestamp")).first()[0]
    if value is None:
        raise ValueError("cannot anchor features on an empty table")
    return value


def split_summary(split: TimeSplit, reference_date: dt.datetime, feature_columns: int = 27) -> DataFrame:
    """Rows per split with the cutoff and the reference date."""
    counts = split.labelled().groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    spark = split.train.sparkSession
    names = spark.createDataFrame([("train",), ("test",)], "split string")
    return (
        names.join(counts, "split", "left")
        .select(
            "split",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            ts_literal(split.cutoff).alias("cutoff"),
            ts_literal(reference_date).alias("reference_date"),
            F.lit(feature_columns).cast("int").alias("feature_columns"),
        )
    )


def split_coverage(clean: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Cold-start and tie exposure of a time split, as one row."""
    split = temporal_split(clean, train_fraction)
    ref = latest_timestamp(split.train)
    recent = F.col("timestamp") >= ts_literal(ref) - F.expr("INTERVAL 30 DAYS")

    labelled = split.labelled()
    # Per pair: row counts on each side. Users and pairs come from one grouping.
    pairs = labelled.groupBy("user_id", "product_id").agg(
        F.count_if(F.col("split") == "train").alias("train_n"),
        F.count_if(F.col("split") == "test").alias("test_n"),
        F.count_if((F.col("split") == "train") & recent).alias("recent_n"),
    )
    users = pairs.groupBy("user_id").agg(
        F.sum("train_n").alias("train_n"),
        F.sum("test_n").alias("test_n"),
        F.sum("recent_n").alias("recent_n"),
        F.count_if(F.col("train_n") > 0).alias("train_pairs"),
        F.sum(F.when(F.col("train_n") == 0, F.col("test_n")).otherwise(0)).alias("unseen_pair_rows"),
    )
    user_stats = users.agg(
        F.sum("train_n").alias("train_rows"),
        F.sum("test_n").alias("test_rows"),
        F.count_if(F.col("train_n") > 0).alias("train_users"),
        F.sum("train_pairs").alias("train_pairs"),
        F.sum(F.when(F.col("train_n") == 0, F.col("test_n")).otherwise(0)).alias("test_rows_unseen_user"),
        F.sum("unseen_pair_rows").alias("test_rows_unseen_pair"),
        F.count_if(F.col("train_n") == 1).alias("one_purchase_users"),
        F.count_if((F.col("train_n") > 0) & (F.col("recent_n") == 0)).alias("idle_30d_users"),
    )
    ties = (
        clean.groupBy("user_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("tied_rows"))
    )
    dups = (
        clean.groupBy(*clean.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(F.col("n") - 1).alias("duplicate_rows"))
    )
    out = user_stats.crossJoin(ties).crossJoin(dups)
    cols = [
        "train_rows", "test_rows", "train_users", "train_pairs", "test_rows_unseen_user",
        "test_rows_unseen_pair", "one_purchase_users", "idle_30d_users", "tied_rows", "duplicate_rows",
    ]
    return out.select([F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


__all__ = [
    "TimeSplit",
    "days_between",
    "label_split",
    "latest_timestamp",
    "split_coverage",
    "split_cutoff",
    "split_summary",
    "temporal_split",
    "ts_literal",
]

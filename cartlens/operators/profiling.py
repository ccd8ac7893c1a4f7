"""Quality checks and distributions of the raw purchase log.

These jobs read the log as delivered, so they handle missing values the way
a profiling notebook would: NULL group keys are left out, ``transactions``
counts every row of a group, distinct counts ignore NULL, sums of nothing are
0, and whole-row copies treat NULL as equal to NULL and NaN as equal to NaN.
A NaN price always counts as missing.

Two notions of spend exist on purpose: ``user_activity.total_spend`` sums the
unit price of each row (as the profiling report always did), while the
feature tables sum quantity times price.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.functions.expressions import epoch_days, micros_between, money_sum, present_price, timestamp_text
from cartlens.operators.ordering import exact_quantiles_by, values_at, with_weighted_ranges
from cartlens.schema import PURCHASE_COLUMNS
from cartlens.storage import freeze

#: Rows that a task compares with each other, on average, when copies are looked for in a large log.
COMPARED_ROWS = 2_000_000


def _missing(c: str):
    """A missing cell: NULL, or NaN for the price."""
    return ~present_price("price") if c == "price" else F.col(c).isNull()


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def column_profile(raw: DataFrame) -> DataFrame:
    """Position, name, SQL type and present-value count of each column."""
    counts = raw.agg(*[F.count_if(~_missing(c)).alias(c) for c in PURCHASE_COLUMNS])
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    stack = ", ".join(
        f"{i + 1}, '{c}', '{types[c]}', `{c}`" for i, c in enumerate(PURCHASE_COLUMNS)
    )
    return counts.selectExpr(
        f"stack({len(PURCHASE_COLUMNS)}, {stack}) as (position, column_name, data_type, non_missing)"
    ).select(
        F.col("position").cast("int"), "column_name", "data_type", F.col("non_missing").cast("long")
    )


def missing_values(raw: DataFrame) -> DataFrame:
    """Missing cells per column and in total."""
    counts = raw.agg(*[F.count_if(_missing(c)).alias(c) for c in PURCHASE_COLUMNS])
    total = " + ".join(f"`{c}`" for c in PURCHASE_COLUMNS)
    stack = ", ".join(f"'{c}', `{c}`" for c in PURCHASE_COLUMNS)
    return counts.selectExpr(
        f"stack({len(PURCHASE_COLUMNS) + 1}, {stack}, 'total', {total}) as (column_name, missing)"
    ).select("column_name", F.col("missing").cast("long"))


def _copies(raw: DataFrame) -> DataFrame:
    """One row: rows and duplicate_rows. Grouping treats NULL = NULL and
    NaN = NaN. Nearly every row is a group of its own, so the rows are dealt
    out first, to more tasks the more there are. The price plays no part in
    that: copies meet by the other columns, whatever the form of a NaN."""
    tasks = max(_spark(raw).sparkContext.defaultParallelism, -(-raw.count() // COMPARED_ROWS))
    return (
        raw.repartition(tasks, *[c for c in PURCHASE_COLUMNS if c != "price"])
        .groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        )
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    return _copies(raw).select("rows", "duplicate_rows")


def _summary_aggs() -> list:
    missing_total = sum((F.count_if(_missing(c)) for c in PURCHASE_COLUMNS[1:]), F.count_if(_missing("user_id")))
    return [
        missing_total.cast("long").alias("missing_values"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("product_id").alias("unique_products"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    ]


def quality_summary(raw: DataFrame) -> DataFrame:
    stats = raw.agg(*_summary_aggs())
    return _copies(raw).crossJoin(stats).select(
        "rows",
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        "missing_values",
        "duplicate_rows",
        F.col("unique_users").cast("long"),
        F.col("unique_products").cast("long"),
        "min_timestamp",
        "max_timestamp",
    )


def _prices_per_product(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct(F.when(present_price("price"), F.col("price"))).alias("n")
    )


def price_consistency(raw: DataFrame) -> DataFrame:
    """How many products have each number of distinct present prices."""
    return (
        _prices_per_product(raw)
        .groupBy(F.col("n").cast("long").alias("distinct_prices_per_product"))
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.desc("product_count"), F.asc("distinct_prices_per_product"))
    )


def price_consistency_ok(raw: DataFrame) -> DataFrame:
    return _prices_per_product(raw).agg(
        F.coalesce(F.bool_and(F.col("n") == 1), F.lit(True)).alias("price_consistency_ok")
    )


def user_activity(raw: DataFrame) -> DataFrame:
    """Per user: rows, distinct products, total quantity and the sum of unit
    prices rounded half-to-even to cents (summed exactly as decimals)."""
    return raw.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("product_id").alias("unique_products"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        money_sum(F.when(present_price("price"), F.col("price"))).alias("total_spend"),
    )


def product_activity(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
    )


def daily_activity(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("timestamp").isNotNull()).groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def approx_daily_distinct(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``daily_activity`` with HyperLogLog++ distinct counts: fixed-size
    sketches merge map-side, so no per-day set of ids is ever shuffled."""
    return raw.filter(F.col("timestamp").isNotNull()).groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("user_id", rsd).alias("distinct_users"),
        F.approx_count_distinct("product_id", rsd).alias("distinct_products"),
    )


def _micros(ts_col: str):
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts_col))


def _moments(raw: DataFrame):
    """count, mean, std, min, max of quantity, price and timestamp (days)."""
    price = F.when(present_price("price"), F.col("price"))
    micros = _micros("timestamp")
    return raw.agg(
        F.count("quantity").alias("q_n"),
        F.avg("quantity").alias("q_mean"),
        F.stddev_samp("quantity").alias("q_std"),
        F.min("quantity").alias("q_min"),
        F.max("quantity").alias("q_max"),
        F.count(price).alias("p_n"),
        F.avg(price).alias("p_mean"),
        F.stddev_samp(price).alias("p_std"),
        F.min(price).alias("p_min"),
        F.max(price).alias("p_max"),
        F.count("timestamp").alias("t_n"),
        # Exact mean: decimal sum of microseconds, no overflow, no rounding.
        (F.sum(micros.cast("decimal(38,0)")) / F.count("timestamp")).alias("t_mean_micros"),
        F.min(micros).alias("t_min"),
        F.max(micros).alias("t_max"),
    ).first()


_DESCRIBE_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)
_QS = [0.25, 0.5, 0.75]


def _long_values(raw: DataFrame) -> DataFrame:
    """(column_name, v) rows: quantity, present prices and timestamps as
    microseconds since the epoch, all exact as doubles."""
    return raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("quantity").alias("k"), F.col("quantity").cast("double").alias("v")),
                F.struct(F.lit("price").alias("k"), F.when(present_price("price"), F.col("price")).alias("v")),
                F.struct(F.lit("timestamp").alias("k"), _micros("timestamp").cast("double").alias("v")),
            )
        ).alias("s")
    ).select(F.col("s.k").alias("k"), F.col("s.v").alias("v"))


def _describe(raw: DataFrame, quartiles) -> DataFrame:
    m = _moments(raw)
    day = 86_400_000_000.0
    q_q, q_p, q_t = quartiles(raw)

    def f(x):
        return None if x is None else float(x)

    def days(x):
        return None if x is None else float(x) / day

    rows = [
        ("quantity", m["q_n"], f(m["q_mean"]), f(m["q_std"]), f(m["q_min"]), *[f(v) for v in q_q], f(m["q_max"])),
        ("price", m["p_n"], f(m["p_mean"]), f(m["p_std"]), f(m["p_min"]), *[f(v) for v in q_p], f(m["p_max"])),
        (
            "timestamp", m["t_n"], days(m["t_mean_micros"]), None, days(m["t_min"]),
            *[days(v) for v in q_t], days(m["t_max"]),
        ),
    ]
    return _spark(raw).createDataFrame(rows, _DESCRIBE_SCHEMA)


def describe_columns(raw: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of
    quantity, price and timestamp (timestamp in days since the epoch)."""
    def exact(r: DataFrame):
        found = exact_quantiles_by(_long_values(r), "k", "v", _QS)
        return [found.get(c, (0, [None, None, None]))[1] for c in ("quantity", "price", "timestamp")]

    return _describe(raw, exact)


def approx_describe_columns(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``describe_columns`` with quartiles from a mergeable quantile
    sketch; each is a present value whose rank is within count/accuracy of
    the exact one."""

    def approx(r: DataFrame):
        # One pass: one sketch per column, merged map-side.
        found = {
            row["k"]: row["q"]
            for row in _long_values(r).filter(F.col("v").isNotNull()).groupBy("k")
            .agg(F.percentile_approx("v", _QS, accuracy).alias("q")).collect()
        }
        return [found.get(c) or [None, None, None] for c in ("quantity", "price", "timestamp")]

    return _describe(raw, approx)


def profile_findings(raw: DataFrame) -> DataFrame:
    """The profiling report in one row of fifteen fields."""
    price = F.when(present_price("price"), F.col("price"))
    stats = raw.agg(
        *_summary_aggs(),
        F.avg("quantity").alias("quantity_mean"),
        F.min("quantity").alias("quantity_min"),
        F.max("quantity").alias("quantity_max"),
        F.avg(price).alias("price_mean"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
    )
    ok = price_consistency_ok(raw)
    return _copies(raw).crossJoin(stats).crossJoin(ok).select(
        "rows",
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        "missing_values",
        "duplicate_rows",
        F.col("unique_users").cast("long"),
        F.col("unique_products").cast("long"),
        timestamp_text("min_timestamp").alias("min_timestamp"),
        timestamp_text("max_timestamp").alias("max_timestamp"),
        "price_consistency_ok",
        F.col("quantity_mean").cast("double"),
        F.col("quantity_min").cast("long"),
        F.col("quantity_max").cast("long"),
        F.col("price_mean").cast("double"),
        F.col("price_min").cast("double"),
        F.col("price_max").cast("double"),
    )


def quantity_histogram(raw: DataFrame) -> DataFrame:
    """Row count for every integer between the smallest and largest quantity."""
    q = raw.filter(F.col("quantity").isNotNull())
    bounds = q.agg(F.min("quantity").alias("lo"), F.max("quantity").alias("hi")).first()
    spark = _spark(raw)
    if bounds["lo"] is None:
        return spark.createDataFrame([], "quantity bigint, rows bigint")
    counts = q.groupBy("quantity").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(int(bounds["lo"]), int(bounds["hi"]) + 1).withColumnRenamed("id", "quantity")
    return grid.join(counts, "quantity", "left").select(
        "quantity", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def _price_bins(raw: DataFrame, bins: int):
    prices = raw.filter(present_price("price")).select("price")
    b = prices.agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi"),
                   F.stddev_samp("price").alias("s")).first()
    if not b["n"]:
        return prices, None
    lo, hi = float(b["lo"]), float(b["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return prices, {"n": int(b["n"]), "lo": lo, "hi": hi, "w": (hi - lo) / bins, "s": b["s"],
                    "min": float(b["lo"]), "max": float(b["hi"])}


def price_histogram(raw: DataFrame, bins: int = 15) -> DataFrame:
    """Counts of present prices in ``bins`` equal-width bins; the last bin
    also holds the maximum."""
    spark = _spark(raw)
    prices, b = _price_bins(raw, bins)
    schema = "bin int, bin_start double, bin_end double, rows bigint"
    if b is None:
        return spark.createDataFrame([], schema)
    lo, w = F.lit(b["lo"]), F.lit(b["w"])
    guess = F.floor((F.col("price") - lo) / w).cast("int") + 1

    def start(k):
        return lo + (k - 1) * w

    # Correct a floating-point guess against the stated bin edges.
    exact = (
        F.when(F.col("price") < start(F.col("_g")), F.col("_g") - 1)
        .when(F.col("price") >= start(F.col("_g") + 1), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = (
        prices.withColumn("_g", guess)
        .withColumn("bin", F.least(F.greatest(exact, F.lit(1)), F.lit(bins)))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + F.col("bin") * w).alias("bin_end"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )


def price_density(raw: DataFrame, points: int = 200, bins: int = 15) -> DataFrame:
    """Gaussian kernel density of present prices at ``points`` evenly spaced
    prices, bandwidth ``s * n^(-1/5)``, scaled to the histogram's counts.

    Prices are counted per distinct value first; the grid (``points`` rows,
    a fixed size) is broadcast against those counts."""
    spark = _spark(raw)
    schema = "point int, price double, density double"
    prices, b = _price_bins(raw, bins)
    if b is None or b["n"] < 2 or not b["s"]:
        return spark.createDataFrame([], schema)
    n, s, lo, hi, w = b["n"], float(b["s"]), b["min"], b["max"], b["w"]
    h = s * n ** (-0.2)
    scale = n * w / (n * h * math.sqrt(2 * math.pi))
    counts = prices.groupBy(F.col("price").alias("x")).agg(F.count(F.lit(1)).alias("c"))
    step = (hi - lo) / (points - 1)
    grid = spark.range(points).select(
        F.col("id").cast("int").alias("point"), (F.lit(lo) + F.col("id") * F.lit(step)).alias("price")
    )
    kernel = F.col("c") * F.exp(-F.pow(F.col("price") - F.col("x"), 2) / F.lit(2 * h * h))
    return (
        counts.crossJoin(F.broadcast(grid))
        .groupBy("point", "price")
        .agg((F.sum(kernel) * F.lit(scale)).alias("density"))
    )


def quantity_price_points(raw: DataFrame) -> DataFrame:
    return (
        raw.filter(F.col("quantity").isNotNull() & present_price("price"))
        .groupBy("quantity", "price")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _ranked(top: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number a short, already limited result 1..k (k is a small constant)."""
    return top.withColumn(name, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def first_transactions(raw: DataFrame, k: int = 5) -> DataFrame:
    order = [
        F.asc_nulls_last("timestamp"), F.asc_nulls_last("user_id"), F.asc_nulls_last("product_id"),
        F.asc_nulls_last("quantity"), F.asc_nulls_last("price"),
    ]
    top = raw.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", *PURCHASE_COLUMNS)


def top_users(raw: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("transactions"), F.asc("user_id")]
    top = user_activity(raw).orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "user_id", "transactions", "unique_products", "total_quantity",
                                      "total_spend")


def top_products(raw: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("transactions"), F.asc("product_id")]
    top = product_activity(raw).orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "product_id", "transactions", "unique_users", "total_quantity")


def latest_days(raw: DataFrame, k: int = 5) -> DataFrame:
    return daily_activity(raw).orderBy(F.desc("date")).limit(k).orderBy("date")


def _concentration(raw: DataFrame, key: str, entity: str) -> DataFrame:
    counts = freeze(raw.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    head = counts.orderBy(F.desc("n"), F.asc(key)).limit(1).first()
    spark = _spark(raw)
    schema = ("entity string, entities bigint, rows bigint, top_entity string, top_share double, "
              "top_decile_share double, median_rows double")
    if head is None:
        return spark.createDataFrame([(entity, 0, 0, None, None, None, None)], schema)
    # Entities per activity level: far fewer rows than entities.
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("k"))
    tot = levels.agg(F.sum("k").alias("e"), F.sum(F.col("n") * F.col("k")).alias("r")).first()
    entities, rows = int(tot["e"]), int(tot["r"])
    top_k = -(-entities // 10)
    # Highest levels first; a level's entities cover [_start, _end).
    desc = with_weighted_ranges(levels, [F.desc("n")], "k")
    top_rows = desc.select(
        F.sum(F.col("n") * F.greatest(F.least(F.col("_end"), F.lit(top_k)) - F.col("_start"), F.lit(0)))
    ).first()[0]
    asc_pos = [(entities - 1) // 2, entities // 2]
    # Position p in ascending order is position entities-1-p in descending order.
    found = values_at(desc, "n", [entities - 1 - p for p in asc_pos])
    median = (found[entities - 1 - asc_pos[0]] + found[entities - 1 - asc_pos[1]]) / 2.0
    return spark.createDataFrame(
        [(entity, entities, rows, head[key], head["n"] / rows, float(top_rows) / rows, float(median))], schema
    )


def activity_concentration(raw: DataFrame) -> DataFrame:
    """Shares of rows held by the busiest user/product and busiest tenth."""
    return _concentration(raw, "user_id", "user").unionByName(_concentration(raw, "product_id", "product"))


def product_price_history(raw: DataFrame) -> DataFrame:
    """Every present price of each product with first and last sighting."""
    per_price = (
        raw.filter(F.col("product_id").isNotNull() & present_price("price"))
        .groupBy("product_id", "price")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    # Output rows of one product are few (its distinct prices), so the
    # per-product window is cheap even for the busiest product.
    return per_price.withColumn(
        "prices_for_product", F.count(F.lit(1)).over(Window.partitionBy("product_id")).cast("long")
    )


__all__ = [
    "activity_concentration", "approx_daily_distinct", "approx_describe_columns", "column_profile",
    "daily_activity", "describe_columns", "duplicate_rows", "epoch_days", "first_transactions",
    "latest_days", "missing_values", "price_consistency", "price_consistency_ok", "price_density",
    "price_histogram", "product_activity", "product_price_history", "profile_findings", "quality_summary",
    "quantity_histogram", "quantity_price_points", "top_products", "top_users", "user_activity",
]

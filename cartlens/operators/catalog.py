"""Checks of the clean log against the product catalogue.

The catalogue is a dimension table (its size does not grow with the log), so
the joins below let Spark broadcast it when its measured size is under the
session's broadcast threshold and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.schema import PURCHASE_COLUMNS


def catalog_price_mismatch(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Clean rows of catalogued products whose unit price differs from the
    current list price."""
    catalog = products.select("product_id", F.col("price").alias("catalog_price"))
    return (
        clean.join(catalog, "product_id", "inner")
        .filter(F.col("price") != F.col("catalog_price"))
        .select(*PURCHASE_COLUMNS, "catalog_price", (F.col("price") - F.col("catalog_price")).alias("difference"))
    )


def unknown_products(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids of the clean log missing from the catalogue."""
    return (
        clean.join(products.select("product_id"), "product_id", "left_anti")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def pair_coverage(clean: DataFrame) -> DataFrame:
    """How much of the user-product matrix the clean log fills."""
    pairs = clean.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    products = clean.select("product_id").distinct().agg(F.count(F.lit(1)).alias("products"))
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    users = per_user.crossJoin(products).agg(
        F.count(F.lit(1)).alias("users"),
        F.first("products").alias("products"),
        F.count_if(F.col("k") == F.col("products")).alias("users_buying_all"),
    )
    totals = pairs.agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("rows"))
    return users.crossJoin(totals).select(
        F.col("users").cast("long"),
        F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
        F.col("pairs").cast("long"),
        (F.col("pairs") / (F.col("users") * F.col("products"))).cast("double").alias("coverage"),
        (F.col("rows") / F.col("pairs")).cast("double").alias("mean_rows_per_pair"),
        F.col("users_buying_all").cast("long"),
    )

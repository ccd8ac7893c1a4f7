"""How good customers are, whether they come back, and which of their purchases are unusual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.expressions import total_value
from cartlens.operators.ordering import with_dense_free_rank
from cartlens.schema import PURCHASE_COLUMNS
from cartlens.storage import freeze

#: Classes of each measure of a customer.
CLASSES = 5
#: How many quartile distances beyond the quartiles a value is still usual.
REACH = 3
#: Prices this close to the usual range belong to it.
TOLERANCE = 0.001


def rfm_segments(users: DataFrame) -> DataFrame:
    """Scores each user of a user feature table from 1 to 5 by recency, frequency and spend; 5 is best.

    A score depends on the share of users who are strictly worse, so equal users always score alike. Users are
    counted per distinct value first and only those values are sorted."""
    measures = freeze(users.select(
        "user_id", F.col("days_since_last_purchase").alias("recency_days"), F.col("total_transactions").cast("bigint").alias("frequency"),
        F.bround("user_total_spend", 2).alias("monetary")))
    total = measures.count()
    scored = measures.withColumns({"_r": F.col("recency_days"), "_f": -F.col("frequency"), "_m": -F.col("monetary")})
    for c in ("r", "f", "m"):
        # The rank is one more than the number of users with a larger, that is worse, value.
        scored = with_dense_free_rank(scored, f"_{c}", f"_{c}_rank")
        scored = scored.withColumn(f"{c}_score", (1 + F.floor((F.col(f"_{c}_rank").cast("bigint") - 1) * CLASSES / F.lit(total))).cast("int"))
    scores = ["r_score", "f_score", "m_score"]
    return scored.select(*measures.columns, *scores, F.concat(*[F.col(c).cast("string") for c in scores]).alias("segment"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of a first purchase and month since then: the users who began in that month, how many of them
    bought, and what they spent. Months without purchases are included up to the last month of the log."""
    month = (12 * F.year("timestamp") + F.month("timestamp") - 1).alias("month")
    active = clean.groupBy("user_id", month).agg(F.sum(total_value()).alias("spend"))
    # A user has at most one row per month here, however much they bought.
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    months = freeze(active.groupBy("cohort", "month").agg(F.count("*").alias("active_users"), F.sum("spend").alias("spend")))
    last = months.agg(F.max("month")).first()[0]
    cohorts = months.where("month = cohort").select("cohort", F.col("active_users").alias("cohort_users"))
    table = cohorts.withColumn("month", F.explode(F.sequence("cohort", F.lit(last).cast("int")))).join(months, ["cohort", "month"], "left")
    active_users = F.coalesce("active_users", F.lit(0))
    return table.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("cohort")).alias("month_number"), "cohort_users", active_users.alias("active_users"),
        (active_users / F.col("cohort_users")).alias("retention"), F.coalesce("spend", F.lit(0.0)).alias("spend"))


def _usual_range(counts: DataFrame, value: str) -> DataFrame:
    """(product_id, low, high) of a value, from rows (product_id, value, n). A quartile is the smallest value that
    has at least that share of a product's rows at or below it."""
    levels = counts.groupBy("product_id", value).agg(F.sum("n").alias("n"))
    product = Window.partitionBy("product_id")
    upto = levels.select("product_id", value, F.sum("n").over(product.orderBy(value)).alias("upto"))
    upto = upto.join(levels.groupBy("product_id").agg(F.sum("n").alias("total")), "product_id")
    q1, q3 = (F.min(F.when(4 * F.col("upto") >= k * F.col("total"), F.col(value))) for k in (1, 3))
    return upto.groupBy("product_id").agg((q1 - REACH * (q3 - q1)).alias(f"{value}_low"), (q3 + REACH * (q3 - q1)).alias(f"{value}_high"))


def purchase_outliers(clean: DataFrame) -> DataFrame:
    """Purchases whose quantity or price lies far outside the quartiles of their product, with the usual ranges.

    Quartiles are exact. They come from the distinct quantities and prices of each product, so a product that makes
    up much of the log costs no more than its distinct values."""
    counts = freeze(clean.groupBy("product_id", "quantity", "price").agg(F.count("*").alias("n")))
    usual = _usual_range(counts, "quantity").join(_usual_range(counts, "price"), "product_id")
    beyond = lambda c: (F.col(c) < F.col(f"{c}_low") - TOLERANCE) | (F.col(c) > F.col(f"{c}_high") + TOLERANCE)
    unusual = (F.when(beyond("quantity") & beyond("price"), "both").when(beyond("quantity"), "quantity").when(beyond("price"), "price"))
    return clean.join(usual, "product_id").withColumn("unusual", unusual).where("unusual is not null").select(
        *PURCHASE_COLUMNS, "unusual", "quantity_low", "quantity_high", "price_low", "price_high")

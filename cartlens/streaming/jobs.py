"""Streaming ingestion and running totals with exactly-once output.

Each micro-batch is handled by ``foreachBatch`` and becomes one version of a
``StreamState``. Structured Streaming repeats a batch that did not finish under
the same id with the same input, so a repeated batch replaces its own folders
instead of adding rows twice, and the checkpoint makes a restarted query
continue after the last committed batch.

Running totals are kept as partial aggregates (sums and distinct key pairs),
which gives exact distinct counts without unbounded sets in streaming state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.expressions import money_sum, present_price, total_value
from cartlens.operators.features import TRAILING_DAYS, pair_feature_table, user_feature_table
from cartlens.operators.landing import KEPT_COLUMNS, arrived_bytes, file_verdicts, kept_rows, lines_of, parse_lines, quarantined_lines
from cartlens.operators.splitting import ts_literal
from cartlens.schema import PAIR_FEATURE_COLUMNS, USER_FEATURE_COLUMNS
from cartlens.storage import keep
from cartlens.streaming.state import Part, StreamState

KEPT_SCHEMA = ("file_name string, line_no bigint, user_id string, product_id string, timestamp timestamp_ntz, "
               "quantity bigint, price double")


def _landing_state(spark: SparkSession, root: str) -> StreamState:
    return StreamState(spark, root, {
        "clean": Part(KEPT_SCHEMA),
        "quarantine": Part("file_name string, line_no bigint, text string, reason string"),
        "daily_counts": Part("date date, transactions bigint", lambda t: t.groupBy("date").agg(F.sum("transactions").alias("transactions"))),
        "daily_users": Part("date date, user_id string", lambda t: t.distinct()),
        "daily_products": Part("date date, product_id string", lambda t: t.distinct()),
        "waiting": Part("file_name string, received_at timestamp_ntz, size_bytes bigint", replaced=True),
    })


def _start(stream: DataFrame, process, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def _take_in(files: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Files with fewer bytes than announced, which wait; the kept rows of all other files; and the lines of rejected ones.

    A batch's lines often lie together in the table, so they are dealt out before they are parsed, once for all results.
    Written down, the files of a batch and their verdicts are known to be few, and the lines are not shuffled to meet them."""
    files = keep(files, "batch-files")
    lines = lines_of(files, lines).select("file_name", "line_no", "text").repartition("file_name", "line_no")
    parsed = keep(parse_lines(lines), "parsed-lines")
    verdicts = file_verdicts(files, parsed, arrived_bytes().alias("arrived_bytes")).join(files.select("file_name", "size_bytes"), "file_name")
    lacking = F.coalesce(F.coalesce("arrived_bytes", F.lit(0)) < F.col("size_bytes"), F.lit(False))
    verdicts = keep(verdicts.select("file_name", "received_at", "size_bytes", "reason", lacking.alias("waits")), "verdicts")
    ready = verdicts.where("NOT waits")
    waiting = verdicts.where("waits").select("file_name", "received_at", "size_bytes")
    return waiting, kept_rows(parsed, ready), quarantined_lines(parsed.select("file_name", "line_no", "text"), ready)


def _ingest(files: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """All parts of the landing state for a set of files with their lines as they are now. A file
    with fewer bytes than announced waits; every other one is cleaned or rejected."""
    waiting, kept, rejected = _take_in(files, lines)
    day = F.to_date("timestamp").alias("date")
    return {
        "clean": kept,
        "quarantine": rejected,
        "daily_counts": kept.groupBy(day).agg(F.count("*").alias("transactions")),
        "daily_users": kept.select(day, "user_id").distinct(),
        "daily_products": kept.select(day, "product_id").distinct(),
        "waiting": waiting,
    }


def start_landing_ingest(
    file_stream: DataFrame, read_lines: Callable[[], DataFrame], output_dir: str, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Clean each arriving batch of delivered files (rows of the files table) with its lines: kept rows, lines of
    rejected files with the reason, and the daily totals of kept rows become parts of the state in ``output_dir``.

    A file whose lines have not all arrived is neither rejected nor loaded in part. It waits, and every later batch
    looks for its lines again; ``ingest_waiting_files`` does so between batches. ``read_lines`` is called each time,
    as a table read once would not show lines delivered later."""

    return _start_files(file_stream, read_lines, lambda spark: _landing_state(spark, output_dir), _ingest, checkpoint_dir, available_now)


def _start_files(file_stream: DataFrame, read_lines: Callable[[], DataFrame], state_of: Callable[[SparkSession], StreamState],
                 ingest: Callable[[DataFrame, DataFrame], dict[str, DataFrame]], checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Runs ``ingest`` on each batch of files together with those that wait."""

    def process(batch: DataFrame, batch_id: int) -> None:
        state = state_of(batch.sparkSession)
        size = F.col("size_bytes") if "size_bytes" in batch.columns else F.lit(None).cast("bigint")
        new = batch.select("file_name", "received_at", size.alias("size_bytes")).dropDuplicates(["file_name"])
        state.process(batch_id, lambda version: ingest(
            new.unionByName(state.read("waiting", state.latest(before=version))).dropDuplicates(["file_name"]), read_lines()))

    return _start(file_stream, process, checkpoint_dir, available_now)


def _retry_waiting(state: StreamState, ingest: Callable[[DataFrame, DataFrame], dict[str, DataFrame]], read_lines: Callable[[], DataFrame]) -> None:
    latest = state.latest()
    if latest is not None and not (waiting := state.read("waiting")).isEmpty():
        # Sorts after the latest batch and before the next one.
        state.commit(latest + "w", ingest(waiting, read_lines()))


def ingest_waiting_files(spark: SparkSession, read_lines: Callable[[], DataFrame], output_dir: str) -> None:
    """Loads waiting files whose lines have arrived since the last batch. Not to be run while the stream is running."""
    _retry_waiting(_landing_state(spark, output_dir), _ingest, read_lines)


def waiting_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Files whose lines have not all arrived."""
    return _landing_state(spark, output_dir).read("waiting")


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return _landing_state(spark, output_dir).read("clean").select(*KEPT_COLUMNS)


def ingested_daily_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Daily transactions and exact distinct buyers and products."""
    state = _landing_state(spark, output_dir)
    version = state.latest()
    counts = state.read("daily_counts", version)
    users = state.read("daily_users", version).groupBy("date").agg(F.count("*").alias("distinct_users"))
    products = state.read("daily_products", version).groupBy("date").agg(F.count("*").alias("distinct_products"))
    return counts.join(users, "date", "left").join(products, "date", "left").select(
        "date",
        F.col("transactions").cast("long"),
        F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"),
        F.coalesce("distinct_products", F.lit(0)).cast("long").alias("distinct_products"),
    )


def _merge_pairs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "product_id").agg(
        *[F.sum(c).alias(c) for c in ("n", "spend", "qty")], F.min("first_ts").alias("first_ts"), F.max("latest").alias("latest"))


def _merge_recent(rows: DataFrame) -> DataFrame:
    """Rows that can still count in a trailing window: windows end at the latest purchase, which only moves on."""
    latest = rows.agg(F.max("timestamp")).first()[0]
    recent = rows if latest is None else rows.where(F.col("timestamp") >= ts_literal(latest - dt.timedelta(days=max(TRAILING_DAYS))))
    return recent.groupBy("user_id", "product_id", "timestamp").agg(F.sum("n").alias("n"), F.sum("spend").alias("spend"))


def _scoring_state(spark: SparkSession, root: str) -> StreamState:
    return StreamState(spark, root, {
        "pairs": Part("user_id string, product_id string, n bigint, spend double, qty bigint, first_ts timestamp_ntz, "
                      "latest struct<timestamp: timestamp_ntz, quantity: bigint>", _merge_pairs),
        "recent": Part("user_id string, product_id string, timestamp timestamp_ntz, n bigint, spend double", _merge_recent),
        "waiting": Part("file_name string, received_at timestamp_ntz, size_bytes bigint", replaced=True),
    })


def _add_to_features(files: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    waiting, kept, _ = _take_in(files, lines)
    count, spend = F.count("*").alias("n"), F.sum(total_value()).alias("spend")
    return {
        "pairs": kept.groupBy("user_id", "product_id").agg(
            count, spend, F.sum("quantity").alias("qty"), F.min("timestamp").alias("first_ts"), F.max(F.struct("timestamp", "quantity")).alias("latest")),
        "recent": kept.groupBy("user_id", "product_id", "timestamp").agg(count, spend),
        "waiting": waiting,
    }


def start_scoring_features(
    file_stream: DataFrame, read_lines: Callable[[], DataFrame], output_dir: str, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Keep the features that models score by up to date while files arrive. Takes the same files and lines as
    ``start_landing_ingest``, keeps the same rows and lets incomplete files wait in the same way."""
    return _start_files(file_stream, read_lines, lambda spark: _scoring_state(spark, output_dir), _add_to_features, checkpoint_dir, available_now)


def add_waiting_files_to_features(spark: SparkSession, read_lines: Callable[[], DataFrame], output_dir: str) -> None:
    """Like ``ingest_waiting_files``, for the features."""
    _retry_waiting(_scoring_state(spark, output_dir), _add_to_features, read_lines)


def live_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """The user and pair features of every known pair after the latest complete batch, as a model scores them.

    Recency and trailing windows count from the latest purchase received so far. Totals don't depend on the order in
    which files arrive, but for rounding in the last digits of sums."""
    state = _scoring_state(spark, output_dir)
    version = state.latest()
    pairs, recent = state.read("pairs", version), state.read("recent", version)
    anchor = recent.agg(F.max("timestamp")).first()[0] or dt.datetime(1970, 1, 1)
    inside = {h: F.col("timestamp") >= ts_literal(anchor - dt.timedelta(days=h)) for h in TRAILING_DAYS}
    windows = recent.groupBy("user_id", "product_id").agg(
        *[F.sum(F.when(since, F.col(c)).otherwise(0)).alias(f"{c}_{h}d") for h, since in inside.items() for c in ("n", "spend")])
    known = pairs.join(windows, ["user_id", "product_id"], "left").fillna(0, [f"{c}_{h}d" for h in TRAILING_DAYS for c in ("n", "spend")])
    users = user_feature_table(known, anchor).drop("last_train_ts")
    return pair_feature_table(known, anchor).join(users, "user_id").select("user_id", "product_id", *USER_FEATURE_COLUMNS, *PAIR_FEATURE_COLUMNS)


def _activity_state(spark: SparkSession, root: str) -> StreamState:
    totals = [F.sum(c).alias(c) for c in ("transactions", "quantity", "spend")]
    return StreamState(spark, root, {
        "user_sums": Part("user_id string, transactions bigint, quantity bigint, spend decimal(38,6)", lambda t: t.groupBy("user_id").agg(*totals)),
        "user_pairs": Part("user_id string, product_id string", lambda t: t.distinct()),
    })


def start_user_activity(
    purchase_stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True,
) -> StreamingQuery:
    """Add each arriving batch of raw purchase rows to the users' totals and
    their distinct products."""

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("user_id").isNotNull())
        price = F.when(present_price("price"), F.col("price").cast("decimal(38,6)"))
        sums = rows.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").alias("quantity"),
            F.sum(price).alias("spend"),
        )
        pairs = rows.filter(F.col("product_id").isNotNull()).select("user_id", "product_id").distinct()
        _activity_state(batch.sparkSession, output_dir).process(batch_id, lambda version: {"user_sums": sums, "user_pairs": pairs})

    return _start(purchase_stream, process, checkpoint_dir, available_now)


def streamed_user_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    state = _activity_state(spark, output_dir)
    version = state.latest()
    totals = state.read("user_sums", version).groupBy("user_id").agg(
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        money_sum("spend").alias("total_spend"),
    )
    pairs = state.read("user_pairs", version).groupBy("user_id").agg(F.count("*").alias("unique_products"))
    return totals.join(pairs, "user_id", "left").select(
        "user_id",
        F.col("transactions").cast("long"),
        F.coalesce("unique_products", F.lit(0)).cast("long").alias("unique_products"),
        "total_quantity",
        "total_spend",
    )

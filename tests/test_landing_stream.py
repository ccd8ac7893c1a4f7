"""Files and lines that are delivered after the stream first ran."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cartlens.schema import EXPECTED_HEADER
from cartlens.streaming import jobs
from cartlens.streaming.state import Part, StreamState


def test_later_deliveries_are_ingested_once(spark, tmp_path):
    files, lines, output, checkpoint = (str(tmp_path / name) for name in ("files", "lines", "output", "checkpoint"))

    def deliver(name: str, user: str) -> None:
        texts = [EXPECTED_HEADER, f"{user},p1,2024-01-02 03:04:05,1,2.50"]
        spark.createDataFrame([(name, i + 1, text) for i, text in enumerate(texts)], "file_name string, line_no bigint, text string") \
            .write.mode("append").parquet(lines)
        spark.createDataFrame([(name, dt.datetime(2024, 1, 3))], "file_name string, received_at timestamp_ntz").write.mode("append").parquet(files)

    def read_lines():
        return spark.read.parquet(lines)

    deliver("a.csv", "u1")
    stream = spark.readStream.schema("file_name string, received_at timestamp_ntz").parquet(files)
    for later in ("b.csv", "c.csv", None):
        jobs.start_landing_ingest(stream, read_lines, output, checkpoint).awaitTermination()
        if later:
            deliver(later, "u2")
    rows = jobs.ingested_rows(spark, output).collect()
    assert sorted((r.file_name, r.user_id) for r in rows) == [("a.csv", "u1"), ("b.csv", "u2"), ("c.csv", "u2")]


def test_a_file_waits_for_its_last_line(spark, tmp_path):
    files, lines, output, checkpoint = (str(tmp_path / name) for name in ("files", "lines", "output", "checkpoint"))
    # Made-up deliveries; the size counts every line and its newline.
    text = {name: [EXPECTED_HEADER, *(f"u{i},p1,2024-01-02 03:04:0{i},1,2.50" for i in range(3))] for name in ("a", "b", "c", "d")}

    def announce(name: str) -> None:
        spark.createDataFrame([(name, dt.datetime(2024, 1, 3), sum(len(t) + 1 for t in text[name]))], "file_name string, received_at timestamp_ntz, size_bytes bigint") \
            .write.mode("append").parquet(files)

    def deliver(name: str, first: int, end: int) -> None:
        spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(text[name])][first:end], "file_name string, line_no bigint, text string").write.mode("append").parquet(lines)

    def run() -> dict[str, int]:
        stream = spark.readStream.schema("file_name string, received_at timestamp_ntz, size_bytes bigint").parquet(files)
        jobs.start_landing_ingest(stream, lambda: spark.read.parquet(lines), output, checkpoint).awaitTermination()
        return loaded()

    def loaded() -> dict[str, int]:
        return {r.file_name: r["count"] for r in jobs.ingested_rows(spark, output).groupBy("file_name").count().collect()}

    announce("a"), announce("b"), deliver("a", 0, 4), deliver("b", 1, 3)
    assert run() == {"a": 3} and [r.file_name for r in jobs.waiting_files(spark, output).collect()] == ["b"]
    announce("c"), deliver("b", 3, 4), deliver("c", 0, 2)
    assert run() == {"a": 3}
    deliver("b", 0, 1), announce("d"), deliver("d", 0, 4)
    assert run() == {"a": 3, "b": 3, "d": 3}
    jobs.ingest_waiting_files(spark, lambda: spark.read.parquet(lines), output)
    assert loaded() == {"a": 3, "b": 3, "d": 3}
    deliver("c", 2, 4)
    for _ in range(2):
        jobs.ingest_waiting_files(spark, lambda: spark.read.parquet(lines), output)
        assert run() == dict.fromkeys("abcd", 3) and jobs.waiting_files(spark, output).isEmpty()
    assert jobs.ingested_daily_activity(spark, output).first().transactions == 12


@pytest.mark.parametrize("start", [jobs.start_landing_ingest, jobs.start_scoring_features])
def test_a_batch_reads_its_lines_once(spark, tmp_path, start):
    files, lines = str(tmp_path / "files"), str(tmp_path / "lines")
    schema = "file_name string, received_at timestamp_ntz, size_bytes bigint"
    spark.createDataFrame([(name, dt.datetime(2024, 1, 3), 100) for name in "ab"], schema).coalesce(1).write.parquet(files)
    # Made-up lines: one file is accepted, the other has a wrong header.
    texts = [(name, i + 1, text) for name, header in (("a", EXPECTED_HEADER), ("b", "no header")) for i, text in enumerate([header, *["u1,p1,2024-01-02 03:04:05,1,2.50"] * 9])]
    spark.createDataFrame(texts, "file_name string, line_no bigint, text string").write.parquet(lines)
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    once = F.udf(counted).asNondeterministic()
    start(spark.readStream.schema(schema).parquet(files), lambda: spark.read.parquet(lines).withColumn("text", once("text")), str(tmp_path / "output"),
          str(tmp_path / "checkpoint")).awaitTermination()
    assert read.value == len(texts)


def test_versions_of_a_state(spark, tmp_path):
    total = Part("k string, n bigint", lambda t: t.groupBy("k").agg(F.sum("n").alias("n")))
    state = StreamState(spark, str(tmp_path), {"total": total, "last": Part("n bigint", replaced=True)}, merge_after=3)
    numbers = lambda i: {"total": spark.createDataFrame([("a", 1), (f"k{i % 2}", i)], "k string, n bigint"), "last": spark.createDataFrame([(i,)], "n bigint")}
    assert state.latest() is None and state.read("total").count() == 0
    for i in range(10):
        for _ in range(2):  # A repeated batch changes nothing.
            state.process(i, lambda version: numbers(i))
        assert len(state._folders(state.latest())["total"]) <= 3
        early = state.read("total", f"{2:012d}") if i >= 2 else None
    assert {r.k: r.n for r in state.read("total").collect()} == {"a": 10, "k0": 20, "k1": 25} and state.read("last").first().n == 9
    assert {r.k: r.n for r in early.collect()} == {"a": 3, "k0": 2, "k1": 1}
    # A batch that stopped before its version was complete is not seen.
    numbers(99)["total"].write.parquet(f"{tmp_path}/total/{10:012d}")
    assert {r.k: r.n for r in state.read("total").collect()}["a"] == 10

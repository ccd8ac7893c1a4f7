"""Idempotent loads, written order and CSV text."""

from __future__ import annotations

import glob
import os
import random
import tempfile

import numpy as np
import pytest

from cartlens.operators import incremental as INC
from cartlens.plans import cleaning, landing
from tests.conftest import assert_same_rows, data_dir, duck


def _expected_upto(t) -> str:
    return f"""WITH {landing._PARSED}
SELECT k.* FROM kept k JOIN landing_files f USING (file_name) WHERE f.received_at <= TIMESTAMP '{t}'"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_incremental_runs_are_idempotent(spark, folder):
    base = data_dir(folder)
    files = spark.read.parquet(f"{base}/landing_files.parquet")
    lines = spark.read.parquet(f"{base}/landing_lines.parquet")
    times = sorted(r[0] for r in files.select("received_at").collect())
    state = tempfile.mkdtemp(prefix="cartlens-load-")
    con = duck(base)
    mid = times[len(times) // 2]
    INC.load_run(files, lines, state, mid)
    assert_same_rows(INC.load_run(files, lines, state, mid), _expected_upto(mid), con)  # rerun adds nothing
    with pytest.raises(RuntimeError):
        INC.load_run(files, lines, state, times[-1], fail_before_commit=True)
    assert_same_rows(INC.loaded_table(spark, state), _expected_upto(mid), con)  # interrupted run is invisible
    final = INC.load_run(files, lines, state, times[-1])
    assert_same_rows(final, _expected_upto(times[-1]), con)


def test_sort_by_time_positions_follow_order(spark):
    rows = cleaning.sort_by_time(spark, data_dir("odd")).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["timestamp"], r["user_id"], r["product_id"], r["quantity"], r["price"]) for r in rows]
    assert keys == sorted(keys)


def test_csv_has_header_and_microseconds(spark):
    out = tempfile.mkdtemp(prefix="cartlens-csv-")
    path = os.path.join(out, "tx")
    back = cleaning.write_transactions_csv(spark, data_dir("odd"), output=path)
    assert back.count() == cleaning.clean_log(spark, data_dir("odd")).count()
    first = sorted(glob.glob(os.path.join(path, "part-*.csv")))[0]
    with open(first, encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "user_id,product_id,timestamp,quantity,price"
        line = fh.readline()
    assert line.split(",")[2].count(".") == 1 and len(line.split(",")[2].split(".")[1]) == 6

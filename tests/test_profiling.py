"""Looking for copies in logs of any size."""

from __future__ import annotations

import pytest

from cartlens.operators import profiling

SCHEMA = "user_id string, product_id string, timestamp timestamp_ntz, quantity bigint, price double"


@pytest.mark.parametrize("job", [profiling.profile_findings, profiling.quality_summary, profiling.duplicate_rows])
def test_copies_are_compared_in_more_tasks_the_more_rows_there_are(spark, monkeypatch, job):
    monkeypatch.setattr(profiling, "COMPARED_ROWS", 10)
    rows = [(f"u{i}", "p", None, i, 1.5) for i in range(296)] + [(None, None, None, None, float("nan"))] * 3 + [("u1", "p", None, 1, 1.5)]
    result = job(spark.createDataFrame(rows, SCHEMA))
    assert ", 30), REPARTITION_BY_NUM" in result._jdf.queryExecution().executedPlan().toString()
    found = result.first()
    assert (found["rows"], found["duplicate_rows"]) == (300, 3)

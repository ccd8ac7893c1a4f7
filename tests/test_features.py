"""What feature tables cost to build."""

from __future__ import annotations

import datetime as dt

from cartlens.operators.features import FeatureBuilder


def test_derived_columns_are_not_shuffled(spark):
    rows = spark.createDataFrame([("u1", "p1", dt.datetime(2025, 1, day), 1, 2.5) for day in (1, 4)],
                                 "user_id string, product_id string, timestamp timestamp_ntz, quantity bigint, price double")
    table = FeatureBuilder().fit_transform(rows)
    _, below_joins = table._jdf.queryExecution().optimizedPlan().toString().split("Join", 1)
    assert "total_value" not in below_joins and "day_of_week" not in below_joins
    assert [r["days_since_prev_purchase"] for r in table.orderBy("timestamp").collect()] == [None, 3.0]

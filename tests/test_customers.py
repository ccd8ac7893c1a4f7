"""Segments, retention and unusual purchases."""

from __future__ import annotations

import datetime as dt

import pytest

from cartlens.operators import customers as C
from cartlens.plans import customers as P
from cartlens.schema import PURCHASE_SCHEMA
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(P.rfm_segments, P.RFM_SEGMENTS_SQL), (P.cohort_retention, P.COHORT_RETENTION_SQL), (P.purchase_outliers, P.PURCHASE_OUTLIERS_SQL)])
def test_jobs_match_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_rows(job(spark, base), sql, duck(base))


def test_equal_customers_share_a_score(spark):
    schema = "user_id string, days_since_last_purchase double, total_transactions double, user_total_spend double"
    users = spark.createDataFrame([("a", 1.0, 1.0, 9.0), ("b", 1.0, 1.0, 8.0), ("c", 1.0, 1.0, 7.0), ("d", 2.0, 2.0, 6.0)], schema)
    assert {r.user_id: r.segment for r in C.rfm_segments(users).collect()} == {"a": "214", "b": "213", "c": "212", "d": "141"}
    assert C.rfm_segments(users.where("false")).count() == 0


def test_months_without_purchases(spark):
    # Made-up purchases over the turn of a year; u1 pauses for two months.
    rows = [("u1", "p", dt.datetime(2024, 11, 30, 23, 59), 2, 1.5), ("u1", "p", dt.datetime(2025, 2, 1), 1, 1.0), ("u2", "p", dt.datetime(2025, 1, 31), 1, 4.0)]
    log = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    got = sorted(tuple(r) for r in C.cohort_retention(log).collect())
    nov, jan = dt.date(2024, 11, 1), dt.date(2025, 1, 1)
    assert got == [(nov, 0, 1, 1, 1.0, 3.0), (nov, 1, 1, 0, 0.0, 0.0), (nov, 2, 1, 0, 0.0, 0.0), (nov, 3, 1, 1, 1.0, 1.0), (jan, 0, 1, 1, 1.0, 4.0), (jan, 1, 1, 0, 0.0, 0.0)]
    assert C.cohort_retention(log.where("false")).count() == C.purchase_outliers(log.where("false")).count() == 0


def test_a_constant_product_has_a_single_usual_value(spark):
    rows = [("u", "p", dt.datetime(2025, 1, 1), 1, 2.0)] * 8 + [("u", "p", dt.datetime(2025, 1, 2), 2, 2.0005), ("u", "p", dt.datetime(2025, 1, 2), 2, 3.0)]
    got = sorted((r.price, r.unusual, r.quantity_low, r.quantity_high) for r in C.purchase_outliers(spark.createDataFrame(rows, PURCHASE_SCHEMA)).collect())
    assert got == [(2.0005, "quantity", 1, 1), (3.0, "both", 1, 1)]

"""Features of delivered purchases, from saved models and through CSV."""

from __future__ import annotations

import datetime as dt

import pytest

from cartlens.operators.features import FeatureBuilder
from cartlens.plans import deliveries as D
from cartlens.plans import features
from cartlens.schema import FEATURE_TABLE_COLUMNS, PURCHASE_SCHEMA
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_jobs_match_sql(spark, folder):
    base = data_dir(folder)
    assert_same_rows(D.features_for_new_deliveries(spark, base), D.FEATURES_FOR_NEW_DELIVERIES_SQL, duck(base))
    assert_same_rows(D.deliveries_to_feature_store(spark, base), D.DELIVERIES_TO_FEATURE_STORE_SQL, duck(base))


def test_loaded_model_gives_equal_rows_in_another_session(spark, tmp_path):
    base, path = data_dir("odd"), str(tmp_path / "model")
    D.save_feature_model(spark, base, path)
    # A folder without a purchase log: the loading run can't read one.
    for table in ("landing_files", "landing_lines"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{base}/{table}.parquet")
    first = D.delivered_features(spark, str(tmp_path), path)
    second = D.delivered_features(spark.newSession(), str(tmp_path), path)
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect())) and first.count() > 0


def _small_log():
    """A made-up log of ten days: split after day 8; u1 buys twice at one time, u3 and P3 are new in the test part."""
    day = lambda d, h=0: dt.datetime(2025, 1, 1) + dt.timedelta(days=d, hours=h)
    return [("u1", "P1", day(0), 2, 5.0), ("u1", "P2", day(2), 1, 10.0), ("u1", "P1", day(2), 3, 4.0), ("u2", "P1", day(4, 12), 1, 6.0),
            ("u1", "P1", day(8), 1, 5.0), ("u3", "P3", day(9), 2, 1.5), ("u1", "P3", day(10), 4, 2.5)]


@pytest.mark.parametrize("csv", [False, True])
def test_feature_store_by_hand(spark, tmp_path, csv):
    rows = _small_log()
    got = {(r.split, r.user_id, r.product_id, r.timestamp.day): tuple(r)[6:]
           for r in features.store_features(spark.createDataFrame(rows, PURCHASE_SCHEMA), str(tmp_path), csv).collect()}
    # Training ends on day 4.5. u1: 3 rows worth 10 + 10 + 12 over 2 days; u2: one row of 6.
    u1 = (3.0, 32.0, 32 / 3, 2.0, 2.0, 2.5, 2.0, 1.0, 3.0, 32.0, 3.0, 32.0)
    u2 = (1.0, 6.0, 6.0, 1.0, 1.0, 0.0, 0.0, 1.0, 1.0, 6.0, 1.0, 6.0)
    means = tuple((a + b) / 2 for a, b in zip(u1, u2))
    u1_p1, u1_p2, u2_p1, unseen = (2, 22.0, 2.5, 2.5, 3), (1, 10.0, 1.0, 2.5, 1), (1, 6.0, 1.0, 0.0, 1), (None,) * 5
    want = {
        ("train", "u1", "P1", 1): (10.0, 2, 1, 0, None, *u1, *u1_p1),
        ("train", "u1", "P1", 3): (12.0, 4, 1, 0, 2.0, *u1, *u1_p1),
        ("train", "u1", "P2", 3): (10.0, 4, 1, 0, 0.0, *u1, *u1_p2),
        ("train", "u2", "P1", 5): (6.0, 6, 1, 1, None, *u2, *u2_p1),
        ("test", "u1", "P1", 9): (5.0, 3, 1, 0, 6.0, *u1, *u1_p1),
        ("test", "u3", "P3", 10): (3.0, 4, 1, 0, None, *means, *unseen),
        ("test", "u1", "P3", 11): (10.0, 5, 1, 1, 2.0, *u1, *unseen),
    }
    assert got.keys() == want.keys() and len(FEATURE_TABLE_COLUMNS) == 27
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


def test_nothing_to_train_on(spark, tmp_path):
    with pytest.raises(ValueError):
        features.store_features(spark.createDataFrame([], PURCHASE_SCHEMA), str(tmp_path))
    with pytest.raises(ValueError):
        FeatureBuilder().fit(spark.createDataFrame([], PURCHASE_SCHEMA))


def test_fitted_state_is_written_once_as_columns(spark):
    rows = [("u1", "p1", dt.datetime(2025, 1, day), 1, 2.5) for day in (1, 2, 3)]
    model = FeatureBuilder().fit(spark.createDataFrame(rows, PURCHASE_SCHEMA))
    pairs, users = set(model.pairs.inputFiles()), set(model.users.inputFiles())
    assert pairs and users and not pairs & users and all(f.endswith(".parquet") for f in pairs | users)

"""Split times don't depend on the machine's time zone."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from cartlens.operators.splitting import ts_literal


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_literal_keeps_its_clock_time(spark, monkeypatch, zone):
    with monkeypatch.context() as patch:
        patch.setenv("TZ", zone)
        time.tzset()
        text = spark.range(1).select(ts_literal(dt.datetime(2024, 3, 10, 2, 30, 0, 5)).cast("string")).first()[0]
    time.tzset()
    assert text == "2024-03-10 02:30:00.000005"

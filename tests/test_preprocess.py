"""The CSV-to-CSV cleaning step against a brute-force reading of a small
file that the test writes, with odd rows in it."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest

from cartlens.plans import cleaning

HEADER = "user_id,product_id,timestamp,quantity,price"
# Made up for the test: padded and quoted ids, missing-value tokens, NaN,
# zero and negative prices, a return, a repeated row and late arrivals.
LINES = [
    "u02,P000002,2025-03-01 10:00:00.000001,2,10.50",
    "u01,P000001,2025-03-01 09:00:00,1,5.00",
    " u03 ,P000003,2025-02-28 23:59:59.999999,3,7.25",
    "u01,P000001,2025-03-01 09:00:00,1,5.00",
    "u04,P000004,2025-03-02 08:00:00,NA,4.00",
    "u05,P000005,2025-03-02 08:00:00,1,NaN",
    "u06,P000006,2025-03-02 08:00:00,1,0",
    "u07,P000007,2025-03-02 08:00:00,1,-3.10",
    "u08,P000008,2025-03-02 08:00:00,-2,3.10",
    '"u09,x",P000009,2025-01-15 12:30:00.5,1,9.99',
    ",P000010,2025-03-03 08:00:00,1,1.00",
    "u11,P000011,,1,1.00",
    "u12,P000012,2025-03-04T07:00:00,4,2.00",
]


def _write(folder: str, header: str, lines: list[str]) -> str:
    path = os.path.join(folder, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "\n".join(lines) + "\n")
    return path


def _expected(lines: list[str]) -> list[tuple]:
    out = []
    for rec in csv.reader(lines):
        user, product, ts, qty, price = rec
        if "" in (user, product, ts, qty, price) or "NA" in (qty, price) or price == "NaN":
            continue
        if float(price) <= 0:
            continue
        out.append((user, product, dt.datetime.fromisoformat(ts), int(qty), float(price)))
    return sorted(out, key=lambda r: (r[2], r[0], r[1], r[3], r[4]))


def test_preprocess_matches_brute_force_and_writes_in_time_order(spark, tmp_path):
    src = _write(str(tmp_path), HEADER, LINES)
    out = str(tmp_path / "out")
    back = cleaning.preprocess_transactions(spark, src, out)
    want = _expected(LINES)
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: (r[2], r[0], r[1], r[3], r[4]))
    assert got == want
    written = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            rows = list(csv.reader(fh))
        assert rows[0] == HEADER.split(",")
        written.extend(rows[1:])
    assert [r[2] for r in written] == [w[2].strftime("%Y-%m-%d %H:%M:%S.%f") for w in want]
    assert written[0][0] == "u09,x" and any(r[0] == " u03 " for r in written)


def test_preprocess_rejects_wrong_header(spark, tmp_path):
    src = _write(str(tmp_path), "user_id,product_id,time,quantity,price", LINES[:2])
    with pytest.raises(Exception):
        cleaning.preprocess_transactions(spark, src, str(tmp_path / "out")).count()


def test_preprocess_rejects_unparseable_value(spark, tmp_path):
    src = _write(str(tmp_path), HEADER, [*LINES[:2], "u01,P000001,2025-03-01 09:00:00,one,5.00"])
    with pytest.raises(ValueError):
        cleaning.preprocess_transactions(spark, src, str(tmp_path / "out"))

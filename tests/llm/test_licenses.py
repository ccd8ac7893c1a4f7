"""Licence texts and notices in other spellings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from cartlens.llm import licenses as L


def test_texts_and_notices(spark, documents):
    mit = L.TEXTS["MIT"]
    texts = {
        1: (mit, "MIT", []),
        2: ("The text\n" + mit, None, []),
        3: ("Copyright (c) 2019 Someone\n\n" + mit.upper().replace("\n", " \n* "), "MIT", []),
        4: ("Some words.\nLicensed under the Apache License, Version 2.0.\nMore.", None, ["Apache-2.0"]),
        5: ("Released under the MIT Licence!\nx", None, ["MIT"]),
        6: ("This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.", None, ["CC-BY-NC-4.0", "GPL-3.0"]),
        7: ("// SPDX-License-Identifier: BSD-3-Clause\ncode", None, ["BSD-3-Clause"]),
        8: ("licensed### under$$$ the&&& apache license v2", "Apache-2.0", ["Apache-2.0"]),
        9: ("GNU General Public License, version 4", None, []),
        10: (None, None, []), 11: ("", None, []), 12: ("--- \n ...", None, []),
        13: ("The licence of the MIT License is fine " * 20_000, None, []),
    }
    docs = documents([(i, t) for i, (t, _, _) in texts.items()]).withColumn("license", F.lit("x")).withColumn("row", F.lit(1))
    got = {r.doc_id: (r.license, r.notices) for r in L.scan_licenses(docs, L.known_licenses(spark)).collect()}
    for i, (_, license, notices) in texts.items():
        assert got[i] == (license, notices), i


def test_empty_table_and_repeated_rows(spark, documents):
    docs = documents([(1, "MIT"), (1, "MIT"), (None, "MIT")])
    known = L.known_licenses(spark)
    assert [r.license for r in L.scan_licenses(docs, known).collect()] == ["MIT"] * 3
    assert L.scan_licenses(docs.where("false"), known).count() == 0


def test_whole_texts_of_longer_licenses(spark, documents):
    names = ["0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0",
             "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"]
    folder = Path(L.__file__).parent / "license_texts"
    texts = [(folder / f"{name}.txt").read_text(encoding="utf-8") for name in names]
    terms = texts[1][:texts[1].index("APPENDIX")]
    bullets = texts[3].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ").replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR")
    docs = documents([*enumerate(texts), (len(names), terms), (len(names) + 1, bullets)])
    got = {r.doc_id: r.license for r in L.scan_licenses(docs, L.known_licenses(spark)).collect()}
    assert got == dict(enumerate([*names, "Apache-2.0", "BSD-3-Clause"]))


def test_license_files_with_title_and_copyright_line(spark, documents):
    texts = {
        "MIT": "MIT License\n\nCopyright (c) 2019 Someone\n\n" + L.TEXTS["MIT"],
        "ISC": "The ISC License\n\nCopyright (c) Some Contributors\n\n" + L.TEXTS["ISC"],
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2019, Someone\nAll rights reserved.\n\n" + L.TEXTS["BSD-3-Clause"],
        "Apache-2.0": L.TEXTS["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2019 Someone"),
    }
    got = L.scan_licenses(documents(list(enumerate(texts.values()))), L.known_licenses(spark)).collect()
    assert {r.doc_id: r.license for r in got} == dict(enumerate(texts))


def test_reserved_rights(spark, documents):
    mit = "Copyright (c) 2019 Someone\nAll rights reserved.\n" + L.TEXTS["MIT"]
    docs = documents([(1, "Some words.\n  All Rights Reserved.\n\nMore."), (2, "Some words.\n\nMore."), (3, mit), (4, "All rights reserved.")])
    got = {r.doc_id: r for r in L.scan_licenses(docs, L.known_licenses(spark)).collect()}
    assert {i: (r.license, r.notices) for i, r in got.items()} == {1: (None, ["proprietary"]), 2: (None, []), 3: ("MIT", []), 4: (None, ["proprietary"])}
    assert got[1].text_digest == got[2].text_digest

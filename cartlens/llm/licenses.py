"""Licence texts and notices found by the digest of their canonical form.

A text is put into canonical form (lower case, no punctuation, no copyright
lines, one spelling for equivalent wordings) and hashed. Known licences are hashed in
the same way, so finding one is an equality join on digests. Both the whole text of a
document and each of its lines are looked up: the first finds licence files, the
second the notices that mark a document's own licence.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table

#: Licences by SPDX identifier: the names that notices use.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "0BSD"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "GNU AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache-2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "BSL-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "EPL-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL-2.0", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL-3.0", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "GNU LGPL v3"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "Unlicense": ["Unlicense"],
}
#: Whole licence texts; the longer ones are files named by identifier.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    **{path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))},
}
#: Where the terms end; what follows explains how to apply them and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: The canonical line that reserves all rights, and what it is reported as.
RESERVED, PROPRIETARY = "all rights reserved", "proprietary"
#: Titles that usually stand before a text that has none of its own, besides the names in notices.
TITLES = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "ISC": ["ISC License (ISC)"],
    "MIT": ["MIT License (MIT)"],
    "Unlicense": ["Unlicense (Public Domain)"],
}
#: Pattern and replacement of each step to canonical form, in order. Lines stay apart.
CANONICAL = [
    (r"(?m)^[^\p{L}\n]*(?:copyright (?:\(c\)|©)|(?:copyright|\(c\)|©)[^\p{L}\p{N}\n]*(?:\p{N}{4}|yyyy)).*$|^[^\p{L}\n]*(all rights reserved)\W*$", "$1"),
    (r"https?://(?:www\.)?", ""),
    (r"[^\p{L}\p{N}\n]+", " "),
    (r"\blicence", "license"),
    (r"\b(?:version |v )(?=\p{N})|\bv(?=\p{N})", ""),
    (r"\b(\p{N}+) 0\b(?! \p{N})", "$1"),
    (r"(?m)^ ?(?:spdx license identifier|(?:this (?:work|software|file|program|project|document|text) is )?(?:licensed|released|distributed|published|available) under(?: the terms of)?)(?: the| an?)? ", "under "),
    (r"(?m)^ +| +$", ""),
]


def canonical(text: Column) -> Column:
    """The canonical form, line by line."""
    text = F.lower(text)
    for pattern, replacement in CANONICAL:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def digest(text: Column) -> Column:
    """Digest of a canonical text, whatever its line breaks and lines that reserve all rights."""
    return F.md5(F.trim(F.regexp_replace(F.concat(F.lit("\n"), text), rf"(?m)\s++(?:^{RESERVED}$\s*+)*", " ")))


def wordings(text: str) -> set[str]:
    """A short licence text with and without numbers on its conditions, and with either word for the copyright holder."""
    return {re.sub(r"COPYRIGHT (?:HOLDER|OWNER) OR", f"COPYRIGHT {holder} OR", t)
            for t in (text, re.sub(r"(?m)^ *[0-9]\. ", "", text)) for holder in ("HOLDER", "OWNER")}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, digest) of the built-in texts and notices, a fixed few hundred rows."""
    rows = [(spdx, text) for spdx, text in TEXTS.items()]
    rows += [(spdx, text[:text.index(END_OF_TERMS)] + end) for spdx, text in TEXTS.items() if END_OF_TERMS in text for end in (END_OF_TERMS, "")]
    rows += [(spdx, f"{title}\n{text}") for spdx, titles in TITLES.items() for text in wordings(TEXTS[spdx])
             for title in ["", *(start + name for name in NAMES[spdx] + titles for start in ("The ", ""))]]
    rows += [(spdx, start + name) for spdx, names in NAMES.items() for name in names for start in ("Licensed under the ", "")]
    rows += [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES]
    reserved = spark.range(1).select(F.lit(PROPRIETARY).alias("license"), F.md5(F.lit(RESERVED)).alias("digest"))
    return license_digests(spark.createDataFrame(rows, "license string, text string")).select("license", "digest").union(reserved)


def license_digests(licenses: DataFrame) -> DataFrame:
    """(license, digest) from (license, text); of licences with equal texts the first by name."""
    return licenses.select("license", digest(canonical(F.col("text"))).alias("digest")).groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per input row: doc_id, text_digest, license (the whole text is
    this licence, else null) and notices (licences that single lines name, sorted;
    proprietary if a line reserves all rights and the whole text is no licence).

    A null text, or one without letters and digits, has no licence. Columns other than
    doc_id and text are ignored."""
    empty = F.md5(F.lit(""))
    lines = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", canonical(F.coalesce("text", F.lit(""))).alias("canonical"))
             .select("row", "doc_id", digest(F.col("canonical")).alias("text_digest"), F.split("canonical", "\n").alias("lines")))
    looked_up = lines.select("row", "doc_id", "text_digest", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text_digest").alias("digest"))),
        F.transform(F.array_distinct("lines"), lambda line: F.struct(F.lit(False).alias("whole"), F.md5(line).alias("digest"))))).alias("part"))
    found = looked_up.join(known.where(F.col("digest") != empty), F.col("part.digest") == F.col("digest"), "left")
    reserved = F.array_contains("notices", PROPRIETARY) & F.col("license").isNotNull()
    return (found.groupBy("row", "doc_id", "text_digest")
            .agg(F.max(F.when(F.col("part.whole"), F.col("license"))).alias("license"),
                 F.sort_array(F.collect_set(F.when(~F.col("part.whole"), F.col("license")))).alias("notices"))
            .withColumn("notices", F.when(reserved, F.array_remove("notices", PROPRIETARY)).otherwise(F.col("notices"))).drop("row"))


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences and licence notices of every document."""
    return scan_licenses(read_table(spark, tables, "documents"), known_licenses(spark))

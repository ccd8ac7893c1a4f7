"""Removal of lines that many documents share, such as menus and notices.

Two lines are the same if they differ only in white space at their ends and in
the case of A-Z. Every step is a built-in SQL function:

1. Each document's distinct line keys are hashed, and one map-side combined
   aggregation counts the documents of each hash, so a line that a third of all
   documents hold costs one row per task.
2. The hashes over the threshold are written as a small table. All lines are
   looked up in it with their position.
3. A document that loses lines is put together again from the positions that
   are left. Texts are joined with their own positions only.

Spark sends the table of shared lines to all tasks only if its files are small
enough; otherwise it joins by hash and splits keys that hold many rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table
from cartlens.storage import keep

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _lower(text: str) -> Column:
    """A-Z in lower case and every other letter unchanged."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _lines(text: str | Column) -> Column:
    return F.split(text, "\n", -1)


def _keys(least_chars: int) -> Column:
    """The hash of every line's key; null for a key that is too short to count."""
    trimmed = F.transform(_lines(_lower("text")), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return F.transform(trimmed, lambda key: F.when(F.length(key) >= least_chars, F.unhex(F.md5(key))))


def _identity() -> Column:
    """Tells rows apart unless both doc_id and text are equal; such rows lose the same lines."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"), "text")))


def drop_shared_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1) -> DataFrame:
    """One row per input row: doc_id, text (without shared lines), n_lines (before) and n_dropped.

    A line is shared if its key has ``least_chars`` code points and stands in
    ``least_documents`` documents; a document that repeats it counts once, and
    each input row is a document, repeated rows and doc_ids included. A null or
    empty text has one empty line. A document whose lines are all shared is left
    with an empty text. Columns other than doc_id and text are ignored."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = rows.select(_identity().alias("document"), _keys(least_chars).alias("keys"))
    counts = keyed.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null").groupBy("key").count()
    shared = keep(counts.where(F.col("count") >= least_documents).select("key"), "shared-lines")
    places = keyed.select("document", F.posexplode("keys").alias("place", "key")).join(shared, "key", "left_semi")
    dropped = keep(places.groupBy("document").agg(F.collect_set("place").alias("dropped")), "dropped-lines")

    split = rows.withColumn("document", _identity()).join(dropped, "document", "left").withColumn("lines", _lines("text"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    joined = F.array_join(F.transform(left, lambda place: F.get("lines", place)), "\n")
    return split.select("doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(joined).alias("text"),
                        F.size("lines").cast("bigint").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))


def cut_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses, and the digest of what is left."""
    cut = drop_shared_lines(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents that
the next one works on; the last returns token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import languages, mixing, near_duplicates, packing, secrets
from cartlens.sources.tables import read_table
from cartlens.storage import keep

#: Least share of a document's n-grams that its language must contain.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the labelled languages, with lang set to the one found."""
    found = languages.predict_languages(docs, languages.fit_languages(docs))
    known = found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id; if
    several texts of the group have that doc_id, the one with the smallest digest."""
    group = F.coalesce(F.hex("group_id"), "text_digest")
    kept = (near_duplicates.grouped_texts(docs).where("kept").groupBy(F.col("doc_id").alias("kept_id"), group.alias("group"))
            .agg(F.min("text_digest").alias("kept_digest")))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & F.md5("text").eqNullSafe(F.col("kept_digest"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def hide_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    text = F.coalesce("redacted", "text")
    return secrets.scan_secrets(docs).withColumns({"text": text, "n_chars": F.length(text).cast("bigint")}).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("hide secrets", hide_secrets),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents; each one's result is written to the shared folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs

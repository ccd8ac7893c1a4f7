"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix in proportion to its weight, up to a number of
times its size. A source whose target exceeds its size is taken whole as often as it
fits; the rest is drawn from a random order in which better documents tend to come
earlier: a document's key is an exponential random number divided by its quality
weight (Efraimidis and Spirakis), and documents are taken by ascending key until the
target is met. The document at the border gives only the words still missing.

The order of a source is never sorted as a whole. Words are summed per source and
key range first, so only the one range that holds the border is sorted. What is found
out per source is written as a table of one row each: Spark sees its size and sends
it to the documents if it is small, so that they stay where they are, and otherwise joins
by source, splitting large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources.tables import read_table
from cartlens.storage import keep

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)
#: Words in the mix for each word of the input, and the most copies of a source.
MIX_SHARE = 1.5
MOST_EPOCHS = 2
#: Key ranges per source.
RANGES = 1 << 14


def words_in(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def _measured(docs: DataFrame) -> DataFrame:
    """Rows as doc, with their size and sampling key. Quality falls with markup symbols per word."""
    symbols = F.coalesce(F.regexp_count("doc.text", F.lit("[#*$%&|<>]")), F.lit(0))
    chance = (F.pmod(F.xxhash64("doc.doc_id", "doc.text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (docs.select(F.struct("*").alias("doc")).select("doc", words_in("doc.text").alias("size"), symbols.alias("symbols"), chance.alias("chance"))
            .select("doc", "size", (-F.log("chance") * (F.greatest("size", F.lit(1)) + F.col("symbols")) / F.greatest("size", F.lit(1))).alias("key")))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Adds target to one row per source (source, source_size): its weighted
    share of the mix, at most ``MOST_EPOCHS`` times its size, with what is cut off
    shared out again by weight. A null source is a source and comes last."""
    cycle = F.array(*map(F.lit, WEIGHTS))
    weighed = sizes.selectExpr("*", f"{MOST_EPOCHS}D * source_size as most", "row_number() over (order by source nulls last) - 1 as place",
                               f"sum(source_size) over () * {MIX_SHARE}D as whole").withColumn("weight", cycle[F.col("place") % len(WEIGHTS)])
    filled = weighed.selectExpr(
        "*", "whole - sum(most) over (order by most / weight, place) + most as left_words",
        "sum(weight) over () - sum(weight) over (order by most / weight, place) + weight as left_weight",
    ).withColumn("full", F.expr("most * left_weight <= left_words * weight"))
    level = filled.withColumn("level", F.expr("max(if(full, null, left_words / left_weight)) over ()"))
    return level.select("source", "source_size", F.expr("if(full, most, level * weight)").alias("target"))


def plan_mixture(sized: DataFrame) -> DataFrame:
    """How to take each source, from rows (source, size, key): source_size,
    target, epochs (whole copies), border (rows with smaller keys are taken once
    more), border_words (what rows at the border give) and border_size."""
    ranges = sized.groupBy("source", F.floor((1 - F.exp(-F.col("key"))) * RANGES).alias("range")).agg(F.sum("size").alias("words"))
    ranges = keep(ranges, "key-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size"))).selectExpr(
        "*", f"if(source_size = 0, 0L, least({MOST_EPOCHS}L, floor(target / source_size))) as epochs").selectExpr(
        "source as name", "source_size", "target", "epochs", "cast(round(target) as bigint) - epochs * source_size as missing")
    summed = ranges.selectExpr("*", "sum(words) over (partition by source order by range) - words as before")
    reached = keep(summed.join(targets, F.col("source").eqNullSafe(F.col("name"))).where("missing > before and missing <= before + words")
                   .selectExpr("name", "range as at", "missing - before as short"), "border-ranges")
    near = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES)).join(
        reached,
        F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("at")))
    border = (near.groupBy("name", "key", "short").agg(F.sum("size").alias("border_size"))
              .selectExpr("*", "sum(border_size) over (partition by name order by key) - border_size as earlier")
              .where("short > earlier and short <= earlier + border_size")
              .selectExpr("name as border_name", "key as border", "short - earlier as border_words", "border_size"))
    return keep(targets.drop("missing").join(border, F.col("name").eqNullSafe(F.col("border_name")), "left").drop("border_name"), "mix-plan")


#: Words taken of a document in the incomplete round, with equal keys sharing what is missing.
_PART = "case when key < border then size when key = border then floor(size * border_words / border_size) else 0L end"


def mixture(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, size, source_size, target and taken.

    A null text has no words. Rows that repeat both doc_id and text have equal
    keys and are treated alike. The result depends only on the rows, not on their
    order. Columns other than doc_id, text and source are ignored."""
    sized = keep(_measured(docs.select("doc_id", "text", "source")).select("doc.doc_id", "doc.source", "size", "key"), "sizes")
    return (sized.join(plan_mixture(sized), F.col("source").eqNullSafe(F.col("name")))
            .selectExpr("doc_id", "size", "source_size", "target", f"size * epochs + {_PART} as taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: input rows repeated as often as they are taken, the one
    at each source's border cut after its last word taken, with n_chars kept in step.
    Documents without words are left out."""
    measured = _measured(docs)
    plan = plan_mixture(keep(measured.select("doc.source", "size", "key"), "sizes"))
    copies = (measured.join(plan, F.col("doc.source").eqNullSafe(F.col("name"))).selectExpr("doc", "size", "epochs", f"{_PART} as part")
              .select("*", F.explode(F.expr("filter(sequence(0L, epochs), k -> size > 0 and (k > 0 or part > 0))")).alias("copy")))
    pieces = F.split("doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when((F.col("copy") == 0) & (F.col("part") < F.col("size")), F.array_join(F.slice(pieces, F.lit(1), F.col("part").cast("int")), "")).otherwise(F.col("doc.text"))
    cut = copies.select("doc", text.alias("cut"))
    own = {"text": F.col("cut"), "n_chars": F.length("cut").cast("bigint")}
    return cut.select(*(own.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixture(read_table(spark, tables, "documents"))

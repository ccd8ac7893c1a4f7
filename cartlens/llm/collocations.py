"""Phrases whose words stand together more often than their parts would, from a
weighted de Bruijn graph.

With phrases of up to three words, nodes are pairs of words, and an edge is a run
of three: it leads from its first two words to its last two and weighs as much as
the run is frequent. A piece of text that ends gives its last words a shorter run
that leads nowhere.

1. Each word of the corpus starts one run as long as a node. Runs are counted once,
   combined within each task first, so a frequent one costs a row per task. All
   shorter counts are flows: a phrase is as frequent as all runs that begin with it,
   those cut short by the end of a piece included.
2. An edge is never more frequent than the nodes at its ends. Edges are counted only
   where a filter of fixed size has both nodes, which leaves out most of the runs
   that occur once. The filter lets some rare nodes pass, and their edges fall to
   the count, so it never changes a result.
3. Where everything that enters a node leaves it over one edge, both edges belong
   to one unary path. Paths are compacted by doubling steps and say how long the
   fixed expression is in which a phrase always stands.
4. Every phrase is cut in two at each place; the weakest cut scores it. Phrases
   that mostly occur inside a longer one are dropped.

Counts and scores are exact: scores are computed as decimals of 38 digits, which
holds for counts below 10**16.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.arrays import LOWER, slabs, windows, words
from cartlens.sources.tables import read_table
from cartlens.storage import keep

#: Stands for a missing language.
UNKNOWN = "und"
#: Size of the filter of frequent nodes, 16 MB whatever the size of the corpus. Results don't depend on it.
FILTER_BITS = 1 << 27
#: Runs that are handed to Spark at a time.
_BLOCK = 1 << 17
#: Tasks that share the ranking of one language.
_RANKERS = 64

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[list(b" \t")] = True


def _texts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte ranges, which may overlap, as strings."""
    at = np.concatenate([[0], np.cumsum(lengths)])
    taken = data[np.arange(at[-1]) + np.repeat(starts - at[:-1], lengths)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.string())


def _holds(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(8 * len(filter_bits))
    return (filter_bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _runs(batches: Iterator[pa.RecordBatch], size: int, nodes: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The run of up to ``size`` words that starts at each word, cut at the end of its piece. With a
    filter of nodes, only whole runs whose first and last ``size - 1`` words are in it."""
    for batch in batches:
        for first, end, data, offsets in slabs(batch["text"]):
            found = words(LOWER[data], offsets, _BETWEEN)
            n = len(found.starts)
            text = np.repeat(np.arange(end - first), np.diff(found.bounds))
            piece = np.concatenate([[0], np.cumsum(_BREAK[data])])[found.starts] + text
            wanted = np.arange(n)
            last = np.minimum(wanted + size, np.searchsorted(piece, piece, "right")) - 1
            if nodes is not None:
                known = _holds(nodes, windows(found.hashes, size - 1))
                wanted = np.flatnonzero((last == wanted + size - 1)[: len(known) - 1] & known[:-1] & known[1:]) if len(known) else wanted[:0]
            # All words again, with one space after each.
            lengths = found.ends - found.starts + 1
            at = np.cumsum(lengths) - lengths
            joined = np.append(LOWER[data], np.uint8(0))[np.arange(lengths.sum()) + np.repeat(found.starts - at, lengths)]
            joined[at + lengths - 1] = ord(" ")
            lang = batch["lang"].slice(first, end - first)
            for a in range(0, len(wanted), _BLOCK):
                part = wanted[a : a + _BLOCK]
                yield pa.RecordBatch.from_arrays([lang.take(pa.array(text[part])), _texts(joined, at[part], (at + lengths - 1)[last[part]] - at[part])], ["lang", "run"])


def _places(batches: Iterator[pa.RecordBatch], size: int, filter_bits: int) -> Iterator[pa.RecordBatch]:
    """The place of each phrase of ``size`` words in the filter of nodes."""
    for batch in batches:
        for _, _, data, offsets in slabs(batch["phrase"]):
            place = windows(words(data, offsets, _BETWEEN).hashes, size)[::size] % np.uint64(filter_bits)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64))], ["place"])


def _node_filter(nodes: DataFrame, size: int, filter_bits: int) -> np.ndarray:
    """A set of phrases as ``filter_bits`` bits. Some other phrases seem to be in it, but none of its own is missed."""
    places = nodes.select("phrase").mapInArrow(lambda b: _places(b, size, filter_bits), "place bigint")
    pieces = places.groupBy(F.expr("place div 32768").alias("piece")).agg(F.bitmap_construct_agg(F.expr("place % 32768")).alias("bits"))
    out = np.zeros((filter_bits // 32768, 4096), np.uint8)
    for row in pieces.toLocalIterator():
        out[row.piece] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _part(phrase: str, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def phrase_counts(docs: DataFrame, max_words: int, least: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, phrase, n_words, n) for every phrase of up to ``max_words`` words that occurs ``least`` times. The
    phrase without words counts all words of the language."""
    texts, size = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text"), max_words - 1
    runs = texts.mapInArrow(lambda b: _runs(b, size), "lang string, run string").groupBy("lang", "run").count()
    beginning = [F.lit(""), *[F.substring_index("run", " ", k) for k in range(1, size)]]
    # A run that is longer than its beginning of k words has more than k words. Whole runs are counted already.
    flows = [F.when(F.length("run") > F.length(beginning[k - 1]) if k else F.lit(True), beginning[k]) for k in range(size)]
    whole = F.when((F.length("run") > F.length(beginning[-1])) & (F.col("count") >= least), F.col("run"))
    shorter = (runs.select("lang", F.explode(F.array(*flows, whole)).alias("phrase"), "count").where("phrase is not null")
               .groupBy("lang", "phrase").agg(F.sum("count").alias("n")).where(F.col("n") >= least))
    n_words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    shorter = keep(shorter.select("lang", "phrase", n_words.alias("n_words"), "n"), "shorter-phrases")

    nodes = _node_filter(shorter.where(F.col("n_words") == size), size, filter_bits)
    edges = texts.mapInArrow(lambda b: _runs(b, max_words, nodes), "lang string, run string").groupBy("lang", "run").agg(F.count("*").alias("n"))
    return shorter.unionByName(edges.where(F.col("n") >= least).select("lang", F.col("run").alias("phrase"), F.lit(max_words).alias("n_words"), "n"))


def path_lengths(counts: DataFrame, max_words: int) -> DataFrame:
    """(lang, phrase, path_words): for each edge on a unary path of two or more edges, how many words the path has."""
    edges = counts.where(F.col("n_words") == max_words)
    nodes = counts.where(F.col("n_words") == max_words - 1).select("lang", F.col("phrase").alias("node"), "n")
    enters = edges.select("lang", "n", "phrase", _part("phrase", 2, max_words - 1).alias("node")).join(nodes, ["lang", "node", "n"])
    leaves = edges.select("lang", "n", F.col("phrase").alias("last"), _part("phrase", 1, max_words - 1).alias("node")).join(nodes, ["lang", "node", "n"])
    links = enters.join(leaves, ["lang", "node", "n"]).select("lang", "phrase", "last", F.lit(1).cast("bigint").alias("after"))
    # A path can't be a cycle: its first occurrence in a piece has nothing before it.
    reach, seen = keep(links, "path-links"), None
    while (total := reach.agg(F.sum("after")).first()[0]) != seen:
        seen = total
        further = reach.select("lang", F.col("phrase").alias("last"), F.col("last").alias("_last"), F.col("after").alias("_after"))
        reach = keep(reach.join(further, ["lang", "last"], "left").select(
            "lang", "phrase", F.coalesce("_last", "last").alias("last"), (F.col("after") + F.coalesce("_after", F.lit(0))).alias("after")), "path-links")
    lengths = reach.groupBy("lang", "last").agg((F.max("after") + max_words).alias("path_words"))
    ends = lengths.select("lang", F.col("last").alias("phrase"), "path_words")
    return reach.join(lengths, ["lang", "last"]).select("lang", "phrase", "path_words").union(ends)


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase of two or more words with its weakest cut: the smallest score, then the earliest place."""
    place = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    cuts = counts.where("n_words > 1").select("*", place).withColumns({"left": _part("phrase", 1, F.col("k")), "right": _part("phrase", F.col("k") + 1, F.col("n_words"))})
    part = counts.where("n_words > 0").select("lang", "phrase", "n")
    both = (cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"]))
    score = F.expr("(1000000 * cast(n AS decimal(16, 0)) * cast(n AS decimal(16, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return both.groupBy("lang", "phrase", "n_words", "n").agg(weakest).select("lang", "phrase", "n_words", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def mine_collocations(docs: DataFrame, max_words: int = 3, least: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its count), l and r (the counts of both sides of
    its weakest cut), n (all words of the language), score (1000000 * a * a / (l * r), rounded down) and path_words
    (the length of the fixed expression around all its occurrences).

    Phrases have 2 to ``max_words`` words without punctuation between them and occur ``least`` times. One that stands
    inside a longer phrase in ``inside_percent`` of its cases is dropped. A-Z count as lower case. A null text is
    empty, a null lang is 'und', repeated rows count again, and columns other than text and lang are ignored."""
    counts = keep(phrase_counts(docs, max_words, least), "phrase-counts")
    paths = path_lengths(counts, max_words)
    longer = counts.where("n_words > 2").join(paths, ["lang", "phrase"], "left").withColumn("path_words", F.coalesce("path_words", "n_words"))
    shorter = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("n_words") - size + 1), lambda first: _part("phrase", first, size)))))
    around = longer.select("lang", F.explode(shorter).alias("phrase"), "n", "path_words").groupBy("lang", "phrase").agg(
        F.max(F.struct("n", "path_words")).alias("around"))
    scored = _scored(counts).join(around, ["lang", "phrase"], "left").join(paths, ["lang", "phrase"], "left")
    kept = scored.where(F.col("around").isNull() | (100 * F.col("around.n") < inside_percent * F.col("a")))
    fixed = F.coalesce("path_words", F.when(F.col("around.n") == F.col("a"), F.col("around.path_words")), "n_words").cast("bigint")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = (kept.withColumns({"path_words": fixed, "_ranker": F.expr(f"pmod(xxhash64(phrase), {_RANKERS})")})
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_ranker").orderBy(*best))).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(F.col("rank") <= top))
    total = counts.where("n_words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "path_words")


def find_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return mine_collocations(read_table(spark, tables, "documents"))

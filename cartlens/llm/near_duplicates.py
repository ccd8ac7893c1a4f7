"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; a group is everything reachable over links.

1. One pass over the texts makes 128 minima per document. Groups of four
   minima are the band keys; the low four bits of each minimum, packed into 64
   bytes, are the signature.
2. Documents with equal sets are one class from here on, so thousands of exact
   copies cost one row.
3. Within each band key that several classes share, signatures are compared by
   counting equal 4-bit fields. Fields also agree by chance, one time in 16,
   which the estimate corrects. Classes whose estimate lies within five
   standard errors of the threshold or above form a candidate cluster.
4. Each cluster is settled on the full sets: from any document all linked ones
   still unplaced are taken up, then those linked with them. Every document is
   compared only with the unplaced ones, and one row per document comes out.

A large band key or cluster is dealt to tasks in blocks bounded by members and
by shingles. One block meets all others first; only members that this leaves
outside the main component meet everyone. No task holds an unbounded group. At
similarity 0.75 two documents share no band key once in 190,000 cases, and their
signatures differ too much once in 480,000: together one link in 137,000 is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.arrays import LOWER, mix, shingles, slabs, words
from cartlens.llm.components import connected_components
from cartlens.llm.grouping import ties_within, whole_groups
from cartlens.sources.tables import read_table
from cartlens.storage import keep

SHINGLE_WORDS = 5
SIMILARITY = 0.75
MINIMA = 128
BAND = 4
#: Members of a band key or cluster in one block; a task compares two blocks at a time.
BLOCK = 1000
#: A set with more shingles than this counts as several members of its block.
MEMBER_SHINGLES = 4000

_FACTORS = np.random.default_rng(75).integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ERROR = (SIMILARITY * (1 - SIMILARITY) / MINIMA) ** 0.5
#: Equal fields of two signatures needed for a candidate.
_LEAST_EQUAL = int(MINIMA * (1 / 16 + 15 / 16 * (SIMILARITY - 5 * _ERROR)))


def _digests(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16 bytes for each set, the same for equal sets."""
    full = np.diff(bounds) > 0
    out = np.zeros((len(full), 2), np.uint64)
    if full.any():
        for k, salt in enumerate((0x243F6A8885A308D3, 0x13198A2E03707344)):
            out[full, k] = np.add.reduceat(mix(values ^ np.uint64(salt)), bounds[:-1][full])
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a C-ordered matrix as one binary value."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in slabs(batch["text"]):
            values, bounds = shingles(words(LOWER[data], offsets), SHINGLE_WORDS)
            full = np.diff(bounds) > 0
            minima = np.zeros((end - first, MINIMA), np.uint64)
            if full.any():
                for k, factor in enumerate(_FACTORS):
                    minima[full, k] = np.minimum.reduceat(values * factor, bounds[:-1][full])
            minima = mix(minima)
            low = (minima & np.uint64(15)).astype(np.uint8)
            keys = np.zeros((end - first, MINIMA // BAND), np.uint64)
            for k in range(BAND):
                keys = mix(keys + minima[:, k::BAND] + np.arange(MINIMA // BAND, dtype=np.uint64))
            of = np.cumsum(np.concatenate([[0], np.where(full, keys.shape[1], 0)]), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(first, end - first), batch["text_digest"].slice(first, end - first), pa.array(np.diff(bounds)), _binary(_digests(values, bounds)),
                pa.ListArray.from_arrays(of, pa.array(keys[full].ravel().view(np.int64))),
                _binary(low[:, ::2] << 4 | low[:, 1::2])], ["doc_id", "text_digest", "n_shingles", "set_id", "bands", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in slabs(batch["text"]):
            values, bounds = shingles(words(LOWER[data], offsets), SHINGLE_WORDS)
            at = (bounds * 8).astype(np.int64)
            packed = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])
            yield pa.RecordBatch.from_arrays([_binary(_digests(values, bounds)), packed.cast(pa.binary())], ["set_id", "shingles"])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For 0..n-1 the smallest number reachable over the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each band key, a tie from every class to the first of its candidate cluster."""
    for table in whole_groups(batches, ["band", "block"]):
        band, block = table["band"].to_numpy(), table["block"].to_numpy()
        size = table["n_shingles"].to_numpy()
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(len(band), -1)
        left, right = [], []
        for step in range(1, len(band)):
            near = np.flatnonzero((band[step:] == band[:-step]) & (block[step:] == block[:-step]))
            if not len(near):
                break
            far = near + step
            fit = np.minimum(size[near], size[far]) >= SIMILARITY * np.maximum(size[near], size[far])
            near, far = near[fit], far[fit]
            differ = signature[near] ^ signature[far]
            differ |= differ >> np.uint64(2)
            differ |= differ >> np.uint64(1)
            equal = MINIMA - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(1)
            left.append(near[equal >= _LEAST_EQUAL])
            right.append(far[equal >= _LEAST_EQUAL])
        if left:
            root = _roots(len(band), np.concatenate(left), np.concatenate(right))
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([table["set_id"].take(tied).combine_chunks(), table["set_id"].take(root[tied]).combine_chunks()], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each cluster, a tie from every class to the first of its group, confirmed on the full sets."""
    for table in whole_groups(batches, ["cluster", "block"]):
        names = table["set_id"].to_pylist()
        cluster, block = table["cluster"].to_pylist(), table["block"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        starts = [i for i in range(len(names)) if i == 0 or cluster[i] != cluster[i - 1] or block[i] != block[i - 1]] + [len(names)]
        ties = []
        for first, end in zip(starts[:-1], starts[1:]):
            waiting = np.arange(first, end)
            while len(waiting):
                root, reached, waiting = waiting[0], [waiting[0]], waiting[1:]
                while reached and len(waiting):
                    own = sets[reached.pop()]
                    sizes = np.array([len(sets[i]) for i in waiting])
                    fit = np.minimum(sizes, len(own)) >= SIMILARITY * np.maximum(sizes, len(own))
                    linked = np.zeros(len(waiting), bool)
                    if fit.any():
                        others = np.concatenate([sets[i] for i in waiting[fit]])
                        at = np.searchsorted(own, others)
                        at[at == len(own)] = 0
                        bounds = np.concatenate([[0], np.cumsum(sizes[fit])])
                        common = np.add.reduceat((own[at] == others).astype(np.int64), bounds[:-1])
                        linked[fit] = 100 * common >= round(100 * SIMILARITY) * (sizes[fit] + len(own) - common)
                    ties += [(names[i], names[root]) for i in waiting[linked]]
                    reached += list(waiting[linked])
                    waiting = waiting[~linked]
        if ties:
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in ties], pa.binary()), pa.array([b for _, b in ties], pa.binary())], ["a", "b"])


def grouped_texts(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included) and kept (whether that is
    its own).

    A null text or one without words has no shingles and is linked with
    nothing. Rows that repeat a doc_id belong to the groups of all its texts'
    sets by text: each row gets the group of its own text. A null doc_id takes
    part in links, is never the smallest unless its group has no other, and
    then is kept. Columns other than doc_id and text are ignored.

    Two more columns tell apart rows that share a doc_id: text_digest (the MD5
    of the text) and group_id (equal within a group only; null without shingles)."""
    rows = keep(docs.select("doc_id", "text", F.md5("text").alias("text_digest")).mapInArrow(_signatures, docs.select("doc_id").schema.simpleString()[7:-1]
                + ", text_digest string, n_shingles bigint, set_id binary, bands array<bigint>, signature binary"), "signatures")
    classes = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    members = rows.where("n_shingles > 0").select("set_id", F.explode("bands").alias("band")).distinct().withColumn("weight", F.lit(1))
    facts = rows.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))

    def similar_signatures(dealt: DataFrame) -> DataFrame:
        return (dealt.join(facts, "set_id").repartition("band", "block").sortWithinPartitions("band", "block")
                .select("band", "block", "set_id", "n_shingles", "signature").mapInArrow(_candidates, "a binary, b binary"))

    def similar_sets(dealt: DataFrame) -> DataFrame:
        wanted = dealt.join(classes, "set_id").select(F.col("first_id").alias("wanted_id")).distinct()
        sets = (docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
                .select("text").mapInArrow(_sets, "set_id binary, shingles binary").dropDuplicates(["set_id"]))
        return (dealt.join(sets, "set_id").repartition("cluster", "block").sortWithinPartitions("cluster", "block")
                .select("cluster", "block", "set_id", "shingles").mapInArrow(_links, "a binary, b binary"))

    candidates = ties_within(members, "band", "set_id", BLOCK, similar_signatures)
    clusters = connected_components(candidates).withColumnsRenamed({"node": "set_id", "component": "cluster"})
    weighed = clusters.join(facts.select("set_id", F.ceil(F.col("n_shingles") / MEMBER_SHINGLES).alias("weight")), "set_id")
    links = ties_within(weighed, "cluster", "set_id", BLOCK, similar_sets)
    groups = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "group_id"})
    smallest = groups.join(classes, "set_id").groupBy("group_id").agg(F.min("first_id").alias("smallest"))
    named = (classes.join(groups.join(smallest, "group_id"), "set_id", "left")
             .select("set_id", F.when(F.col("group_id").isNull(), F.col("first_id")).otherwise(F.col("smallest")).alias("class_id"),
                     F.coalesce("group_id", "set_id").alias("group_id")))
    component = F.when(F.col("n_shingles") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", "text_digest", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
                    "text_digest", F.when(F.col("n_shingles") > 0, F.col("group_id")).alias("group_id")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The columns of grouped_texts that name documents: doc_id, n_shingles, component_id and kept."""
    return grouped_texts(docs).select("doc_id", "n_shingles", "component_id", "kept")


def find_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))

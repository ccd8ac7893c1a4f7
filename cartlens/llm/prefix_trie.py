"""The trie of conversation openings: which conversations begin alike, and how many
words are saved by processing each shared beginning once.

A node is a distinct sequence of first turns. The root is the empty sequence, and a
conversation is a member of every node that it begins with.

1. Turns are read in order, one conversation after another, and a running digest
   names the node that each turn reaches. Nothing of a conversation but its last
   digest is held, however long it is.
2. Nodes are counted by digest, combined within each task first, so an opening that
   a third of all conversations share costs a row per task.
3. A node belongs to its smallest member. Conversations that own nodes are dealt to
   tasks with their whole path up to the root, and each shard of them is worked on
   as flat arrays: a minimal perfect hash gives every digest of the shard a slot,
   which is verified against the digest stored there, and subtree sums run from the
   deepest slots to the root along an array of parent slots.
4. A node's sums are the total of its sums in all shards. A popular node is never
   gathered in one task; each shard adds its own part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.arrays import mix
from cartlens.storage import keep

#: Turns that one shard holds, unless a single conversation has more.
SHARD_TURNS = 200_000
#: Consecutive conversation ids that are joined to one text before a node's digest is computed.
ID_BLOCK = 4096

_ROOT = hashlib.md5(b"").digest()
_PATH = "conv_id bigint, depth bigint, node binary, parent binary, words bigint, ends boolean"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each conversation passes, from turns sorted by conversation."""
    fields = ["conv_id", "depth", "node", "parent", "words", "ends"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    waiting = None  # The last node so far: whether the conversation ends there shows in the next row.
    for batch in batches:
        out = []
        for conversation, digest, words in zip(*(batch[name].to_pylist() for name in ("conv_id", "digest", "words"))):
            if waiting is None or waiting[0] != conversation:
                if waiting:
                    out.append((*waiting, True))
                waiting = (conversation, 0, _ROOT, None, 0)
            if digest is not None:
                out.append((*waiting, False))
                waiting = (conversation, waiting[1] + 1, hashlib.md5(waiting[2] + digest).digest(), waiting[2], words)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), types)], fields)
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip((*waiting, True), types)], fields)


class SlotTable:
    """Numbers distinct 128-bit keys from 0 without gaps.

    On each level the remaining keys are hashed to twice as many places. A key that
    is alone at its place takes the next free slot in order of places; the others go
    on to the next level."""

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys = [], np.zeros_like(keys)
        rest = keys
        while len(rest):
            place = self._place(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(place, minlength=2 * len(rest)) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + len(keys) - len(rest), -1)
            self.levels.append(slots)
            settled = alone[place]
            self.keys[slots[place[settled]]] = rest[settled]
            rest = rest[~settled]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that is not in the table is an error."""
        slots = np.full(len(keys), -1)
        for level, table in enumerate(self.levels):
            rest = np.flatnonzero(slots < 0)
            slots[rest] = table[self._place(keys[rest], level, len(table))]
        if (slots < 0).any() or not np.array_equal(self.keys[slots], keys):
            raise KeyError("a digest is not in the table")
        return slots


def _numbers(digests: pa.Array) -> np.ndarray:
    """16-byte digests as pairs of 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)


def _subtree_sums(shard: pa.Table) -> pa.RecordBatch:
    """What a shard adds to the sums of all nodes on its conversations' paths."""
    nodes, depth = _numbers(shard["node"]), shard["depth"].to_numpy()
    order = np.lexsort((nodes[:, 0], nodes[:, 1]))
    first = np.ones(len(order), bool)
    first[1:] = (nodes[order[1:]] != nodes[order[:-1]]).any(1)
    first = order[first]
    table = SlotTable(nodes[first])
    slots, n = table.find(nodes), len(first)

    below = first[depth[first] > 0]
    parent, level = np.zeros(n, np.int64), np.zeros(n, np.int64)
    parent[slots[below]] = table.find(_numbers(shard["parent"].take(pa.array(below))))
    level[slots[first]] = depth[first]
    children, leaves, saved = (np.zeros(n, np.int64) for _ in range(3))
    own = np.flatnonzero(shard["leaf"].is_valid().to_numpy())
    leaves[slots[own]] = shard["leaf"].take(pa.array(own)).to_numpy()
    saved[slots[own]] = shard["saved"].take(pa.array(own)).to_numpy()
    np.add.at(children, parent[slots[own[depth[own] > 0]]], 1)

    by_level = np.argsort(level, kind="stable")
    bounds = np.searchsorted(level[by_level], np.arange(level.max() + 2))
    for d in range(level.max(), 0, -1):
        at = by_level[bounds[d] : bounds[d + 1]]
        np.add.at(leaves, parent[at], leaves[at])
        np.add.at(saved, parent[at], saved[at])
    digests = pa.Array.from_buffers(pa.binary(16), n, [None, pa.py_buffer(np.ascontiguousarray(table.keys))]).cast(pa.binary())
    return pa.RecordBatch.from_arrays([digests, pa.array(children), pa.array(leaves), pa.array(saved)], ["node", "n_children", "n_leaves", "saved_tokens"])


def _shards(batches: Iterator[pa.RecordBatch], size_limit: int) -> Iterator[pa.RecordBatch]:
    """Works on about ``size_limit`` rows at a time, cut between conversations."""
    held, size = [], 0
    for batch in batches:
        if size >= size_limit and batch.num_rows:
            # The paths of a conversation begin at depth 0.
            starts = np.flatnonzero(batch["depth"].to_numpy() == 0)
            if len(starts):
                yield _subtree_sums(pa.Table.from_batches([*held, batch.slice(0, starts[0])]).combine_chunks())
                held, size, batch = [], 0, batch.slice(starts[0])
        held.append(batch)
        size += batch.num_rows
    if size:
        yield _subtree_sums(pa.Table.from_batches(held).combine_chunks())


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, from blocks of ids sorted by node and block."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and node it passes, the root included; ``ends`` marks its last."""
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")))
    told = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).select(
        "conv_id", "turn", digest.alias("digest"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    if conversations is not None:
        told = told.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = told.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    return keep(ordered.select("conv_id", "digest", "words").mapInArrow(_paths, _PATH), "conversation-paths")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node:

    - conv_id (its smallest member) and depth, which together name the node, and parent_conv_id (null for the root),
    - n_convs (members), n_children, n_leaves (nodes without children in its subtree, itself included),
    - saved_tokens: over its subtree, the words of each node's last turn times its members but one,
    - ends_sha256: the SHA-256 of the ids of the members that end here, ascending and joined by commas.

    ``turns`` has conv_id (a whole number), turn, role and text; other columns are ignored. Turns are ordered by
    number, a null first; turns with the same number have a fixed order that depends on their role and text only, and
    a repeated row is a turn of its own. A null role or text is empty. Rows without conv_id are left out.
    ``conversations`` may name conversations that have no turns; those are members of the root. Without any
    conversation there are no nodes."""
    paths = conversation_paths(turns, conversations)
    nodes = keep(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words"),
        F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")), "trie-nodes")
    facts = nodes.select("conv_id", "depth", (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    owners = (paths.select("conv_id", "depth", "node", "parent").join(nodes.select("conv_id").distinct(), "conv_id", "left_semi")
              .join(facts, ["conv_id", "depth"], "left"))
    sums = (owners.repartition("conv_id").sortWithinPartitions("conv_id", "depth").select("depth", "node", "parent", "leaf", "saved")
            .mapInArrow(lambda batches: _shards(batches, shard_turns), "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]))
    blocks = paths.where("ends").groupBy("node", F.expr(f"conv_id div {ID_BLOCK}").alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_id_digests, "node binary, ends_sha256 string")
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(ends, "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

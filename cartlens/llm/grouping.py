"""Comparing the members of a group with each other, whatever the group's size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.storage import keep


def in_blocks(members: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Members of groups of two or more, with the number of each task they go
    to in ``block``: a group of up to ``size`` has one task, a larger one a
    task for each pair of its blocks, so any two members meet somewhere."""
    sizes = members.groupBy(key).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / size).cast("int"))
    own = F.expr(f"pmod(xxhash64({member}), blocks)").cast("int")
    meets = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own)))
    return members.join(sizes, key).withColumn("block", F.explode(meets)).drop("count", "blocks")


def _meetings(members: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Members with the number of each task they go to in ``block``. An ``open``
    member meets all others of its group, any other member only the open ones.
    A block holds members of about ``size`` in total ``weight``."""
    sizes = (members.groupBy(key).agg(F.ceil(F.sum(F.when(F.col("open"), F.col("weight"))) / size).cast("int").alias("open_blocks"),
                                      F.ceil(F.coalesce(F.sum(F.when(~F.col("open"), F.col("weight"))), F.lit(0)) / size).cast("int").alias("other_blocks"))
             .where("open_blocks > 0").withColumn("blocks", F.col("open_blocks") + F.col("other_blocks")))
    place = F.expr(f"pmod(xxhash64({member}), if(open, open_blocks, greatest(other_blocks, 1)))").cast("int")
    own = F.when(F.col("open"), place).otherwise(F.col("open_blocks") + place)
    partners = F.sequence(F.lit(0), F.when(F.col("open"), F.col("blocks")).otherwise(F.col("open_blocks")) - 1)
    tasks = F.transform(partners, lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))
    return members.join(sizes, key).select(key, member, F.explode(tasks).alias("block"))


def ties_within(members: DataFrame, key: str, member: str, size: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Ties (a, b) that connect the members of all groups as comparing every pair would.

    ``members`` has the columns ``key``, ``member`` and ``weight``; ``compare``
    turns rows (key, member, block) into ties between members of a block. A
    group of up to ``size`` in weight is one block. In a larger group, one block
    of it meets all others first. Most near copies are then connected, and
    members of the group's main component need not meet each other any more:
    the second pass brings together only the others with everyone."""
    sizes = (members.groupBy(key).agg(F.count("*").alias("n"), F.ceil(F.sum("weight") / size).cast("int").alias("blocks"))
             .where("n > 1").drop("n"))
    shared = keep(members.join(sizes, key), "shared")
    small = shared.where("blocks = 1").select(key, member, F.lit(0).alias("block"))
    large = shared.where("blocks > 1").select(key, member, "weight", F.expr(f"pmod(xxhash64({member}), blocks) = 0").alias("open"))
    if large.isEmpty():
        return compare(small)
    first = keep(compare(_meetings(large, key, member, size)), "ties")
    components = connected_components(first).withColumnRenamed("node", member)
    placed = large.join(components, member, "left").withColumn("component", F.coalesce("component", member))
    main = (placed.groupBy(key, "component").agg(F.count("*").alias("n"))
            .groupBy(key).agg(F.max(F.struct("n", "component"))["component"].alias("main")))
    waiting = placed.where("not open").join(main, key).select(key, member, "weight", (F.col("component") != F.col("main")).alias("open"))
    return first.union(compare(small.union(_meetings(keep(waiting, "waiting"), key, member, size))))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by the keys, many small groups at a time."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        last = np.ones(table.num_rows, bool)
        for key in keys:
            column = table[key].to_numpy()
            last &= column == column[-1]
        cut = int(np.flatnonzero(~last)[-1]) + 1 if not last.all() else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None:
        yield rest

"""What is bought together, what is bought again, and what to recommend next."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.expressions import micros_between
from cartlens.operators.ordering import with_position, with_weighted_ranges
from cartlens.schema import MICROS_PER_DAY
from cartlens.storage import freeze, keep

#: Items of a group that are paired in one task; a wider group is cut into blocks of about this many.
WIDTH = 256
#: Products that count as similar to another one.
NEIGHBOURS = 100
#: Blocks into which products are dealt to count their common buyers, at least; and counts that a block holds, at most.
BLOCKS, CELLS = 16, 16_000_000
#: Up to this many products, the table of similar ones is sent to all tasks; in a larger catalogue its rows are joined by shuffles.
SENT_WHOLE = 100_000


def pair_counts(members: DataFrame, group: list[str], item: str, width: int = WIDTH) -> DataFrame:
    """(item_a, item_b, groups) for every two items that share a group, item_a being the smaller.

    ``members`` has each item of a group once. The items of a wide group are dealt to blocks by hash, and every two
    blocks meet in a task of their own, so no task holds a whole wide group and each pair is still counted once."""
    wide = members.groupBy(*group).count().where(F.col("count") > width).select(*group, F.ceil(F.col("count") / width).cast("int").alias("_blocks"))
    placed = members.join(wide, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    placed = placed.withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    cell = lambda a, b: F.least(a, b) * F.col("_blocks") + F.greatest(a, b)
    cells = placed.withColumn("_cell", F.explode(F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda k: cell(k, F.col("_own")))))
    met = cells.groupBy(*group, "_blocks", "_cell").agg(F.sort_array(F.collect_list(F.struct(F.col(item).alias("item"), F.col("_own").alias("own")))).alias("_items"))
    first = met.where(F.size("_items") > 1).select("_blocks", "_cell", "_items", F.posexplode("_items").alias("_at", "_a"))
    pairs = first.select("_blocks", "_cell", "_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("_b"))
    return (pairs.where(cell(F.col("_a.own"), F.col("_b.own")) == F.col("_cell"))
            .groupBy(F.col("_a.item").alias("item_a"), F.col("_b.item").alias("item_b")).agg(F.count("*").alias("groups")))


def basket_cooccurrence(clean: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every two products that stand in one order (equal user and time), with the orders that hold both, their share
    of all orders, and how often they meet compared with chance."""
    order = ["user_id", "timestamp"]
    lines = freeze(clean.select(*order, "product_id").distinct())
    alone = lines.groupBy("product_id").agg(F.count("*").alias("n"))
    total = lines.select(*order).distinct().count()
    pairs = pair_counts(lines, order, "product_id", width)
    both = (pairs.join(alone.select(F.col("product_id").alias("item_a"), F.col("n").alias("n_a")), "item_a")
            .join(alone.select(F.col("product_id").alias("item_b"), F.col("n").alias("n_b")), "item_b"))
    return both.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("groups").alias("orders"),
                       (F.col("groups") / F.lit(total)).alias("support"),
                       (F.col("groups").cast("double") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def repurchase_intervals(clean: DataFrame) -> DataFrame:
    """Per product, the days between two purchases of it by one user: count, users, mean, extremes and exact quartiles.

    Quartiles come from one sort over (product, interval) levels, in which a product with very many intervals spreads
    over as many partitions as it needs."""
    purchases = clean.select("user_id", "product_id", "timestamp").distinct()
    before = F.lag("timestamp").over(Window.partitionBy("user_id", "product_id").orderBy("timestamp"))
    gaps = purchases.withColumn("gap", micros_between(before, F.col("timestamp"))).where("gap is not null")
    levels = freeze(gaps.groupBy("product_id", "gap").agg(F.count("*").alias("w")))
    users = gaps.select("user_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("users"))
    facts = levels.groupBy("product_id").agg(
        F.sum("w").alias("intervals"), F.sum(F.col("gap").cast("decimal(20,0)") * F.col("w")).alias("total"), F.min("gap").alias("least"), F.max("gap").alias("most"))
    ranges = with_weighted_ranges(levels, [F.asc("product_id"), F.asc("gap")], "w")
    starts = ranges.groupBy("product_id").agg(F.min("_start").alias("_first"), F.sum("w").alias("_n"))
    placed = ranges.join(starts, "product_id")

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("_start") - F.col("_first") <= place) & (F.col("_end") - F.col("_first") > place), F.col("gap")))

    # Quartile k lies at (n - 1) * k / 4; its whole part and the next place are looked up.
    place = {k: (F.col("_n") - 1) * k for k in (1, 2, 3)}
    ends = placed.groupBy("product_id").agg(*[value_at(F.floor((p + extra) / 4)).alias(f"{name}{k}") for k, p in place.items() for name, extra in (("low", 0), ("high", 3))])
    days = lambda c: c / F.lit(float(MICROS_PER_DAY))
    part = lambda k: ((F.col("intervals") - 1) * k % 4) / F.lit(4.0)
    quartile = lambda k: days(F.col(f"low{k}") + (F.col(f"high{k}") - F.col(f"low{k}")) * part(k)).alias(f"q{25 * k}_days")
    return facts.join(users, "product_id").join(ends, "product_id").select(
        "product_id", "intervals", "users", days(F.col("total").cast("double") / F.col("intervals")).alias("mean_days"), days(F.col("least")).alias("min_days"),
        *map(quartile, place), days(F.col("most")).alias("max_days"))


def _closest(batches: Iterator[pa.RecordBatch], products: int, blocks: int, neighbours: int) -> Iterator[pa.RecordBatch]:
    """Per product of a block, the products with most common buyers and their shares of its buyers in millionths.

    A batch has lists of products bought by one user, each with a block in which the list has a product. The counts of
    a block fill one table of about ``CELLS`` cells, whatever the number of users."""
    tables: dict[int, np.ndarray] = {}
    for batch in batches:
        ends, items = batch["items"].offsets.to_numpy(), batch["items"].values.to_numpy()
        for i, block in enumerate(batch["block"].to_pylist()):
            if block not in tables:
                tables[block] = np.zeros((-(-products // blocks), products), np.int32)
            counts = tables[block]
            mine = items[ends[i]:ends[i + 1]]
            counts[(mine[mine % blocks == block] // blocks)[:, None], mine] += 1
    for block in sorted(tables):
        counts, found = tables.pop(block), []
        for row, own in enumerate(range(block, products, blocks)):
            buyers, counts[row, own] = int(counts[row, own]), 0
            both = counts[row]
            near = np.flatnonzero(both)
            if len(near) > neighbours:
                # The least count that still has a place; all with more, and the first of those with as many.
                least = np.partition(both[near], -neighbours)[-neighbours]
                more = near[both[near] > least]
                near = np.concatenate([more, near[both[near] == least][:neighbours - len(more)]])
            if len(near):
                found.append((own, near, np.floor(both[near].astype(np.int64) * 1_000_000 / buyers).astype(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.list_(pa.int32())),
                                          pa.array([f[2] for f in found], pa.list_(pa.int32()))], ["own", "near", "share"])


def _best(batches: Iterator[pa.RecordBatch], products: int, n: int) -> Iterator[pa.RecordBatch]:
    """The ``n`` products with the highest sum of shares per user, without the user's own. Rows come ordered by user."""
    scores, user, own, near = np.zeros(products, np.int64), None, [], []

    def ranked() -> np.ndarray:
        new = np.setdiff1d(np.concatenate(near), np.concatenate(own))
        best = new[np.argsort(-scores[new], kind="stable")[:n]]
        for items in near:
            scores[items] = 0
        return best

    def table(lists: list[tuple[str, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([u for u, best in lists for _ in best], pa.string()), pa.array([r for _, best in lists for r in range(1, len(best) + 1)], pa.int32()),
            pa.array([p for _, best in lists for p in best], pa.int32())], ["user_id", "rank", "number"])

    for batch in batches:
        done, start = [], 0
        ends, items, shares = batch["near"].offsets.to_numpy(), batch["near"].values.to_numpy(), batch["share"].values.to_numpy()
        mine, runs = batch["own"].to_numpy(), pc.run_end_encode(batch["user_id"])
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if own and name != user:
                done.append((user, ranked()))
                own, near = [], []
            user, part = name, slice(ends[start], ends[end])
            np.add.at(scores, items[part], shares[part])
            own.append(mine[start:end].copy())
            near.append(np.unique(items[part]))
            start = end
        yield table(done)
    if own:
        yield table([(user, ranked())])


def recommend_new(bought: DataFrame, users: DataFrame, n: int = 5, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(user_id, rank, product_id): up to ``n`` products that each user has not bought.

    ``bought`` has each (user_id, product_id) once; ``users`` may name users without purchases. A product is similar to
    another by the share of that one's buyers who bought it too, and a user's candidates are ranked by the sum over
    the products that the user bought. Shares are whole millionths, so sums don't depend on the order of rows. Places
    that similar products leave free, and the lists of users without purchases, go to the products with most buyers.
    Ties go to the smaller product_id.

    Common buyers are counted in blocks of products. Each block gets the lists of the users who bought one of its
    products, so pairs of products are never rows of a table."""
    bought = freeze(bought)
    buyers = with_position(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), [F.desc("buyers"), F.asc("product_id")], "place")
    buyers = freeze(with_position(buyers, [F.asc("product_id")], "number").withColumn("number", (F.col("number") - 1).cast("int")))
    products = buyers.count()
    blocks = max(BLOCKS, -(-products * products // CELLS))
    numbers = buyers.select("product_id", "number")
    # Kept in the order of users, in which the rows are scored.
    owned = freeze(bought.join(numbers, "product_id").select("user_id", F.col("number").alias("own")).repartition("user_id").sortWithinPartitions("user_id"))
    lists = owned.groupBy("user_id").agg(F.collect_list("own").alias("items"))
    dealt = lists.select("items", F.explode(F.array_distinct(F.transform("items", lambda i: i % blocks))).alias("block")).repartition(4 * blocks, "block")
    similar = keep(dealt.mapInArrow(lambda b: _closest(b, products, blocks, neighbours), "own int, near array<int>, share array<int>"), "similar-products")
    if products <= SENT_WHOLE:
        rows = owned.join(F.broadcast(similar), "own")
    else:
        rows = owned.join(similar, "own").repartition("user_id").sortWithinPartitions("user_id")
    best = rows.select("user_id", "own", "near", "share").mapInArrow(lambda b: _best(b, products, n), "user_id string, rank int, number int")
    liked = freeze(best.join(numbers, "number").select("user_id", "rank", "product_id"))

    # Among the first n + k popular products at least n are new to a user who knows k.
    known = reduce(lambda a, b: a.unionByName(b), [users.select("user_id", F.lit(0).alias("own")), bought.select("user_id", F.lit(1).alias("own")),
                                                  liked.select("user_id", F.lit(1).alias("own"))]).groupBy("user_id").agg(F.sum("own").alias("k"))
    short = known.join(liked.groupBy("user_id").agg(F.count("*").alias("have")), "user_id", "left").withColumn("have", F.coalesce("have", F.lit(0))).where(F.col("have") < n)
    popular = buyers.select("place", "product_id")
    places = short.select("user_id", "have", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("k") + n)).alias("place")).join(popular, "place")
    new = places.join(bought.unionByName(liked.select("user_id", "product_id")), ["user_id", "product_id"], "left_anti")
    filled = new.withColumn("rank", F.col("have") + F.row_number().over(Window.partitionBy("user_id").orderBy("place"))).where(F.col("rank") <= n)
    return liked.unionByName(filled.select("user_id", "rank", "product_id")).select("user_id", F.col("rank").cast("int").alias("rank"), "product_id")

"""The tree of shared beginnings of conversations, with totals for every subtree.

Each distinct sequence of first turns is a node, and the conversations that start with it are its members. Nodes tell what
could be computed once instead of once per conversation.

Subtree totals come from contracting the tree in rounds of joins. A round splices out every other node of unary chains and
removes all leaves, which hand what they have gathered to their parents. So a tree of any shape is gone after about as many
rounds as its size has bits, also if one conversation has very many turns. The spliced nodes then get their totals from the
child that took their place, last round first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: Conversation ids that one text holds at most before texts are hashed in order.
IDS = 10_000
NODE = ["conv_id", "depth"]
TOTALS = ["leaves", "saved"]
EMPTY = hashlib.sha256(b"").hexdigest()


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with its depth and two hashes of all turns up to it, and the hashes before it.

    Sums of 32-bit hashes of (depth, role, text) stand for a beginning, so a running sum gives them all. Four sums together
    make different beginnings as good as never equal.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
              .where(F.col("conv_id").isNotNull()).withColumn("depth", F.row_number().over(order).cast("long")))
    hashes = [F.xxhash64(F.lit(seed), "depth", "role", "text") for seed in (1, 2)]
    halves = [half for h in hashes for half in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit((1 << 32) - 1)))]
    summed = placed.select("conv_id", "turn", "role", "text", "depth", *(F.sum(half).over(so_far).alias(f"sum_{k}") for k, half in enumerate(halves)))
    sums = [f"sum_{k}" for k in range(4)]
    keyed = summed.select("conv_id", "turn", "role", "text", "depth", *(F.xxhash64(F.lit(seed), *sums).alias(f"key_{seed}") for seed in (1, 2)))
    return keyed.select("conv_id", "depth", "key_1", "key_2", *(F.lag(f"key_{seed}").over(order).alias(f"before_{seed}") for seed in (1, 2)),
                        F.octet_length("text").cast("long").alias("bytes"), F.lead("depth").over(order).isNull().alias("last"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node in a row, as texts of at most `IDS` ids between commas."""
    for batch in batches:
        node, depth, ids = (batch.column(c).to_pylist() for c in ("conv_id", "depth", "member"))
        start, rows = 0, []
        for at in range(1, len(ids) + 1):
            if at == len(ids) or at - start == IDS or (node[at], depth[at]) != (node[start], depth[start]):
                rows.append((node[start], depth[start], ids[start], ",".join(map(str, ids[start:at]))))
                start = at
        yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),)],
                              ["conv_id", "depth", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts in order; a node's rows follow each other, also across batches."""
    current, digest = None, None
    for batch in batches:
        rows = []
        for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
            if current == (conv, depth):
                digest.update(b",")
            else:
                if current:
                    rows.append((*current, digest.hexdigest()))
                current, digest = (conv, depth), hashlib.sha256()
            digest.update(ids.encode())
        if rows:
            yield pa.record_batch([pa.array(x) for x in zip(*rows, strict=True)], [*NODE, "ends_sha256"])
    if current:
        yield pa.record_batch([pa.array([x]) for x in (*current, digest.hexdigest())], [*NODE, "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node, in order of their ids.

    Ids are first joined to long texts in tasks that take any range of them, so the task that hashes a node reads few rows.
    """
    in_order = [*NODE, "member"]
    texts = (ends.repartitionByRange(*in_order).sortWithinPartitions(*in_order).mapInArrow(_join_ids, "conv_id long, depth long, first long, ids string"))
    return (texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_hash_ids, "conv_id long, depth long, ends_sha256 string"))


def _bit(node: Column, at: int, flipped: bool) -> Column:
    return (F.getbit(node["depth"], F.lit(at)) == 1) != F.lit(flipped)


def subtree_totals(nodes: DataFrame, deepest: int) -> DataFrame:
    """(node, leaves, saved): sums over the subtree of every node, itself included.

    `nodes` has a node and its parent as structs of conv_id and depth (a NULL parent for the root), and the node's own
    `leaves` and `saved`.
    """
    extra = [F.lit(0).cast("long").alias(f"{c}_between") for c in TOTALS]  # What spliced nodes above a node have gathered.
    live, steps, bits = materialize(nodes.select("node", "parent", *TOTALS, *extra), "tree"), [], max(deepest.bit_length(), 1)
    while not live.isEmpty():
        at, flipped = len(steps) % bits, len(steps) // bits % 2 == 1
        children = live.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.min("node").alias("child"))
        known = live.join(children, "node", "left")
        # A node is spliced out if the depths of it and its only child differ in this round's bit; so no two neighbours are.
        spliced = F.coalesce((F.col("children") == 1) & F.col("parent").isNotNull() & _bit(F.col("node"), at, flipped) & ~_bit(F.col("child"), at, flipped), F.lit(False))
        known = materialize(known.withColumn("spliced", spliced), "tree")
        above = known.where("spliced").select(F.col("child").alias("node"), F.col("node").alias("above"), F.col("parent").alias("above_parent"),
                                              *(F.col(c).alias(f"{c}_above") for c in TOTALS), *(F.col(f"{c}_between").alias(f"{c}_over") for c in TOTALS))
        moved = materialize(known.where("NOT spliced").drop("spliced", "child").join(above, "node", "left"), "tree")
        steps.append(moved)
        parent = F.when(F.col("above").isNotNull(), F.col("above_parent")).otherwise(F.col("parent"))
        between = {f"{c}_between": F.col(f"{c}_between") + F.coalesce(f"{c}_above", F.lit(0)) + F.coalesce(f"{c}_over", F.lit(0)) for c in TOTALS}
        tied = moved.select("node", "children", parent.alias("parent"), *TOTALS, *(value.alias(name) for name, value in between.items()))
        handed = (tied.where("children IS NULL").groupBy(F.col("parent").alias("node")).agg(*(F.sum(F.col(c) + F.col(f"{c}_between")).alias(f"{c}_new") for c in TOTALS)))
        live = materialize(tied.where("children IS NOT NULL").join(handed, "node", "left")
                           .select("node", "parent", *((F.col(c) + F.coalesce(f"{c}_new", F.lit(0))).alias(c) for c in TOTALS), *between), "tree")
    totals = live.select("node", *TOTALS)  # Nothing is left by now.
    for moved in reversed(steps):
        # A leaf is complete; a spliced node has what it had gathered, what lay between it and its child, and the child's total.
        totals = totals.unionAll(moved.where("children IS NULL").select("node", *TOTALS))
        cut = moved.where(F.col("above").isNotNull()).select("node", "above", *((F.col(f"{c}_above") + F.col(f"{c}_between")).alias(f"{c}_own") for c in TOTALS))
        again = materialize(cut.join(totals, "node").select(F.col("above").alias("node"), *((F.col(f"{c}_own") + F.col(c)).alias(c) for c in TOTALS)), "tree-totals")
        totals = totals.unionAll(again)
    return totals


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one at depth 0.

    conv_id is the smallest member and, with the depth, names the node; parent_conv_id is its parent's (NULL for the root).
    n_convs counts members, n_children children, and n_leaves the childless nodes of the subtree. saved_tokens sums over the
    subtree, for each node, the UTF-8 bytes of its last text times its members but one. ends_sha256 is the hash of the
    members without further turns, as ascending ids between commas.

    Turns are ordered by `turn`, nulls first, then by role and text. A null role or text is an empty one, and rows without a
    conv_id are left out. `conversations` may add conversations without turns by their conv_id; they end at the root.
    Without any conversation there are no rows. Further columns aren't read.
    """
    paths = materialize(_paths(turns), "paths")
    ids = paths.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where(F.col("conv_id").isNotNull())).distinct()
    ids = materialize(ids, "conversations")
    members, smallest, deepest = (*ids.agg(F.count("*"), F.min("conv_id")).first(), paths.agg(F.max("depth")).first()[0] or 0)
    key = ["depth", "key_1", "key_2"]
    found = materialize(paths.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
                                                *(F.min(f"before_{seed}").alias(f"before_{seed}") for seed in (1, 2))), "beginnings")
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("key_1").alias("before_1"), F.col("key_2").alias("before_2"), F.col("node").alias("parent"))
    below = found.join(parents, ["depth", "before_1", "before_2"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("parent")).alias("parent_conv_id"), "n_convs", "bytes")
    root = ids.sparkSession.range(1 if members else 0).select(*(F.lit(v).cast("long").alias(c) for c, v in (
        ("conv_id", smallest), ("depth", 0), ("parent_conv_id", None), ("n_convs", members), ("bytes", 0))))
    nodes = materialize(root.unionAll(below), "nodes")

    up = F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    linked = nodes.select(F.struct(*NODE).alias("node"), up.alias("parent"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    children = linked.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = materialize(linked.join(children, "node", "left").withColumn("leaves", F.col("n_children").isNull().cast("long")), "tree")
    totals = subtree_totals(counted, deepest)

    last = paths.where("last").join(found.select(*key, "node"), key).select(F.col("node").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    turnless = ids.join(paths.where("depth = 1"), "conv_id", "left_anti").select(F.lit(smallest).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.col("conv_id").alias("member"))
    return (nodes.join(counted.select("node.*", "n_children"), NODE).join(totals.select("node.*", *TOTALS), NODE)
            .join(_end_digests(last.unionAll(turnless)), NODE, "left")
            .select(*NODE, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(EMPTY)).alias("ends_sha256")))

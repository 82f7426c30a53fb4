"""Shards by a consistent-hash ring with bounded loads.

Every shard has many points on a ring. A document belongs to the next point clockwise of its own hash. A full shard
takes no more; what overflows goes on clockwise to the next shard with room. So no shard can exceed its bound, and when
a shard is added, only documents near its points and those that overflowed move.

Where the overflow goes only depends on how many documents lie before each point, so it is planned from those few
counts. Each document then finds its place by its number among those of its point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

#: Points of each shard, and the equal steps of the ring on which they lie.
POINTS, STEPS = 32, 1 << 12


def ring(spark: SparkSession, shards: int) -> tuple[list[int], list[int]]:
    """The shard of each point in clockwise order, and for each step of the ring the number of the next point."""
    hashed = spark.range(shards * POINTS).select(
        _step(F.xxhash64(F.lit("point"), "id")).alias("step"), F.expr(f"id DIV {POINTS}").alias("shard"), "id")
    points = sorted((r["step"], r["id"], r["shard"]) for r in hashed.collect())
    following, at = [], 0
    for step in range(STEPS):
        while at < len(points) and points[at][0] < step:
            at += 1
        following.append(at % len(points))
    return [shard for *_, shard in points], following


def _step(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - STEPS.bit_length() + 1).cast("int")


def bounds(documents: int, shards: int, slack: float) -> list[int]:
    """The most documents that each shard may hold. Without slack they add up to all documents."""
    if slack:
        return [-int(-documents * (1 + slack) // shards)] * shards
    return [documents // shards + (s < documents % shards) for s in range(shards)]


def plan(counts: list[int], owners: list[int], most: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Rows (point, from, to, shard, slot): documents number from..to-1 of a point take the shard's slots from `slot` on.

    Every shard first takes from its own points, so that few documents move on.
    """
    used, taken, rows = [0] * len(most), [0] * len(counts), []

    def take(point: int, shard: int) -> None:
        n = min(counts[point] - taken[point], most[shard] - used[shard])
        if n > 0:
            rows.append((point, taken[point], taken[point] + n, shard, used[shard]))
            taken[point] += n
            used[shard] += n

    for point, owner in enumerate(owners):
        take(point, owner)
    for point in range(len(owners)):
        for step in range(1, len(owners)):
            if taken[point] == counts[point]:
                break
            take(point, owners[(point + step) % len(owners)])
    return rows


def assign_shards(documents: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, home (the shard of its point), shard and slot.

    `size` is the UTF-8 length of the text plus 1 (a null text has none) and `slot` numbers a shard's documents without
    gaps from 0. No shard holds more than (1 + slack) times the mean; without slack the shards differ by one document at
    most. Documents without an id share one place on the ring, as do rows that repeat an id, and overflow like all
    others. Only doc_id and text are read.
    """
    spark = documents.sparkSession
    owners, following = ring(spark, shards)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = materialize(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.element_at(F.lit(following), _step(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))) + 1).alias("point"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "ring")

    groups = placed.groupBy("point", "part").agg(F.count("*").alias("n"))
    # One count for each point of the ring, whatever the number of documents.
    found = {r["point"]: r["n"] for r in groups.groupBy("point").agg(F.sum("n").alias("n")).collect()}
    counts = [found.get(p, 0) for p in range(len(owners))]
    moves = plan(counts, owners, bounds(sum(counts), shards, slack)) or [(-1, 0, 0, 0, 0)]
    rows = ", ".join(f"({p}, {a}L, {b}L, {owners[p]}, {s}, {slot}L)" for p, a, b, s, slot in moves)
    planned = spark.sql(f"SELECT * FROM VALUES {rows} AS moves(point, low, high, home, shard, first_slot)")

    # Documents are numbered in groups of one point and one part of the input, so no group grows with the table.
    earlier = Window.partitionBy("point").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select("point", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("point", "part").orderBy("row")) - 1
    ranked = placed.withColumn("nth", within).join(before, ["point", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.join(F.broadcast(planned), "point").where("rank >= low AND rank < high").select(
        "doc_id", "size", "text_crc32", "home", "shard", (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"))

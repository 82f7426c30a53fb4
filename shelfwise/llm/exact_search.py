"""Exact nearest vectors by inner product, found through an approximation of every vector.

The approximation of a vector says for each dimension in which of 64 cells its component lies, in one byte instead of the
whole number. Scanning the cells gives each query and vector a lowest and a highest possible score. Vectors that surely
aren't among the best are dropped; of the others, the exact vectors are read in the order of their highest possible score,
until none that is left can reach the last place.

Queries and cells are packed in blocks of bounded size, and tasks compare block with block. What a task keeps of a query
doesn't grow with the vectors that it has scanned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize

SCALE = 64
CELLS = 64
BLOCK, QUERY_BLOCK = 8192, 256
#: Vectors that one task compares with a block of queries.
SCANNED = 1 << 20
#: Whole numbers below this have exact sums of products in double precision.
LARGEST = 1 << 17


def _blocks(most: int):
    """Packs vectors of equal length into rows of at most `most` vectors each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def close(size: int) -> pa.RecordBatch:
            ids, values = (np.concatenate(x) for x in zip(*waiting.pop(size), strict=True))
            return pa.record_batch([pa.array([size], pa.int32()), pa.array([ids.tobytes()]), pa.array([values.astype(np.int32).tobytes()])],
                                   ["dimensions", "ids", "components"])

        for batch in batches:
            sizes = pc.list_value_length(batch.column("components")).to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                ids, values = part.column("vec_id").to_numpy(), part.column("components").flatten().to_numpy().reshape(-1, size)
                at = 0
                while at < len(ids):
                    held = waiting.setdefault(size, [])
                    take = most - sum(len(i) for i, _ in held)
                    held.append((ids[at:at + take], values[at:at + take]))
                    at += take
                    if sum(len(i) for i, _ in held) == most:
                        yield close(size)
        for size in list(waiting):
            yield close(size)
    return pack


def _approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the components of each block by cells of equal width between a dimension's smallest and largest component."""
    for batch in batches:
        for size, ids, data in zip(*(batch.column(c).to_pylist() for c in ("dimensions", "ids", "components")), strict=True):
            values = np.frombuffer(data, np.int32).reshape(-1, size)
            low = values.min(0)
            width = (values.max(0) - low) // CELLS + 1
            cells = ((values - low) // width).astype(np.uint8)
            yield pa.record_batch([pa.array([size], pa.int32()), *(pa.array([x.tobytes()]) for x in (np.frombuffer(ids, np.int64), low, width, cells))],
                                  ["dimensions", "ids", "low", "width", "cells"])


class _Best:
    """For one block of queries, all scanned vectors whose highest score reaches the k-th best lowest score."""

    def __init__(self, ids: bytes, components: bytes, size: int, k: int):
        self.ids, self.k = np.frombuffer(ids, np.int64), k
        self.queries = np.frombuffer(components, np.int32).reshape(-1, size).astype(np.float64)
        self.floor = np.full(len(self.ids), -np.inf)
        self.row, self.vec = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.lower, self.upper = np.zeros(0), np.zeros(0)

    def scan(self, ids: np.ndarray, low: np.ndarray, width: np.ndarray, cells: np.ndarray) -> None:
        corner = self.queries @ (low + cells * width.astype(np.float64)).T
        down, up = (side(self.queries, 0) @ (width - 1.0) for side in (np.minimum, np.maximum))
        corner[self.ids[:, None] == ids] = -np.inf
        if len(ids) > self.k:
            place = len(ids) - self.k
            self.floor = np.maximum(self.floor, np.partition(corner, place, axis=1)[:, place] + down)
        row, at = np.nonzero((corner + up[:, None] >= self.floor[:, None]) & (corner > -np.inf))
        score = corner[row, at]
        self.row, self.vec = np.concatenate((self.row, row)), np.concatenate((self.vec, ids[at]))
        self.lower, self.upper = np.concatenate((self.lower, score + down[row])), np.concatenate((self.upper, score + up[row]))
        order = np.lexsort((-self.lower, self.row))
        first = np.searchsorted(self.row[order], np.arange(len(self.ids) + 1))
        full = np.flatnonzero(np.diff(first) >= self.k)
        self.floor[full] = np.maximum(self.floor[full], self.lower[order[first[full] + self.k - 1]])
        keep = self.upper >= self.floor[self.row]
        self.row, self.vec, self.lower, self.upper = self.row[keep], self.vec[keep], self.lower[keep], self.upper[keep]

    def found(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array(self.ids[self.row]), pa.array(self.vec), *(pa.array(x.astype(np.int64)) for x in (self.lower, self.upper))],
                               ["query_id", "vec_id", "lower", "upper"])


def _scan(k: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, current = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                q_size, q_ids, components, size, ids, low, width, cells = (batch.column(c)[row].as_py() for c in (
                    "q_dimensions", "q_ids", "components", "dimensions", "ids", "low", "width", "cells"))
                if q_size != size:
                    continue
                if current != q_ids:
                    if best:
                        yield best.found()
                    best, current = _Best(q_ids, components, size, k), q_ids
                best.scan(np.frombuffer(ids, np.int64), np.frombuffer(low, np.int32), np.frombuffer(width, np.int32),
                          np.frombuffer(cells, np.uint8).reshape(-1, size))
        if best:
            yield best.found()
    return scan


def _read(pairs: DataFrame, exact: DataFrame) -> DataFrame:
    """The exact scores of candidate pairs."""
    asked = exact.select(F.col("vec_id").alias("query_id"), F.col("components").alias("asked"))
    product = F.aggregate(F.zip_with("asked", "components", lambda a, b: a.cast("long") * b), F.lit(0).cast("long"), lambda total, x: total + x)
    return pairs.select("query_id", "vec_id").join(exact, "vec_id").join(asked, "query_id").select("query_id", "vec_id", product.alias("score"))


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors with the highest scores for each query: query_id, rank from 1, vec_id and score.

    Queries are the rows whose vec_id meets `is_query`; every other vector of the same length is a candidate, equal ones
    included, and a query with fewer than k candidates has them all. A component x counts as floor(64 * x), and a score is
    the inner product of these whole numbers. Ties go to the smaller vec_id. Rows without an id, and vectors that are null
    or empty or hold a null, a NaN, an infinity or a component of 2048 or more, take no part. Of rows that repeat an id,
    the one with the greatest vector counts. Only vec_id and embedding are read.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST / SCALE)) & (F.size("embedding") > 0)
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("int")).alias("components")
    exact = materialize(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & sound)
                        .select("vec_id", whole).groupBy("vec_id").agg(F.max("components").alias("components")), "vectors")
    count = exact.count()
    # Of equal vectors, only those with the smallest ids can be among the best k, the query itself not counted.
    copy = F.row_number().over(Window.partitionBy("components").orderBy("vec_id"))
    needed = exact.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    schema = "dimensions int, ids binary, components binary"
    packed = materialize(needed.coalesce(-(-count // SCANNED) or 1).mapInArrow(_blocks(BLOCK), schema)
                         .mapInArrow(_approximate, "dimensions int, ids binary, low binary, width binary, cells binary"), "cells")
    queries = materialize(exact.where(is_query).coalesce(-(-count // SCANNED) or 1).mapInArrow(_blocks(QUERY_BLOCK), schema), "queries")
    # Block meets block: every task scans some of the cells for one block of queries after the other.
    asked = queries.repartition(max(queries.count(), 1)).select(F.col("dimensions").alias("q_dimensions"), F.col("ids").alias("q_ids"), "components")
    met = asked.crossJoin(packed.coalesce(-(-count // SCANNED) or 1).hint("shuffle_replicate_nl"))
    candidates = materialize(met.mapInArrow(_scan(k), "query_id long, vec_id long, lower long, upper long"), "candidates")

    def place(column: str) -> Column:
        return F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(column), "vec_id"))

    def last_place(scores: DataFrame, column: str) -> DataFrame:
        """The k-th highest value per query that has as many."""
        return scores.withColumn("place", place(column)).where(F.col("place") == k).select("query_id", F.col(column).alias("least"))

    floors = last_place(candidates, "lower")
    able = candidates.join(floors, "query_id", "left").where(F.col("upper") >= F.coalesce("least", "upper")).drop("least")
    ordered = materialize(able.withColumn("place", place("upper")), "ordered")
    first = materialize(_read(ordered.where(F.col("place") <= k), exact), "first-read")
    rest = ordered.where(F.col("place") > k).join(last_place(first, "score"), "query_id").where("upper >= least")
    scores = first.unionByName(_read(rest, exact))
    return scores.withColumn("rank", place("score").cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

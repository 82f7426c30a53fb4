"""Groups of rows inside tasks, and connected components across them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def runs(batches: Iterable[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.RecordBatch]:
    """Runs of rows with one key, whole even where batches end inside them. Callers bound the size of a group.

    Short runs come together, unbroken, until there are `least` rows.
    """
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        waiting = sum(b.num_rows for b in open_rows)
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if open_rows and open_rows[-1].column(key)[-1].as_py() != keys[0]:
            starts = np.concatenate(([0], starts))
        at = 0
        for start in starts.tolist():
            if waiting + start - at >= least:
                yield pa.concat_batches([*open_rows, batch.slice(at, start - at)])
                open_rows, waiting, at = [], 0, start
        open_rows.append(batch.slice(at))
    if open_rows:
        yield pa.concat_batches(open_rows)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links a-b with the smallest node that it reaches."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y):
            np.minimum.at(new, root[side], low)
        new = np.minimum(new, new[new])
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def components(links: DataFrame) -> DataFrame:
    """(node, component) of links (a, b): the smallest node that each one reaches.

    Alternates two star steps: first every larger neighbour of a node, then every smaller one, is tied to the node's
    smallest neighbour. The links turn into one star for each component in a few rounds. Links are only ever grouped
    with partial aggregation and joined, so a component may hold any share of all nodes.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialize(ordered, "links")
    before = state(stars)
    while before[0]:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"),
                                              F.col("low").alias("b"))
        tied = small.unionAll(least.select("a", F.col("low").alias("b")))
        stars = materialize(tied.distinct(), "links")
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction in space, and its cap holds the vectors that point nearly the same way. Directions are pairs of
codewords, one for each half of a vector, so `codewords` random codewords per half make `codewords` squared filters, and
a vector's score is a sum of two scores. Sorting each half's scores lists all filters whose cap holds the vector without
trying the others. Two vectors at a cosine of 0.98 or more are almost surely in a common cap; vectors of one cap are
then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.groups import components, forest, runs
from shelfwise.session import materialize

COSINE = 0.98
#: Caps that hold a vector on average. One that fewer caps hold takes as many of its best filters.
CAPS = 16
LEAST_CODEWORDS = 128
#: Vectors of a cap that one task compares at once; fuller caps are cut into blocks.
BLOCK = 500
CLASS = "rep long, label string, size long, embedding array<double>"


def codewords_for(vectors: int) -> int:
    """Codewords per half for which a cap holds about `CAPS` unrelated vectors, however many there are."""
    return max(LEAST_CODEWORDS, 1 << (max(vectors - 1, 1).bit_length() + 1) // 2)


def codebooks(dimensions: int, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit codewords for both halves of a vector."""
    random = np.random.Generator(np.random.PCG64(dimensions * 1_000_003 + codewords))
    half = dimensions // 2
    books = [random.standard_normal((codewords, n)) for n in (half, dimensions - half)]
    return tuple(b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300) for b in books)


def caps(units: np.ndarray, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """(vector number, filter number) for all caps that hold the unit vectors."""
    dimensions = units.shape[1]
    one, two = codebooks(dimensions, codewords)
    scores = [units[:, :dimensions // 2] @ one.T, units[:, dimensions // 2:] @ two.T]
    order = [np.argsort(-s, axis=1) for s in scores]
    first, second = (np.take_along_axis(s, o, axis=1) for s, o in zip(scores, order, strict=True))
    # A score of a random filter is normal with a variance of 2 / dimensions.
    height = NormalDist().inv_cdf(1 - CAPS / codewords ** 2) * (2 / dimensions) ** 0.5
    rows, filters, held = [], [], np.zeros(len(units), np.int64)
    for rank in range(codewords):
        inside = first[:, rank, None] + second >= height
        if not inside[:, 0].any():
            break
        row, other = np.nonzero(inside)
        held += inside.sum(1)
        rows.append(row)
        filters.append(order[0][row, rank] * codewords + order[1][row, other])
    few = np.flatnonzero(held < CAPS)
    if len(few):
        # The best CAPS sums are among pairs of ranks whose product is at most CAPS.
        a, b = np.array([(i, j) for i in range(CAPS) for j in range(CAPS) if (i + 1) * (j + 1) <= CAPS]).T
        best = np.argsort(-(first[few][:, a] + second[few][:, b]), axis=1)[:, :CAPS]
        rows.append(np.repeat(few, CAPS))
        filters.append((order[0][few[:, None], a[best]] * codewords + order[1][few[:, None], b[best]]).ravel())
    pairs = np.unique(np.stack((np.concatenate(rows), np.concatenate(filters))), axis=1)
    return pairs[0], pairs[1]


def _units(embeddings: pa.Array) -> np.ndarray:
    values = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _filter(codewords: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding")).to_numpy()
            for dimensions in np.unique(sizes):
                at = np.flatnonzero(sizes == dimensions)
                for start in range(0, len(at), 1000):
                    part = batch.take(pa.array(at[start:start + 1000]))
                    row, found = caps(_units(part.column("embedding")), codewords)
                    ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                    yield pa.record_batch([part.column("rep"), part.column("label"), part.column("size"), part.column("embedding"),
                                           pa.ListArray.from_arrays(pa.array(ends), pa.array(found))],
                                          ["rep", "label", "size", "embedding", "caps"])
    return assign


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every vector with links in a block, how many vectors they lead to and the smallest one of its group there.

    A pair in several common caps counts in the one with the smallest number.
    """
    for group in runs(batches, "block", BLOCK // 2):
        dimensions = pc.list_value_length(group.column("embedding")).to_numpy()
        for size in np.unique(dimensions):
            yield from _compare_together(group.filter(pa.array(dimensions == size)))


def _compare_together(group: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rep, own, size, cap, block = (group.column(c).to_numpy() for c in ("rep", "own", "size", "cap", "block"))
    crossing = group.column("crossing").to_numpy(zero_copy_only=False)
    units = _units(group.column("embedding"))
    linked = units @ units.T >= COSINE
    linked &= (rep[:, None] != rep) & (block[:, None] == block) & (cap[:, None] == cap)
    linked &= ~crossing[:, None] | (own[:, None] != own)
    near = np.flatnonzero(linked.any(1))
    if not len(near):
        return
    linked = linked[np.ix_(near, near)]
    lists = group.column("caps").take(pa.array(near))
    row = np.repeat(np.arange(len(near)), pc.list_value_length(lists).to_numpy())
    caps_of = lists.flatten().to_numpy()
    earlier = caps_of < cap[near][row]
    names, at = np.unique(caps_of[earlier], return_inverse=True)
    held = np.zeros((len(near), len(names)), np.float32)
    held[row[earlier], at] = 1
    new = linked & (held @ held.T == 0)
    nodes, roots = forest(*(rep[near][x] for x in np.nonzero(linked)))
    yield pa.record_batch([pa.array(rep[near]), pa.array(roots[np.searchsorted(nodes, rep[near])]), pa.array(new @ size[near])],
                          ["rep", "root", "links"])


def link_near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (the smallest id it reaches by links) and kept.

    Vectors with equal labels are linked when their cosine is 0.98 or more. `n_links` counts the other vectors linked to
    one, equal vectors among them, and `kept` marks the vector that stands for its group. Rows without an id or a label,
    and vectors that are null, empty or zero or hold a null, a NaN or an infinity, are linked with nothing; without an id
    the component is null and the row is kept. Rows that repeat an id with the same label and vector are one vector.
    Vectors of different length aren't compared. Only vec_id, embedding and label are read.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    # Equal vectors are compared once, through the smallest id among them.
    classes = materialize(usable.groupBy("vec_id", "label", "embedding").agg(F.lit(1).alias("one")).groupBy("label", "embedding")
                          .agg(F.min("vec_id").alias("rep"), F.count("*").alias("size")), "vectors")
    codewords = codewords_for(classes.count())
    filtered = materialize(classes.select("rep", "label", "size", "embedding").mapInArrow(_filter(codewords), CLASS + ", caps array<long>"),
                           "caps")
    placed = filtered.select("rep", "label", F.size("embedding").alias("dimensions"), F.explode("caps").alias("cap"))
    keys = ["label", "dimensions", "cap"]
    shared = placed.join(placed.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1"), keys)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (shared.withColumn("own", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("rep", "cap", "own", (F.col("own") != F.col("other")).alias("crossing"),
                       F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other")).alias("block"))
               .join(filtered.select("rep", "label", "size", "embedding", "caps"), "rep"))
    found = materialize(members.repartition("block").sortWithinPartitions("block").drop("label")
                        .mapInArrow(_compare, "rep long, root long, links long"), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    named = (classes.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
             .select("label", "embedding", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "rep").alias("component_id")))
    return (vectors.withColumn("label", F.when(F.col("vec_id").isNotNull(), F.col("label"))).join(named, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))

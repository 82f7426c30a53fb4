"""Near-duplicate documents by MinHash over word shingles.

A document's set is its distinct 5-word shingles; two documents are linked when their sets overlap by the given share
of their union. One hash of each shingle picks both its bin and its value (one-permutation hashing); an empty bin takes
the value of a bin that its own random probes find first (optimal densification). Bins are read in bands, and documents
that agree on a whole band share a bucket.

Each bucket is first compared as a star, every member with the bucket's smallest id, so candidate pairs stay in
proportion to documents. A star can miss a link between two members that both differ from its centre. So buckets whose
members are still in different components are compared a second time, in blocks of bounded size: members whose bins look
alike across components come together with their texts, and only what joins them leaves the block. Every link is
confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.filters import mark_likely
from shelfwise.llm.groups import components, forest, runs
from shelfwise.llm.words import NON_SPACE, hash_words, mix, shingles, slices
from shelfwise.session import materialize

WIDTH = 5
PERCENT = 75
#: 40 bands of 5 bins: a pair at 75 % shares no band once in 50,000 times.
BANDS, ROWS = 40, 5
#: Larger buckets are cut into blocks of so many members; two blocks at most are compared with each other at once.
BLOCK = 500
#: Shingles that are counted at once when the sets of a block are compared.
COLUMNS = 4096
SLICE_BYTES = 4 << 20


def _probes(bins: int) -> np.ndarray:
    """For every bin, the order in which it looks for a filled one."""
    return np.argsort(mix(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins), axis=1)


def minhash(hashes: np.ndarray, bounds: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """One row of densified bins per text; texts without shingles have zeros."""
    bins, texts = len(probes), len(bounds) - 1
    empty = np.iinfo(np.uint64).max
    scrambled = mix(hashes)
    cell = np.repeat(np.arange(texts), np.diff(bounds)) * bins + (scrambled % np.uint64(bins)).astype(np.int64)
    table = np.full(texts * bins, empty)
    np.minimum.at(table, cell, scrambled >> np.uint64(8))
    table = table.reshape(texts, bins)
    table[np.diff(bounds) == 0] = 0
    out = table.copy()
    text, at = np.nonzero(table == empty)
    step = 0
    while len(text):
        found = table[text, probes[at, step]]
        out[text, at] = found
        left = found == empty
        text, at, step = text[left], at[left], step + 1
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    probes = _probes(BANDS * ROWS)
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            found = shingles(hash_words(part.column("text"), NON_SPACE), WIDTH)
            sets = [np.unique(found.hashes[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
            table = minhash(found.hashes, found.bounds, probes)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(table), BANDS)).copy()
            for k in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) ^ table[:, k::ROWS])
            yield pa.record_batch(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                 pa.array([row.tobytes() for row in (table & np.uint64(255)).astype(np.uint8)], pa.binary())],
                ["doc_id", "n_shingles", "twin", "bands", "bins"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets overlap enough."""
    for whole in batches:
        for batch in slices(whole, "text_b", SLICE_BYTES):
            links = []
            for part in slices(batch, "text_a", SLICE_BYTES):
                one, two = (shingles(hash_words(part.column(c), NON_SPACE), WIDTH) for c in ("text_a", "text_b"))
                for k in range(part.num_rows):
                    x, y = (np.unique(s.hashes[s.bounds[k]:s.bounds[k + 1]]) for s in (one, two))
                    both = np.sort(np.concatenate((x, y)))
                    same = int((both[1:] == both[:-1]).sum())
                    links.append(100 * same >= PERCENT * (len(both) - same))
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each block that look like a member in another component, where both first share this bucket's band."""
    for group in runs(batches, "block"):
        ids, component, centre, half = (group.column(c).to_numpy() for c in ("rep", "component", "centre", "half"))
        bins = np.frombuffer(b"".join(group.column("bins").to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = np.array(group.column("bands").to_pylist())
        band, split = group.column("band")[0].as_py(), half.max() != half.min()
        # Five standard deviations below the share at which documents are linked.
        likely = PERCENT / 100 - 5 * (0.25 * 0.75 / bins.shape[1]) ** 0.5
        open_members = np.zeros(len(ids), bool)
        for start in range(0, len(ids), 50):
            own = slice(start, start + 50)
            near = (bins[own, None] == bins[None]).mean(2) >= likely
            near &= (component[own, None] != component[None]) & (ids[own, None] > ids[None])
            near &= (ids[None] != centre[None]) & ((half[own, None] != half[None]) | (not split))
            x, y = np.nonzero(near)
            first = (bands[x + start] == bands[y]).argmax(1) == band
            open_members[x[first] + start] = True
            open_members[y[first]] = True
        yield group.select(["block", "rep"]).filter(pa.array(open_members))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two different sets; the diagonal has no meaning."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[column] > 1
    owner, column = owner[common], (np.cumsum(held > 1) - 1)[column[common]]
    order = np.argsort(column)
    owner, column = owner[order], column[order]
    same = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((held > 1).sum()), COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        table = np.zeros((len(sets), column[high - 1] - start + 1), np.float32)
        table[owner[low:high], column[low:high] - start] = 1
        same += table @ table.T
    return same.astype(np.int64)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every member of a block with the smallest one that it reaches by links within the block."""
    for group in runs(batches, "block"):
        ids, sets = group.column("rep").to_numpy(), []
        for part in slices(group, "text", SLICE_BYTES):
            found = shingles(hash_words(part.column("text"), NON_SPACE), WIDTH)
            sets += [np.unique(found.hashes[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        same, sizes = _overlaps(sets), np.array([len(s) for s in sets])
        x, y = np.nonzero(np.triu(100 * same >= PERCENT * (sizes[:, None] + sizes[None] - same), 1))
        nodes, roots = forest(ids[x], ids[y])
        tied = nodes != roots
        yield pa.record_batch([pa.array(roots[tied], pa.int64()), pa.array(nodes[tied], pa.int64())], ["a", "b"])


def _unsettled(shared: DataFrame, reps: DataFrame, found: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, in blocks that together hold every pair of a bucket's members."""
    placed = shared.where("n > 2").join(found, F.col("rep") == F.col("node"), "left").select(
        "bucket", "band", "rep", "centre", "n", F.coalesce("component", "rep").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    return (placed.join(mixed, "bucket", "left_semi").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("block", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
            .join(reps, "rep").select("block", "band", "rep", "centre", "component", F.col("own").alias("half"), "bands", "bins")
            .repartition("block").sortWithinPartitions("block"))


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(two, "b").join(one, "a").select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def _texts(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of all documents in the pairs, moved once."""
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    likely = mark_likely(documents.select("doc_id", "text"), "doc_id", ids).where("likely").drop("likely")
    return materialize(likely.join(ids, "doc_id").dropDuplicates(["doc_id"]), "texts")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id it reaches by links) and kept.

    `kept` marks the document that stands for its group. Texts without words, and null texts, have no shingles and are
    linked with nothing. Rows without an id have a null component and are kept. Rows that repeat an id are one document
    in the links; each still gets its row. Only doc_id and text are read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = materialize(documents.mapInArrow(_sign, "doc_id long, n_shingles long, twin binary, bands array<long>, bins binary"),
                         "minhash")
    comparable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    twins = comparable.groupBy("twin").agg(F.min("doc_id").alias("rep"))
    # Equal sets are compared once, through the smallest id among them.
    reps = materialize(comparable.join(twins.select(F.col("rep").alias("doc_id"), "twin"), ["doc_id", "twin"])
                       .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("rep"), "bands", "bins"), "sets")
    members = reps.select("rep", F.posexplode("bands").alias("band", "bucket"))
    centres = members.groupBy("bucket").agg(F.min("rep").alias("centre"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(centres, "bucket"), "buckets")
    pairs = materialize(shared.where("rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct(), "pairs")
    texts = _texts(documents, pairs)
    links = materialize(_linked(pairs, texts), "linked")
    stars = components(links)

    alike = _unsettled(shared, reps, stars).mapInArrow(_across, "block long, rep long")
    settled = (alike.join(texts, F.col("rep") == F.col("doc_id")).select("block", "rep", "text")
               .repartition("block").sortWithinPartitions("block").mapInArrow(_settle, "a long, b long"))
    found = components(links.unionAll(settled))

    named = twins.join(found, F.col("rep") == F.col("node"), "left").select("twin", F.coalesce("component", "rep").alias("component"))
    return signed.join(named, "twin", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents that stand for their group of near duplicates, with all their columns."""
    copies = group_near_duplicates(documents).where("NOT kept").select("doc_id").distinct()
    return documents.join(copies, documents["doc_id"].eqNullSafe(copies["doc_id"]), "left_anti")

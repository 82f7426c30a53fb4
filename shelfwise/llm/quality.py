"""A quality score for documents: random-indexing word vectors, pooled, and a small neural network.

Every word has a fixed random index vector with a few non-zero entries. A word's vector is the sum of the index vectors
of its neighbours in the whole corpus, so words used alike have vectors alike. A document is described by the mean and
the spread of its words' vectors. A network with two layers, trained on labelled documents, turns that into a
probability, and a temperature fitted on labelled documents that training left out calibrates it.

Runs of symbols are words too, and a word that repeats the one before counts as a mark of repetition. Words share a
fixed number of vectors by their hash, so the model is as large for a billion documents as for a thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfwise.llm.words import hash_words, mix, slices

#: Word vectors, their dimensions, the non-zero entries of an index vector, and the neighbours on each side.
VECTORS, DIMENSIONS, ENTRIES, REACH = 1 << 15, 32, 2, 2
#: Labelled documents that the network is fitted on at most; which ones depends on a hash of their ids.
TRAINING_ROWS = 40_000
#: A document is good from this score on.
GOOD = 0.7
SLICE_BYTES = 4 << 20
#: Text whose words are held as vectors at once; they take about thirty times its size, twice over.
POOLED_BYTES = 1 << 20
#: White space parts words, and so does a change between letters or digits and symbols.
KINDS = np.array([0 if b == 32 or 9 <= b <= 13 else 1 if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 2 for b in range(256)])
REPEATED = 0
SUMS = [f"d{k}" for k in range(DIMENSIONS)]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector number of every word, and the bounds between texts."""
    words = hash_words(texts, KINDS)
    numbers = (words.hashes % np.uint64(VECTORS - 1)).astype(np.int64) + 1
    again = np.zeros(len(numbers), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.bounds[:-1][words.bounds[:-1] < len(again)]] = False
    numbers[again] = REPEATED
    return numbers, words.bounds


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each word the places and the signs of its index vector's entries."""
    seeds = mix(np.arange(1, VECTORS * ENTRIES + 1, dtype=np.uint64)).reshape(VECTORS, ENTRIES)
    return (seeds % np.uint64(DIMENSIONS)).astype(np.int64), np.where(seeds >> np.uint64(63), 1.0, -1.0)


def _add_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total = np.zeros(VECTORS * DIMENSIONS)
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            words, bounds = _words(part.column("text"))
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            for far in range(1, REACH + 1):
                inside = text[far:] == text[:-far]
                left, right = words[:-far][inside], words[far:][inside]
                for one, other in ((left, right), (right, left)):
                    for k in range(ENTRIES):
                        total += np.bincount(one * DIMENSIONS + places[other, k], signs[other, k], len(total))
    table = total.reshape(VECTORS, DIMENSIONS)
    used = np.flatnonzero(table.any(1))
    yield pa.record_batch([pa.array(used), *(pa.array(table[used, k].astype(np.int64)) for k in range(DIMENSIONS))], ["word", *SUMS])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """One vector of length 1 for each word number, from every text of the table."""
    sums = documents.select("text").mapInArrow(_add_neighbours, "word long, " + ", ".join(f"{c} long" for c in SUMS))
    # At most `VECTORS` rows, however many documents there are.
    found = sums.groupBy("word").agg(*(F.sum(c).alias(c) for c in SUMS)).toArrow()
    table = np.zeros((VECTORS, DIMENSIONS))
    table[found.column("word").to_numpy()] = np.stack([found.column(c).to_numpy() for c in SUMS], axis=1)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text; zeros for a text without words."""
    words, bounds = _words(texts)
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, 2 * DIMENSIONS), np.float32)
    if len(full):
        each = vectors[words]
        n = np.diff(bounds)[full, None]
        mean = np.add.reduceat(each, bounds[:-1][full], dtype=np.float64) / n
        square = np.add.reduceat(each * each, bounds[:-1][full], dtype=np.float64) / n
        out[full] = np.hstack((mean, np.sqrt(np.maximum(square - mean ** 2, 0))))
    return out


@dataclass
class Network:
    """Two layers over standardised features; `temperature` divides the last layer's output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -500, 500)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def fit(features: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 3000, rate: float = 0.01) -> Network:
    """Train on four fifths of the rows by Adam, then choose the temperature that suits the rest best.

    Without rows every score is 0.5; with labels of one kind only, the scores lean to that kind.
    """
    random = np.random.Generator(np.random.PCG64(7))
    width = features.shape[1]
    weights = [random.standard_normal((width, hidden)) * (2 / width) ** 0.5, np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    if not len(labels):
        return Network(np.zeros(width), np.ones(width), weights)
    order = random.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    network = Network(features[used].mean(0), features[used].std(0) + 1e-3, weights)
    weights[2][:] = random.standard_normal(hidden) * (1 / hidden) ** 0.5
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        rows = used[random.integers(0, len(used), min(256, len(used)))]
        x = (features[rows] - network.centre) / network.scale
        inner = np.maximum(x @ weights[0] + weights[1], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -500, 500))) - labels[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (inner > 0)
        slopes = (x.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ error, error.sum(keepdims=True))
        pace = rate * (1 - step / (steps + 1))
        for w, slope, (m, v) in zip(weights, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope ** 2 - v)
            w -= pace * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits = network.logits(features[held])
        network.temperature = float(min(np.geomspace(0.5, 8, 60), key=lambda t: _loss(logits / t, labels[held])))
    return network


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: training never sees its label."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, vectors: np.ndarray, most_rows: int = TRAINING_ROWS) -> Network:
    """Fit the network to labels.quality of at most `most_rows` documents outside the test set.

    Labels without a quality, and ids with both qualities, aren't used.
    """
    clear = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).where("quality = most").drop("most"))
    chosen = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", POOLED_BYTES):
                features = pool(part.column("text"), shared.value)
                yield pa.record_batch([part.column("doc_id"), part.column("quality"), pa.array([row.tobytes() for row in features], pa.binary())],
                                      ["doc_id", "quality", "features"])

    # The broadcast side has at most `most_rows` rows of two numbers.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
            .mapInArrow(describe, "doc_id long, quality int, features binary").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, 2 * DIMENSIONS)
    return fit(features.astype(np.float64), rows.column("quality").to_numpy().astype(np.float64))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document as `row`, with `score`: how likely it is of quality 1, from its text alone.

    Null and empty texts get the score of a text without words. Repeated rows get equal scores.
    """
    vectors = word_vectors(documents)
    shared = documents.sparkSession.sparkContext.broadcast((vectors, train(documents, labels, vectors)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            row = batch.column("row")
            # The text is read from the row, so that it moves to Python once.
            batch = pa.record_batch([row, row.field("text")], ["row", "text"])
            for part in slices(batch, "text", POOLED_BYTES):
                scores = network.probabilities(pool(part.column("text"), vectors).astype(np.float64))
                yield pa.record_batch([part.column("row"), pa.array(scores)], ["row", "score"])

    rows = documents.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("score", DoubleType())]))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a score of 0.7 or more, with all their columns."""
    return score_quality(documents, labels).where(F.col("score") >= GOOD).select("row.*")

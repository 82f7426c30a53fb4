"""Packing of tokenized documents into sequences of one length with least padding.

A document is cut into full windows and one remainder. Remainders are packed by minimum bin slack: a sequence starts
with the longest remainder left, and a subset-sum table over a bit set finds the multiset of other lengths that fills
the rest closest to the brim. The plan only needs to know how many remainders there are of each length. Each piece then
takes its place by its number among those of its length.

Every task first closes the sequences that its own pieces fill to the brim, so most ids never move. What is left over
from all tasks is planned together, and that plan is as small for a billion documents as for a thousand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tokens import encoder
from shelfwise.llm.words import slices
from shelfwise.operators.joins import maybe_broadcast
from shelfwise.session import new_work_dir

CAPACITY = 2048
SLICE_BYTES = 4 << 20
PIECES = "doc_id long, start long, length int, doc_tokens long, part int, nth long, sequence_id long, offset long, ids binary"
#: Sequences closed by task p are numbered from (p + 1) << TASK_BITS, those planned together from 0.
TASK_BITS = 33
#: One of so many short pieces waits for the joint plan, where long pieces from all tasks need short ones beside them.
HELD_BACK = 4


def fill(room: int, counts: dict[int, int]) -> Counter:
    """The multiset of lengths, at most `counts` of each, whose sum is largest within `room`."""
    reach, steps, mask = 1, [], (2 << room) - 1
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, least: int = 0) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, from, to, sequence, offset): pieces number from..to-1 of a length go to consecutive sequences.

    Sequences that can't be filled with `least` ids are not made; the last pieces of their lengths then have no row.
    """
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            others = left | {longest: left[longest] - 1}
            pattern = fill(capacity - longest, others) + Counter({longest: 1})
            if sum(x * n for x, n in pattern.items()) < least:
                left[longest] = 0
                break
            times = min(left[x] // n for x, n in pattern.items())
            offset = 0
            for length, n in sorted(pattern.items(), reverse=True):
                for _ in range(n):
                    rows.append((length, used[length], used[length] + times, sequence, offset))
                    used[length] += times
                    offset += length
                left[length] -= n * times
            sequence += times
    return rows


def _number(values: np.ndarray) -> np.ndarray:
    """The number of each value among the equal ones before it."""
    by = np.argsort(values, kind="stable")
    _, at, n = np.unique(values[by], return_index=True, return_counts=True)
    number = np.empty(len(values), np.int64)
    number[by] = np.arange(len(values)) - np.repeat(at, n)
    return number


def close_full(length: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of every piece that helps to fill a sequence to the brim; -1 for the others."""
    sequence, offset = np.full(len(length), -1, np.int64), np.full(len(length), -1, np.int64)
    lengths, n = np.unique(length, return_counts=True)
    plan = np.array(sorted(plan_sequences(dict(zip(lengths.tolist(), n.tolist(), strict=True)), capacity, capacity)), np.int64)
    if len(plan):
        number, span = _number(length), len(length) + 1
        row = plan[np.maximum(np.searchsorted(plan[:, 0] * span + plan[:, 1], length * span + number, side="right") - 1, 0)]
        full = (row[:, 0] == length) & (row[:, 1] <= number) & (number < row[:, 2])
        sequence[full] = (row[:, 3] + number - row[:, 1])[full]
        offset[full] = row[full, 4]
    return sequence, offset


def _cut(path: str, end: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        closed = part + 1 << TASK_BITS
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                ids, bounds = encode(batch.column("text"))
                ids = np.insert(ids, bounds[1:], end)
                tokens = np.diff(bounds) + 1
                first, pieces = np.cumsum(tokens) - tokens, -(-tokens // capacity)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(capacity, tokens[doc] - start)
                sequence, offset = np.full((2, len(doc)), -1, np.int64)
                free = (length > capacity // 8) | (np.arange(len(doc)) % HELD_BACK > 0)
                sequence[free], offset[free] = close_full(length[free], capacity)
                open_ = sequence < 0
                nth = np.zeros(len(doc), np.int64)
                nth[open_] = _number(length[open_]) + seen[length[open_]]
                seen += np.bincount(length[open_], minlength=capacity + 1)
                data = ids.astype("<u4")
                begin = first[doc] + start
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length, pa.int32()), pa.array(tokens[doc]),
                     pa.array(np.full(len(doc), part), pa.int32()), pa.array(nth), pa.array(sequence + closed, mask=open_),
                     pa.array(offset, mask=open_),
                     pa.array([data[a:a + n].tobytes() for a, n in zip(begin.tolist(), length.tolist(), strict=True)], pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "part", "nth", "sequence_id", "offset", "ids"])
                closed += int(sequence.max(initial=-1)) + 1
    return cut


def pack(documents: DataFrame, vocabulary: str, end: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    Returns doc_id, start (ids of the document before the piece), length, ids (little-endian unsigned 32-bit integers),
    doc_tokens (of the whole document, with the end id that follows it), sequence_id (unique, with gaps) and offset. Null
    and empty texts hold the end id alone. Repeated rows are packed each, and a null doc_id stays null. Only doc_id and
    text are read.
    """
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "pieces")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_cut(vocabulary, end, capacity), PIECES).write.option(
        "compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    columns = ["doc_id", "start", F.col("length").cast("long"), "ids", "doc_tokens", "sequence_id", "offset"]
    rest = pieces.where("sequence_id IS NULL").drop("sequence_id", "offset")
    tallies = rest.groupBy("part", "length").agg(F.count("*").alias("n"))
    # At most `capacity` rows, however many documents there are.
    counts = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity),
                                 "length int, low long, high long, first_sequence long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tallies.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = rest.join(maybe_broadcast(firsts), ["part", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= low AND rank < high").withColumn(
        "sequence_id", F.col("first_sequence") + F.col("rank") - F.col("low"))
    return pieces.where("sequence_id IS NOT NULL").select(*columns).unionAll(placed.select(*columns))

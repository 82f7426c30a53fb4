"""Ranked search: the best documents for every query text, by reading the strongest matches first.

Each term of a query has a list of its documents, ordered by how much the term adds to their scores. The lists are read from
the top, a stretch at a time. A document's score then lies between what was read of it and that sum plus what each list
could still add at its present depth. Reading ends when the best k documents, their order and their exact scores can't
change any more.

A task searches one block of documents, so lists have a bounded length, and the best of all blocks are merged. Queries are
packed in blocks too, and every block of queries meets every block of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import ALPHANUMERIC, hash_words, slices
from shelfwise.session import materialize

#: Bytes of text whose words one task hashes at once, and matches that a block of documents holds at most (one document at least).
TEXT_BYTES, MATCHES = 4 << 20, 1 << 20
QUERIES = 256
#: Entries of each list that are read first; every further stretch doubles what has been read.
STRETCH = 64
#: Bits of the filter that keeps terms of no query out of the lists.
FILTER_BITS = 1 << 23


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", TEXT_BYTES):
            words = hash_words(part.column("text"), ALPHANUMERIC)
            query = part.column("query").take(pa.array(np.repeat(np.arange(part.num_rows), np.diff(words.bounds))))
            yield pa.record_batch([query, pa.array(words.hashes.view(np.int64))], ["query", "term"])


def _matches(filter_words: np.ndarray):
    """Each document's number of terms, and how often it holds each term that passes the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                words = hash_words(part.column("text"), ALPHANUMERIC)
                n = np.diff(words.bounds)
                bit = words.hashes % np.uint64(FILTER_BITS)
                wanted = (filter_words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                doc, term = np.repeat(np.arange(part.num_rows), n)[wanted], words.hashes[wanted]
                order = np.lexsort((term, doc))
                doc, term = doc[order], term[order]
                first = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])))[:len(doc)])
                times = np.diff(np.append(first, len(doc)))
                ends = np.searchsorted(doc[first], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([part.column("doc_id"), pa.array(n.astype(np.int64)),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(term[first].view(np.int64))),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int64)))], ["doc_id", "length", "terms", "times"])
    return count


def _lists(documents: int, total: int):
    """Packs documents into blocks of lists: for each term its documents, those first that gain most from it."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []

        def close() -> pa.RecordBatch:
            ids, sizes, lengths, terms, times = (np.concatenate(x) for x in zip(*waiting, strict=True))
            waiting.clear()
            weight = 25 + 75 * lengths * documents // total
            doc = np.repeat(np.arange(len(ids)), sizes)
            gain = 1_000_000_000 * times // (1000 * times + 8 * weight[doc])
            order = np.lexsort((-gain, terms))
            names, first = np.unique(terms[order], return_index=True)
            columns = (ids, names, np.append(first, len(order)), doc[order].astype(np.int32), gain[order].astype(np.int32))
            return pa.record_batch([pa.array([x.tobytes()]) for x in columns], ["ids", "names", "first", "docs", "gains"])

        for batch in batches:
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            ids, lengths = (batch.column(c).to_numpy() for c in ("doc_id", "length"))
            terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
            ends, start = np.concatenate(([0], np.cumsum(sizes))), 0
            while start < len(ids):
                room = MATCHES - sum(len(w[3]) for w in waiting)
                stop = int(np.searchsorted(ends, ends[start] + room, side="right")) - 1
                if stop <= start and waiting:
                    yield close()
                    continue
                stop = max(stop, start + 1)
                inside = slice(ends[start], ends[stop])
                waiting.append((ids[start:stop], sizes[start:stop], lengths[start:stop], terms[inside], times[inside]))
                start = stop
        if waiting:
            yield close()
    return pack


def best_of_lists(docs: list[np.ndarray], gains: list[np.ndarray], n_docs: int, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k documents with the highest sums over lists that are ordered by falling gains, and the sums.

    Equal sums are ordered by id, and documents in no list aren't found.
    """
    lower, seen, read, depth = np.zeros(n_docs, np.int64), np.zeros(n_docs, bool), 0, STRETCH
    while True:
        # A list can still add as much as its next entry, to documents that it hasn't shown yet.
        ahead = [int(gain[depth]) if depth < len(gain) else 0 for gain in gains]
        missing = np.full(n_docs, sum(ahead), np.int64)
        for doc, gain, more in zip(docs, gains, ahead, strict=True):
            lower[doc[read:depth]] += gain[read:depth]
            seen[doc[read:depth]] = True
            if more:
                missing[doc[:depth]] -= more
        best = np.flatnonzero(seen)
        if len(best) > k:
            best = best[lower[best] >= np.partition(lower[best], len(best) - k)[len(best) - k]]
        best = best[np.lexsort((ids[best], -lower[best]))][:k]
        # What is complete is in its final place. No document that isn't may reach the last place, not even by a tie.
        possible = np.where(missing > 0, lower + missing, -1).max(initial=-1)
        if not any(ahead) or (len(best) == k and not missing[best].any() and possible < lower[best[-1]]):
            return best, lower[best]
        read, depth = depth, depth * 2


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, names, first = (np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in ("ids", "names", "first"))
                docs, gains = (np.frombuffer(batch.column(c)[row].as_py(), np.int32) for c in ("docs", "gains"))
                out: list[tuple[np.ndarray, ...]] = []
                for query in batch.column("queries")[row].as_py():
                    terms, weights = (np.array(query[c], np.int64) for c in ("terms", "weights"))
                    at = np.minimum(np.searchsorted(names, terms), max(len(names) - 1, 0))
                    held = np.flatnonzero((names[at] == terms) & (weights > 0)) if len(names) else ()
                    spans = [(slice(first[at[i]], first[at[i] + 1]), weights[i]) for i in held]
                    best, score = best_of_lists([docs[s] for s, _ in spans], [gains[s] * w for s, w in spans], len(ids), ids, k)
                    best, score = best[score > 0], score[score > 0]
                    out.append((np.full(len(best), query["query"]), ids[best], score))
                yield pa.record_batch([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)], ["query", "doc_id", "score"])
    return search


def _filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of hashed terms, of the same size however many terms there are."""
    # FILTER_BITS is a power of two, so a hash read as a signed number has the same remainder.
    bit = F.pmod("term", F.lit(FILTER_BITS)).cast("int").alias("bit")
    found = terms.select(bit).groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word")).agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias("bits")).toPandas()
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[found["word"]] = found["bits"]
    return words.view(np.uint64)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of each query: item_id, rank from 1, doc_id and score; all with a score above 0, if fewer.

    Terms are runs of letters and digits, and of all characters outside ASCII, with A-Z in lower case. A term weighs more
    the fewer documents hold it, and a document gains less from it the longer it is and the more often it holds it
    already. A query's repeated terms count as often as they occur. Equal scores go to the smaller doc_id. Null and empty
    texts have no terms. Rows of one query id and text are one query; rows of one id and different texts are ranked one by
    one. Documents without an id take no part, and rows that repeat an id are ranked one by one. Only doc_id and text (item_id and text) are read.
    """
    spark = documents.sparkSession
    asked = (queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct().withColumn("query", F.xxhash64("item_id", "text")))
    words = materialize(asked.select("query", "text").mapInArrow(_query_terms, "query long, term long"), "query-terms")
    bitmap = spark.sparkContext.broadcast(_filter(words.select("term").distinct()))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _matches(bitmap.value)(batches)

    matched = materialize(documents.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
                          .mapInArrow(match, "doc_id long, length long, terms array<long>, times array<long>").where("length > 0"), "matches")
    n, total = matched.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = matched.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1)))
    terms = words.groupBy("query", "term").agg(F.count("*").alias("times")).join(held, "term").withColumn("weight", weight * F.col("times"))
    single = terms.groupBy("query").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    return _merge(single, matched.mapInArrow(_lists(n, max(total, 1)), "ids binary, names binary, first binary, docs binary, gains binary"), asked, k)


def _merge(single: DataFrame, lists: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Searches every block of documents for every block of queries, and ranks what was found."""
    blocks = F.ceil(F.lit(single.count()) / QUERIES)
    packed = single.groupBy(F.pmod("query", F.greatest(blocks, F.lit(1))).alias("block")).agg(F.collect_list(F.struct("query", "terms", "weights")).alias("queries"))
    found = materialize(lists.crossJoin(packed.drop("block")).mapInArrow(_search(k), "query long, doc_id long, score long"), "found")
    rank: Column = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")).cast("int")
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(asked.select("query", "item_id"), "query")
            .select("item_id", "rank", "doc_id", "score"))

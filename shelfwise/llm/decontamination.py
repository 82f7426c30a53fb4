"""Removal of documents that hold passages of a benchmark, found with suffix arrays of the documents.

Each task turns its documents, a few megabytes of text at a time, into a suffix array over words: all word positions in
the order of the text that follows them. Every suffix of every benchmark item is looked up in it by binary search,
word by word, which gives its longest verbatim matches and where they are. A passage counts as leaked when `window`
consecutive words of an item occur in a document; an item with fewer words counts when it occurs whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import ALPHANUMERIC, Words, hash_words, slices

WINDOW = 10
#: Text that one suffix array covers.
SHARD_BYTES = 12 << 20
#: Benchmark text that is broadcast at once. A larger benchmark is searched for block after block.
BLOCK_BYTES = 16 << 20
REPORT = ("doc_id long, n_words long, n_hit long, items array<string>, longest_match long, match_start long, "
          "match_item string")


class SuffixArray:
    """Positions of all words of several texts, ordered by the words that follow, to a depth of `depth` words."""

    def __init__(self, words: Words, depth: int):
        n = np.diff(words.bounds)
        #: Words of text i are at first[i] onwards; a 0 stands after each text and matches nothing.
        self.first = words.bounds[:-1] + np.arange(len(n))
        coded = pa.array(words.hashes).dictionary_encode()
        self.names = coded.dictionary.to_numpy(zero_copy_only=False)
        self.by_name = np.argsort(self.names)
        self.codes = np.zeros(len(words.hashes) + len(n) + 4, np.int64)
        self.codes[np.arange(len(words.hashes)) + np.repeat(np.arange(len(n)), n)] = coded.indices.to_numpy() + 1
        self.order = self._sorted(depth)

    def _sorted(self, depth: int) -> np.ndarray:
        size, step = len(self.codes) - 4, len(self.names) + 1
        together = 3 if step < 2_000_000 else 2
        key = self.codes[:size].copy()
        for k in range(1, together):
            key = key * step + self.codes[k:size + k]
        order = np.argsort(key)
        rank, tied = np.zeros(size + 1, np.int64), np.arange(size)
        groups, known = key[order], together
        while True:
            new = np.ones(len(tied), bool)
            new[1:] = groups[1:] != groups[:-1]
            rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0)) + 1
            alone = new & np.append(new[1:], True)
            tied = tied[~alone]
            if known >= depth or not len(tied):
                return order
            at = order[tied]
            groups = rank[at] * (size + 1) + rank[np.minimum(at + known, size)]
            by = np.argsort(groups)
            order[tied], groups = at[by], groups[by]
            known *= 2

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of words, -1 for words that these texts lack."""
        if not len(self.names):
            return np.full(len(hashes), -1)
        at = self.by_name[np.minimum(np.searchsorted(self.names, hashes, sorter=self.by_name), len(self.names) - 1)]
        return np.where(self.names[at] == hashes, at + 1, -1)

    def narrow(self, low: np.ndarray, high: np.ndarray, depth: int, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part of each range whose word number `depth` is `code`."""
        found = []
        for target in (code, code + 1):
            a, b = low.copy(), high.copy()
            while (going := a < b).any():
                middle = (a + b) // 2
                less = self.codes[np.minimum(self.order[np.minimum(middle, len(self.order) - 1)] + depth, len(self.codes) - 1)] < target
                a, b = np.where(going & less, middle + 1, a), np.where(going & ~less, middle, b)
            found.append(a)
        return found[0], found[1]


def _search(array: SuffixArray, items: Words, window: int) -> tuple[np.ndarray, ...]:
    """Every place in the texts where a benchmark suffix of enough words matches.

    Returns for each match its position, the words of the item's window, the item's number and the longest length.
    """
    n = np.diff(items.bounds)
    item = np.repeat(np.arange(len(n)), n)
    left = items.bounds[1:][item] - np.arange(len(item))
    need = np.minimum(window, n)[item]
    codes = np.append(array.encode(items.hashes), -1)
    at = np.flatnonzero((left >= need) & (codes[:-1] > 0))
    low, high, depth = np.zeros(len(at), np.int64), np.full(len(at), len(array.order)), 0
    places: list[tuple[np.ndarray, ...]] = []
    while len(at):
        low_next, high_next = array.narrow(low, high, depth, codes[np.minimum(at + depth, len(codes) - 1)])
        more = (low_next < high_next) & (depth < left[at])
        # Positions in the old range but not in the new one match exactly `depth` words.
        if depth:
            inside = depth >= need[at]
            for a, b in ((low, np.where(more, low_next, high)), (np.where(more, high_next, high), high)):
                size = np.where(inside, b - a, 0)
                which = np.repeat(np.arange(len(at)), size)
                where = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + a[which]
                places.append((array.order[where], need[at[which]], item[at[which]], np.full(len(which), depth)))
        at, low, high = at[more], low_next[more], high_next[more]
        depth += 1
    return tuple(np.concatenate(x) for x in zip(*places, strict=True)) if places else (np.zeros(0, np.int64),) * 4


def _report(batch: pa.RecordBatch, blocks: list[Broadcast], window: int) -> pa.RecordBatch:
    words = hash_words(batch.column("text"), ALPHANUMERIC)
    n = np.diff(words.bounds)
    array = SuffixArray(words, max((b.value[2] for b in blocks), default=1))
    cover = np.zeros(len(array.codes) + 1, np.int64)
    names: list[set[str]] = [set() for _ in n]
    longest = [(0, None, None)] * len(n)
    for block in blocks:
        items, ids, _ = block.value
        place, width, item, length = _search(array, items, window)
        np.add.at(cover, place, 1)
        np.add.at(cover, place + width, -1)
        doc = np.searchsorted(array.first, place, side="right") - 1
        for d, i in np.unique(np.stack((doc, item)), axis=1).T.tolist() if len(doc) else ():
            if ids[i] is not None:
                names[d].add(ids[i])
        best = np.lexsort((place, -length, doc))
        best = best[np.unique(doc[best], return_index=True)[1]]
        for d, p, i, m in zip(doc[best].tolist(), place[best].tolist(), item[best].tolist(), length[best].tolist(), strict=True):
            if m > longest[d][0]:
                longest[d] = (m, p - int(array.first[d]), ids[i])
    hit = np.concatenate(([0], np.cumsum(np.cumsum(cover) > 0)))
    return pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(hit[array.first + n] - hit[array.first]),
                            pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                            *(pa.array([x[k] for x in longest], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string())))],
                           ["doc_id", "n_words", "n_hit", "items", "longest_match", "match_start", "match_item"])


def _blocks(benchmark: DataFrame, most_bytes: int) -> list[Broadcast]:
    """The benchmark's hashed words in broadcast blocks of bounded size."""
    context, blocks, ids, texts, size = benchmark.sparkSession.sparkContext, [], [], [], 0

    def close() -> None:
        words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        blocks.append(context.broadcast((words, list(ids), int(np.diff(words.bounds).max(initial=1)))))

    for item, text in benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit(""))).toLocalIterator():
        if texts and size + len(text) > most_bytes:
            close()
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    if texts:
        close()
    return blocks


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: its words, the words inside leaked passages, the items leaked and the longest match.

    `items` holds the ids, as sorted strings, of the benchmark items with a leaked passage. `longest_match` is the
    length in words of the longest verbatim match, which starts at word `match_start` and belongs to `match_item`.
    Null and empty texts have no words. An item without an id marks words but isn't listed. Rows that repeat an id are
    reported one by one. Columns other than doc_id and text (item_id and text) aren't read.
    """
    blocks = _blocks(benchmark, BLOCK_BYTES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                yield _report(part, blocks, window)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, REPORT)


def without_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    leaks = find_leaks(documents, benchmark, window).where("n_hit > 0").select("doc_id").distinct()
    return documents.join(leaks, documents["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")

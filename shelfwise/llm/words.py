"""Vectorised word splitting and hashing of Arrow text batches.

Words are maximal runs of word bytes after A-Z are lower-cased. Each word becomes one 64-bit hash, so every later step
works on flat numpy arrays instead of Python strings. All separators here are ASCII, and every byte of a non-ASCII
UTF-8 character is 0x80 or more, so splitting bytes is the same as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Everything but ASCII white space.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Word hashes of several texts in order; text i has hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets between them; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (data[ends[0]:ends[-1]].to_pybytes() if data is not None else b""), ends - ends[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split lower-cased texts into words and hash each one.

    `word_bytes` tells for each byte whether it belongs to a word, or to which kind of word by a number above 0; a word
    ends where the kind changes.
    """
    data, ends = text_bytes(texts)
    size = len(data)
    raw = np.frombuffer(data.translate(LOWER) + bytes(8), np.uint8)
    kind = np.zeros(size + 2, np.uint8)
    np.take(word_bytes.astype(np.uint8), raw[:size], out=kind[1:-1])
    cut = kind[1:] != kind[:-1]
    cut[ends] = True
    first, last = cut[:-1] & (kind[1:-1] > 0), cut[1:] & (kind[1:-1] > 0)
    starts = np.flatnonzero(first)
    left = np.flatnonzero(last) + 1 - starts
    eight = np.lib.stride_tricks.as_strided(raw[:8].view(np.uint64), (size + 1,), (1,))
    hashes = mix(left.astype(np.uint64) * _ODD[1] ^ (eight[starts] & _TAIL[np.minimum(left, 8)]))
    at, todo = 8, np.flatnonzero(left > 8)
    while len(todo):
        hashes[todo] = mix(hashes[todo] * _ODD[0] ^ (eight[starts[todo] + at] & _TAIL[np.minimum(left[todo] - at, 8)]))
        at += 8
        todo = todo[left[todo] > at]
    return Words(hashes, np.searchsorted(starts, ends))


def shingles(words: Words, width: int) -> Words:
    """Hashes of every run of `width` words within a text; a text with fewer words has one run of them all."""
    n = np.diff(words.bounds)
    runs = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    begin = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    padded = np.concatenate((words.hashes, np.zeros(width, np.uint64)))
    rolled = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled = (rolled ^ padded[k:k + len(rolled)]) * _ODD[k % 2]
        rolled ^= rolled >> np.uint64(31)
    out = rolled[begin]
    for i in np.flatnonzero((n > 0) & (n < width)):
        value = np.full(1, n[i], np.uint64)
        for h in words.hashes[words.bounds[i]:words.bounds[i + 1]]:
            value = mix(value * _ODD[0] ^ h)
        out[bounds[i]] = value[0]
    return Words(out, bounds)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about `most_bytes` of text each, and one row at least."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop

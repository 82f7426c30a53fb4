"""Token ids in files of fixed-width integers, each in the fewest bits that the vocabulary needs.

A file holds a header (`IDSPACK1`, the width in bits and the ids in a block, as 32-bit integers), blocks of packed ids,
an index and a trailer. Eight ids fill as many bytes as an id has bits, so every block starts at a whole byte and any
range of ids can be read and unpacked on its own with a few numpy operations. The index lists where each block starts,
how many ids each document has, the document ids and which of them are present. The trailer tells where the index
starts and how long its lists are. All integers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import new_file, resolve
from shelfwise.llm.tokens import encoder, vocabulary_size
from shelfwise.llm.words import slices
from shelfwise.session import materialize, new_work_dir

MAGIC = b"IDSPACK1"
#: Ids in a block, a multiple of 8.
BLOCK = 1 << 16
HEADER, TRAILER = struct.Struct("<8sII"), struct.Struct("<QQQ")
SLICE_BYTES = 4 << 20
#: Ids that a reader hands on at once; a longer document comes alone.
READ_IDS = 1 << 20


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """The ids end to end with `bits` bits each, lowest bit first, padded to a multiple of eight ids."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.reshape(-1)[:len(ids)] = ids
    out = np.zeros((len(eights), bits + 1), np.uint8)
    for k in range(8):
        byte, shift = divmod(k * bits, 8)
        value = eights[:, k] << np.uint64(shift)
        for j in range(-(-(shift + bits) // 8)):
            out[:, byte + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out[:, :bits].tobytes()


def unpack_bits(data: bytes, start: int, count: int, bits: int) -> np.ndarray:
    """`count` ids from number `start` on."""
    raw = np.frombuffer(data + bytes(8), np.uint8)
    windows = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
    at = np.arange(start, start + count, dtype=np.uint64) * np.uint64(bits)
    return (windows[at >> np.uint64(3)] >> (at & np.uint64(7)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


class TokenFileWriter:
    """Writes documents one batch after the other."""

    def __init__(self, path: str, bits: int):
        where, name = resolve(path)
        self.file = where.open_output_stream(name)
        self.bits, self.rest, self.blocks = bits, np.zeros(0, np.uint32), []
        self.doc_ids: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.file.write(HEADER.pack(MAGIC, bits, BLOCK))

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.lengths.append(lengths)
        ids = np.concatenate((self.rest, ids))
        whole = len(ids) // BLOCK * BLOCK
        for at in range(0, whole, BLOCK):
            self._block(ids[at:at + BLOCK])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.file.tell())
        self.file.write(pack_bits(ids, self.bits))

    def close(self) -> tuple[int, int]:
        """The numbers of documents and ids written."""
        if len(self.rest):
            self._block(self.rest)
        index = self.file.tell()
        doc_ids = pa.chunked_array(self.doc_ids, pa.int64())
        lengths = np.concatenate((np.zeros(0, np.int64), *self.lengths))
        for values, kind in ((self.blocks, "<u8"), (lengths, "<u8"), (doc_ids.fill_null(0).to_numpy(), "<i8"),
                             (doc_ids.is_valid().to_numpy(), "u1")):
            self.file.write(np.asarray(values, kind).tobytes())
        self.file.write(TRAILER.pack(index, len(self.blocks), len(lengths)))
        self.file.close()
        return len(lengths), int(lengths.sum())


class TokenFile:
    """Random access to a written file: `doc_ids`, `bounds` (where each document's ids start, and the end) and `ids`."""

    def __init__(self, path: str):
        where, name = resolve(path)
        self.file = where.open_input_file(name)
        magic, self.bits, self.block = HEADER.unpack(self.file.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError(f"{path} holds no packed token ids")
        end = self.file.size() - TRAILER.size
        self.end, blocks, documents = TRAILER.unpack(self.file.read_at(TRAILER.size, end))
        index = self.file.read_at(end - self.end, self.end)
        self.blocks = np.frombuffer(index, "<u8", blocks)
        lengths = np.frombuffer(index, "<u8", documents, 8 * blocks).astype(np.int64)
        numbers = np.frombuffer(index, "<i8", documents, 8 * (blocks + documents))
        present = np.frombuffer(index, "u1", documents, 8 * (blocks + 2 * documents))
        self.doc_ids = pa.array(numbers, pa.int64(), mask=present == 0)
        self.bounds = np.concatenate(([0], np.cumsum(lengths)))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from number `start` up to `stop`; only the blocks that hold them are read."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, after = start // self.block, (stop - 1) // self.block + 1
        low = int(self.blocks[first])
        high = int(self.blocks[after]) if after < len(self.blocks) else self.end
        return unpack_bits(self.file.read_at(high - low, low), start - first * self.block, stop - start, self.bits)


def _write(vocabulary: str, end: int, bits: int, folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, path, writer = encoder(vocabulary), new_file(folder, ".ids"), None
        for whole in batches:
            for batch in slices(whole, "text", SLICE_BYTES):
                writer = writer or TokenFileWriter(path, bits)
                ids, bounds = encode(batch.column("text"))
                writer.add(batch.column("doc_id"), np.diff(bounds) + 1, np.insert(ids, bounds[1:], end))
        if writer:
            documents, tokens = writer.close()
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), [path], [documents], [tokens]],
                                  ["part", "file", "documents", "tokens"])
    return write


def write_token_files(documents: DataFrame, vocabulary: str, end: int) -> DataFrame:
    """Encode all documents, each followed by the id `end`, into files in ascending order of doc_id.

    Returns one row per file: part (files in this order hold all ids in order), file, documents, tokens and start (the
    ids in all files before it). Null and empty texts hold the end id alone, null ids come first, and repeated rows are
    written each. An empty table makes no files. Only doc_id and text are read.
    """
    folder = new_work_dir(documents.sparkSession, "token-files")
    bits = max((max(vocabulary_size(vocabulary) - 1, end)).bit_length(), 1)
    # The row number parts documents that share one id, however many they are.
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    files = materialize(ordered.mapInArrow(_write(vocabulary, end, bits, folder), "part int, file string, documents long, tokens long"),
                        "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
            file, at = TokenFile(path), 0
            while at < len(file.doc_ids):
                to = max(at + 1, int(np.searchsorted(file.bounds, file.bounds[at] + READ_IDS, side="right")) - 1)
                bounds = file.bounds[at:to + 1]
                data = file.ids(int(bounds[0]), int(bounds[-1])).astype("<u4")
                parts = [data[a:b].tobytes() for a, b in zip(bounds[:-1] - bounds[0], bounds[1:] - bounds[0], strict=True)]
                yield pa.record_batch([file.doc_ids.slice(at, to - at), pa.array(bounds[:-1] + before), pa.array(np.diff(bounds)),
                                       pa.array(parts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                at = to


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers)."""
    spread = files.select("file", "start").repartition(max(files.count(), 1))
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")

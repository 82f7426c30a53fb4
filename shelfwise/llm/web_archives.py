"""Web pages in WARC archives that are compressed record by record with a dictionary of their own.

Each archive starts with a skippable Zstandard frame that holds a dictionary built from its own records. After it comes
one frame for each record, so a reader can start at any record, and short pages still shrink as if they were compressed
together. A payload that occurs again is stored once; the other records refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import new_file, resolve
from shelfwise.session import materialize, new_work_dir

#: Payloads of fewer bytes are stored each time: a reference would hardly be shorter.
SHORTEST_SHARED = 1000
#: The dictionary is built from the first records of an archive, up to so many bytes, and is at most so large itself.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 64 << 10
SKIPPABLE = 0x184D2A5D
LEVEL = 6
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTS = "file string, offset long, length long, page_id long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "payload binary")


def _header(fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def make_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page `original` without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    body = http if original is not None else http + payload
    name = lambda n: f"<urn:page:{n}>"
    return _header({
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>" if page_id is None else name(page_id),
        # A line break in an address would end the field.
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Refers-To": None if original is None else name(original),
        "WARC-Profile": None if original is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }) + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary of what the records share; too few records to learn from serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ArchiveWriter:
    """Writes one archive; the first records wait until the dictionary is built from them."""

    def __init__(self, path: str):
        where, name = resolve(path)
        self.path, self.file = path, where.open_output_stream(name, compression=None)
        self.waiting: list[tuple[int | None, bytes]] = []
        self.waiting_bytes, self.compressor = 0, None

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        """The places (file, offset, length, page_id) of the records that were written now."""
        if self.compressor:
            return [self._write(page_id, record)]
        self.waiting.append((page_id, record))
        self.waiting_bytes += len(record)
        return self.flush() if self.waiting_bytes >= SAMPLE_BYTES else []

    def flush(self) -> list[tuple]:
        waiting, self.waiting = self.waiting, []
        if waiting and not self.compressor:
            dictionary = build_dictionary([r for _, r in waiting])
            stored = zstandard.ZstdCompressor(level=LEVEL).compress(dictionary.as_bytes())
            self.file.write(struct.pack("<II", SKIPPABLE, len(stored)) + stored)
            self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        return [self._write(*x) for x in waiting]

    def _write(self, page_id: int | None, record: bytes) -> tuple:
        at, frame = self.file.tell(), self.compressor.compress(record)
        self.file.write(frame)
        return self.path, at, len(frame), page_id


def _dictionary(file) -> zstandard.ZstdDecompressor:
    magic, size = struct.unpack("<II", file.read(8))
    if magic != SKIPPABLE:
        raise ValueError("the archive doesn't start with a dictionary")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(file.read(size))))


def _parse(stream: io.BufferedReader) -> Iterator[dict]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        body = stream.read(int(fields["content-length"]))
        stream.read(4)
        http, _, payload = body.partition(b"\r\n\r\n")
        page = lambda k: int(fields[k][10:-1]) if fields.get(k, "").startswith("<urn:page:") else None
        response = fields["warc-type"] == "response"
        yield {
            "page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"),
            "payload_bytes": len(payload) if response else int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if response
            else base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
            "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"), "payload": payload if response else None,
        }


def read_archive(path: str) -> Iterator[dict]:
    """All records of one archive in order, a few at a time in memory."""
    where, name = resolve(path)
    with where.open_input_stream(name, compression=None) as file:
        yield from _parse(io.BufferedReader(_dictionary(file).stream_reader(file, read_across_frames=True), 1 << 20))


def read_record(path: str, offset: int, length: int) -> dict:
    """The record at one place of an archive; nothing else but the dictionary is read."""
    where, name = resolve(path)
    with where.open_input_file(name) as file:
        data = _dictionary(file).decompress(file.read_at(length, offset))
    return next(_parse(io.BufferedReader(io.BytesIO(data))))


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            places = []
            for page_id, url, html, original in zip(*(batch.column(c) for c in ("page_id", "url", "html", "original")), strict=True):
                writer = writer or ArchiveWriter(new_file(folder, ".warc.zst"))
                page = page_id.as_py()
                places += writer.add(page, make_record(page, url.as_py(), (html.as_py() or "").encode(), original.as_py(), date))
            yield _places(places)
        if writer:
            yield _places(writer.flush())
            writer.file.close()
    return write


def _places(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                           ["file", "offset", "length", "page_id"])


def write_archives(pages: DataFrame, date: datetime | None = None) -> DataFrame:
    """Archive all pages; returns where each record is: file, offset, length and page_id.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest page_id keeps the payload and the
    others refer to it; rows that repeat that id keep it too, and payloads that only pages without an id have are all
    kept. A null html is an empty payload. `date` is when the pages were fetched, by default now. An empty table makes
    no archives. Only page_id, url and html are read.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(F.col("html").cast("binary")).alias("digest"))
    repeated = (pages.where(F.octet_length("html") >= SHORTEST_SHARED).groupBy("digest")
                .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # A payload that a large part of all pages share makes one large join key, which adaptive execution splits.
    marked = pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("original"))
    return materialize(marked.mapInArrow(_write(new_work_dir(pages.sparkSession, "archives"), stamp), PARTS), "archive-index")


def read_archives(places: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record in the listed archives; `payloads` tells whether to return the payloads of responses as well.

    Returns page_id, url, payload_bytes and payload_digest (SHA-1 in hex; both of the whole payload, for revisits too),
    record_type, refers_to (the page that holds a revisit's payload) and payload.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                rows, size = [], 0
                for record in read_archive(path):
                    size += 500 + record["payload_bytes"] * payloads
                    rows.append(record if payloads else record | {"payload": None})
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = places.select("file").distinct()
    return files.repartition(max(files.count(), 1)).mapInArrow(read, RECORDS)

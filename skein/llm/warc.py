"""Web archives (WARC 1.1): write captures as records and read archives back.

Each record is one gzip member, so an archive can be read from any record's
start.  A capture whose payload another capture of the same batch already holds
is written as a ``revisit`` record that names the other one and has no payload.

Archives are opened with Arrow's file systems (local or mounted folders, HDFS,
S3, GCS); the folder must be one that every executor reaches.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

#: A writer starts a new archive once the current one holds this many bytes.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

ARCHIVE_SCHEMA = "path string, records long, bytes long"
RECORD_SCHEMA = (
    "path string, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
RECORD_ARROW = pa.schema([
    ("path", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def plan_revisits(captures: DataFrame, *, key: str = "page_id", body: str = "html",
                  min_bytes: int = 0) -> DataFrame:
    """Add ``original``: the key of the capture that keeps the payload, or null.

    Captures with equal payloads of at least ``min_bytes`` bytes point to the one
    with the largest key.  A null body is an empty payload.  An input column named
    ``original`` is replaced."""
    keyed = captures.drop("original").withColumn("_sha", F.sha1(F.coalesce(body, F.lit("")))).withColumn(
        "_size", F.coalesce(F.octet_length(body), F.lit(0)))
    # Counted before the shuffle, and joined back, so a payload shared by very
    # many captures never has to fit in one task.
    shared = keyed.filter(F.col("_size") >= min_bytes).groupBy("_sha", "_size").agg(
        F.max(key).alias("original"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    out = keyed.join(shared, ["_sha", "_size"], "left")
    return out.withColumn("original", F.when(F.col("original") != F.col(key), F.col("original"))) \
        .drop("_sha", "_size")


def _record(kind: str, key: object, uri: str | None, payload: bytes, original: object) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if kind == "revisit" else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:capture:{key}>",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"Content-Length: {len(block)}",
    ]
    if uri:
        # Only characters that cannot break the header line are kept as they are.
        head.append("WARC-Target-URI: " + urllib.parse.quote(uri, safe="%:/?#[]@!$&'()*+,;=~"))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:capture:{original}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(captures: DataFrame, folder: str, *, key: str = "page_id", uri: str = "url",
               body: str = "html") -> DataFrame:
    """Write one record per capture below ``folder``; return the archives written.

    ``captures`` comes from ``plan_revisits``.  Returns (path, records, bytes), one
    row per archive.  Every attempt of a task writes archives of its own, and the
    result names only those of the attempts that succeeded, so a lost executor
    leaves at most an unnamed file behind.  An empty input writes no archive."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        out, path, count, size = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [count], "bytes": [size]})

        for batch in batches:
            for k, u, text, original in zip(*(batch.column(c) for c in range(4))):
                if out is None:
                    path = posixpath.join(root, f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz")
                    out, count, size = fs.open_output_stream(path, compression=None), 0, 0
                other = original.as_py()
                data = _record("response" if other is None else "revisit", k.as_py(), u.as_py(),
                               (text.as_py() or "").encode(), other)
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    # The checkpoint fixes the list of archives, so later reads never write again.
    return captures.select(key, uri, body, "original").mapInArrow(write, ARCHIVE_SCHEMA).checkpoint()


class _Members:
    """Sequential reader of a gzip file with one member per record."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.raw, self.text, self.member = stream, b"", bytearray(), None

    def _more(self) -> bool:
        """Decompress the next piece of the current member; False at its end."""
        while self.member is not None and not self.member.eof:
            self.raw = self.raw or self.stream.read(READ_BYTES)
            if not self.raw:
                raise ValueError("archive ends inside a record")
            got = self.member.decompress(self.raw, READ_BYTES)
            self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if got:
                self.text += got
                return True
        return False

    def next(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        while self._more():
            self.text.clear()
        self.text.clear()
        self.raw = self.raw or self.stream.read(READ_BYTES)
        self.member = zlib.decompressobj(wbits=31) if self.raw else None
        return self.member is not None

    def until(self, mark: bytes) -> bytes:
        start = 0
        while (at := self.text.find(mark, start)) < 0:
            start = max(0, len(self.text) - len(mark))
            if not self._more():
                raise ValueError("record without end of header")
        out = bytes(self.text[:at])
        del self.text[:at + len(mark)]
        return out

    def take(self, size: int) -> bytes:
        while len(self.text) < size:
            if not self._more():
                raise ValueError("record shorter than its Content-Length")
        out = bytes(self.text[:size])
        del self.text[:size]
        return out


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(stream: pa.NativeFile) -> Iterator[dict]:
    """The records of one archive in order, framed by Content-Length.

    Raises ValueError where a record is cut short or differs from its block or
    payload digest.  ``payload_bytes`` of a revisit is the size its HTTP header
    states, since the payload itself is in the record referred to."""
    members = _Members(stream)
    while members.next():
        head = _headers(members.until(b"\r\n\r\n"))
        block = members.take(int(head["content-length"]))
        if (want := head.get("warc-block-digest")) and want != f"sha1:{sha1_base32(block)}":
            raise ValueError(f"{head.get('warc-record-id')}: block differs from its digest")
        is_http = head.get("content-type", "").startswith("application/http")
        http, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
        digest, kind = head.get("warc-payload-digest"), head.get("warc-type")
        if kind != "revisit" and digest and digest != f"sha1:{sha1_base32(payload)}":
            raise ValueError(f"{head.get('warc-record-id')}: payload differs from its digest")
        size = int(_headers(http).get("content-length", 0)) if kind == "revisit" else len(payload)
        yield {
            "record_type": kind, "record_id": head.get("warc-record-id", "").strip("<>"),
            "target_uri": head.get("warc-target-uri"),
            "refers_to": re.sub("[<>]", "", head["warc-refers-to"]) if "warc-refers-to" in head else None,
            "payload_digest": digest.removeprefix("sha1:") if digest else None,
            "payload_bytes": size, "payload": None if kind == "revisit" else payload,
        }


def read_warc(archives: DataFrame, folder: str, *, payloads: bool = True) -> DataFrame:
    """All records of the archives named in column ``path``, one row per record.

    Archives are read whole, each by one task and in order; ``folder`` is any URI
    on the same file system.  ``payloads=False`` verifies payloads but does not
    return them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = pyarrow.fs.FileSystem.from_uri(folder)
        rows, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with fs.open_input_stream(path, compression=None) as stream:
                    for row in records(stream):
                        size += row["payload_bytes"]
                        rows.append(row | {"path": path} | ({} if payloads else {"payload": None}))
                        if size >= BATCH_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)

    return archives.select("path").mapInArrow(read, RECORD_SCHEMA)

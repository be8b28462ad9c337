"""Write pages as web archives with a compression dictionary of their own, and read them back.

An archive starts with a skippable frame that holds a Zstandard dictionary built from its first
records; each record then is a frame of its own. Pages with the same content are stored once, and the
others refer to that record.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame of a dictionary
SAMPLE_BYTES = 4 << 20  # records a dictionary is built from
READ_BYTES = 1 << 18


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """page_id, url, html and refers_to: of equal contents of at least ``least_bytes`` the page of largest
    page_id stands for all, and the others refer to it. Null html is empty. Pages without an id, and
    rows that repeat the largest one, refer to nothing."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = rows.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    # Ids and digests meet by digest, of which one may be on very many pages. The pages themselves are dealt by their id.
    revisits = large.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    return rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")


def _record(page_id: int | None, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if " " < c else f"%{ord(c):02X}" for c in url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 64 << 20) -> DataFrame:
    """Write the rows of ``mark_revisits`` below ``folder``; returns path, records and bytes of each archive.

    ``folder`` is a URI that every executor can write to. An archive is closed once it has
    ``archive_bytes``. A task that is repeated writes files of new names, so only those of the returned
    table belong to the result; store it before reading the archives.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*row.values(), date) for batch in batches for row in _each(batch))
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        held: list[bytes] = []
        while True:
            size = 0
            for record in records:
                held.append(record)
                size += len(record)
                if size >= SAMPLE_BYTES:
                    break
            if not held:
                return
            path = f"{base}/{uuid.uuid4().hex}.warc.zst"
            count, size = _write_archive(store, path, held, records, archive_bytes)
            held = []
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count], "bytes": [size]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long, bytes long")


def _each(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(0, batch.num_rows, 256):
        yield from batch.slice(i, 256).to_pylist()


def _write_archive(store, path: str, held: list[bytes], records: Iterator[bytes], most: int) -> tuple[int, int]:
    """One archive of the records ``held`` and as many of ``records`` as fit."""
    count = 0
    with store.open_output_stream(path, compression=None) as file:
        try:
            raw = zstandard.train_dictionary(64 << 10, held, k=256, d=8).as_bytes()
        except zstandard.ZstdError:  # too few or too small records to learn from: they are the dictionary themselves
            raw = b"".join(held)[: 64 << 10]
        made = zstandard.ZstdCompressionDict(raw)
        file.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
        compress = zstandard.ZstdCompressor(level=3, dict_data=made, write_content_size=True).compress
        for record in held:
            file.write(compress(record))
            count += 1
        while file.tell() < most and (record := next(records, None)) is not None:
            file.write(compress(record))
            count += 1
        return count, file.tell()


def _frames(file) -> Iterator[bytes]:
    """Records of an archive, one after the other, with little of the file in memory."""
    data = file.read(READ_BYTES)
    made = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size:
            data += file.read(READ_BYTES)
        made, data = zstandard.ZstdCompressionDict(data[8:8 + size]), data[8 + size:]
    reader = zstandard.ZstdDecompressor(dict_data=made)
    while data or (data := file.read(READ_BYTES)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(READ_BYTES)
            if not data and not frame.eof:
                raise EOFError("the archive ends within a record")
        yield b"".join(parts)


def _number(name: str | None) -> int | None:
    """The page id in a record's name."""
    last = (name or "None").strip("<>").rpartition(":")[2]
    return None if last == "None" else int(last)


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload differs from its digest")
    return {
        "page_id": _number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": _number(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": digest,
        "payload": payload.decode() if fields["WARC-Type"] == "response" else None,
    }


def read_archives(archives: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """A row per record of the archives at ``path``, which lie below ``folder``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) are those of the full content, also where
    a record only refers to it. Every stored content is held against its digest. There are as many tasks as archives.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
             "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.string()}
    schema = pa.schema({k: v for k, v in kinds.items() if payload or k != "payload"})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            with store.open_input_stream(path, compression=None) as file:
                rows, size = [], 0
                for record in _frames(file):
                    rows.append(_parse(record))
                    size += len(record)
                    if size >= SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
           + (", payload string" if payload else ""))
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, ddl)

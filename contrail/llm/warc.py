"""Write pages to WARC archives and read them as a table of payload chunks.

Every page becomes a record. Of pages with equal payloads of at least
``LEAST_SHARED`` bytes, the one with the largest id is stored as a response; the
others are revisit records that refer to it and hold headers only.

Payloads move in pieces of ``CHUNK`` bytes. Writing feeds them one by one to a gzip
member per record. Reading gives one row per chunk with the record's id, the
chunk's number, the bytes so far and the SHA-1 digest so far, so the last row of a
record has the digest of the whole payload and no task builds it in memory.

Archives go to a folder that all executors share. Each attempt of a task writes a
file of its own, and only files whose task succeeded are listed for reading, so a
lost executor leaves nothing half-written in the result. Null payloads count as
empty, null addresses are left out, and of repeated page ids each row is a record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import read_table, stored
from contrail.session import fresh_folder

CHUNK = 256 * 1024
LEAST_SHARED = 1000
_RECORD_ID = "urn:page:"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def with_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)``: ``refers_to`` is the page
    whose record holds the payload, or null for a page with a record of its own."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = stored(pages.where(F.octet_length("payload") >= least).groupBy("digest")
                    .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                    .where("pages > 1").select("digest", "first"), "shared-payloads")
    return pages.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def _write_record(out, page_id: int, url: str | None, payload: memoryview, digest: str,
                  refers_to: int | None) -> None:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_ID}{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<{_RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (len(payload) if refers_to is None else 0),
    }
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
        member.write(b"WARC/1.1\r\n" + "".join(
            f"{k}: {v}\r\n" for k, v in headers.items() if v is not None).encode() + b"\r\n" + http)
        if refers_to is None:
            for at in range(0, len(payload), CHUNK):
                member.write(payload[at: at + CHUNK])
        member.write(b"\r\n\r\n")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records as one archive per task; the table of archives written."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = _opened(folder)
        store.create_dir(at, recursive=True)
        name, count = f"{at}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                ids, urls, payloads, digests, targets = batch.columns
                for i in range(len(batch)):
                    _write_record(out, ids[i].as_py(), urls[i].as_py(), memoryview(payloads[i].as_buffer()),
                                  digests[i].as_py(), targets[i].as_py())
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([name.rpartition("/")[2]]), pa.array([count])], ["name", "records"])

    return stored(records.select("page_id", "url", "payload", "digest", "refers_to")
                  .mapInArrow(run, "name string, records long"), "archives")


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _chunks(stream) -> Iterator[dict]:
    """The chunks of every record in one archive; a record without payload has one."""
    while stream.readline():
        warc = _headers(stream)
        left = int(warc["content-length"])
        begin = stream.tell()
        stream.readline()
        http = _headers(stream)
        left -= stream.tell() - begin
        page = lambda name: int(warc[name].strip("<>").removeprefix(_RECORD_ID)) if name in warc else None
        row = {"page_id": page("warc-record-id"), "record_type": warc["warc-type"], "refers_to": page("warc-refers-to"),
               "url": warc.get("warc-target-uri")}
        if row["record_type"] == "revisit":
            digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield row | {"chunk": 0, "data": b"", "bytes": int(http["content-length"]), "digest": digest, "last": True}
        else:
            so_far, size, number = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(CHUNK, left))
                if len(data) < min(CHUNK, left):
                    raise EOFError(f"record of page {row['page_id']} is cut off")
                left -= len(data)
                size += len(data)
                so_far.update(data)
                yield row | {"chunk": number, "data": data, "bytes": size, "digest": so_far.hexdigest(),
                             "last": left == 0}
                number += 1
                if not left:
                    break
        stream.read(4)


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The chunk table of the listed archives. Without ``payloads`` the data is
    read and digested, but only each record's last row is returned, without it."""
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("url", pa.string()), ("chunk", pa.int64()), ("data", pa.binary()), ("bytes", pa.int64()),
                        ("digest", pa.string()), ("last", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = _opened(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                waiting, size = [], 0
                with store.open_input_stream(f"{at}/{name}", compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                    for row in _chunks(stream):
                        if payloads or row["last"]:
                            waiting.append(row if payloads else row | {"data": None})
                            size += len(row["data"]) + 200
                        if size > 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(waiting, schema)
                            waiting, size = [], 0
                if waiting:
                    yield pa.RecordBatch.from_pylist(waiting, schema)

    files = archives.select("name").repartition(max(1, archives.count()), "name")
    return files.mapInArrow(run, "page_id long, record_type string, refers_to long, url string, chunk long, "
                                 "data binary, bytes long, digest string, last boolean")


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    folder = fresh_folder(spark, "warc")
    archives = write_archives(with_revisits(read_table(spark, data_dir, "pages")), folder)
    return read_archives(archives, folder, payloads=False).select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")

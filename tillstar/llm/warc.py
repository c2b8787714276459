"""Web archives (WARC 1.1): a writer, and a reader that splits files.

Every record is a gzip member of its own. A reading task takes a range of
bytes, looks for the mark that begins a gzip member, makes sure of it by
decoding a WARC header there, and owns the records that begin in its range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER = b"\x1f\x8b\x08"
#: Bytes of an archive that one task reads, and of one read.
RANGE_BYTES = 8 << 20
BLOCK_BYTES = 256 << 10
_ID = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _lines(first: str, fields: dict[str, object]) -> bytes:
    kept = (f"{name}: {' '.join(str(value).split())}\r\n" for name, value in fields.items() if value is not None)
    return f"{first}\r\n{''.join(kept)}\r\n".encode()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Profile": _PROFILE if revisit else None,
        "WARC-Refers-To": f"<{_ID}{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _lines("WARC/1.1", fields) + block + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives, one record per row.

    Of equal payloads of at least ``revisit_bytes``, the one with the smallest
    page_id is a response and the others revisit it, without their payload.
    Null html is an empty payload, null urls are left out, and rows that share
    the smallest page_id are all responses. Folder ``parts`` names the archives
    that count; a task that ran twice leaves others behind.
    """

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for row in chain.from_iterable(batch.slice(i, 200).to_pylist() for batch in batches for i in range(0, batch.num_rows, 200)):
                revisit = row["first"] is not None and row["first"] != row["page_id"]
                member = gzip.compress(_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["first"], revisit), 4, mtime=0)
                size += file.write(member)
        yield pa.RecordBatch.from_pydict({"name": [name], "size": [size]})

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha"))
    large = rows.where(F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_bytes)
    repeated = large.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows.join(repeated.drop("n"), "sha", "left").drop("sha").mapInArrow(write_part, "name string, size long").write.parquet(f"{folder}/parts")


def _find(file: pa.NativeFile, at: int, stop: int) -> int | None:
    """Where the first record at or after ``at`` begins, if before ``stop``."""
    while at < stop:
        block = file.read_at(BLOCK_BYTES + len(MEMBER) - 1, at)
        found = block.find(MEMBER)
        while found >= 0:
            if at + found >= stop:
                return None
            try:
                if zlib.decompressobj(31).decompress(file.read_at(4096, at + found), 5) == b"WARC/":
                    return at + found
            except zlib.error:
                pass
            found = block.find(MEMBER, found + 1)
        at += BLOCK_BYTES
    return None


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int]:
    """The content of the member at ``at``, and where it ends."""
    reader, content = zlib.decompressobj(31), []
    while not reader.eof:
        block = file.read_at(BLOCK_BYTES, at)
        if not block:
            raise EOFError("an archive ends within a record")
        content.append(reader.decompress(block))
        at += len(block)
    return b"".join(content), at - len(reader.unused_data)


def _parse(content: bytes) -> dict:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page, kind = fields["WARC-Record-ID"][1:-1].removeprefix(_ID), fields["WARC-Type"]
    sizes = [line.split(b": ")[1] for line in http.split(b"\r\n") if line.startswith(b"Content-Length: ")]
    return {
        "page_id": int(page) if page else None,
        "payload_bytes": int(sizes[0]) if kind == "revisit" else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if kind == "revisit" else _digest(payload),
        "record_type": kind,
        "refers_to": int(fields["WARC-Refers-To"][1:-1].removeprefix(_ID)) if kind == "revisit" else None,
    }


def read(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives that ``write`` left in ``folder``."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            store, path = fs.FileSystem.from_uri(folder)
            stop, rows = min(part["start"] + range_bytes, part["size"]), []
            with store.open_input_file(f"{path}/{part['name']}") as file:
                at = _find(file, part["start"], stop)
                while at is not None and at < stop:
                    content, at = _member(file, at)
                    rows.append(_parse(content))
            yield pa.RecordBatch.from_pylist(rows, schema)

    parts = spark.read.parquet(f"{folder}/parts").where("size > 0")
    ranges = parts.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))))
    tasks = max(1, ranges.count())
    return ranges.repartition(tasks, "name", "start").mapInArrow(read_ranges, _RECORDS)

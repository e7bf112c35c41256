"""WARC archives: written one gzip member per record, read back in order."""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealvault.llm.storage import stored
from dealvault.session import fresh_dir

#: A new archive file begins after so many compressed bytes.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
_DATE = "2000-01-01T00:00:00Z"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:page:"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _one_line(value: str) -> str:
    return "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in value)


def record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member. A revisit holds only the HTTP header, with the length and digest of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_URN}{page_id}>", f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {_one_line(url)}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
        *([] if refers_to is None else [f"WARC-Profile: {_SAME}", f"WARC-Refers-To: <{_URN}{refers_to}>"]), f"Content-Length: {len(block)}", "", "",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + packer.flush()


def _differs(stated: str | None, data: bytes) -> bool:
    """Whether data contradicts its stated digest; digests are optional and may be of other kinds."""
    return stated is not None and stated.lower().startswith("sha1:") and stated[5:].upper() != digest(data)


def _page(record_id: str | None) -> int | None:
    """The page that a record id of this module names."""
    name = (record_id or "").strip("<>")
    return int(name.removeprefix(_URN)) if name.startswith(_URN) else None


class ArchiveReader:
    """Records of an archive stream, in order: (headers, block). Holds one record at a time.

    Each gzip member is inflated as its bytes arrive. The block is framed by its
    Content-Length and checked against its SHA-1 digest if it states one; a cut or
    damaged record raises ``ValueError``.
    """

    def __init__(self, stream):
        self.stream, self.rest = stream, b""

    def _member(self) -> bytes | None:
        inflate, parts = zlib.decompressobj(31), []
        self.rest = self.rest or self.stream.read(READ_BYTES)
        if not self.rest:
            return None
        while not inflate.eof:
            if not self.rest and not (more := self.stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            try:
                parts.append(inflate.decompress(self.rest or more))
            except zlib.error as error:
                raise ValueError(f"damaged gzip member: {error}") from error
            self.rest = inflate.unused_data
        return b"".join(parts)

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        while (data := self._member()) is not None:
            head, found, body = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
            size = int(headers.get("content-length", -1))
            if not found or not version.startswith("WARC/") or size < 0 or body[size:] != b"\r\n\r\n":
                raise ValueError(f"record {headers.get('warc-record-id')} is not framed by its length")
            block = body[:size]
            if _differs(headers.get("warc-block-digest"), block):
                raise ValueError(f"record {headers.get('warc-record-id')} does not match its digest")
            yield headers, block


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")


def write_archives(pages: DataFrame, folder: str, least_shared: int = 0) -> DataFrame:
    """Writes a record for each (``page_id``, ``url``, ``html``) and returns the (``path``, ``records``) of the archives.

    Of pages with equal payloads of at least ``least_shared`` bytes the one with
    the largest id is stored in full, the others refer to it. A null page is
    empty. Every attempt of a task writes files of its own, and only those of
    the attempt that finished are listed, so lost executors leave no half archive
    in the result.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    shared = rows.where(F.octet_length("payload") >= least_shared).groupBy("sha").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "sha", "left").select("page_id", "url", "payload", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, path, count, done = None, "", 0, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(record(page_id, url, payload, refers_to))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((path, count))
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    return stored(rows.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Records of the archives: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload`` (null for a revisit).

    Archives may come from elsewhere: records of other types are passed over, and
    ids that do not name a page are null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for headers, block in ArchiveReader(stream):
                    if headers.get("warc-type") not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in http.decode("latin-1").split("\r\n")[1:])}
                    whole, stated = headers["warc-type"] == "response", headers.get("warc-payload-digest")
                    if whole and _differs(stated, payload):
                        raise ValueError(f"record {headers.get('warc-record-id')} does not match its payload digest")
                    size = len(payload) if whole else int(fields.get("content-length", 0))
                    stated = stated.split(":", 1)[-1] if stated else digest(payload) if whole else None
                    ids = [_page(headers.get(name)) for name in ("warc-record-id", "warc-refers-to")]
                    rows.append((ids[0], headers.get("warc-target-uri"), headers["warc-type"], ids[1], size, stated, payload if whole else None))
                    held += len(payload)
                    if held > READ_BYTES * 8:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    # Archives are few and large: one to a task.
    files = archives.select("path").repartition(max(archives.count(), 1), "path")
    return files.mapInArrow(run, schema)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Writes pages to new archives in the shared folder and reads them back."""
    folder = fresh_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder)

"""WARC archives: one gzip member per record, written and read back in sequence by Spark tasks.

The reader holds one record at a time. It inflates a member piece by piece,
takes as many bytes as Content-Length says, and checks the block and payload
digests while they pass.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastry.llm.common import arrow_schema
from forecastry.storage import run_folder

#: Payloads below this many bytes are always stored, as a reference would take as much room.
SMALLEST_SHARED = 100
ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that is cut short, wrongly framed, or fails a digest."""


def record_id(page_id: int) -> str:
    """A URN that carries a page id in the free bits of a version 8 UUID."""
    bits = page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=(bits >> 32) << 80 | 8 << 76 | 2 << 62 | bits & 0xFFFFFFFF)}>"


def page_of(record: str) -> int:
    """The page id in a record's URN."""
    value = uuid.UUID(record.strip("<>")).int
    bits = (value >> 80) << 32 | value & 0xFFFFFFFF
    return bits - (1 << 64) if bits >> 63 else bits


def format_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP head and leaves out the payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (payload if refers_to is None else b""))
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as its inflated pieces. A member must be read to its end."""
    rest = stream.read(PIECE)
    while rest:
        inflater = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not inflater.eof:
                if not rest:
                    raise ArchiveError("the archive ends inside a record")
                yield inflater.decompress(rest, PIECE)
                rest = inflater.unused_data if inflater.eof else inflater.unconsumed_tail or stream.read(PIECE)

        yield pieces()
        rest = rest or stream.read(PIECE)


def _head(buffer: bytearray, pieces: Iterator[bytes]) -> tuple[str, dict[str, str]]:
    """Take a header block off the buffer: its first line, and its fields by lower-case name."""
    while (end := buffer.find(b"\r\n\r\n")) < 0:
        piece = next(pieces, None)
        if piece is None:
            raise ArchiveError("a record ends inside its header")
        buffer += piece
    first, *fields = bytes(buffer[:end]).decode("utf-8", "replace").split("\r\n")
    del buffer[:end + 4]
    return first, {k.strip().lower(): v.strip() for k, _, v in (f.partition(":") for f in fields)}


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Each record of an archive: its WARC and HTTP fields and its checked payload."""
    for pieces in members(stream):
        buffer = bytearray()
        version, warc = _head(buffer, pieces)
        if not version.startswith("WARC/"):
            raise ArchiveError(f"not a WARC record: {version[:40]}")
        for piece in pieces:
            buffer += piece
        length = int(warc["content-length"])
        if len(buffer) != length + 4 or buffer[length:] != b"\r\n\r\n":
            raise ArchiveError(f"{warc.get('warc-record-id')}: wrong content length")
        del buffer[length:]
        if warc["warc-block-digest"] != f"sha256:{hashlib.sha256(buffer).hexdigest()}":
            raise ArchiveError(f"{warc.get('warc-record-id')}: wrong block digest")
        _, http = _head(buffer, iter(()))
        if warc["warc-type"] == "response" and (
                len(buffer) != int(http["content-length"])
                or warc["warc-payload-digest"] != f"sha256:{hashlib.sha256(buffer).hexdigest()}"):
            raise ArchiveError(f"{warc.get('warc-record-id')}: wrong payload length or digest")
        yield {"warc": warc, "http": http, "payload": bytes(buffer)}


def revisits(pages: DataFrame) -> DataFrame:
    """page_id and refers_to of the pages whose payload a page with a smaller page_id has already."""
    hashed = pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                          F.octet_length(F.coalesce("html", F.lit(""))).alias("size"))
    hashed = hashed.where(F.col("size") >= SMALLEST_SHARED).select("page_id", "digest")
    firsts = hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").checkpoint()
    return hashed.join(firsts, "digest").where("page_id > refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page as a record into archives below ``folder``, a path that all executors share.

    ``pages`` needs a unique page_id, url and html. Null html is an empty
    payload, a null url is written as about:blank, other columns are ignored.
    An archive is closed once it holds ``archive_bytes``. Returns one row per
    finished archive, ``path`` and ``records``. A task that runs again writes
    new files, and only those of the run that counted are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    linked = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).join(
        revisits(pages), "page_id", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"), F.sha2("html", 256).alias("digest"), "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, records = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(format_record(**row, date=date))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return linked.mapInArrow(run, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the listed archives: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload.

    Length and digest are those of the full payload, for revisits too.
    ``payload`` is null for revisits, and for all with ``payloads=False``.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")

    def rows(path: str) -> Iterator[dict]:
        store, _ = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(path, compression=None) as stream:
            for record in read_records(stream):
                warc = record["warc"]
                response = warc["warc-type"] == "response"
                yield {"page_id": page_of(warc["warc-record-id"]), "url": warc["warc-target-uri"],
                       "payload_bytes": int(record["http"]["content-length"]),
                       "payload_digest": warc["warc-payload-digest"].removeprefix("sha256:"),
                       "record_type": warc["warc-type"],
                       "refers_to": None if response else page_of(warc["warc-refers-to"]),
                       "payload": record["payload"] if response and payloads else None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                for row in rows(path):
                    held.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size >= 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, arrow)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, arrow)

    arrow = arrow_schema(schema)
    # One task per archive. Without the number Spark would merge such small rows into a single task.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in a new folder of the session's shared storage and read their index back."""
    folder = run_folder(pages.sparkSession, "archives")
    return read_archives(write_archives(pages, folder), folder, payloads=False)

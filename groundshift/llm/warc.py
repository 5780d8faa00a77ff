"""WARC archives of web pages with a two-level capture index.

Every page becomes a record, compressed on its own. Of pages with equal payloads of ``LEAST_BYTES`` or more, the one
with the smallest id is a ``response`` and the others are ``revisit`` records that refer to it and hold its headers
only. The capture index sorts the records by reversed host and path into compressed blocks of ``LINES`` lines. A sparse
directory keeps the first key and the place of each block, so a lookup searches the directory, reads one block, and then
reads the record's own byte range.

Null pages have an empty payload. Null addresses have an empty key. Rows with a repeated id are written each, and a
payload that such rows share is a response in each row with the smallest id. Pages without an id are responses.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundshift.llm.files import Reader, new_file
from groundshift.session import checkpointed, fresh_output_dir

LEAST_BYTES = 100
LINES = 1000
FILE_BYTES = 256 << 20
BROADCAST_ROWS = 1_000_000
DATE = "1970-01-01T00:00:00Z"


def address(url: str | None) -> str:
    """Host labels in reverse order, then path and query: ``com,example:8080)/A?b``. The scheme, its own port and a
    leading ``www.`` are left out."""
    url = " ".join((url or "").split())
    try:
        parts = urlsplit(url)
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url
    if not host:
        return ""
    own = port is None or port == {"http": 80, "https": 443}.get(parts.scheme)
    return f"{','.join(reversed(host.split('.')))}{'' if own else f':{port}'}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def url_key(url: str | None) -> str:
    """The lower-case address, by which captures are sorted."""
    return address(url).lower()


def record(page: dict, payload: bytes, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP headers of the full payload and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((page['url'] or '').split())}",
        f"WARC-Payload-Digest: sha256:{page['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC headers, the HTTP headers and the body of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), body


def write(pages: DataFrame, folder: str, date: str = DATE) -> DataFrame:
    """Archive every page in ``folder``; returns the capture lines ``url_key``, ``page_id``, ``file``, ``offset``, ``length``."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = rows.where((F.octet_length("payload") >= LEAST_BYTES) & F.col("page_id").isNotNull()).groupBy("digest")
    shared = checkpointed(shared.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    refers = F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("refers_to")
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "digest", refers, "payload")

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = path = None
        for batch in batches:
            out = []
            heads, payloads = batch.drop_columns(["payload"]).to_pylist(), batch["payload"]
            for page, payload in zip(heads, payloads, strict=True):
                if file is None or file.tell() > FILE_BYTES:
                    if file is not None:
                        file.close()
                    system, path = new_file(folder, "pages.warc.gz")
                    file = system.open_output_stream(path, compression=None)
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                data = packer.compress(record(page, payload.as_py(), date)) + packer.flush()
                out.append({"url_key": url_key(page["url"]), "page_id": page["page_id"], "file": os.path.basename(path), "offset": file.tell(), "length": len(data)})
                file.write(data)
            yield pa.RecordBatch.from_pylist(out, LINE)
        if file is not None:
            file.close()

    return checkpointed(rows.mapInArrow(tasks, "url_key string, page_id long, file string, offset long, length long"), "captures")


LINE = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def index(captures: DataFrame, folder: str, lines: int = LINES) -> DataFrame:
    """Write the sorted capture lines as compressed blocks; returns the directory ``url_key``, ``file``, ``offset``, ``length``."""

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        out: list[dict] = []
        file = path = None

        def close_block() -> None:
            data = zlib.compress("\n".join(json.dumps(list(x.values())) for x in held).encode())
            out.append({"url_key": held[0]["url_key"], "file": os.path.basename(path), "offset": file.tell(), "length": len(data)})
            file.write(data)
            held.clear()

        for batch in batches:
            for line in batch.to_pylist():
                if file is None:
                    system, path = new_file(folder, "captures.idx")
                    file = system.open_output_stream(path, compression=None)
                held.append(line)
                if len(held) == lines:
                    close_block()
        if held:
            close_block()
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pylist(out, pa.schema([f for f in LINE if f.name != "page_id"]))

    # The id spreads the captures of one address over several tasks.
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered = ordered.select("url_key", "page_id", "file", "offset", "length")
    return checkpointed(ordered.mapInArrow(tasks, "url_key string, file string, offset long, length long"), "directory")


def _block(reader: Reader, entry: dict) -> list[dict]:
    data = zlib.decompress(reader.read(entry["file"], entry["offset"], entry["length"]))
    return [dict(zip(LINE.names, json.loads(line), strict=True)) for line in data.decode().split("\n")]


def look_up(folder: str, directory: list[dict], url: str) -> list[tuple[dict, dict, bytes]]:
    """The records of an address, whose path and query are told apart by case. ``directory`` holds the rows of
    :func:`index`, sorted by ``url_key``."""
    key, reader, found = url_key(url), Reader(folder), []
    keys = [entry["url_key"] for entry in directory]
    at = bisect_right(keys, key) - 1
    while at > 0 and keys[at] == key:  # the captures of one address may begin in an earlier block
        at -= 1
    lines = []
    for entry in directory[max(at, 0) :]:
        if entry["url_key"] > key:
            break
        lines += [line for line in _block(reader, entry) if line["url_key"] == key]
    for line in lines:
        found.append(parse(zlib.decompress(reader.read(line["file"], line["offset"], line["length"]), 31)))
    reader.close()
    return [capture for capture in found if address(capture[0]["WARC-Target-URI"]) == address(url)]


def read_all(directory: DataFrame, folder: str) -> DataFrame:
    """Read every record back through the index: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``. Payloads of responses are hashed anew; revisits give those of the record they refer to."""
    kinds = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, archives = Reader(folder), Reader(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                out = []
                for line in sorted(_block(blocks, entry), key=lambda line: (line["file"], line["offset"])):
                    fields, http, body = parse(zlib.decompress(archives.read(line["file"], line["offset"], line["length"]), 31))
                    refers = fields.get("WARC-Refers-To")
                    out.append(
                        {
                            "page_id": line["page_id"],
                            "payload_bytes": int(http["Content-Length"]) if refers else len(body),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if refers else hashlib.sha256(body).hexdigest(),
                            "record_type": fields["WARC-Type"],
                            "refers_to": int(refers.removeprefix("<urn:page:").removesuffix(">")) if refers else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(out, schema)
        blocks.close(), archives.close()

    # A row stands for a block of many records, so rows are dealt out rather than read in large splits.
    return directory.repartition(int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(tasks, kinds)


def archive(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write all pages to archives with an index, by default below the shared folder, and read every record back."""
    folder = folder or fresh_output_dir(pages.sparkSession, "archives")
    return read_all(index(write(pages, folder), folder), folder)

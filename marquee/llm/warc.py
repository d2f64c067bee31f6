"""Web archives (WARC 1.1): write pages, index every record, read ranges back.

Each task writes one gzip archive with one member a record, so that a record
can be read by its byte range alone. The index comes first: offset, length,
URL and digest of every record are known before anything is read, and reads of
neighbouring records become one.

A payload that several pages share is stored once; the other pages get a
revisit record, which refers to it and keeps only the HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch

INDEX = ("page_id long, url string, file string, offset long, length long, payload_digest string, "
         "record_type string, refers_to long")
_URI_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, as Spark names it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields), f"Content-Length: {len(block)}", "", ""]
    member = zlib.compressobj(1, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + member.flush()


def _page_record(page: dict, date: str) -> bytes:
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page['page_id']}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if page["url"] is not None:
        fields.append(("WARC-Target-URI", quote(page["url"], safe=_URI_CHARACTERS)))
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{page['refers_to']}>")]
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record(fields, header.encode() + (b"" if revisit else payload))


def write_archives(pages: DataFrame, folder: str, scratch: Scratch, min_revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for every page (page_id, url, html) and return the index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest page_id holds the payload and the others revisit it. A
    null html is an empty payload; a null url leaves the target out.

    A task that runs again writes a file of another name. The index lists only
    the files of tasks that finished, so what a lost task left is never read.
    """
    pages = (pages.select("page_id", "url", "html")
             .withColumn("_payload", F.coalesce("html", F.lit("")).cast("binary"))
             .withColumn("payload_digest", F.sha1("_payload"))
             .withColumn("_size", F.octet_length("_payload")).drop("_payload"))
    shared = (pages.where(F.col("_size") >= min_revisit_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("_first"), F.count("*").alias("_copies"))
              .where("_copies > 1").drop("_copies"))
    marked = (pages.join(scratch.save(shared, "shared_payloads"), "payload_digest", "left")
              .withColumn("refers_to", F.when(F.col("_first") != F.col("page_id"), F.col("_first"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name, out, at = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                    at = out.write(_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
                                            ("WARC-Date", date), ("Content-Type", "application/warc-fields")],
                                           b"format: WARC File Format 1.1\r\n"))
                record = _page_record(page, date)
                out.write(record)
                kind = "response" if page["refers_to"] is None else "revisit"
                rows.append({"page_id": page["page_id"], "url": page["url"], "file": f"{folder}/{name}", "offset": at,
                             "length": len(record), "payload_digest": page["payload_digest"],
                             "record_type": kind, "refers_to": page["refers_to"]})
                at += len(record)
            yield pa.RecordBatch.from_pylist(rows, batch_schema)
        if out is not None:
            out.close()

    batch_schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("file", pa.string()),
                              ("offset", pa.int64()), ("length", pa.int64()), ("payload_digest", pa.string()),
                              ("record_type", pa.string()), ("refers_to", pa.int64())])
    index = marked.select("page_id", "url", "html", "payload_digest", "refers_to").mapInArrow(write, INDEX)
    return scratch.save(index, "index")


def _parse(record: bytes) -> dict:
    """Fields of one page record; a stored payload must have the digest that its record names."""
    head, _, block = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged archive record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "html": payload.decode() if stored else None}


def read_records(index: DataFrame, with_html: bool = True, max_gap: int = 1 << 16,
                 max_read: int = 1 << 23, bytes_per_task: int = 1 << 24) -> DataFrame:
    """Read the records of any rows of an index.

    The rows are sorted by file and offset. Records less than ``max_gap``
    bytes apart are read together, up to ``max_read`` bytes at once. The index
    is small beside the records, so the number of tasks follows the size of the
    records, about ``bytes_per_task`` each. ``html`` is null for revisits;
    ``refers_to`` names the page that holds theirs.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows, at = batch.to_pylist(), 0
            while at < len(rows):
                first, end = rows[at], at + 1
                stop = first["offset"] + first["length"]
                while (end < len(rows) and rows[end]["file"] == first["file"] and rows[end]["offset"] - stop <= max_gap
                       and rows[end]["offset"] + rows[end]["length"] - first["offset"] <= max_read):
                    stop = max(stop, rows[end]["offset"] + rows[end]["length"])
                    end += 1
                if first["file"] != name:
                    name = first["file"]
                    store, path = _open(name)
                    source = store.open_input_file(path)
                source.seek(first["offset"])
                data = source.read(stop - first["offset"])
                found = []
                for row in rows[at:end]:
                    start = row["offset"] - first["offset"]
                    found.append(_parse(data[start:start + row["length"]]))
                yield pa.RecordBatch.from_pylist(found, schema)
                at = end

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), *[("html", pa.string())] * with_html])
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // bytes_per_task
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, columns + ", html string" * with_html))


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive every page in the shared folder and return what the archives hold, without the html."""
    scratch = Scratch(pages.sparkSession, "archives")
    return read_records(write_archives(pages, f"{scratch.root}/warc", scratch), with_html=False)

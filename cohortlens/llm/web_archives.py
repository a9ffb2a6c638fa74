"""Store web pages in WARC archives and read chosen records back through an index.

Every record is a gzip member of its own, as is usual for WARC files, so it can be read alone.  While
archives are written, a table lists where each record lies.  Readers choose records from this index
first, sort them by place, and fetch neighbours with one read.

Pages with the same payload are stored once: the others are ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import numbered
from cohortlens.plans.io import read_back, write_table

MIN_SHARED = 1000  # bytes of a payload that is stored once
SALTS = 32  # parts of a group of equal payloads
ARCHIVE_BYTES = 1 << 30  # after which a task begins a new archive
BLOCK_BYTES = 1 << 26  # of an archive that one task reads
MAX_GAP = 1 << 16  # bytes between two records that are read over rather than skipped
MAX_READ = 1 << 23

INDEX = "path string, offset long, length long, url string, digest string, record_type string, page_id long"
RECORD = "page_id long, url string, record_type string, refers_to long, digest string, payload_bytes long, payload binary"

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder's address, local paths and ``file:/`` ones included."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _record_name(page_id: int | None, row_id: int) -> str:
    return f"<urn:page:{row_id}:{'' if page_id is None else page_id}>"


def _page_of(name: str) -> int | None:
    page = name.rstrip(">").rpartition(":")[2]
    return int(page) if page else None


def make_record(row: dict, date: str) -> tuple[bytes, str]:
    """The bytes of a page's WARC record, compressed, and its digest."""
    payload = row["html"] or b""
    sha1 = hashlib.sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    url = re.sub(rb"[^\x21-\x7e]", lambda c: b"%%%02X" % c[0][0], row["url"] or b"about:blank")
    revisit = row["first_row"] is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(row["page_id"], row["row_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url.decode(),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1.digest()).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_name(row["first_page"], row["first_row"])}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush(), sha1.hexdigest()


def parse_record(packed: bytes) -> tuple:
    """A record's fields as in ``RECORD``; a revisit has no payload, but its size and digest."""
    head, _, rest = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind, page = fields["WARC-Type"], _page_of(fields["WARC-Record-ID"])
    if kind == "revisit":
        return page, fields["WARC-Target-URI"], kind, _page_of(fields["WARC-Refers-To"]), digest, size, None
    if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return page, fields["WARC-Target-URI"], kind, None, digest, size, payload


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``first_page, first_row`` of the page that holds the payload, null where the page itself does.

    Only digests are grouped, and groups are matched in ``SALTS`` parts, so a payload that many pages
    share stays spread over tasks; pages then move once, by row.
    """
    payloads = pages.where(F.octet_length("html") >= MIN_SHARED).select("row_id", "page_id", F.sha1("html").alias("digest"))
    last = F.max(F.struct(F.col("page_id").alias("first_page"), F.col("row_id").alias("first_row"))).alias("last")
    shared = payloads.groupBy("digest").agg(last, F.count("*").alias("n")).where("n > 1")
    parts = shared.select("digest", "last.*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    revisits = (
        payloads.withColumn("salt", F.pmod(F.xxhash64("row_id"), F.lit(SALTS)).cast("int"))
        .join(parts, ["digest", "salt"]).where("row_id <> first_row").select("row_id", "first_page", "first_row")
    )
    return pages.join(revisits, "row_id", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page below ``folder`` and return the index of all records.

    ``pages`` has ``page_id, url, html``; null html is an empty payload and a missing address becomes
    ``about:blank``.  Of pages with equal payloads of ``MIN_SHARED`` bytes or more, the one with the
    largest id holds it.  Rows that repeat an id or have none are pages of their own.  An empty table
    gives an empty index.  Every attempt of a task writes archives of its own and the index lists only
    those of attempts that ended, so lost executors leave unused files at worst.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, path = open_folder(folder)
    store.create_dir(f"{path}/archives")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        out = name = None
        for batch in batches:
            plain = [c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in batch.columns]
            rows = []
            for row in pa.RecordBatch.from_arrays(plain, names=batch.schema.names).to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"archives/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                record, digest = make_record(row, date)
                kind = "response" if row["first_row"] is None else "revisit"
                rows.append((name, out.tell(), len(record), row["url"], digest, kind, row["page_id"]))
                out.write(record)
            if rows:
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[f.split()[0] for f in INDEX.split(", ")]
                )
        if out is not None:
            out.close()

    given = pages.select(F.col("page_id").cast("long").alias("doc_id"), "url", "html")
    rows = with_first_copies(numbered(given).withColumnRenamed("doc_id", "page_id"))
    index = rows.select("row_id", "page_id", "url", "html", "first_page", "first_row").mapInArrow(run, INDEX)
    write_table(index, f"{folder}/index")
    return read_back(pages.sparkSession, f"{folder}/index", index)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index name, with columns as in ``RECORD``.

    Rows are dealt by blocks of archives and sorted by place; records that lie close together are
    fetched with one read.  Payloads are checked against their digests.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for ranges in coalesced(zip(*(c.to_pylist() for c in batch.columns))):
                path, first, _ = ranges[0]
                with store.open_input_file(f"{root}/{path}") as archive:
                    read = archive.read_at(ranges[-1][1] + ranges[-1][2] - first, first)
                found = zip(*(parse_record(read[at - first : at - first + length]) for _, at, length in ranges))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(found, kinds)], names=[f.split()[0] for f in RECORD.split(", ")]
                )

    block = F.expr(f"offset div {BLOCK_BYTES}")
    placed = index.select("path", "offset", "length").repartition("path", block).sortWithinPartitions("path", "offset")
    return placed.mapInArrow(run, RECORD)


def coalesced(places: Iterator[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted places (path, offset, length) in groups that one read each covers."""
    group: list[tuple[str, int, int]] = []
    for place in places:
        path, offset, length = place
        if group:
            end = group[-1][1] + group[-1][2]
            if path != group[0][0] or offset - end > MAX_GAP or offset + length - group[0][1] > MAX_READ:
                yield group
                group = []
        group.append(place)
    if group:
        yield group

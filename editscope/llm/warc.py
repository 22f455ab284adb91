"""Web pages in WARC archives with an index, so that any selection of records is read by byte ranges.

Each task writes archives of its own, one gzip member per record, and passes
on one index row per record; Spark commits these rows as a table.  Readers
trust only the index: archives of a task that was lost or repeated have names
of their own that no committed row mentions.

The archive folder is opened through ``pyarrow.fs`` on the executors (a shared
mount, HDFS, S3 or GCS); tables are read and written by Spark.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Equal payloads from this size on are stored once; the other records revisit them.
MIN_REVISIT_BYTES = 1000
#: A task begins a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Neighbouring records are read together if at most GAP bytes lie between them, up to RANGE bytes at once.
GAP_BYTES, RANGE_BYTES = 64 << 10, 8 << 20
#: Stretch of an archive whose selected records one group of rows covers.
STRETCH_BYTES = 64 << 20
#: Groups into which the ids of equal payloads are dealt before the largest id is found.
ID_GROUPS = 1024

INDEX_SCHEMA = "page_id bigint, url string, payload_digest string, archive string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = re.compile(r"<urn:page:(-?\d+)>")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages whose payload a page with a larger id holds too: ``page_id, payload_digest, refers_to``.

    ``pages`` has ``page_id`` and ``html``.  Ids of equal payloads are gathered in
    groups, and only the groups' largest ids are compared, so a payload that a
    third of all pages share stays spread over many tasks.
    """
    members = pages.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_bytes)).select(
        "page_id", F.sha1("html").alias("payload_digest"), F.pmod(F.xxhash64("page_id"), F.lit(ID_GROUPS)).alias("part")
    )
    groups = members.groupBy("payload_digest", "part").agg(F.collect_set("page_id").alias("ids"))
    largest = F.max(F.array_max("ids")).over(Window.partitionBy("payload_digest"))
    return (
        groups.withColumn("refers_to", largest)
        .select(F.explode("ids").alias("page_id"), "payload_digest", "refers_to").where("page_id < refers_to")
    )


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record as a gzip member, and the hexadecimal SHA-1 of its payload."""
    digest = hashlib.sha1(payload)
    own = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{own}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}", "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:  # line ends in an address would end its header line
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f%]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + payload if refers_to is None else answer
    text = "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush(), digest.hexdigest()


def parse_record(member: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` of one record; a payload that doesn't fit its digest is an error."""
    data = zlib.decompress(member, 31)
    end = data.index(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in data[:end].decode().split("\r\n")[1:])
    block = data[end + 4 : end + 4 + int(head["Content-Length"])]
    answer, payload = block.split(b"\r\n\r\n", 1)
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
    response, size = head["WARC-Type"] == "response", int(re.search(rb"Content-Length: (\d+)", answer)[1])
    if response and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    own, other, url = _ID.match(head["WARC-Record-ID"]), _ID.match(head.get("WARC-Refers-To", "")), head.get("WARC-Target-URI")
    return {
        "page_id": int(own[1]) if own else None,
        "url": None if url is None else re.sub("%([01][0-9A-F]|7F|25)", lambda c: chr(int(c[1], 16)), url),
        "record_type": head["WARC-Type"], "refers_to": int(other[1]) if other else None,
        "payload_bytes": size, "payload_digest": digest.hex(), "payload": payload if response else None,
    }


def write_archives(
    spark: SparkSession, table: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write every page to WARC archives below ``folder`` and return their stored index (``INDEX_SCHEMA``).

    Of equal payloads of at least ``min_revisit_bytes`` the page with the
    largest id is stored whole, and the others become revisits of it.  A null
    payload is an empty one.  Rows with a null id are stored whole and read back
    without an id; rows that repeat an id are archived one by one.  An empty
    table gives an empty index.
    """
    pages = table.select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    )
    known = pages.withColumn("payload_digest", F.sha1("html")).join(revisits(pages, min_revisit_bytes), ["page_id", "payload_digest"], "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(f"{folder}/archives")
        out = name = None
        try:
            for batch in batches:
                rows = []
                for i in range(batch.num_rows):
                    page_id, url, html, refers_to = (batch[c][i].as_py() for c in ("page_id", "url", "html", "refers_to"))
                    if out is None or out.tell() > ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        store.create_dir(root)
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    member, digest = record(page_id, url, html.encode(), refers_to, date)
                    rows.append((page_id, url, digest, name, out.tell(), len(member)))
                    out.write(member)
                if rows:
                    yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=_INDEX_ARROW.names), _INDEX_ARROW, preserve_index=False)
        finally:
            if out is not None:
                out.close()

    known.select("page_id", "url", "html", "refers_to").mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


_INDEX_ARROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("archive", pa.string()),
    ("offset", pa.int64()), ("length", pa.int64()),
])


def ranges(rows: pd.DataFrame) -> list[pd.DataFrame]:
    """Cut index rows, sorted by archive and offset, into runs that are read at once."""
    runs, first = [], 0
    archive, offset, end = rows["archive"].to_numpy(), rows["offset"].to_numpy(), (rows["offset"] + rows["length"]).to_numpy()
    for i in range(1, len(rows) + 1):
        if i == len(rows) or archive[i] != archive[first] or offset[i] - end[i - 1] > GAP_BYTES or end[i] - offset[first] > RANGE_BYTES:
            runs.append(rows.iloc[first:i])
            first = i
    return runs


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` rows name, as ``RECORD_SCHEMA``; any selection of the stored index will do.

    Rows are sorted by archive and offset, and neighbouring records are fetched
    by one read.  A revisit has no payload of its own, but the size and digest
    of the one it refers to.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_folder(f"{folder}/archives")
        for frame in frames:
            for run in ranges(frame) if len(frame) else []:
                start = int(run["offset"].iloc[0])
                with store.open_input_file(f"{root}/{run['archive'].iloc[0]}") as archive:
                    data = archive.read_at(int(run["offset"].iloc[-1] + run["length"].iloc[-1]) - start, start)
                found = [parse_record(data[o - start : o - start + n]) for o, n in zip(run["offset"], run["length"])]
                if not payloads:
                    found = [r | {"payload": None} for r in found]
                out = pd.DataFrame(found)
                yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    wanted = index.select("archive", "offset", "length").withColumn("stretch", F.floor(F.col("offset") / STRETCH_BYTES))
    return (
        wanted.repartition("archive", "stretch").sortWithinPartitions("archive", "offset").drop("stretch").mapInPandas(read, RECORD_SCHEMA)
    )

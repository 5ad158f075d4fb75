"""WARC archives of web pages: written with an index, read back by byte ranges.

Each task appends its records to an archive on shared storage and returns one
index row per record: where it starts, how long it is, its URL and the digest of
its payload.  A page whose payload another page already has is stored as a
revisit of that page.  To read records, the index is sorted by archive and
offset, and neighbouring records are fetched in one read.

Archives are reached through :mod:`pyarrow.fs`, which opens the same URIs as
Spark (``file``, ``hdfs``, ``s3``, ``gs``).
"""

import base64
import gzip
import hashlib
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import saved

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 64 << 20
BREAK = b"\r\n"

INDEX = "page_id {id}, url string, payload_digest string, refers_to {id}, archive string, offset long, length long"
RECORDS = "page_id {id}, url string, record_type string, refers_to {id}, payload_bytes long, payload_digest string, payload binary"


def _number(value) -> bytes:
    return b"" if value is None else str(value).encode()


def _record_id(page_id) -> bytes:
    """The same for every record of a page, so that revisits can name the original."""
    return b"<urn:uuid:" + str(uuid.uuid5(uuid.NAMESPACE_URL, f"urn:page:{page_id}")).encode() + b">"


def _target(page_id, url: str | None) -> bytes:
    return (" ".join((url or "").split()) or f"urn:page:{page_id}").encode()


def warc_record(page_id, url: str | None, payload: bytes, digest: str, date: str, refers_to=None) -> bytes:
    """One gzip member holding an HTTP response record, or a revisit with the HTTP head alone."""
    revisit = refers_to is not None
    http = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: " + _number(len(payload)), b"", b""]
    block = BREAK.join(http) + (b"" if revisit else payload)
    headers = [
        b"WARC/1.1",
        b"WARC-Type: " + (b"revisit" if revisit else b"response"),
        b"WARC-Record-ID: " + _record_id(page_id),
        b"WARC-Date: " + date.encode(),
        b"WARC-Target-URI: " + _target(page_id, url),
        b"WARC-Payload-Digest: sha1:" + digest.encode(),
        b"Content-Type: application/http; msgtype=response",
        b"Content-Length: " + _number(len(block)),
        b"Page-Id: " + _number(page_id),
    ]
    if revisit:
        headers += [
            b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            b"WARC-Refers-To: " + _record_id(refers_to),
            b"Refers-To-Page: " + _number(refers_to),
        ]
    return gzip.compress(BREAK.join([*headers, b"", block, b"", b""]), 1, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in head.split(BREAK)[1:])


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = gzip.decompress(data).partition(BREAK * 2)
    headers = _fields(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(BREAK * 2)
    return headers, _fields(http), payload


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write every page into archives under ``folder`` and return the stored index.

    Of pages with equal payloads the one with the largest id is a response and
    the others revisit it; repeated rows of that page are responses too.  A
    NULL page is empty, and one without a URL gets ``urn:page:<id>`` as its own.  Archives left by a failed task are in no index row.
    """
    kind = pages.schema[id].dataType.simpleString()
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    same = rows.groupBy(F.sha1("html").alias("sha1")).agg(F.max("id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(saved(same, "page-copies"), F.sha1("html") == F.col("sha1"), "left")
    rows = rows.select("id", "url", F.when(F.col("id") != F.col("latest"), F.col("latest")).alias("latest"), F.col("html").cast("binary"))

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for page_id, address, latest, payload in zip(*(column.to_pylist() for column in batch.columns)):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    data = warc_record(page_id, address, payload, digest, date, latest)
                    out.write(data)
                    index.append((page_id, address, digest, latest, name, offset, len(data)))
                    offset += len(data)
                if index:
                    yield _columns(index, batch.schema.field(0).type, "page_id url payload_digest refers_to archive offset length".split(), [pa.string(), pa.string(), None, pa.string(), pa.int64(), pa.int64()])
        finally:
            if out is not None:
                out.close()

    return saved(rows.mapInArrow(write, INDEX.format(id=kind)), "warc-index")


def _columns(rows: list[tuple], id_type: pa.DataType, names: list[str], types: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind or id_type) for values, kind in zip(zip(*rows), [id_type, *types])], names=names)


def read_archives(index: DataFrame, folder: str, keep_payload: bool = True) -> DataFrame:
    """Read the records of ``index`` (all of a stored index, or a selection).

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for revisits, whose own ``payload`` is NULL; the URL of a page that had none is NULL.  A response whose payload does
    not match its digest raises an error.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    # The index rows are small, so tasks are dealt by the bytes they will fetch and not by the size of their rows.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    spots = index.select("page_id", "archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")

    def read(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns)))
            for group in byte_ranges([row[1:] for row in rows]):
                archive, first = rows[group[0]][1], rows[group[0]][2]
                with store.open_input_file(f"{root}/{archive}") as file:
                    block = file.read_at(rows[group[-1]][2] + rows[group[-1]][3] - first, first)
                found = [_parsed(rows[i][0], block[rows[i][2] - first : rows[i][2] - first + rows[i][3]], keep_payload) for i in group]
                yield _columns(found, batch.schema.field(0).type, "page_id url record_type refers_to payload_bytes payload_digest payload".split(), [pa.string(), pa.string(), None, pa.int64(), pa.string(), pa.binary()])

    return spots.mapInArrow(read, RECORDS.format(id=kind))


def byte_ranges(spots: list[tuple[str, int, int]]) -> list[list[int]]:
    """Positions of sorted (archive, offset, length) spots, grouped into single reads."""
    groups: list[list[int]] = []
    for i, (archive, offset, length) in enumerate(spots):
        if groups:
            first, last = spots[groups[-1][0]], spots[groups[-1][-1]]
            if archive == last[0] and offset - last[1] - last[2] <= GAP_BYTES and offset + length - first[1] <= READ_BYTES:
                groups[-1].append(i)
                continue
        groups.append([i])
    return groups


def _parsed(page_id, data: bytes, keep_payload: bool) -> tuple:
    headers, http, payload = read_record(data)
    digest, revisit = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of page {page_id} does not match its digest")
    refers_to = type(page_id)(headers["Refers-To-Page"]) if revisit else None
    url = headers["WARC-Target-URI"] if headers["WARC-Target-URI"] != f"urn:page:{page_id}" else None
    return page_id, url, headers["WARC-Type"], refers_to, int(http["Content-Length"]), digest, payload if keep_payload and not revisit else None

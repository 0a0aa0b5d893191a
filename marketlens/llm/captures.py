"""Web archives in WARC form with a two-level capture index.

Captures are sorted by a key with the host reversed (``org,example)/path``), so the pages of a
site lie together. The sorted lines are written in compressed blocks, and each index file has a
sparse directory with the first key of every block. A lookup searches the files' key ranges, then
the directory of the file, and reads only the blocks that can hold the key; records are then read
from the archives by offset.
"""

from __future__ import annotations

import json
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.store import create_file, open_file, shared_folder
from marketlens.operators.frames import materialize
from marketlens.sources.tables import read_table

BLOCK_LINES = 1000
READ_TOGETHER = 64 << 20  # bytes of an archive that one task reads
CAPTURE = "url_key string, page_id long, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of an address: host labels reversed, then path and query; the fragment goes."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url or ""
    labels = ",".join(reversed(host.split(".")))
    return f"{labels}{f':{port}' if port else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}"


def zipped(data: bytes) -> bytes:
    """One gzip member."""
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit without payload if ``refers_to`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from an unpacked record; sizes and digests are of the full payload."""
    from hashlib import sha1

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page, refers_to = (warc.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = warc["WARC-Type"] == "revisit"
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of page {page} is damaged")
    return (int(page) if page else None, warc.get("WARC-Target-URI"), warc["WARC-Type"], int(refers_to) if refers_to else None,
            int(fields(http)["Content-Length"]), digest, None if revisit else payload)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``); returns the captures.

    The payload is the html in UTF-8 (null: empty). Of records with equal payloads of at least
    ``min_bytes`` the one with the smallest ``page_id`` is the response and the others are
    revisits of it; rows that repeat that id are responses too. Every task writes a file of its
    own, so one that runs again leaves the captures of its last run valid.
    """
    import datetime as dt

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    facts = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    facts = facts.withColumn("digest", F.sha1("payload"))
    repeated = (facts.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    dealt = facts.join(repeated, "digest", "left").withColumn("refers_to", F.expr("if(page_id <=> first, null, first)"))

    def write(batches) -> Iterator:
        import uuid

        import pyarrow as pa

        path, at, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                rows = []
                for page_id, url, payload, digest, refers_to in zip(*[batch.column(c).to_pylist() for c in
                                                                      ("page_id", "url", "payload", "digest", "refers_to")]):
                    data = zipped(record(page_id, url, payload, b32encode(bytes.fromhex(digest)).decode(), refers_to, date))
                    out = out or create_file(path)
                    out.write(data)
                    rows.append((url_key(url), page_id, path, at, len(data)))
                    at += len(data)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], names=["url_key", "page_id", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    return dealt.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, CAPTURE)


@dataclass
class CaptureIndex:
    """First and last key of each index file, in key order. There are as many files as tasks wrote them."""

    first: list[str]
    last: list[str]
    files: list[str]


def build_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort the captures into index files of compressed blocks, each with its block directory."""
    def write(batches) -> Iterator:
        import uuid

        import pyarrow as pa

        path, directory, waiting, at, last = f"{folder}/{uuid.uuid4().hex}.cdx.gz", [], [], 0, None
        out = None

        def block(rows: list) -> None:
            nonlocal out, at
            out = out or create_file(path)
            data = zipped("\n".join(map(json.dumps, rows)).encode())
            directory.append((rows[0][0], at, len(data)))
            out.write(data)
            at += len(data)

        for batch in batches:
            waiting += list(zip(*[c.to_pylist() for c in batch.columns]))
            while len(waiting) >= BLOCK_LINES:
                block(waiting[:BLOCK_LINES])
                last, waiting = waiting[BLOCK_LINES - 1][0], waiting[BLOCK_LINES:]
        if waiting:
            block(waiting)
            last = waiting[-1][0]
        if out:
            out.close()
            with create_file(f"{path}.directory") as f:
                f.write(zipped(json.dumps(directory).encode()))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (directory[0][0], last, path)], names=["first", "last", "file"])

    order = ["url_key", "page_id", "file", "offset"]
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (materialize(captures).repartitionByRange(parts, *order).sortWithinPartitions(*order)
            .mapInArrow(write, "first string, last string, file string").collect())
    rows.sort(key=lambda r: (r["first"].encode(), r["last"].encode()))
    return CaptureIndex(*[[r[c] for r in rows] for c in ("first", "last", "file")])


def look_up(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """All captures of the addresses in column ``url``; each address is looked up once."""
    first, last, files = ([x.encode() for x in index.first], [x.encode() for x in index.last], index.files)

    def route(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            keys = {url_key(url) for url in batch.column("url").to_pylist()}
            found = [(files[i], key) for key in keys for i in range(bisect_left(last, key.encode()), bisect_right(first, key.encode()))]
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.string()), pa.array([k for _, k in found], pa.string())],
                                             names=["index_file", "url_key"])

    def search(batches) -> Iterator:
        import pyarrow as pa

        path, directory, source, held = None, [], None, (None, [])
        for batch in batches:
            rows = []
            for file, key in zip(batch.column("index_file").to_pylist(), batch.column("url_key").to_pylist()):
                if file != path:
                    path, source, held = file, open_file(file), (None, [])
                    with open_file(f"{file}.directory") as f:
                        directory = json.loads(zlib.decompress(f.read(), 31))
                    starts = [x[0].encode() for x in directory]
                wanted = key.encode()
                for i in range(max(bisect_left(starts, wanted) - 1, 0), bisect_right(starts, wanted)):
                    if held[0] != i:
                        source.seek(directory[i][1])
                        held = i, [json.loads(x) for x in zlib.decompress(source.read(directory[i][2]), 31).decode().split("\n")]
                    lines = held[1]
                    rows += lines[bisect_left(lines, wanted, key=lambda x: x[0].encode()):bisect_right(lines, wanted, key=lambda x: x[0].encode())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((
                pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))], names=["url_key", "page_id", "file", "offset", "length"])

    routed = urls.select("url").mapInArrow(route, "index_file string, url_key string").distinct()
    return routed.repartition("index_file").sortWithinPartitions("index_file", "url_key").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """The archived records of captures, read by offset in file order (columns of ``RECORD``)."""
    def read(batches) -> Iterator:
        import pyarrow as pa

        path, source = None, None
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        names = [x.split()[0] for x in RECORD.split(", ")]
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(start, 500), []
                for file, offset, length in zip(*[batch.column(c).to_pylist() for c in ("file", "offset", "length")]):
                    if file != path:
                        path, source = file, open_file(file)
                    source.seek(offset)
                    rows.append(parse_record(zlib.decompress(source.read(length), 31)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    part = F.floor(F.col("offset") / READ_TOGETHER)
    return (captures.select("file", "offset", "length").repartition("file", part)
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORD))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of a data folder, index the archives and read all records back by address."""
    pages, folder = read_table(spark, data_dir, "pages"), shared_folder(spark, "archives")
    index = build_index(write_archives(pages, folder), f"{folder}/index")
    return read_records(look_up(index, pages)).drop("payload", "url")

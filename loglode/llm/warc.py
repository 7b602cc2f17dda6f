"""Web archives (WARC 1.1) as a Spark data source, for reading and for writing.

The driver plans partitions from file sizes.  A reader looks at a record's
headers first, applies the filters that Spark pushes down, and unpacks the
payload only of records that pass and only if it is asked for.  Archives
written here store each record's packed length in its gzip header, so skipped
records are jumped over; others are unpacked to find their end.

Python opens the files itself, so archives must lie in a store that pyarrow
knows (a shared folder, HDFS with libhdfs, or an object store).
"""

from __future__ import annotations

import io
import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from loglode.llm.common import stored
from loglode.session import scratch_path

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
#: Columns and the headers that hold them.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "Payload-Length"}
#: Writers start a new file beyond this size, readers take about as much in one task.
FILE_BYTES = 128 << 20
#: Payload bytes in one batch handed to Spark.
BATCH_BYTES = 8 << 20
_MANIFEST = "_written"
_BREAK = b"\r\n\r\n"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path in it for a path or address."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path) if ":/" in path else fs.FileSystem.from_uri(os.path.abspath(path))


def pack(headers: dict[str, str], payload: bytes | None) -> bytes:
    """One record as a gzip member that carries its own length in an extra field."""
    http = b""
    if headers["WARC-Type"] == "response":
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        headers["Content-Type"] = "application/http; msgtype=response"
    block = http + (payload or b"")
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in headers.items() if v is not None)
    deflate = zlib.compressobj(4, zlib.DEFLATED, -15)
    data = b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _BREAK
    body = deflate.compress(data) + deflate.flush()
    extra = b"SL" + struct.pack("<HQ", 8, 10 + 2 + 12 + len(body) + 8)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if v}


def _stream(file: io.BufferedReader, packed: bool):
    """Bytes of the record at hand, piece by piece, and a function that moves the file to the next one."""
    start = file.tell()
    if not packed:
        return iter(lambda: file.read(1 << 16), b""), lambda size: file.seek(start + size)
    first = file.read(24)
    known = struct.unpack("<Q", first[16:24])[0] if first[3] & 4 and first[12:14] == b"SL" else None
    file.seek(start)
    unpack = zlib.decompressobj(31)

    def pieces():
        while not unpack.eof and (data := file.read(1 << 14)):
            while data and not unpack.eof:
                yield unpack.decompress(data, 1 << 20)
                data = unpack.unconsumed_tail

    def leave(_):
        if known:
            file.seek(start + known)
            return
        while not unpack.eof and (data := unpack.unconsumed_tail or file.read(1 << 14)):
            unpack.decompress(data, 1 << 20)
        file.seek(-len(unpack.unused_data), io.SEEK_CUR)

    return pieces(), leave


def read_records(file: io.BufferedReader, packed: bool, wanted=lambda row: True, payloads: bool = True) -> Iterator[dict]:
    """Records as rows of the source's schema; a payload is unpacked only if the headers pass ``wanted``."""
    while file.peek(1):
        pieces, leave = _stream(file, packed)
        data = b""
        for piece in pieces:
            data += piece
            if _BREAK in data:
                break
        head, _, rest = data.partition(_BREAK)
        headers = _headers(head.lstrip(b"\r\n"))
        size = int(headers.get("content-length", 0))
        row = {c: headers.get(h.lower()) for c, h in HEADERS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c] and row[c].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha256:")
        row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
        row["payload"] = None
        if wanted(row):
            if payloads and row["record_type"] != "revisit":
                parts, have = [rest], len(rest)
                while have < size and (piece := next(pieces, b"")):
                    parts.append(piece)
                    have += len(piece)
                block = b"".join(parts)[:size]
                http = headers.get("content-type", "").startswith("application/http")
                row["payload"] = block.partition(_BREAK)[2] if http else block
                if row["payload_bytes"] is None:
                    row["payload_bytes"] = len(row["payload"])
            yield row
        leave(len(head) + len(_BREAK) + size + len(_BREAK))


_TESTS = {
    ds.EqualTo: lambda v, f: v == f.value, ds.In: lambda v, f: v in f.value, ds.IsNotNull: lambda v, f: v is not None,
    ds.IsNull: lambda v, f: v is None, ds.StringStartsWith: lambda v, f: v is not None and v.startswith(f.value),
}


class _Files(ds.InputPartition):
    def __init__(self, files: list[str]):
        self.files = files


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema, options):
        self.schema, self.path = schema, options["path"]
        self.payloads = str(options.get("payload", "true")).lower() != "false"
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters):
        for f in filters:
            if type(f) in _TESTS and len(f.attribute) == 1 and f.attribute[0] in HEADERS and f.attribute[0] != "payload_bytes":
                self.filters.append(f)
            else:
                yield f

    def partitions(self):
        store, root = open_store(self.path)
        found = store.get_file_info(root)
        files = [found]
        if found.type == fs.FileType.Directory:
            files = [f for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.path.endswith((".warc", ".warc.gz"))]
            lists = [f.path for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith(_MANIFEST)]
            committed = set()
            for path in lists:
                with store.open_input_stream(path) as f:
                    committed.update(json.loads(f.read()))
            files = [f for f in files if f.base_name in committed] if lists else files
        out, held = [], FILE_BYTES
        for f in sorted(files, key=lambda x: x.path):
            if held + f.size > FILE_BYTES:
                out.append([])
                held = 0
            out[-1].append(f.path)
            held += f.size
        return [_Files(x) for x in out] or [_Files([])]

    def read(self, partition):
        store, _ = open_store(self.path)
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string())
                            for c in self.schema.names])
        rows, held = [], 0
        wanted = lambda row: all(_TESTS[type(f)](row[f.attribute[0]], f) for f in self.filters)
        for path in partition.files:
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
                for row in read_records(file, path.endswith(".gz"), wanted, self.payloads):
                    rows.append(row)
                    held += 200 + len(row["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class _Written(ds.WriterCommitMessage):
    def __init__(self, files: list[str]):
        self.files = files


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes files under new names; they count once the driver has listed them, so retried tasks leave no duplicates."""

    def __init__(self, options):
        self.path = options["path"]

    def write(self, iterator):
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        files, file, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or size > FILE_BYTES:
                    if file:
                        file.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    file, size = store.open_output_stream(f"{root}/{files[-1]}", compression=None), 0
                headers = {HEADERS[c]: row.get(c) for c in HEADERS}
                for c in ("record_id", "refers_to"):
                    headers[HEADERS[c]] = row.get(c) and f"<{row[c]}>"
                headers["WARC-Payload-Digest"] = row.get("payload_digest") and f"sha256:{row['payload_digest']}"
                if row.get("record_type") == "revisit":
                    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                size += file.write(data := pack(headers, row.get("payload"))) or len(data)
        if file:
            file.close()
        return _Written(files)

    def commit(self, messages):
        store, root = open_store(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{_MANIFEST}-{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps([x for m in messages if m for x in m.files]).encode())


class WarcSource(ds.DataSource):
    """``spark.read.format("warc").load(path)`` after ``spark.dataSource.register(WarcSource)``.

    Option ``payload=false`` reads headers only.  Set
    ``spark.sql.python.filterPushdown.enabled`` to have filters on header columns pushed down.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(schema, self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to a folder; write to a new one instead of overwriting")
        return WarcWriter(self.options)


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                least_bytes: int = 100) -> None:
    """Archive pages in a folder, beside the archives already there: each distinct payload once, as the response of the smallest page id.

    Other pages with an equal payload of at least ``least_bytes`` become revisit records that refer to it;
    rows that repeat the smallest id are responses too.  A null page has an empty payload.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    body = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), body.alias("payload")) \
        .withColumn("payload_digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    repeated = stored(own.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                      .agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    again = F.coalesce(F.col("original") != F.col("id"), F.lit(False))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c.cast("string"), F.lit("none")))
    (own.join(repeated, "payload_digest", "left").select(
        urn(F.col("id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(again, urn(F.col("original"))).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~again, F.col("payload")).alias("payload")).write.format("warc").mode("append").save(path))


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives under a path, with filters on header columns pushed into the files."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back, and tell how each page was stored."""
    path = scratch_path(spark, "archive")
    write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda c: F.expr(f"try_cast(substring({c}, {len('urn:page:') + 1}) as bigint)")
    is_response = F.col("record_type") == "response"
    return read_archive(spark, path).select(
        number("record_id").alias("page_id"),
        F.when(is_response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))

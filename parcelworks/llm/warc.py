"""Web archives (WARC 1.1) as the Spark format ``warc``.

Reading plans one partition for each archive file. Conditions on the record's
type and other headers are pushed down: a task parses a record's headers
first and steps over the payload of every record that they rule out, or of
all records where payloads aren't asked for. Pages whose payload equals that
of another page are written as revisits, which name the record that holds it.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, IsNull, StringContains, StringEndsWith, StringStartsWith)

from parcelworks.llm.common import store
from parcelworks.llm.record_files import WrittenFile, new_file, open_folder, publish, published

SCHEMA = ("record_id string, record_type string, date string, target_uri string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "date": "warc-date", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_AT_ONCE = 16 << 20
SAME_PAYLOAD_BYTES = 1000


def digest_header(digest: str) -> str:
    """A hexadecimal SHA-1 as archives write it, in base 32."""
    return "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()


def digest_of(header: str | None) -> str | None:
    """A digest header's SHA-1 in lower-case hexadecimal; other kinds of digest as they are."""
    value = header and header.removeprefix("sha1:")
    return base64.b32decode(value).hex() if value and len(value) == 32 else value and value.lower()


def record_bytes(row: dict) -> bytes:
    """One record: WARC headers, then the HTTP response, whose body a revisit leaves out."""
    revisit = row["record_type"] == "revisit"
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    head = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
            "WARC-Target-URI": row["target_uri"] and quote(row["target_uri"], safe=":/?#[]@!$&'()*+,;=%~"),
            "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None, "WARC-Profile": REVISIT_PROFILE if revisit else None,
            "WARC-Payload-Digest": digest_header(row["payload_digest"]), "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(http) + (0 if revisit else len(payload))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"".join((b"WARC/1.1\r\n", lines.encode(), b"\r\n", http, b"" if revisit else payload, b"\r\n\r\n"))


def parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Headers up to the next empty line, by lower-case name."""
    headers: dict[str, str] = {}
    last = None
    while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")):
        if line[0] in " \t" and last:
            headers[last] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[last := name.strip().lower()] = value.strip()
    return headers


def read_records(stream: BinaryIO, keep: Callable[[dict], bool], payloads: bool) -> Iterator[dict]:
    """The records whose headers ``keep`` accepts; other payloads are stepped over undecoded."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no WARC record starts with {line[:40]!r}")
            continue
        headers = parse_headers(stream)
        end = stream.tell() + int(headers["content-length"])
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = digest_of(row["payload_digest"])
        if keep(row):
            length = end - stream.tell()
            if headers.get("content-type", "").replace(" ", "").startswith("application/http"):
                stream.readline()
                http = parse_headers(stream)
                held = end - stream.tell()
                length = int(http.get("content-length", held)) if row["record_type"] == "revisit" else held
            row["payload_length"] = length
            row["payload"] = stream.read(end - stream.tell()) if payloads and row["record_type"] != "revisit" else None
            yield row
        stream.seek(end)


def condition(filter: Filter) -> Callable[[dict], bool] | None:
    """A test of a record's headers that is the same as ``filter``, or None if there is none."""
    column = filter.attribute[0] if len(getattr(filter, "attribute", ())) == 1 else None
    if column not in HEADERS:
        return None
    value = getattr(filter, "value", None)
    tests = {EqualTo: lambda x: x is not None and x == value, EqualNullSafe: lambda x: x == value,
             In: lambda x: x is not None and x in value, IsNull: lambda x: x is None, IsNotNull: lambda x: x is not None,
             StringStartsWith: lambda x: x is not None and x.startswith(value),
             StringEndsWith: lambda x: x is not None and x.endswith(value),
             StringContains: lambda x: x is not None and value in x}
    test = tests.get(type(filter))
    return test and (lambda row: test(row[column]))


class ArchiveFile(InputPartition):
    def __init__(self, name: str):
        self.name = name


class WarcReader(DataSourceReader):
    """One partition for each archive file, with conditions on headers tested before payloads are read."""

    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.pushed = path, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if condition(f):
                self.pushed.append(f)
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        files = published(self.path)
        if files is not None:
            names = [f["name"] for f in files]
        else:
            system, folder = open_folder(self.path)
            found = system.get_file_info(fs.FileSelector(folder, recursive=True))
            names = sorted(f.path[len(folder) + 1:] for f in found if re.search(r"\.warc(\.gz)?$", f.path))
        return [ArchiveFile(n) for n in names] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        tests = [condition(f) for f in self.pushed]
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                            for c in SCHEMA.split(", ")])
        system, folder = open_folder(self.path)
        with system.open_input_file(f"{folder}/{partition.name}") as f:
            stream = gzip.GzipFile(fileobj=f) if partition.name.endswith(".gz") else io.BufferedReader(f, 1 << 20)
            rows, size = [], 0
            for row in read_records(stream, lambda r: all(t(r) for t in tests), self.payloads):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size >= BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes each partition's rows to an archive file, each record compressed on its own if ``compress``."""

    def __init__(self, path: str, compress: bool):
        self.path, self.compress = path, compress

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        system, folder = open_folder(self.path)
        system.create_dir(folder)
        partition, name = new_file(".warc.gz" if self.compress else ".warc")
        n = size = 0
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for start in range(0, len(batch), 100):
                    for row in batch.slice(start, 100).to_pylist():
                        record = record_bytes(row)
                        record = gzip.compress(record, mtime=0) if self.compress else record
                        out.write(record)
                        n, size = n + 1, size + len(record)
        return WrittenFile(name, partition, n, size)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        publish(self.path, messages)

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Files of a failed write stay unlisted, so no reader sees them."""


class Warc(DataSource):
    """The format ``warc``. Options: ``payloads`` (reading, default true) and ``compress`` (writing, default false)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("compress", "false").lower() == "true")


def write_warc(pages: DataFrame, path: str, date: str, key_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               compress: bool = False) -> None:
    """Write one record for each page to archive files in ``path``.

    Of the pages with the same payload of at least ``SAME_PAYLOAD_BYTES``
    bytes, the one with the largest key holds it and the others revisit it.
    Null pages are empty, and rows that repeat the largest key all hold the
    payload. ``date`` is the time of capture, such as 2025-01-31T00:00:00Z.
    """
    spark = pages.sparkSession
    spark.dataSource.register(Warc)
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(key_col).alias("key"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_length": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    copies = store(rows.where(F.col("payload_length") >= SAME_PAYLOAD_BYTES).groupBy("sha1")
                   .agg(F.max("key").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "holder"),
                   "warc-copies").withColumnRenamed("sha1", "same")
    # Small pages get keys of their own, so that they neither match nor gather in one task.
    lookup = F.when(F.col("payload_length") >= SAME_PAYLOAD_BYTES, F.col("sha1")).otherwise(
        F.concat(F.lit("small "), F.coalesce(F.col("key").cast("string"), F.lit(""))))
    revisit = F.col("holder").isNotNull() & ~F.col("key").eqNullSafe(F.col("holder"))

    def urn(key):
        return F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("")))

    (rows.join(copies, lookup == F.col("same"), "left")
     .select(urn(F.col("key")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
             F.lit(date).alias("date"), "target_uri", F.when(revisit, urn(F.col("holder"))).alias("refers_to"),
             F.col("sha1").alias("payload_digest"), "payload_length",
             F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").option("compress", str(compress).lower()).mode("append").save(path))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the archives in ``path``; without ``payloads`` that column is null and nothing is read for it."""
    spark.dataSource.register(Warc)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)

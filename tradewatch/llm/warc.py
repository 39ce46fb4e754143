"""Web archives: writing pages as WARC records, and a data source that reads them.

The writer builds each record as one string and leaves files, commits and
retries to Spark's text writer, whose line separator is the blank line that ends
a record. The reader plans partitions from the archive files, reads headers
first, and skips the payload of records that a filter refuses or whose payload
nobody asked for.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from tradewatch.config import run_folder
from tradewatch.sources.store import stored
from tradewatch.operators.joins import join_summary

CRLF = "\r\n"
RECORD_ID = "urn:page:"
#: Archive files read by one task, in bytes together; a larger file is a task of its own.
PARTITION_BYTES = 128 * 1024 * 1024
BATCH_ROWS, BATCH_BYTES = 5_000, 16 * 1024 * 1024

#: Columns that a header gives directly, and so can be filtered before a payload is read.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, five hexadecimal digits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(page_id: Column, url: Column, html: Column, digest: Column, response: Column, first: Column, date: str) -> Column:
    """One record without the blank line at its end. A revisit keeps the HTTP headers and leaves out the payload."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length(html).cast("string"),
        F.lit(CRLF * 2),
    )
    block = F.octet_length(http) + F.when(response, F.octet_length(html)).otherwise(0)

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))

    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        header("WARC-Type", F.when(response, F.lit("response")).otherwise(F.lit("revisit"))),
        header("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))),
        F.lit(f"WARC-Date: {date}{CRLF}"),
        header("WARC-Target-URI", F.regexp_replace(url, r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(
            ~response,
            F.concat(
                F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}"),
                header("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), first.cast("string"), F.lit(">"))),
            ),
        ).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}Content-Length: "),
        block.cast("string"),
        F.lit(CRLF * 2),
        http,
        F.when(response, html).otherwise(F.lit("")),
    )


def write_warc(pages: DataFrame, path: str, min_payload: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one record for each row of ``pages`` (page_id, url, html) to a new folder.

    Of pages with equal payloads of at least ``min_payload`` bytes, that with
    the largest ``page_id`` becomes a ``response`` with the payload, and the
    others ``revisit`` records that refer to it. Rows that repeat that
    ``page_id`` are all responses, and so are pages without an id unless a page
    with one has their payload. A NULL html is an empty payload, and a NULL url
    leaves the target out. ``date`` is the time of the crawl for all records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), payload_digest(html).alias("digest"))
    repeated = (
        digested.where(F.octet_length("html") >= min_payload)
        .groupBy("digest")
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    marked = join_summary(digested, stored(repeated, "repeated-payloads"), ["digest"], how="left")
    response = F.col("first").isNull() | F.coalesce(F.col("page_id") == F.col("first"), F.lit(False))
    response = response | (F.octet_length("html") < min_payload)
    record = _record(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), response, F.col("first"), date)
    marked.select(record.alias("value")).write.option("lineSep", CRLF * 2).text(path)


@dataclass
class ArchiveFiles(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


def read_headers(stream: io.BufferedIOBase) -> tuple[str, dict[str, str]] | None:
    """First line and headers, names in lower case, up to the blank line; None at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    first, headers = line.decode("utf-8", "replace").strip(), {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return first, headers


class WarcReader(DataSourceReader):
    """Reads archive files; see ``WarcSource`` for the options."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns = schema.names
        self.path = options["path"]
        self.payload = "payload" in self.columns
        self.wanted: dict[str, frozenset[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes over comparisons of header columns with given values; the rest stay with Spark."""
        for f in filters:
            values = [f.value] if isinstance(f, EqualTo) else f.value if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADER_COLUMNS:
                yield f
            else:
                name = f.attribute[0]
                values = frozenset(map(str, values))
                self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(path)
        files = [info] if info.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        files = [f for f in files if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        planned, size = [], PARTITION_BYTES
        for f in sorted(files, key=lambda f: f.path):
            if size + f.size > PARTITION_BYTES:
                planned.append(ArchiveFiles([]))
                size = 0
            planned[-1].paths.append(f.path)
            size += f.size
        return planned or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows: list[tuple] = []
        size = 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                stream = io.BufferedReader(file, 1 << 20)
                for row, held in self.records(gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream):
                    rows.append(row)
                    size += held
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        arrays = [pa.array(c, kinds.get(n, pa.string())) for n, c in zip(self.columns, zip(*rows))]
        return pa.RecordBatch.from_arrays(arrays, self.columns)

    def records(self, stream: io.BufferedIOBase) -> Iterator[tuple[tuple, int]]:
        """Each wanted record's values, and the bytes of its payload that are held."""
        while (head := read_headers(stream)) is not None:
            headers = head[1]
            left = int(headers.get("content-length") or 0)
            values = {c: headers.get(h) for c, h in HEADER_COLUMNS.items()}
            for name in ("record_id", "refers_to"):
                values[name] = values[name] and values[name].strip("<>")
            values["payload_digest"] = values["payload_digest"] and values["payload_digest"].removeprefix("sha1:")
            if all(values[c] in wanted for c, wanted in self.wanted.items()):
                payload_bytes = left
                if left and headers.get("content-type", "").startswith("application/http"):
                    start = stream.tell()
                    http = read_headers(stream)
                    left -= stream.tell() - start
                    payload_bytes = int(http[1].get("content-length") or left) if http else 0
                payload = None
                if self.payload and values["record_type"] != "revisit":
                    payload, left = stream.read(left), 0
                values |= {"payload": payload, "payload_bytes": payload_bytes}
                yield tuple(values[c] for c in self.columns), len(payload or b"")
            stream.seek(left, io.SEEK_CUR)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: a row for each record of the archives in a file or folder.

    ``payload`` holds the bytes of a response's page, and is NULL for revisits.
    With the option ``payload`` set to ``false`` the column is left out and
    payloads are skipped. ``payload_bytes`` is the full payload's size either
    way. Files ending in ``.gz`` are unpacked. An empty folder has no rows.
    Filters on header columns are applied before payloads are read, for which
    ``spark.sql.python.filterPushdown.enabled`` has to be ``true``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [f"{c} string" for c in HEADER_COLUMNS] + ["payload_bytes long"]
        return ", ".join(columns + ["payload binary"] * (self.options.get("payload", "true").lower() != "false"))

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, dict(self.options))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives under ``path``, with filters handed to the source.

    Spark hands filters over when it plans the query, so the session setting for that stays on.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def damaged_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, stated_digest, payload_digest)`` of responses whose payload is not the one their header describes."""
    responses = read_warc(spark, path).where("record_type = 'response'")
    return responses.select(
        "record_id", F.col("payload_digest").alias("stated_digest"), payload_digest(F.col("payload")).alias("payload_digest")
    ).where(~F.col("stated_digest").eqNullSafe(F.col("payload_digest")))


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of the pages in archives that ``write_warc`` wrote.

    Size and digest of a response are those of the bytes read back. A revisit has
    no payload, so its headers tell them, and nothing else of it is read.
    """

    def number(urn: str) -> Column:
        return F.regexp_extract(urn, f"{RECORD_ID}(-?[0-9]+)$", 1).try_cast("long")

    page, refers_to, payload = number("record_id").alias("page_id"), number("refers_to").alias("refers_to"), F.col("payload")
    responses = read_warc(spark, path).where("record_type = 'response'").select(
        page,
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        payload_digest(payload).alias("payload_digest"),
        "record_type",
        refers_to,
    )
    revisits = read_warc(spark, path, payload=False).where("record_type = 'revisit'")
    return responses.union(revisits.select(page, "payload_bytes", "payload_digest", "record_type", refers_to))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes ``pages`` to web archives and returns what can be read back of each page."""
    path = run_folder(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return page_records(spark, path)

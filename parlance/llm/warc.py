"""Web archives (WARC 1.1): pages written as captures, archives read back, records joined into captures.

A capture is a request record, a response (or, for a repeated payload, a revisit) and
metadata records, tied together by their WARC-Concurrent-To headers. Spark's own text
writer and binary-file reader move the archives, so they can lie in any store, and lost
tasks are repeated by Spark.

Defined results: a NULL page is an empty payload. Equal payloads of at least
``REVISIT_BYTES`` are stored once, with the largest page id; if that row is repeated, each
copy is a response. A record that breaks off or lacks its length raises an error.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
RECORDS_PER_FILE = 20_000
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"

RECORD_SCHEMA = (
    "type string, record_id string, concurrent_to array<string>, uri string, date string, declared_digest string, "
    "payload binary, payload_bytes bigint, payload_digest string"
)


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """One record: header lines (those with a NULL value are left out), its block and the closing blank lines."""
    lines = [F.lit(f"WARC/1.1{END}WARC-Type: {kind}{END}WARC-Record-ID: <urn:uuid:"), record_id, F.lit(f">{END}")]
    for name, value in headers:
        value = F.lit(value) if isinstance(value, str) else value
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit("")))
    size = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit("Content-Length: "), size, F.lit(END + END), block, F.lit(END + END))


def write_archives(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one capture per page into gzip archives under ``path``, dated ``date`` (ISO 8601, UTC)."""
    payload = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    rows = pages.select(
        F.col(f"`{page_id}`").alias("page_id"),
        F.regexp_replace(F.col(f"`{url}`"), r"[\x00-\x20\x7F]", "%20").alias("url"),
        payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"),
    )
    stored = (
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Random ids repeat when a lost task runs again: their seed is part of the plan.
    rows = rows.join(stored, "digest", "left").withColumns({x: F.uuid() for x in ("main", "request", "metadata")})
    revisit = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    shared = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    http = [("Content-Type", "application/http;msgtype=response")]
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(END + END),
    )
    concurrent = ("WARC-Concurrent-To", F.concat(F.lit("<urn:uuid:"), "main", F.lit(">")))
    main = F.when(
        revisit, _record("revisit", F.col("main"), [*shared, digest, ("WARC-Profile", IDENTICAL_PAYLOAD), *http], head)
    ).otherwise(_record("response", F.col("main"), [*shared, digest, *http], F.concat(head, "payload")))
    request = _record(
        "request",
        F.col("request"),
        [*shared, concurrent, ("Content-Type", "application/http;msgtype=request")],
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")),
    )
    metadata = _record(
        "metadata",
        F.col("metadata"),
        [*shared, concurrent, ("Content-Type", "application/warc-fields")],
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(END)), F.lit("")),
    )
    capture = F.concat(request, main, metadata)  # the writer adds one more line break, which readers skip
    files = rows.select(capture.alias("value")).write.option("lineSep", END).option("compression", "gzip")
    files.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an archive, in order. The payload of HTTP messages is their body, that of others the block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers, concurrent = {}, []
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
            if name.strip().lower() == "warc-concurrent-to":  # the one header that may be repeated
                concurrent.append(value.strip())
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} breaks off")
        http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if http else block
        yield {
            "type": headers.get("warc-type"),
            "record_id": headers.get("warc-record-id"),
            "concurrent_to": concurrent,
            "uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "declared_digest": headers.get("warc-payload-digest"),
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives (plain or gzip) under ``path``."""
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64(), "concurrent_to": pa.list_(pa.string())}
    schema = pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.string())) for c in RECORD_SCHEMA.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                stream = io.BytesIO(content.as_buffer())
                if content.as_buffer()[:2] == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                held, size = [], 0
                for record in parse_records(stream):
                    held.append(record)
                    size += record["payload_bytes"] + 500
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, the nested ``response``, and lists of its ``requests`` and ``metadata`` records.

    Requests and metadata may name the response they belong to, or the response may name its
    request, in which case metadata may name the request too. A record may name several others: it
    belongs to the first that leads to a response. Records without a response form
    a capture with a NULL response. ``records`` is read several times, so write large ones first.
    """
    nested = F.struct(*[c for c in records.columns if c != "concurrent_to"]).alias("record")
    is_main = F.coalesce(F.col("type").isin("response", "revisit", "resource"), F.lit(False))
    main = records.where(is_main).select(F.col("record_id").alias("capture_id"), nested)
    names = F.concat(F.array("record_id"), F.coalesce("concurrent_to", F.array().cast("array<string>")))
    leads = records.where(is_main).select(F.explode(names).alias("name"), F.col("record_id").alias("capture_id"))
    leads = leads.groupBy("name").agg(F.min("capture_id").alias("capture_id"))
    others = records.where(~is_main)
    found = others.select("record_id", F.posexplode(names).alias("place", "name")).join(leads, "name")
    found = found.groupBy("record_id").agg(F.min(F.struct("place", "capture_id"))["capture_id"].alias("found"))
    rest = others.select("type", "record_id", F.get("concurrent_to", F.lit(0)).alias("named"), nested).join(found, "record_id", "left")
    is_request = F.coalesce(F.col("type") == "request", F.lit(False))
    rest = rest.groupBy(F.coalesce("found", "named", "record_id").alias("capture_id")).agg(
        F.collect_list(F.when(is_request, F.col("record"))).alias("requests"),
        F.collect_list(F.when(~is_request, F.col("record"))).alias("metadata"),
    )
    return main.withColumnRenamed("record", "response").join(rest, "capture_id", "full_outer")

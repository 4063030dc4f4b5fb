"""Web archives: pages written as WARC transactions, and archives read back.

A capture is a transaction of several records: the request, the response (or a
revisit, when an earlier capture holds the same payload) and metadata. The request and
the metadata name the response they belong to in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.storage import staged
from plantpulse.session import work_path

# Records per file; archives are read one file at a time.
RECORDS_PER_FILE = 30_000

RECORD = (
    "record_id string, type string, concurrent_to string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
ARROW_RECORD = pa.schema(
    [(name, pa.string()) for name in ("record_id", "type", "concurrent_to", "target_uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
HEADERS = {
    "warc-record-id": "record_id",
    "warc-type": "type",
    "warc-concurrent-to": "concurrent_to",
    "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
}


def _base32(hex_digits: Column) -> Column:
    """Base32 of 40 hex digits: four base-32 digits for each five."""
    part = lambda i: F.lpad(F.conv(F.substring(hex_digits, 5 * i + 1, 5), 16, 32), 4, "0")
    return F.translate(
        F.concat(*map(part, range(8))),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record(kind: Column | str, headers: dict[str, Column], block: Column) -> Column:
    """A record's text without its last line feed; headers that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_archives(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one transaction per page to compressed WARC files in ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    smallest id becomes a response and the others revisits of it, without the
    payload. A null html is an empty payload; a null url is left out. Page ids must
    be unique and not null.
    """
    uri = lambda kind, page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(f":{kind}>"))
    pages = pages.select(
        F.col(page_id).alias("page"),
        F.regexp_replace(url, r"\s", "").alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"),
    ).withColumn("digest", _base32(F.sha1(F.encode("payload", "UTF-8"))))
    keys = pages.where(F.octet_length("payload") >= min_revisit_bytes).select("page", "digest")
    firsts = keys.groupBy("digest").agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n"))
    # Written first, so that Spark knows its size when it plans the join with the payloads.
    revisits = staged(
        keys.join(firsts.where("n > 1"), "digest").where("page > first").select("page", "first"),
        "revisits",
    )
    pages = pages.join(revisits, "page", "left")

    again = F.col("first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    kind = F.when(again, "revisit").otherwise("response")
    response = uri("response", F.col("page"))
    common = {"WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": F.col("url")}
    records = F.array(
        _record(
            "request",
            common
            | {
                "WARC-Record-ID": uri("request", F.col("page")),
                "WARC-Concurrent-To": response,
                "Content-Type": F.lit("application/http; msgtype=request"),
            },
            F.concat(
                F.lit("GET "),
                F.coalesce(F.regexp_extract("url", "^[a-z]+://[^/]*(/.*)$", 1), F.lit("")),
                F.lit(" HTTP/1.1\r\n\r\n"),
            ),
        ),
        _record(
            kind,
            common
            | {
                "WARC-Record-ID": response,
                "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                "WARC-Refers-To": uri("response", F.col("first")),
                "Content-Type": F.lit("application/http; msgtype=response"),
            },
            F.concat(http, F.when(again, "").otherwise(F.col("payload"))),
        ),
        _record(
            "metadata",
            common
            | {
                "WARC-Record-ID": uri("metadata", F.col("page")),
                "WARC-Concurrent-To": response,
                "Content-Type": F.lit("application/warc-fields"),
            },
            F.concat(F.lit("page: "), F.col("page").cast("string"), F.lit("\r\n")),
        ),
    )
    (
        pages.select(F.explode(records).alias("value"))
        .write.option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _parse(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one archive, by their stated lengths."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        record, length = dict.fromkeys(ARROW_RECORD.names), 0
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            if name.lower() == "content-length":
                length = int(value)
            elif name.lower() in HEADERS:
                record[HEADERS[name.lower()]] = value.strip()
        block = stream.read(length)
        if record["type"] in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            fields = (x.partition(b":") for x in head.split(b"\r\n"))
            stated = [int(v) for k, _, v in fields if k.lower() == b"content-length"]
            record["payload_bytes"] = stated[0] if stated and record["type"] == "revisit" else len(payload)
            if record["type"] == "response":
                record["payload_digest"] = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
        else:
            payload = block
        record["payload"] = payload
        yield record


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            data = io.BytesIO(content.as_buffer())
            zipped = data.getvalue()[:2] == b"\x1f\x8b"
            rows, size = [], 0
            for record in _parse(gzip.GzipFile(fileobj=data) if zipped else data):
                rows.append(record)
                size += len(record["payload"])
                if size > 8 << 20 or len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, ARROW_RECORD)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in ``path``, compressed or not.

    The payload is an HTTP message's body, or the whole block of other records.
    Digests of responses are computed from the payload read; a revisit, which has no
    payload of its own, states those of the full one.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse_files, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response and the requests and metadata with it.

    Records join through the response's id, which requests and metadata name as
    concurrent. Where that response is missing, ``response`` is null; a capture
    without requests or metadata has empty lists.
    """
    response = F.col("type").isin("response", "revisit")
    fields = [c for c in records.columns if c != "concurrent_to"]
    record = F.struct(*fields)
    return (
        records.withColumn("capture_id", F.when(response, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")))
        .groupBy("capture_id")
        .agg(
            F.max(F.when(response, record)).alias("response"),
            F.collect_list(F.when(F.col("type") == "request", record)).alias("requests"),
            F.collect_list(F.when(F.col("type") == "metadata", record)).alias("metadata"),
        )
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages archived as WARC and read back: payload size, digest and record type."""
    path = work_path(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    light = read_records(spark, path).withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload").cast("string")))
    capture = assemble_captures(light)
    page = lambda c, pattern: F.regexp_extract(c, pattern, 1).cast("long")
    refers = F.col("response.refers_to")
    return capture.select(
        page(F.col("metadata")[0]["payload"], r"page: (-?\d+)").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(refers.isNotNull(), page(refers, r"page:(-?\d+):")).alias("refers_to"),
    )

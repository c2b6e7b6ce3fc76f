"""Web archives (WARC): write captures, read them back, one nested row per capture.

A capture is three records: the response (or a revisit of an equal, earlier
payload), its request and its metadata. Request and metadata name the response
in ``WARC-Concurrent-To``; reading joins them on that, wherever they lie.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
#: An archive is read whole, so it holds at most so many captures and about so many bytes before compression.
CAPTURES_PER_FILE, FILE_BYTES = 1000, 128 << 20
# The digits of base 32 in archives, beside those that Spark's conv() gives.
SPARK_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = (
    "record_id string, type string, uri string, date string, concurrent_to string, refers_to string, "
    "payload_digest string, payload_bytes bigint, intact boolean, fields map<string,string>, payload binary"
)


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes, five bytes (eight digits) at a time."""
    hexed = F.sha1(text.cast("binary"))
    eight = [F.lpad(F.conv(F.substring(hexed, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*eight), SPARK_DIGITS, BASE32_DIGITS)


def _record(kind: str | Column, headers: dict[str, Column | None], body: Column) -> Column:
    """A record without the two line ends that close it; headers with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(END)) for name, value in headers.items()]
    length = F.octet_length(body).cast("string")
    return F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), kind, F.lit(END), F.concat_ws("", *lines), F.lit("Content-Length: "), length, F.lit(END + END), body
    )


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0) -> None:
    """Writes a capture for each row of ``pages (page_id, url, html)`` to gzipped archives.

    Of equal payloads of at least ``least_revisit_bytes`` bytes, the smallest
    ``page_id`` is the response and the others revisit it. A null html is an
    empty payload, a null url leaves the target out, and a null page id the
    page-id field. Page ids should be unique.
    """
    url = F.regexp_replace("url", r"[\r\n]+", "%0A")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), url.alias("url"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    rows = rows.withColumn("size", F.octet_length("payload"))
    first = rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("first") < F.col("page_id"), F.lit(False)))

    rows = rows.withColumn("key", F.coalesce(F.col("page_id").cast("string"), F.expr("uuid()")))
    name = lambda page, kind: F.concat(F.lit("<urn:capture:"), page.cast("string"), F.lit(f":{kind}>"))
    own, target, when = name(F.col("key"), "response"), F.col("url"), F.lit(date)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("size").cast("string"), F.lit(END + END))
    response = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        {
            "WARC-Record-ID": own, "WARC-Date": when, "WARC-Target-URI": target,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Refers-To": F.when(F.col("revisit"), name(F.col("first"), "response")),
            "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type": F.lit("application/http;msgtype=response"),
        },
        F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload"))),
    )
    request = _record(
        "request",
        {"WARC-Record-ID": name(F.col("key"), "request"), "WARC-Date": when, "WARC-Target-URI": target, "WARC-Concurrent-To": own, "Content-Type": F.lit("application/http;msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")),
    )
    metadata = _record(
        "metadata",
        {"WARC-Record-ID": name(F.col("key"), "metadata"), "WARC-Date": when, "WARC-Concurrent-To": own, "Content-Type": F.lit("application/warc-fields")},
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(END)), F.lit("")),
    )
    close = END + END
    # Each row ends in the line separator, which is what closes a record.
    whole = rows.select(F.concat(request, F.lit(close), response, F.lit(close), metadata).alias("value"))
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 1
    captures = max(1, min(CAPTURES_PER_FILE, FILE_BYTES // max(1, largest)))
    whole.write.option("lineSep", close).option("maxRecordsPerFile", captures).option("compression", "gzip").text(path)


def parse(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped. Lengths rule, so payloads may hold anything."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        head = content.find(b"\r\n\r\n", at)
        headers = _headers(content[at:head])
        body = head + 4
        at = body + int(headers.get("content-length", 0))
        block = memoryview(content)[body:at]
        kind = headers.get("warc-type")
        record = {
            "record_id": headers.get("warc-record-id"), "type": kind, "uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
            "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": None, "intact": None, "fields": None, "payload": None,
        }
        if kind in ("response", "revisit"):
            split = content.find(b"\r\n\r\n", body, at)
            http = _headers(bytes(content[body:split])) if split >= 0 else {}
            payload = bytes(block[split + 4 - body :]) if split >= 0 else bytes(block)
            if kind == "response":
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                record |= {"payload": payload, "payload_bytes": len(payload), "intact": record["payload_digest"] in (None, digest), "payload_digest": digest}
            elif http.get("content-length", "").isdigit():
                record["payload_bytes"] = int(http["content-length"])
        elif kind == "metadata":
            record["fields"] = list(_headers(b"\r\n" + bytes(block)).items())
        yield record


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line; the first of a repeated name counts."""
    found: dict[str, str] = {}
    for line in lines.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path`` as a flat row."""
    kinds = {"payload_bytes": pa.int64(), "intact": pa.bool_(), "fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[dict] = []
                size = 0
                for record in parse(content.as_py()):
                    rows.append(record)
                    size += record["payload_bytes"] or 0
                    if size > 8 << 20:
                        yield pack(rows)
                        rows, size = [], 0
                if rows:
                    yield pack(rows)

    def pack(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds.get(k, pa.string())) for k in rows[0]], list(rows[0]))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: ``(response, request, metadata)``, each a nested record or null.

    Where several requests or metadata records name one capture, the smallest
    record id is taken. Records that name no known capture are left out.
    """
    light = F.struct("record_id", "uri", "date", F.map_entries("fields").alias("fields"))
    others = records.where("type in ('request', 'metadata') and concurrent_to is not null").groupBy("concurrent_to")
    others = others.agg(*(F.min(F.when(F.col("type") == k, light)).alias(k) for k in ("request", "metadata")))
    captures = records.where("type in ('response', 'revisit')")
    captures = captures.select("record_id", F.struct(*captures.columns).alias("response"))
    return captures.join(others, captures.record_id == others.concurrent_to, "left").select("response", "request", "metadata")

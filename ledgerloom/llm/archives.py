"""WARC archives: writing pages as records and reading them back whole.

Writing: each page becomes one HTTP response in chunked transfer framing.
Pages whose payload equals that of a page with a smaller id become `revisit`
records.  A response longer than `segment_bytes` is cut into a first record
and `continuation` records.  Spark's text writer stores the records, with the
two line ends that close a WARC record as its separator, so a lost executor's
files are never committed; the files are compressed.

Reading: archives are parsed record by record.  Segments meet by their origin
identifier, are put in the order of their numbers, and the total length is
verified before the chunked framing is decoded.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
VERSION = "WARC/1.1"
# RFC 4648 base32 digits, in the order of the digits that conv() writes in base 32.
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_length long, origin string, segment int, total_length long, block binary")


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a binary column."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), CONV32, BASE32)


def _raw(binary: Column) -> Column:
    return binary.cast("string")


def _chunked(payload: Column, chunk_bytes: int) -> Column:
    """Chunked transfer framing of a binary column."""
    length = F.octet_length(payload)
    starts = F.when(length > 0, F.sequence(F.lit(0), F.floor((length - 1) / chunk_bytes).cast("int"))
                    ).otherwise(F.array().cast("array<int>"))

    def chunk(i: Column) -> Column:
        part = F.substring(payload, i * chunk_bytes + 1, F.lit(chunk_bytes))
        return F.concat(F.hex(F.octet_length(part).cast("long")), F.lit(CRLF), _raw(part), F.lit(CRLF))

    return F.concat(F.array_join(F.transform(starts, chunk), ""), F.lit(f"0{CRLF}{CRLF}"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2024-01-01T00:00:00Z", revisit_from: int = 0, segment_bytes: int = 1 << 20,
                   chunk_bytes: int = 1 << 16) -> None:
    """Write one record for each row of `pages` to WARC files in the new folder `path`.

    Of rows with equal payloads of at least `revisit_from` bytes, that with the smallest key is the
    response and the others are revisits.  A missing page or address counts as empty.  Rows that
    repeat a key are records of their own; rows without a key are always responses.
    """
    rows = pages.select(F.col(key).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                        F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload"))).withColumn("bytes", F.octet_length("payload"))
    firsts = (rows.filter(F.col("bytes") >= revisit_from).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("id").alias("copies")).filter("copies > 1").drop("copies"))
    rows = rows.join(firsts, "digest", "left")

    revisit = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}"),
                    F.when(revisit, F.concat(F.lit("Content-Length: "), F.col("bytes"), F.lit(CRLF + CRLF)))
                    .otherwise(F.concat(F.lit(f"Transfer-Encoding: chunked{CRLF}{CRLF}"),
                                        _chunked(F.col("payload"), chunk_bytes))))
    copy = F.monotonically_increasing_id()
    rows = rows.select(
        "url", "digest", F.when(revisit, F.col("first")).alias("refers_to"),
        F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("#"), copy,
                 F.lit(">")).alias("record"),
        http.cast("binary").alias("block"))
    # Only its own part of the block goes along with each segment.
    rows = rows.withColumn("total", F.octet_length("block"))
    segments = F.sequence(F.lit(0), F.floor((F.col("total") - 1) / segment_bytes).cast("int"))
    parts = F.transform(segments, lambda i: F.substring(F.col("block"), i * segment_bytes + 1, F.lit(segment_bytes)))
    rows = rows.select("url", "digest", "refers_to", "record", "total", F.posexplode(parts).alias("before", "part"))
    rows, part = rows.withColumn("segment", F.col("before") + 1), F.col("part")
    last = F.col("segment") * segment_bytes >= F.col("total")
    more = F.col("total") > segment_bytes

    def field(name: str, value: Column, when: Column) -> Column:
        return F.when(when, F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))).otherwise(F.lit(""))

    yes, first = F.lit(True), F.col("segment") == 1
    kind = (F.when(~first, F.lit("continuation")).when(F.col("refers_to").isNotNull(), F.lit("revisit"))
            .otherwise(F.lit("response")))
    record = F.concat(
        F.lit(VERSION + CRLF),
        field("WARC-Type", kind, yes),
        field("WARC-Record-ID", F.when(first, F.col("record")).otherwise(
            F.concat(F.regexp_replace("record", ">$", "."), F.col("segment"), F.lit(">"))), yes),
        field("WARC-Date", F.lit(date), yes),
        field("WARC-Target-URI", F.regexp_replace("url", "[\\r\\n]", " "), first),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">")),
              first & F.col("refers_to").isNotNull()),
        field("WARC-Segment-Number", F.col("segment").cast("string"), more),
        field("WARC-Segment-Origin-ID", F.col("record"), ~first),
        field("WARC-Segment-Total-Length", F.col("total").cast("string"), more & last),
        field("Content-Type", F.lit("application/http; msgtype=response"), first),
        field("Content-Length", F.octet_length(part).cast("string"), yes),
        F.lit(CRLF), _raw(part))
    rows.select(record.alias("value")).write.option("lineSep", CRLF + CRLF).option("compression", "gzip").text(path)


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").rstrip(">").partition("#")[0]
    return int(number) if number else None


def _http(block: bytes) -> tuple[dict[bytes, bytes], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def decode_chunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; an incomplete body is an error."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        chunk = body[end + 2: end + 2 + size]
        if len(chunk) < size:
            raise ValueError("a chunk ends early")
        out.append(chunk)
        at = end + 4 + size


def payload_of(block: bytes) -> bytes:
    """The payload of a whole HTTP response."""
    fields, body = _http(block)
    return decode_chunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body


def records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named fields and content block of each record, by the lengths that the records state."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        fields = {}
        while line := archive.readline().strip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = archive.read(length)
        if len(block) < length:
            raise ValueError("a record ends early")
        archive.read(4)
        yield fields, block


def _open(content: pa.Scalar) -> BinaryIO:
    file = pa.BufferReader(content.as_buffer())
    return gzip.GzipFile(fileobj=file) if content.as_buffer()[:2] == b"\x1f\x8b" else file


def _parse(segmented: bool):
    """Rows of the records that are (or are not) segments; whole responses come with their payload decoded."""
    arrow = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_length", pa.int64()),
                       ("origin", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
                       ("block", pa.binary())])

    def row(fields: dict[str, str], block: bytes) -> dict:
        kind, number = fields["warc-type"], fields.get("warc-segment-number")
        out = {"page_id": _page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
               "record_type": kind, "refers_to": _page_of(fields.get("warc-refers-to")),
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
               "segment": int(number) if number else None,
               "total_length": int(fields.get("warc-segment-total-length", 0)) or None}
        if number:
            out["block"] = block
        elif kind == "revisit":
            out["payload_length"] = int(_http(block)[0].get(b"content-length", b"0"))
        else:
            out["block"] = payload_of(block)
            out["payload_length"] = len(out["block"])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for fields, block in records(_open(archive)):
                    if ("warc-segment-number" in fields) == segmented:
                        rows.append(row(fields, block))
                        held += len(block)
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return run


def _join_segments(parts: list) -> bytes:
    """The payload of a response from its segments, which must be all there."""
    parts = sorted(parts, key=lambda p: p["segment"])
    block = b"".join(bytes(p["block"]) for p in parts)
    if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total_length"] != len(block):
        raise ValueError("segments are missing or differ from the total length")
    return payload_of(block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each response and revisit.

    Columns: page_id, url, record_type, refers_to, payload_digest, payload_length and payload.  A revisit has no payload, but the length and digest of the page that it repeats.  Missing or short
    segments are an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_length"]
    whole = files.mapInArrow(_parse(False), RECORD_SCHEMA).select(*names, F.col("block").alias("payload"))
    parts = files.mapInArrow(_parse(True), RECORD_SCHEMA)
    joined = (parts.groupBy("origin")
              .agg(*[F.max(c).alias(c) for c in ("page_id", "url", "refers_to", "payload_digest")],
                   F.collect_list(F.struct("segment", "total_length", "block")).alias("parts")))
    decode = F.udf(_join_segments, "binary")
    joined = joined.withColumn("payload", decode("parts")).select(
        "page_id", "url", F.lit("response").alias("record_type"), "refers_to", "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_length"), "payload")
    return whole.unionByName(joined)

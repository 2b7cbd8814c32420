"""Web archives: write pages as WARC records and assemble captures from records.

A capture is a request, a response (or a revisit, where an earlier capture had
the same payload) and metadata. The three are separate records that name the
response in ``WARC-Concurrent-To``. ``write_archive`` writes them with Spark's
text writer into gzip files; ``read_records`` parses any such archive, and
``assemble`` joins the records into one nested row per capture.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CRLF = "\r\n"
HTTP_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS_PER_FILE = 30_000
RECORD = ("record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
          "payload_digest string, http_header string, payload binary, fields map<string,string>")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32."""
    return _base32(F.sha1(data))


def _base32(digits: Column) -> Column:
    """A hexadecimal SHA-1 in base 32: every five digits are four of the result."""
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, *parts: Column) -> Column:
    digest = F.md5(F.concat_ws("/", F.lit(kind), *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, uri: Column, block: Column, content_type: str, **headers) -> Column:
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.concat(F.lit("WARC-Target-URI: "), uri),
             *(F.concat(F.lit(name.replace("_", "-") + ": "), value) for name, value in headers.items()),
             F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)  # concat_ws leaves out null headers


def write_archive(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                  least_revisit_bytes: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record for each page.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, that
    with the largest id is written whole; the others are revisits that refer to
    it. Null html is an empty payload, a null url has no header. Rows that
    repeat an id with the same payload are one capture. A null id is below all
    others. Other columns are ignored.
    """
    pages = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("number"),
                         F.regexp_replace(F.col(url), r"[\x00-\x20]", "%20").alias("uri"),
                         F.coalesce(F.col(html), F.lit("")).alias("payload"))
    # Spark repeats a key's expression wherever it tests the key, so payloads are told apart by the plain hash.
    pages = pages.withColumn("hash", F.sha1(F.col("payload").cast("binary")))
    latest = pages.groupBy("hash").agg(F.max("number").cast("string").alias("latest"))
    repeats = F.coalesce(~F.col("id").eqNullSafe(F.col("latest")) & F.col("latest").isNotNull() & (F.octet_length("payload") >= least_revisit_bytes), F.lit(False))
    capture = _record_id("capture", F.col("id"), F.col("digest"))
    response = _record(
        F.when(F.col("repeats"), "revisit").otherwise("response"), capture, F.col("uri"),
        F.concat(F.lit(HTTP_OK), F.when(F.col("repeats"), "").otherwise(F.col("payload"))), "application/http; msgtype=response",
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
        WARC_Refers_To=F.when(F.col("repeats"), _record_id("capture", F.col("latest"), F.col("digest"))),
        WARC_Profile=F.when(F.col("repeats"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    request = _record("request", _record_id("request", F.col("id"), F.col("digest")), F.col("uri"),
                      F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
                      "application/http; msgtype=request", WARC_Concurrent_To=capture)
    metadata = _record("metadata", _record_id("metadata", F.col("id"), F.col("digest")), F.col("uri"),
                       F.concat(F.lit("page-id: "), F.coalesce("id", F.lit("")), F.lit(CRLF)), "application/warc-fields",
                       WARC_Concurrent_To=capture)
    (pages.join(latest, "hash").withColumn("digest", _base32(F.col("hash"))).withColumn("repeats", repeats)
     .select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


class _Gunzip(io.RawIOBase):
    """The content of one or more gzip members, unpacked while it is read."""

    def __init__(self, data: bytes) -> None:
        self.rest, self.unpack = data, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        out = b""
        while not out and (self.rest or not self.unpack.eof):
            if self.unpack.eof:
                self.unpack = zlib.decompressobj(31)
            out = self.unpack.decompress(self.rest, len(buffer))
            self.rest = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
            if not out and not self.rest:
                break
        buffer[:len(out)] = out
        return len(out)


def _row(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    header, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    fields = []
    if headers.get("content-type") == "application/warc-fields":
        fields = re.findall(r"([^:\r\n]+): ?([^\r\n]*)", block.decode("utf-8", "replace"))
    return {"record_id": headers.get("warc-record-id"), "type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"), "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "http_header": header.decode("utf-8", "replace") if is_http else None, "payload": payload,
            "fields": list(dict(fields).items())}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in a folder, gzipped or not."""
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("target_uri", pa.string()),
                        ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                        ("http_header", pa.string()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                stream = io.BufferedReader(_Gunzip(data), 1 << 20) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
                rows, size = [], 0
                for headers, block in parse_records(stream):
                    rows.append(_row(headers, block))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, StructType.fromDDL(RECORD))


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, request, response and a list of metadata, all nested.

    ``response`` holds the response or revisit record. Records without a partner
    are captures on their own with nulls for what is missing; of repeated
    records one stays. Extra columns of ``records`` are part of the nested rows.
    """
    row = F.struct(*(F.col(c) for c in records.columns))
    of = lambda *kinds: F.when(F.col("type").isin(*kinds), row)
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(F.first(of("request"), ignorenulls=True).alias("request"),
                 F.first(of("response", "revisit"), ignorenulls=True).alias("response"),
                 F.collect_list(of("metadata")).alias("metadata")))

"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file starts with a version block that names the fields of its record lines;
every record is such a line, then as many bytes as its last field declares.
Version 1 lines have five fields, version 2 lines ten.  Each record becomes a WARC
record with an identifier derived from its place, an ISO time, a type and SHA-1
digests.  Records whose payload was stored before become revisits, which keep the
HTTP headers and refer to the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocyte.operators.joins import join_dimension
from geocyte.session import state_root

# Fields of a record line after the URL, by archive version.
ARC_FIELDS = {
    1: ["ip", "date", "content_type", "length"],
    2: ["ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
SCHEMA = pa.schema([(name, pa.string()) for name in (
    "record_id", "record_type", "target_uri", "date", "ip", "content_type", "http_headers", "payload_digest", "refers_to")]
    + [("payload", pa.binary())])
FILE_BYTES = 100_000_000  # payload bytes of a written archive, on average
_DDL = ", ".join(f"{f.name} {'binary' if f.name == 'payload' else 'string'}" for f in SCHEMA)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _http_parts(block: bytes) -> tuple[str | None, bytes]:
    """Split an HTTP response into its headers and payload; other blocks are payload only."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return (head + gap).decode("utf-8", "replace"), payload


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC file, as WARC fields; the version block itself is not a record."""
    fields, at = ARC_FIELDS[1], 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at: end if end >= 0 else len(content)].decode("utf-8", "replace").strip("\r")
        if not line:
            at += 1 if end >= 0 else len(content)
            continue
        # Old crawlers left spaces in URLs, so the fields are counted from the end.
        is_version = line.startswith("filedesc:")
        parts = line.rsplit(" ", len(ARC_FIELDS[1] if is_version else fields))
        if end < 0 or not parts[-1].isdigit() or end + 1 + int(parts[-1]) > len(content):
            raise ValueError(f"{name}: no record of the declared length at byte {at}")
        block = content[end + 1: end + 1 + int(parts[-1])]
        if is_version:
            fields = ARC_FIELDS[int(block.split(b" ", 1)[0])]
        else:
            given = dict(zip(fields, parts[1:], strict=True))
            headers, payload = _http_parts(block)
            day = given["date"].ljust(14, "0")
            yield {
                "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}",
                "record_type": "resource" if headers is None else "response", "target_uri": parts[0],
                "date": f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z", "ip": given["ip"],
                "content_type": given["content_type"], "http_headers": headers,
                "payload_digest": payload_digest(payload), "payload": payload,
            }
        at = end + 1 + len(block)


def parse_warc(name: str, content: bytes) -> Iterator[dict]:
    """Records of one WARC file."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        given = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        length = int(given["content-length"]) if end >= 0 and lines[0].startswith("WARC/") else -1
        if length < 0 or end + 8 + length > len(content):
            raise ValueError(f"{name}: no WARC record at byte {at}")
        headers, payload = _http_parts(content[end + 4: end + 4 + length])
        yield {
            "record_id": given["warc-record-id"].strip("<>"), "record_type": given["warc-type"],
            "target_uri": given.get("warc-target-uri"), "date": given["warc-date"], "ip": given.get("warc-ip-address"),
            "content_type": given.get("content-type"), "http_headers": headers, "payload": payload,
            "payload_digest": payload_digest(payload) if given["warc-type"] != "revisit"
            else given["warc-payload-digest"].removeprefix("sha1:"),
            "refers_to": given.get("warc-refers-to", "").strip("<>") or None,
        }
        at = end + 8 + length


def _read(spark: SparkSession, path: str, parse) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, size = [], 0
                content = _unpacked(batch.column("content")[i].as_py())
                for row in parse(batch.column("path")[i].as_py().rpartition("/")[2], content):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _DDL)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files of a folder, plain or gzipped, with the fields that WARC wants.

    A file is read whole by one task, so files should stay near the format's usual 100 MB.
    """
    return _read(spark, path, parse_arc)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files of a folder, plain or gzipped.  The payload of a revisit is empty."""
    return _read(spark, path, parse_warc)


def _lines(fields: dict[str, Column]) -> Column:
    """WARC header lines; fields that are null are left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))


def write_warc(records: DataFrame, path: str, records_per_file: int = 0) -> None:
    """Write records as gzipped WARC files: one per partition, or several of so many records each.

    Needs the columns that ``read_arc`` returns.
    """
    angled = {name: F.concat(F.lit("<"), F.col(name), F.lit(">")) for name in ("record_id", "refers_to")}
    is_revisit, http = F.col("record_type") == "revisit", F.coalesce("http_headers", F.lit(""))
    payload = F.when(is_revisit, F.lit("").cast("binary")).otherwise(F.col("payload"))
    header = _lines({
        "WARC-Type": F.col("record_type"), "WARC-Record-ID": angled["record_id"], "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"), "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"), "WARC-Refers-To": angled["refers_to"],
        "WARC-Profile": F.when(is_revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "Content-Type": F.when(F.col("http_headers").isNull(), F.col("content_type")).otherwise(
            F.lit("application/http; msgtype=response")),
        "Content-Length": (F.octet_length(http) + F.octet_length(payload)).cast("string"),
    })
    # The writer ends each value with a newline, the last byte of a record.
    record = F.concat(header, F.lit("\r\n\r\n"), http, payload.cast("string"), F.lit("\r\n\r"))
    records.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").option(
        "maxRecordsPerFile", records_per_file).text(path)


def header_number(name: str) -> Column:
    """The whole number in an HTTP header of a record; null if it is missing or empty."""
    return F.nullif(F.regexp_extract("http_headers", rf"(?m)^{name}: (-?[0-9]+)\r?$", 1), F.lit("")).cast("bigint")


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None,
                     min_revisit_bytes: int = 0) -> None:
    """Convert a folder of ARC files to a new folder of WARC files.

    Of the records with equal payloads of at least ``min_revisit_bytes`` bytes, the
    first by ``order`` (a column over the fields of ``read_arc``; by default the
    capture time; nulls come last) is stored and the others revisit it; ties go to
    the smaller record_id.  Digests are compared first, without payloads; the
    archives are then read again for writing.  Repeated records are kept each, and
    without records an empty folder is written.
    """
    state_root(spark)
    records, by = read_arc(spark, arc_path), F.col("date") if order is None else order
    light = records.select(
        "record_id", "payload_digest", F.octet_length("payload").cast("bigint").alias("size"),
        F.struct(by.isNull().alias("last"), by.alias("order"), "record_id").alias("place")).checkpoint(eager=True)
    count, size = light.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    comparable = light.where(F.col("size") >= min_revisit_bytes)
    first = comparable.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = join_dimension(comparable, first, "payload_digest").where("record_id != first.record_id").select(
        "record_id", F.col("first.record_id").alias("refers_to"))
    decided = join_dimension(records.drop("refers_to"), revisits, "record_id", "left")
    write_warc(decided.withColumn("record_type", F.when(F.col("refers_to").isNotNull(), F.lit("revisit"))
                                  .otherwise(F.col("record_type"))), warc_path, max(1, FILE_BYTES * count // max(1, size)))


def stored_payloads(spark: SparkSession, warc_path: str, id_header: str) -> DataFrame:
    """What the archives hold for each record, by the number in its HTTP header ``id_header``.

    Returns page_id (that number, null without one), payload_bytes, payload_digest,
    record_type (response or revisit) and refers_to (for revisits, the page_id of
    the record that stores the payload).
    """
    state_root(spark)
    records = read_warc(spark, warc_path).select(
        "record_id", "record_type", "payload_digest", F.col("refers_to").alias("_stored"), header_number(id_header).alias("page_id"),
        F.when(F.col("record_type") == "revisit", header_number("Content-Length")).otherwise(
            F.octet_length("payload")).cast("bigint").alias("payload_bytes")).checkpoint(eager=True)
    stored = records.where("record_type != 'revisit'").select(F.col("record_id").alias("_stored"), F.col("page_id").alias("refers_to"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.where("_stored is not null").join(stored, "_stored").select(*columns).unionByName(
        records.where("_stored is null").withColumn("refers_to", F.lit(None).cast("bigint")).select(*columns))

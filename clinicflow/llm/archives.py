"""Web archives (WARC 1.1) that hold each payload once.

Only record headers are shuffled by payload digest.  Of the records with equal
payloads, one is written as a response; the others become revisit records that
refer to it.  Spark's text writer puts the files together, since the blank lines
after a record can serve as the line separator.  Files are compressed as a whole:
``gunzip`` gives the plain archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored
from clinicflow.session import ship_package

ARCHIVE_BYTES = 32 << 20  # per file before compression, about: readers take a file at a time
MIN_REVISIT_BYTES = 0  # equal payloads below this size are stored again
DATE = "2026-01-01T00:00:00Z"

_END = "\r\n"
_RECORD = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_OF_CONV = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
_COLUMNS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it."""
    hexadecimal = F.sha1(payload)
    groups = (F.lpad(F.conv(F.substring(hexadecimal, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5))
    return F.translate(F.concat(*groups), *_BASE32_OF_CONV)


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``payload_digest`` and ``refers_to`` of the records that repeat a payload.

    The record with the largest id of its payload is the original.
    """
    large = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    originals = stored(originals.where("n > 1").drop("n"), "archives")
    return large.join(originals, "payload_digest").where("page_id <> refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def _record(url: Column) -> Column:
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("payload_bytes"), F.lit(_END * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    page = F.concat(F.lit(f"<{_RECORD}"), F.col("page_id"), F.lit(">"))
    target = F.replace(F.replace(F.coalesce(url, F.concat(F.lit(_RECORD), F.col("page_id"))), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    refers = F.concat(F.lit(f"{_END}WARC-Profile: {_PROFILE}{_END}WARC-Refers-To: <{_RECORD}"), F.col("refers_to"), F.lit(">"))
    return F.concat(
        F.lit(f"WARC/1.1{_END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{_END}WARC-Record-ID: "), page, F.lit(f"{_END}WARC-Date: {DATE}{_END}WARC-Target-URI: "), target,
        F.lit(f"{_END}WARC-Payload-Digest: sha1:"), F.col("payload_digest"), F.coalesce(refers, F.lit("")),
        F.lit(f"{_END}Content-Type: application/http;msgtype=response{_END}Content-Length: "), F.octet_length(block), F.lit(_END * 2), block,
    )


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the new folder ``path``.

    A null page counts as an empty payload.  Rows without ``page_id`` have no
    name to be found by, so they are refused with an error.  Rows that repeat
    the largest id of a payload are all responses.
    """
    rows = pages.select(F.coalesce("page_id", F.raise_error(F.lit("a page without page_id"))).cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.select("page_id", "url", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"), payload_digest(F.col("payload")).alias("payload_digest"))
    headers = stored(rows.select("page_id", "payload_bytes", "payload_digest"), "archives")
    size = headers.agg(F.avg(F.col("payload_bytes") + 500)).first()[0] or ARCHIVE_BYTES
    resolved = rows.join(resolve_revisits(headers, min_bytes), ["page_id", "payload_digest"], "left")
    # The files are cut while they are written, so payloads are not shuffled again for it.
    writer = resolved.select(_record(F.col("url"))).write.option("maxRecordsPerFile", int(ARCHIVE_BYTES // size) + 1)
    writer.option("lineSep", _END * 2).text(path, compression="gzip")


def _number(record: str) -> int:
    return int(record.strip("<>").removeprefix(_RECORD))


def _records(archive: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:head].decode().split(_END)[1:])
        begin, size = head + 4, int(fields["Content-Length"])
        http = archive.index(b"\r\n\r\n", begin) + 4
        payload = memoryview(archive)[http : begin + size]
        length = int(archive[begin:http].split(b"Content-Length: ")[1].split(b"\r\n")[0])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and (length, digest) != (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        refers = fields.get("WARC-Refers-To")
        yield _number(fields["WARC-Record-ID"]), length, digest, fields["WARC-Type"], refers and _number(refers)
        at = begin + size + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``; payloads are checked against their digests."""
    ship_package(spark)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _COLUMNS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for archive in batch.column(0):
                records = list(_records(gzip.decompress(archive.as_py())))
                columns = list(zip(*records, strict=True)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(parsed, _COLUMNS)

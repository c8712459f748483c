"""WARC archives in which every payload is stored once.

Records with equal payloads are found by shuffling their payload digests. The
record with the least id keeps the payload as a ``response``; the others become
``revisit`` records that refer to it. Archives are written by Spark's text
writer and read back by Content-Length, so any file system that Spark reaches
will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import run_dir
from meterflow.sources.tables import broadcast_if_small, materialize

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
# Repeated digests are sent to all executors up to this many, about 50 MB.
BROADCAST_DIGESTS = 500_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = (
    "record_id string, record_type string, page_id bigint, uri string, refers_to_record string,"
    " payload_bytes bigint, payload_digest string, payload string"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five bytes at a time, as eight digits each."""
    hexed = F.sha1(payload)
    parts = []
    for k in range(4):
        digits = F.lpad(F.conv(F.substring(hexed, 10 * k + 1, 10), 16, 32), 8, "0")
        parts.append(F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
    return F.concat(*parts)


def _record_id(page_id: Column) -> Column:
    """A URN that depends on the record alone, so that retried tasks write the same."""
    h = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.concat_ws(" ", "digest", "uri"))))
    cuts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line; null when the value is null, so that it is left out."""
    return F.concat(F.lit(f"{name}: "), value)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Columns page_id, uri, payload, digest and original (null for responses).

    ``pages`` has page_id, uri and payload (text; null counts as empty). Digests
    and ids are grouped first, reduced by partial aggregates, which leaves the
    least id of each digest that occurs more than once. These few are sent to
    the pages; payloads are shuffled only where there are more than
    ``BROADCAST_DIGESTS``. Payloads under ``min_bytes`` are always responses.
    Rows without a page_id are revisits of a page that has one, or else responses.
    """
    hashed = pages.select("page_id", "uri", F.coalesce("payload", F.lit("")).alias("payload")).withColumn(
        "digest", payload_digest(F.col("payload"))
    )
    grouped = hashed.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
    repeated = grouped.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = materialize(repeated, run_dir(pages.sparkSession, "warc-repeated"))
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    resolved = hashed.join(broadcast_if_small(repeated, BROADCAST_DIGESTS), "digest", "left")
    return resolved.select("page_id", "uri", "payload", "digest", original.alias("original"))


def write_archives(resolved: DataFrame, path: str) -> None:
    """Write the records of :func:`resolve_revisits` as gzip-compressed WARC files below ``path``."""
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8"), F.lit(BREAK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = F.regexp_replace(F.coalesce("uri", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    headers = F.concat_ws(
        "\r\n",
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", now),
        _header("WARC-Target-URI", uri),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("original")))),
        _header("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _header("X-Page-Id", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(block).cast("string")),
    )
    record = F.concat(F.lit(VERSION), headers, F.lit(BREAK), block).alias("record")
    # Every record ends with two line breaks, which are the writer's separator.
    resolved.select(record).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``, digests computed from the payloads read.

    The files are split at the version line that opens every record. A payload
    may hold that line too, so pieces are joined until Content-Length is
    reached. Compressed files are read whole by one task, piece after piece,
    which keeps the pieces in order and memory to a batch of records. Without
    ``payloads``, they are measured and hashed but not returned.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, missing = bytearray(), 0
        for batch in batches:
            rows = []
            for piece in batch["value"]:
                raw = piece.encode("utf-8")
                if missing > 0:
                    held += VERSION.encode() + raw
                    missing -= len(VERSION) + len(raw)
                elif raw:
                    held = bytearray(raw)
                    missing = _record_bytes(raw) - len(raw)
                else:
                    continue
                if missing <= 0:
                    rows.append(_parsed(bytes(held), payloads))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")])

    return spark.read.text(path, lineSep=VERSION).mapInPandas(parse, _RECORD)


def _record_bytes(raw: bytes) -> int:
    """Length of a record from behind its version line to its closing line breaks."""
    head = raw.index(b"\r\n\r\n") + 4
    return head + int(re.search(rb"\r\nContent-Length: (\d+)\r\n", raw[:head])[1]) + 4


def _parsed(raw: bytes, payloads: bool) -> tuple:
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n"))
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    whole = fields["WARC-Type"] == "response"
    return (
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        int(fields["X-Page-Id"]) if "X-Page-Id" in fields else None,
        fields["WARC-Target-URI"],
        fields.get("WARC-Refers-To"),
        len(payload) if whole else None,
        base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else fields["WARC-Payload-Digest"][5:],
        payload.decode("utf-8") if whole and payloads else None,
    )


def page_report(records: DataFrame) -> DataFrame:
    """Per page, its payload's size and digest, and the page a revisit refers to.

    Revisits are joined to the responses they refer to; only headers are shuffled.
    """
    headers = materialize(records.drop("payload"), run_dir(records.sparkSession, "warc-headers"))
    responses = headers.where("record_type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("bigint").alias("refers_to")
    )
    originals = headers.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("bytes")
    ).dropDuplicates(["refers_to_record"])
    revisits = headers.where("record_type = 'revisit'").join(originals, "refers_to_record", "left")
    return responses.unionByName(
        revisits.select("page_id", F.col("bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    )

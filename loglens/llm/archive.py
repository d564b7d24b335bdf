"""A content-addressed web archive in two tables.

``payloads`` holds every distinct payload once, under its SHA-256 digest. ``records``
holds the exact header bytes of every WARC record with the digest of its payload.
Joining the two gives the original records back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base-32 letters."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``pages`` (``page_id, url, html``) as WARC records in the folder ``path``.

    Of the records with one payload of at least ``least_bytes`` bytes, that of the
    smallest ``page_id`` is a response and the others are revisits that refer to it.
    Smaller payloads are all responses. Null html is an empty payload; a null url
    leaves out its header line, and line ends in urls are percent-encoded.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored = rows.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.first("payload").alias("payload"))
    stored.withColumn("sha1", base32_sha1(F.col("payload"))).write.parquet(posixpath.join(path, "payloads"))

    known = pages.sparkSession.read.parquet(posixpath.join(path, "payloads"))
    sizes = known.select("digest", "first_page", "sha1", F.octet_length("payload").alias("size"))
    records = rows.select("page_id", "url", "digest").join(sizes, "digest")
    revisit = (F.col("size") >= least_bytes) & (F.col("page_id") != F.col("first_page"))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_page")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (len(_HTTP) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
    ]
    headers = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n" + _HTTP)).cast("binary")
    records.select("page_id", headers.alias("headers"), "digest").write.parquet(posixpath.join(path, "records"))


def _rebuilt(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload_bytes, record``, with the size of the payload that the record holds or refers to."""
    records, payloads = (spark.read.parquet(posixpath.join(path, name)) for name in ("records", "payloads"))
    revisit = F.contains(F.col("headers").cast("string"), F.lit("\r\nWARC-Type: revisit\r\n"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    joined = records.join(payloads.select("digest", "payload"), "digest")
    record = F.concat("headers", body, F.lit(b"\r\n\r\n")).alias("record")
    return joined.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), record)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """What the rebuilt records say, checked against the payloads in them.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``. A response whose
    payload doesn't fit the digest in its header fails the job.
    """
    said = lambda text, name, value: F.regexp_extract(text, f"\r\n{name}: {value}\r\n", 1)
    length = said(F.col("record").cast("string"), "Content-Length", "([0-9]+)").cast("int")
    split = _rebuilt(spark, path).withColumn("head_bytes", F.octet_length("record") - 4 - length)
    parts = split.select(
        "page_id", "payload_bytes",
        F.expr("cast(substring(record, 1, head_bytes) AS string)").alias("head"),
        F.expr(f"substring(record, head_bytes + {len(_HTTP) + 1}, octet_length(record) - head_bytes - {len(_HTTP) + 4})").alias("body"),
    )
    head = F.col("head")
    read = parts.select(
        "page_id", "payload_bytes",
        said(head, "WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
        said(head, "WARC-Type", "([a-z]+)").alias("record_type"),
        F.nullif(said(head, "WARC-Refers-To", "<urn:page:(-?[0-9]+)>"), F.lit("")).cast("long").alias("refers_to"),
        base32_sha1(F.col("body")).alias("found"),
    )
    sound = (F.col("record_type") == "revisit") | (F.col("found") == F.col("payload_digest"))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("payload_digest"))).cast("string")
    return read.withColumn("payload_digest", F.when(sound, F.col("payload_digest")).otherwise(damaged)).drop("found")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record``: the bytes of every WARC record, as a WARC file holds them."""
    return _rebuilt(spark, path).select("page_id", "record")

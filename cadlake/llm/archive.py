"""A content-addressed archive of web pages.

Each payload is stored once under its SHA-256 digest; the exact header of every
record is stored apart and names the digest. Joining the two gives back the
records of a WARC file, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.operators.common import spread

PAYLOADS, HEADERS = "payloads", "headers"

_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 digest in upper-case base32: four digits for every five of its hexadecimal ones."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX_DIGITS, _BASE32_DIGITS)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing without a value; line breaks in the value are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) into the new folder ``path``.

    The payload is the html in UTF-8, a missing one being empty. Among records
    with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest page_id is a response and the others are revisits of it; all
    smaller ones are responses. Rows that share this smallest id are all
    responses. ``date`` is the time of capture that the headers carry. Other
    columns are ignored.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))

    # Equal digests must stand for equal bytes: the least and the greatest payload of each are compared.
    stored = rows.groupBy("digest").agg(F.min("payload").alias("payload"), F.max("payload").alias("other"))
    verified = F.when(F.col("payload") == F.col("other"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("different payloads with digest "), F.col("digest"))).cast("binary")
    )
    stored.select("digest", verified.alias("payload")).write.parquet(f"{path}/{PAYLOADS}")

    facts = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    first = facts.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    facts = facts.join(spread(first), "digest")
    again = (F.col("bytes") >= least_bytes) & (F.col("page_id") != F.col("first_id"))
    kind = F.when(again, "revisit").otherwise("response")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), _field("Content-Length", F.col("bytes")), F.lit("\r\n")
    )
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(again, _field("WARC-Refers-To", _record_id(F.col("first_id")))).otherwise(""),
        F.when(again, _field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", F.length(http) + F.when(again, 0).otherwise(F.col("bytes"))),
        F.lit("\r\n"),
        http,
    )
    facts.select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/{HEADERS}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, header, payload) of every record; revisits get the payload of the record they refer to."""
    headers, payloads = (spark.read.parquet(f"{path}/{name}") for name in (HEADERS, PAYLOADS))
    return headers.join(payloads, "digest").select("page_id", "header", "payload")


def header_field(name: str) -> Column:
    """The value of a record's header field, or null."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def record_bytes(records: DataFrame) -> Column:
    """A record as it stands in a WARC file, without the two line breaks that follow it."""
    body = F.when(header_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(records["payload"])
    return F.concat(records["header"].cast("binary"), body)


def export_warc(records: DataFrame, path: str) -> None:
    """Writes the records as WARC files into the new folder ``path``."""
    text = record_bytes(records).cast("string").alias("value")
    records.select(text).write.option("lineSep", "\r\n\r\n").text(path)

"""Write pages as WARC 1.1 archives (ISO 28500) with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildledger.llm.corpus import deduplicate_by_id
from wildledger.operators.skew import broadcast_if_small, with_group_summary
from wildledger.session import materialise

RECORD_ID_FORMAT = "<urn:page:%d>"

# The base-32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_STANDARD_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one uncompressed record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    The payload is the UTF-8 encoded page, preceded by HTTP headers that give its length. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the smallest id gets a response record and the rest get header-only
    revisit records that refer to it. Only digests are shuffled to find duplicates. Each task writes one archive
    through Spark's commit protocol, so a failed attempt leaves no partial output.

    Null html is written as an empty payload. A null or empty URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Null and duplicate ids are handled as in ``corpus``. Empty input gives a directory with no records.
    """
    rows = deduplicate_by_id(
        pages.selectExpr("bigint(page_id)", "string(url)", "string(html)"),
        "page_id",
        "html",
    )
    rows = rows.selectExpr("page_id", "url", "coalesce(binary(html), X'') AS payload")
    revisit_candidates = rows.filter(F.length("payload") >= min_revisit_bytes)
    digests = revisit_candidates.selectExpr(
        "page_id", "unhex(sha2(payload, 256)) AS digest"
    )
    duplicates = with_group_summary(
        materialise(digests), ["digest"], "page_id", min_size=2
    ).filter("page_id > group_first")
    revisits = broadcast_if_small(
        materialise(duplicates.selectExpr("page_id", "group_first AS refers_to"))
    )
    annotated = rows.withColumn("sha1", F.sha1("payload")).join(
        revisits, "page_id", "left"
    )

    is_revisit = F.col("refers_to").isNotNull()
    http_headers = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    ).cast("binary")
    block = F.when(is_revisit, http_headers).otherwise(
        F.concat(http_headers, "payload")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string(RECORD_ID_FORMAT, "page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), sha1_hex_to_base32(F.col("sha1"))
        ),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string(RECORD_ID_FORMAT, "refers_to")
        ),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines)
    record = F.concat(warc_header.cast("binary"), F.lit(b"\r\n\r\n"), block)
    # The text writer passes bytes through unchanged, and its line separator terminates each record.
    annotated.select(record.cast("string")).write.text(
        path, compression="none", lineSep="\r\n\r\n"
    )


def sha1_hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the 32-character upper-case Base32 form used in WARC headers."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(F.concat(*groups), _SPARK_BASE32, _STANDARD_BASE32)


def _target_uri(url: Column) -> Column:
    for char in " \t\n\v\f\r":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.when(F.length(url) > 0, url).otherwise("about:blank")

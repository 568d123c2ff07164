"""Tests for WARC reading and writing, using synthetic archives and pages, including forged and corrupt ones."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate

import pytest

from tests.llm.samples import load_sample_rows
from tests.support import assert_rows, data_folder, make_df
from wildledger.llm import queries
from wildledger.llm.warc_reader import read_warc
from wildledger.llm.warc_writer import write_warc

PAGES_SCHEMA = "page_id long, url string, html string, digest string, refers_to string, payload string"


def make_warc_record(payload: bytes, content_length: int | None = None) -> bytes:
    content_length = len(payload) if content_length is None else content_length
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\nNOTE: c\r\ncontent-length: %d"
        % content_length
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, payload)


def adversarial_payloads() -> list[bytes]:
    """Return payloads that embed whole archives, or a header whose length points exactly at the next real record."""
    rng = random.Random(0)
    embedded_archive = make_warc_record(b"inner") * 12
    suffixes = [
        embedded_archive,
        make_warc_record(embedded_archive),
        make_warc_record(b"rejoins")[:-4],
        gzip.compress(make_warc_record(b"x")),
        b"WARC/1.1\r\n",
        b"",
    ]
    return [
        rng.randbytes(rng.randrange(300)) + rng.choice(suffixes) for _ in range(60)
    ] + [b""]


def expected_record_metadata(pages: dict[int, str]) -> list[tuple]:
    first_id_by_html = {
        html: page_id for page_id, html in sorted(pages.items(), reverse=True)
    }
    return [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        )
        + (
            ("response", None)
            if first_id_by_html[html] == page_id
            else ("revisit", first_id_by_html[html])
        )
        for page_id, html in pages.items()
    ]


@pytest.mark.parametrize("range_bytes", [1500, 10**6])
def test_reads_only_top_level_records(spark, tmp_path, range_bytes):
    payloads, expected = adversarial_payloads(), []
    for filename, encode in {
        "plain 100%.warc": bytes,
        "members.warc.gz": lambda data: gzip.compress(data, 0),
    }.items():
        members = [encode(make_warc_record(payload)) for payload in payloads]
        (tmp_path / filename).write_bytes(b"".join(members))
        expected += zip(
            accumulate(map(len, members), initial=0),
            payloads,
            ["a b, c"] * len(payloads),
        )
    (tmp_path / "empty.warc").touch()
    assert_rows(
        read_warc(spark, str(tmp_path), range_bytes).selectExpr(
            "offset", "payload", "headers.note"
        ),
        expected,
    )


def test_corrupt_record_raises_if_strict_and_skips_rest_of_file_otherwise(
    spark, tmp_path
):
    (tmp_path / "damaged.warc").write_bytes(
        make_warc_record(b"whole")
        + make_warc_record(b"wrong length", 3)
        + make_warc_record(b"beyond") * 3
    )
    with pytest.raises(
        Exception, match=f"no whole record at offset {len(make_warc_record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path), 200).collect()
    assert_rows(
        read_warc(spark, str(tmp_path), 200, strict=False), [(b"whole",)], "payload"
    )


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    pages = [
        (1, None, "ab"),
        (2, "", "ab"),
        (3, "http://a/ b\r\nWARC-Type: x", "abc"),
        (4, "http://é", "abc"),
    ]
    write_warc(
        make_df(spark, PAGES_SCHEMA, pages),
        f"{tmp_path}/out",
        queries.CAPTURED,
        min_revisit_bytes=3,
    )
    select_exprs = ["headers['warc-type']", "headers['warc-target-uri']", "payload"]
    records_df = read_warc(spark, f"{tmp_path}/out").selectExpr(*select_exprs)
    blank_url_row = ("response", "about:blank", b"ab")
    encoded_url_row = ("response", "http://a/%20b%0D%0AWARC-Type:%20x", b"abc")
    assert_rows(
        records_df,
        [blank_url_row, blank_url_row, encoded_url_row, ("revisit", "http://é", b"")],
    )


@pytest.mark.parametrize("empty", [False, True])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, empty):
    forged_records = make_warc_record(b"forged").decode() * 3
    pages = {
        -3: "é\0\r\n\r\n",
        1: "",
        2: "",
        5: forged_records,
        4: forged_records,
        6: "é\0\r\n\r\n",
        7: "long " * 2_000_000,
        8: "z",
    }
    rows = [
        (page_id, None, html or None, "x", "y", "z") for page_id, html in pages.items()
    ]
    rows += [(2, "u", ""), (8, "u", "a"), (8, None, "z"), (None, "u", "lost")]
    make_df(spark, PAGES_SCHEMA, [] if empty else rows).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows(
        queries.archived_pages(spark, str(tmp_path)),
        [] if empty else expected_record_metadata(pages),
    )


def test_sample_pages_round_trip_through_warc(spark):
    pages = {row["page_id"]: row["html"] for row in load_sample_rows("pages", "sf0.01")}
    assert_rows(
        queries.archived_pages(spark, data_folder("sf0.01")),
        expected_record_metadata(pages),
    )

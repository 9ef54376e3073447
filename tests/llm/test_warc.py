"""Tests for WARC archives: lossless round trips and handling of deliberately corrupted files."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from ebbtide.llm import warc_format
from ebbtide.llm.warc import index_pages, read_warc, write_warc
from ebbtide.llm.warc_format import (
    CorruptArchiveError,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.rows import at, make_df, collect_rows, collect_column

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = at("2026-01-02T03:04:05")
GZIP_MEMBER = encode_record({"WARC-Type": "resource"}, b"hello", level=1)


def test_round_trip_across_multiple_files_is_byte_exact(spark, tmp_path):
    adversarial_html = "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (1, "http://a.example/é x\r\nPage-ID: 9", adversarial_html),
        (2, None, None),
        (3, "", ""),
        (None, "u", random_text(300_000, 1)),
    ]
    output_dir = tmp_path / "odd name"
    files_df = write_warc(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages)),
        str(output_dir),
        CAPTURED_AT,
        file_bytes=1,
    )
    (output_dir / ".part-of-a-lost-task.warc.gz").write_bytes(GZIP_MEMBER[:9])
    records = {
        row.headers.get("page-id"): row
        for row in read_warc(spark, str(output_dir)).collect()
    }
    assert files_df.count() == len(list(output_dir.glob("part-*"))) == 4
    assert [bytes(records[key].payload).decode() for key in ("1", "2", "3", None)] == [
        html or "" for *_, html in pages
    ]
    assert (
        records["1"].headers["warc-target-uri"]
        == "http://a.example/%C3%A9%20x%0D%0APage-ID:%209"
    )
    assert records["1"].headers["warc-date"] == "2026-01-02T03:04:05Z"
    member = Path(records["1"].file.removeprefix("file:")).read_bytes()[
        records["1"].offset :
    ][: records["1"].length]
    assert gzip.decompress(member).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_deduplicates_large_payloads(strained, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(page_id, "u", large_html) for page_id in (None, 1, 1, 7, 7)] + [
        (2, "u", small_html),
        (3, "u", small_html),
    ]
    write_warc(
        make_df(strained, PAGE_SCHEMA, pages), str(tmp_path / "out"), CAPTURED_AT
    )
    records_df = read_warc(strained, str(tmp_path / "out"))
    index_df = index_pages(records_df)
    assert collect_rows(
        index_df, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        *[(page_id, "revisit", 7, 1000) for page_id in (None, 1, 1)],
        *[(page_id, "response", None, 999) for page_id in (2, 3)],
        *[(7, "response", None, 1000)] * 2,
    ]
    assert set(collect_column(index_df, "payload_digest")) == {
        hashlib.sha1(html.encode()).hexdigest() for html in (large_html, small_html)
    }
    assert collect_column(records_df, "payload").count(b"") == 3


def test_empty_input_creates_empty_directory_that_is_not_overwritten(spark, tmp_path):
    empty_df = make_df(spark, PAGE_SCHEMA, [])
    output_dir = str(tmp_path / "out")
    assert write_warc(empty_df, output_dir, CAPTURED_AT).isEmpty()
    assert index_pages(read_warc(spark, output_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(empty_df, output_dir, CAPTURED_AT)


@pytest.mark.parametrize("read_bytes", [1, 7, len(GZIP_MEMBER), 4096])
def test_gzip_members_are_parsed_for_any_read_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    assert (
        list(iter_gzip_members(io.BytesIO(GZIP_MEMBER * 3), 1000))
        == [(len(GZIP_MEMBER), gzip.decompress(GZIP_MEMBER))] * 3
    )


@pytest.mark.parametrize(
    "content, complaint",
    [
        (GZIP_MEMBER[:-1], "ends inside"),
        (GZIP_MEMBER[:-8] + bytes(8), "broken gzip"),
        (gzip.compress(bytes(1001)), "exceeds"),
    ],
    ids=["cut", "checksum", "bomb"],
)
def test_rejects_corrupt_gzip_member(content, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(iter_gzip_members(io.BytesIO(content), 1000))


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"hello", b"jello", "block-digest"),
        (b"Length: 5", b"Length: 4", "does not end"),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
        (b"sha1:", b"nothing:", "unreadable digest"),
        (
            b"WARC-Type: resource",
            b"WARC-Payload-Digest: md5:" + b"0" * 32,
            "payload-digest",
        ),
    ],
)
def test_rejects_invalid_record_framing_or_digest(old, new, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        decode_record(gzip.decompress(GZIP_MEMBER).replace(old, new))


def test_decodes_records_from_third_party_writers():
    digest = hashlib.sha256(b"hi").hexdigest().encode()
    record = decode_record(
        b"WARC/1.0\r\nnote: a\r\n\tb\r\nwarc-block-digest: SHA-256:%s\r\ncontent-length:2\r\n\r\nhi\r\n\r\n"
        % digest
    )
    assert (record.headers["note"], record.payload) == ("a b", b"hi")


def test_corrupt_records_fail_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    corrupt_member = gzip.compress(
        gzip.decompress(GZIP_MEMBER).replace(b"hello", b"jello")
    )
    (tmp_path / "damaged.warc.gz").write_bytes(
        GZIP_MEMBER + corrupt_member + GZIP_MEMBER + GZIP_MEMBER[:20]
    )
    errors = [
        error
        for _, error in collect_rows(
            read_warc(spark, str(tmp_path), strict=False), "offset", "damage"
        )
    ]
    assert errors == [
        None,
        "warc-block-digest does not match",
        None,
        "the file ends inside a gzip member",
    ]
    with pytest.raises(
        Exception, match=f"at byte {len(GZIP_MEMBER)}: warc-block-digest"
    ):
        read_warc(spark, str(tmp_path)).collect()

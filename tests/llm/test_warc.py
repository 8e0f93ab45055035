"""Tests for reading and writing WARC files. All pages are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import datasource as api

from propensa.llm.warc.pages import page_records, read_pages
from propensa.llm.warc.records import (
    compress_record,
    encode_record,
    read_compressed_records,
    read_records,
)
from propensa.llm.warc.source import WarcReader, read_warc, write_warc
from propensa.runtime import materialize
from tests.llm import made_up

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 1, 15, tzinfo=UTC)

# Handwritten to mimic third-party output: WARC 1.0, folded and mixed-case headers, and a record marker in a payload.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\nX-Note: one\r\n two\r\nX-Note: three\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http;msgtype=response\r\ncontent-length: 35\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.0\r\n\xff\x00\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: https://b.example/x\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


@pytest.fixture(scope="module")
def foreign_dir(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    (archive_dir / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (archive_dir / "older").mkdir()
    (archive_dir / "older" / "whole.warc.gz").write_bytes(
        gzip.compress(THIRD_PARTY_WARC)
    )
    (archive_dir / "lost attempt.warc.gz.open").write_bytes(b"half a rec")
    return str(archive_dir)


@pytest.fixture(scope="module")
def foreign_records(spark, foreign_dir):
    return materialize(read_warc(spark, foreign_dir))


def test_pages_roundtrip_with_deduplicated_payloads(spark, tmp_path):
    long_html = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100_000
    rows = [
        *((n, f"http://hot.example/{n}", "same") for n in range(10, 60)),
        (None, "http://hot.example/", "same"),
        (1, None, None),
        (2, "http://a.example/\r\nWARC-Type: forged", ""),
        (3, "http://b.example/ñ", long_html),
        (3, "http://b.example/ñ", long_html),
    ]
    output_dir = str(tmp_path / "new folder")
    write_warc(
        page_records(made_up.documents(spark, rows, PAGES_SCHEMA), CAPTURED_AT),
        output_dir,
        file_bytes=3000,
    )
    assert (
        len(list(tmp_path.glob("*/*.warc.gz"))) == len(list(tmp_path.glob("*/*"))) > 3
    )
    assert Counter(map(tuple, read_pages(spark, output_dir).collect())) == Counter(
        [
            (10, "http://hot.example/10", "response", None, "same"),
            *(
                (n, f"http://hot.example/{n}", "revisit", 10, "same")
                for n in range(11, 60)
            ),
            (None, "http://hot.example/", "revisit", 10, "same"),
            (1, "about:blank", "response", None, ""),
            (2, "http://a.example/%0D%0AWARC-Type: forged", "revisit", 1, ""),
            (3, "http://b.example/ñ", "response", None, long_html),
            (3, "http://b.example/ñ", "revisit", 3, long_html),
        ]
    )


def test_small_payloads_can_skip_deduplication_and_digests_use_base32_sha1(spark):
    pages_df = made_up.documents(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    records = sorted(
        page_records(pages_df, CAPTURED_AT, 3).collect(),
        key=lambda row: row.headers["WARC-Page-ID"],
    )
    assert [row.record_type for row in records] == [
        "response",
        "response",
        "response",
        "revisit",
    ]
    assert (
        records[3].refers_to == records[2].record_id
        and len({row.record_id for row in records}) == 4
    )
    assert (
        records[3].payload_digest
        == f"sha1:{base64.b32encode(hashlib.sha1(b'abc').digest()).decode()}"
    )


def test_reads_third_party_archives_and_skips_incomplete_files(foreign_records):
    actual = Counter(
        map(
            tuple,
            foreign_records.select("record_type", "http_head", "payload").collect(),
        )
    )
    assert actual == {
        ("warcinfo", None, b"info"): 2,
        ("response", b"HTTP/1.1 200 OK\r\n\r\n", b"\r\n\r\nWARC/1.0\r\n\xff\x00"): 2,
        ("request", None, b""): 2,
    }
    assert (
        foreign_records.filter("offset = 0").first().headers["x-note"]
        == "one two, three"
    )


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('response', 'request') AND content_length > 0 AND length(payload) > 0",
        "NOT startswith(target_uri, 'https:')",
        "target_uri IS NULL",
    ],
)
def test_predicate_pushdown_matches_spark_filter(
    spark, foreign_dir, foreign_records, condition
):
    expected = foreign_records.filter(condition).select("file", "offset").collect()
    assert (
        expected
        and read_warc(spark, foreign_dir, condition).select("file", "offset").collect()
        == expected
    )


def test_predicates_do_not_leak_between_scans(spark, foreign_dir):
    records_df = read_warc(spark, foreign_dir)
    union_df = records_df.filter("record_type = 'request'").union(
        records_df.filter("record_type = 'warcinfo'")
    )
    assert Counter(row.record_type for row in union_df.collect()) == {
        "request": 2,
        "warcinfo": 2,
    }
    assert records_df.count() == 6


def test_reader_pushes_down_header_predicates_and_packs_files_into_partitions(
    foreign_dir,
):
    reader = WarcReader({"path": foreign_dir, "partition_bytes": "1"})
    payload_filter = api.IsNotNull(("payload",))
    assert reader.pushFilters(
        [api.EqualTo(("record_type",), "request"), payload_filter]
    ) == [payload_filter]
    assert [
        [len(batch) for batch in reader.read(partition)]
        for partition in reader.partitions()
    ] == [[1], [1]]
    assert len(WarcReader({"path": foreign_dir}).partitions()) == 1


def test_filtered_out_block_is_not_read():
    class ReadLimitedStream(io.BytesIO):
        def read(self, size=-1):
            assert 0 <= size < 100
            return super().read(size)

    archive = encode_record({"WARC-Type": "resource"}, bytes(10_000)) + encode_record(
        {"WARC-Type": "metadata"}, b"x"
    )
    (record,) = read_records(
        ReadLimitedStream(archive),
        lambda headers: headers["warc-type"] == "metadata",
        with_blocks=True,
    )
    assert record.block == b"x"


def test_only_selected_blocks_are_decompressed_and_verified():
    resource = encode_record(
        {"WARC-Type": "resource"}, random.Random(0).randbytes(10_000)
    )
    archive = compress_record(resource, 3) + gzip.compress(THIRD_PARTY_WARC)
    assert gzip.decompress(archive) == resource + THIRD_PARTY_WARC
    records = list(
        read_compressed_records(
            io.BytesIO(archive), lambda headers: True, with_blocks=True
        )
    )
    assert records == list(
        read_records(
            io.BytesIO(resource + THIRD_PARTY_WARC),
            lambda headers: True,
            with_blocks=True,
        )
    )

    corrupted = io.BytesIO(archive[:5000] + bytes(10) + archive[5010:])
    assert (
        list(
            read_compressed_records(
                corrupted, lambda headers: headers["warc-type"] != "resource", True
            )
        )
        == records[1:]
    )
    with pytest.raises(zlib.error):
        list(read_compressed_records(corrupted, lambda headers: True, with_blocks=True))


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-4],
        b"<html>",
        THIRD_PARTY_WARC.replace(b": 35", b": 3"),
        THIRD_PARTY_WARC[:30],
    ],
)
@pytest.mark.parametrize("with_blocks", [True, False])
def test_invalid_record_framing_raises(damaged, with_blocks):
    with pytest.raises(ValueError, match="byte"):
        list(read_records(io.BytesIO(damaged), lambda headers: True, with_blocks))


def test_corrupted_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC)[:-30])
    with pytest.raises(PySparkException, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_write_accepts_empty_input_and_rejects_existing_output(
    spark, tmp_path, foreign_dir
):
    records_df = page_records(made_up.documents(spark, [], PAGES_SCHEMA), CAPTURED_AT)
    write_warc(records_df, str(tmp_path / "none"))
    assert read_pages(spark, str(tmp_path / "none")).collect() == []
    with pytest.raises(FileExistsError):
        write_warc(records_df, foreign_dir)

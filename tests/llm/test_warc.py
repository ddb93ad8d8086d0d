"""Tests for WARC I/O. All archives are synthetic, and some are deliberately corrupted."""

import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard

from tests.llm.corpus import row_multiset, generate_text, run_sql, table
from tests.support.compare import assert_same_rows, collect_rows
from tripmart.llm import plain_sql, queries
from tripmart.llm.warc import list_archived_pages, read_archives, write_archives
from tripmart.sources.landing import STREAMED_SCHEMES_SETTING


def make_warc_record(body, length=None, extra="", kind="WARC-Type: resource\r\n"):
    header = (
        f"WARC/1.0\r\n{kind}WARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
        f"{extra}Content-Length: {len(body) if length is None else length}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def test_archive_round_trip_matches_reference_sql(spark, sample_dir):
    expected = run_sql(plain_sql.ARCHIVE_ROUND_TRIP, sample_dir)
    assert_same_rows(
        collect_rows(queries.archive_round_trip(spark, sample_dir)), expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path):
    threshold_payload = "é" * 50
    fake_headers = "\r\n\r\nWARC/1.1\r\n" * 20
    rows = [
        (1, None, None),
        (2, "a\r\nPage-ID: 9", ""),
        (3, "", "x" * 99),
        (4, "", "x" * 99),
    ]
    rows += [(5, "a", fake_headers)] * 2 + [
        (6, "a", generate_text(1, 500_000)),
        (-7, "a", threshold_payload),
    ]
    revisits = [
        (page_id, "a", threshold_payload) for page_id in (None, *range(10, 300))
    ]
    write_archives(table(spark, "pages", rows + revisits), f"{tmp_path}/with space%")
    archived_df = list_archived_pages(read_archives(spark, f"{tmp_path}/with space%"))

    def summarize_page(page_id, _, html):
        payload = (html or "").encode()
        return page_id, len(payload), hashlib.sha256(payload).hexdigest()

    expected = Counter((*summarize_page(*row), "response", None) for row in rows)
    expected.update((*summarize_page(*row), "revisit", -7) for row in revisits)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert row_multiset(archived_df, *columns) == expected


def test_archive_is_readable_by_standard_zstd_decoder_with_dictionary(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id, 900))
        for page_id in range(400)
    ]
    write_archives(table(spark, "pages", rows, partitions=1), f"{tmp_path}/out")
    (archive,) = [file.read_bytes() for file in tmp_path.glob("out/*.warc.zst")]
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    decompressed = decoder.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert magic == 0x184D2A5D and decompressed.startswith(b"WARC/1.1\r\n")
    assert decompressed.count(b"\r\n\r\nWARC/1.1\r\n") == 399
    assert (
        decoder.decompressobj().decompress(archive[8 + size :]).count(b"WARC/1.1") == 1
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(archive[8 + size :])


@pytest.mark.parametrize("streamed", ["file", ""])
def test_reader_reports_each_corrupt_record_and_continues(spark, tmp_path, streamed):
    samples = [
        make_warc_record(generate_text(seed, 50).encode()) for seed in range(200)
    ]
    dictionary = zstandard.train_dictionary(2000, samples)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    sha1 = base64.b32encode(hashlib.sha1(b"fine").digest()).decode()
    digest_header = f"WARC-Block-Digest:\r\n sha1:{sha1}\r\n"
    valid_frame = compress(make_warc_record(b"fine", extra=digest_header))
    faults = [
        ("wrong content-length", compress(make_warc_record(b"abc", length=2))),
        (
            "wrong content-length",
            compress(make_warc_record(b"two") + make_warc_record(b"records")),
        ),
        (
            "wrong warc-block-digest",
            compress(make_warc_record(b"vine", extra=digest_header)),
        ),
        ("missing warc-type", compress(make_warc_record(b"", kind=""))),
        (
            "malformed header line",
            compress(make_warc_record(b"", extra="no colon\r\n")),
        ),
        ("no WARC header", compress(b"HTTP/1.1 200 OK\r\n\r\n")),
        ("oversized record", compress(make_warc_record(bytes(200_000)))),
        ("undecodable frame", valid_frame[:-4] + b"junk"),
        ("undecodable frame", b"not a frame" * 500),
        ("cut-off frame", valid_frame[:-6]),
    ]
    skippable_frame = make_skippable_frame(0x184D2A53, b"extension")
    frames = b"".join(valid_frame + skippable_frame + frame for _, frame in faults)
    (tmp_path / "a.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A5D, dictionary.as_bytes()) + frames
    )
    (tmp_path / "b.warc.zst").write_bytes(
        zstandard.compress(make_warc_record(b"no dictionary"))
    )
    (tmp_path / "c.warc.zst").write_bytes(b"")
    spark.conf.set(STREAMED_SCHEMES_SETTING, streamed)
    try:
        records_df = read_archives(spark, str(tmp_path), most_record_bytes=100_000)
    finally:
        spark.conf.unset(STREAMED_SCHEMES_SETTING)
    actual = [
        row["fault"] or row["payload"]
        for row in collect_rows(records_df.orderBy("archive", "offset"))
    ]
    assert actual == [
        *(value for fault, _ in faults for value in (b"fine", fault)),
        b"no dictionary",
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_archives(table(spark, "pages", []), f"{tmp_path}/out")
    assert list_archived_pages(read_archives(spark, f"{tmp_path}/out")).isEmpty()

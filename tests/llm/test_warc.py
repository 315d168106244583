"""Tests for reading and writing WARC archives. All pages and archive corruption are synthetic."""

import hashlib
import struct

import pytest
import zstandard

from tests.builders import write_file
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text
from tillhouse.llm.warc import page_inventory, read_warc, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"


def record(body: bytes = b"hello", more: str = "") -> bytes:
    headers = "WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:a>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
    return (
        f"{headers}{more}Content-Length: {len(body)}\r\n\r\n".encode()
        + body
        + b"\r\n\r\n"
    )


def test_pages_round_trip_through_standard_archives(spark, tmp_path):
    rows = [
        (
            i,
            f"https://a.example/{i}",
            f"<p>é {generate_text(i, 60)}\r\n\r\nWARC/1.1</p>",
        )
        for i in range(300)
    ]
    write_warc(
        documents(spark, rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
        archive_bytes=40_000,
    )
    records_df = read_warc(spark, str(tmp_path)).select("target_uri", "payload")
    assert_same_rows(records_df, [(url, html.encode()) for _, url, html in rows])

    archives = [path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst")]
    assert len(archives) > 1
    for content in archives:
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
            content, read_across_frames=True
        )
        assert magic == 0x184D2A5D and stream.read().startswith(b"WARC/1.1\r\n")


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(spark, tmp_path):
    large = "é" * 500
    small = "e" * 999
    huge = generate_text(1, 400_000)
    responses = [
        (9, large),
        (9, large),
        (2, small),
        (3, small),
        (4, None),
        (5, ""),
        (9, huge),
        (None, "x" * 1000),
    ]
    revisits = [(1, large), (1, large), (None, large)]
    urls = [None, "", "http://a/\r\nWARC-Type: x"] * 4
    pages_df = documents(
        spark,
        [
            (page_id, url, html)
            for (page_id, html), url in zip(responses + revisits, urls)
        ],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path / "out"))

    def summarize_page(page_id: int | None, html: str | None) -> tuple:
        return (
            page_id,
            len((html or "").encode()),
            hashlib.sha1((html or "").encode()).hexdigest(),
        )

    expected = [(*summarize_page(*page), "response", None) for page in responses]
    expected += [(*summarize_page(*page), "revisit", 9) for page in revisits]
    records_df = read_warc(spark, str(tmp_path))
    assert_same_rows(page_inventory(records_df), expected)
    assert_same_rows(
        records_df.filter("record_type = 'revisit'").select("payload"), [(b"",)] * 3
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(documents(spark, [], PAGE_SCHEMA), str(tmp_path / "out"))
    assert page_inventory(read_warc(spark, str(tmp_path))).collect() == []


def test_reads_uncompressed_dictionary_skippable_frames_and_folded_headers(
    spark, tmp_path
):
    dictionary = zstandard.train_dictionary(
        2000, [record(generate_text(i, 20).encode()) for i in range(200)]
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    bodies = [b"\0" * 500_000, zstandard.compress(b"a frame in a payload"), b""]
    frames = [
        compressor.compress(record(body, "Note: one\r\n two\r\n")) for body in bodies
    ]
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    path = write_file(
        tmp_path / "a.warc.zst",
        dictionary_frame + (struct.pack("<II", 0x184D2A51, 2) + b"hi").join(frames),
    )
    assert_same_rows(
        read_warc(spark, path).select("payload", "headers.note"),
        [(body, "one two") for body in bodies],
    )


def test_corrupt_record_is_reported_without_affecting_other_records(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(record())
    corrupt_cases = [
        ("content length", compress(record().replace(b"Length: 5", b"Length: 4"))),
        ("content length", compress(record() * 2)),
        ("missing header warc-type", compress(record().replace(b"WARC-Type", b"Kind"))),
        ("version", compress(b"<html>")),
        ("date", compress(record().replace(b"2024-01", b"January"))),
        (
            "block digest",
            compress(record(more=f"WARC-Block-Digest: sha1:{'A' * 32}\r\n")),
        ),
        ("checksum", valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])),
        ("not a Zstandard frame", b"junk"),
        ("cut short", valid_frame[:-9]),
    ]
    path = write_file(
        tmp_path / "a.warc.zst",
        b"".join(valid_frame + frame for _, frame in corrupt_cases),
    )
    rows = read_warc(spark, path, strict=False).sort("offset").collect()
    assert [row.payload for row in rows] == [b"hello", None] * len(corrupt_cases)
    assert all(
        reason in row.error for (reason, _), row in zip(corrupt_cases, rows[1::2])
    )
    with pytest.raises(
        Exception, match=f"a.warc.zst at byte {len(valid_frame)}: the content length"
    ):
        read_warc(spark, path).collect()


def test_decompression_bomb_is_reported_without_affecting_other_records(
    spark, tmp_path
):
    frames = [
        zstandard.compress(record(body))
        for body in (b"before", bytes(50 << 20), b"after")
    ]
    path = write_file(tmp_path / "a.warc.zst", b"".join(frames))
    records_df = read_warc(spark, path, strict=False, max_record_bytes=1000).select(
        "payload", "error"
    )
    assert_same_rows(
        records_df,
        [
            (b"before", None),
            (None, "the frame holds more than 1000 bytes"),
            (b"after", None),
        ],
    )

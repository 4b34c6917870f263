import hashlib
import struct
from base64 import b32encode
from collections import Counter

import pytest
import zstandard

from orderloom.llm.corpus import TABLE_SCHEMAS, read_corpus_table
from orderloom.llm.queries import archived_pages
from orderloom.llm.warc import read_warc, write_warc
from orderloom.llm.warc_format import Capture, decode_record, encode_record, read_frames
from tests.llm.support import prose, with_conflicting_columns

# Synthetic pages. The body of page 6 mimics a WARC record, and the URL of page 7 attempts header injection.
PAGES = [
    (3, "http://a.example/3", "<p>é</p>"),
    (1, "http://a.example/1", "<p>é</p>"),
    (1, "http://a.example/1", "<p>é</p>"),
    (None, None, "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.example/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (7, "http://a.example/ü \r\nWARC-Type: revisit", prose(1, 200_000)),
    (8, "http://a.example/8", prose(1, 200_000)),
]


def expected_records(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    first_ids = {
        payload: page_id
        for page_id, payload in sorted(
            (p for p in payloads if p[0] is not None), reverse=True
        )
    }
    for page_id, payload in payloads:
        original_id = (
            first_ids[payload]
            if first_ids[payload] != page_id and len(payload) >= min_revisit_bytes
            else None
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if original_id is None else "revisit"
        ), original_id


@pytest.mark.parametrize("smallest", [0, 10])
def test_edge_case_pages_round_trip(strained_spark, tmp_path, smallest):
    pages_df = with_conflicting_columns(
        strained_spark.createDataFrame(PAGES, TABLE_SCHEMAS["pages"]),
        "payload",
        "digest",
    )
    write_warc(
        pages_df, str(tmp_path / "warc"), revisit_from_bytes=smallest, archive_bytes=1
    )
    records = read_warc(strained_spark, str(tmp_path / "warc")).collect()
    actual = Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in records
    )
    assert actual == Counter(expected_records(PAGES, smallest))
    payloads_by_id = {record.page_id: record.payload for record in records}
    restored = {
        record.page_id: payloads_by_id[record.refers_to or record.page_id]
        for record in records
    }
    assert restored == {page_id: (html or "").encode() for page_id, _, html in PAGES}


def test_records_decompress_independently_and_dictionary_improves_compression(
    spark, sample_dir, tmp_path
):
    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    output_dir = tmp_path / "warc"
    archived_rows = archived_pages(spark, sample_dir, str(output_dir)).collect()
    assert Counter(map(tuple, archived_rows)) == Counter(expected_records(pages))
    (archive,) = (file.read_bytes() for file in output_dir.glob("*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    assert magic == 0x184D2A5D and dictionary.dict_id()
    byte_ranges = sorted(
        read_warc(spark, str(output_dir)).select("offset", "length").collect()
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    records = [
        decompressor.decompress(archive[offset : offset + length])
        for offset, length in byte_ranges
    ]
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert decompressor.stream_reader(
        archive, read_across_frames=True
    ).read() == b"".join(records)
    assert sum(length for _, length in byte_ranges) < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_rejects_corrupt_payload_and_truncated_frame():
    record = encode_record(
        Capture(1, "http://a.example/", b"payload", None, None), "2026-01-01T00:00:00Z"
    )
    with pytest.raises(ValueError, match="digest"):
        decode_record(record.replace(b"\npayload", b"\npaylood"))
    with pytest.raises(ValueError, match="ends within"):
        list(read_frames(memoryview(zstandard.compress(record)[:-3])))


def test_empty_table(spark, tmp_path):
    write_warc(
        spark.createDataFrame([], TABLE_SCHEMAS["pages"]), str(tmp_path / "warc")
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from epitally.llm.warc import read_archive, write_archive
from tests.llm.corpus import documents, sorted_rows, random_words

PAGES_SCHEMA = "page_id long, url string, html string"


def make_site_pages(count: int) -> list[tuple]:
    """Generate synthetic pages with shared boilerplate markup."""
    rng = random.Random(1)
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in random_words(rng, 60)
    )
    pages = (
        f"<ul>{menu}</ul><p>{' '.join(random_words(rng, 30))}" for _ in range(count)
    )
    return [(n, f"https://example.org/{n}", html) for n, html in enumerate(pages)]


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (9, "https://example.org/a", warc_like_html),
        (-3, None, warc_like_html),
        (None, "x", warc_like_html),
    ]
    rows += [(4, "https://example.org/é \r\nWARC-Type: revisit", None), (5, "", "")]
    rows += [(6, "u", "twice")] * 2 + [(7, "u", "twice"), (8, "u", "long " * 2_000_000)]
    write_archive(documents(spark, rows, PAGES_SCHEMA), str(tmp_path / "wéb archive"))
    records = read_archive(spark, str(tmp_path / "wéb archive")).collect()

    expected, original_ids = [], {9: -3, 5: 4, 7: 6}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected.append(
            (page_id, record_type, original_id, len(payload), digest, stored_payload)
        )
    assert sorted_rows((row[0], *row[2:]) for row in records) == sorted_rows(expected)
    urls = {row.page_id: row.url for row in records}
    assert urls[4] == "https://example.org/%C3%A9%20%0D%0AWARC-Type:%20revisit"
    assert urls[-3] == "about:blank"


def test_each_record_decompresses_independently_with_header_dictionary(spark, tmp_path):
    pages = make_site_pages(300)
    duplicate_page = (1000, "https://example.org/copy", pages[0][2])
    warc_date = datetime(2024, 5, 6, tzinfo=UTC)
    pages_df = spark.createDataFrame([*pages, duplicate_page], PAGES_SCHEMA)
    index = write_archive(
        pages_df, f"file://{tmp_path}", warc_date, file_bytes=20_000
    ).collect()
    assert len({entry.file for entry in index}) > 2

    headers, size_without_dict = {}, 0
    for entry in index:
        data = (tmp_path / entry.file).read_bytes()
        magic, length = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + length])
        )
        compressed = data[entry.offset : entry.offset + entry.length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(compressed).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            compressed, allow_extra_data=False
        )
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers[entry.page_id] = fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-05-06T00:00:00Z"
        assert len(block) == int(fields["Content-Length"]) + 4 and block.endswith(
            b"\r\n\r\n"
        )
        size_without_dict += len(zstandard.compress(record, 6))
    assert headers[1000]["WARC-Refers-To"] == headers[0]["WARC-Record-ID"]
    assert sum(entry.length for entry in index) < 0.5 * size_without_dict
    assert read_archive(spark, f"file://{tmp_path}").count() == len(index) == 301


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = documents(
        spark,
        [(n, "u", html) for n, html in enumerate(["ab", "abc"] * 2)],
        PAGES_SCHEMA,
    )
    index = write_archive(pages_df, str(tmp_path), min_revisit_bytes=3).collect()
    assert [entry.page_id for entry in index if entry.record_type == "revisit"] == [3]


def test_ignores_orphan_files_and_raises_on_truncated_files(spark, tmp_path):
    pages_df = spark.createDataFrame(make_site_pages(3), PAGES_SCHEMA).coalesce(1)
    (entry,) = write_archive(pages_df, str(tmp_path)).tail(1)
    # Both files are deliberately corrupted to simulate a lost executor or a failed copy.
    (tmp_path / "abandoned.warc.zst").write_bytes(b"half a fi")
    assert len(read_archive(spark, str(tmp_path)).collect()) == 3
    (tmp_path / entry.file).write_bytes(
        (tmp_path / entry.file).read_bytes()[: entry.offset]
    )
    with pytest.raises(PythonException, match="ends before its last record"):
        read_archive(spark, str(tmp_path)).collect()


def test_splits_file_across_tasks_and_reads_only_matching_records(spark, tmp_path):
    pages = make_site_pages(200)
    index = write_archive(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    ).collect()
    (file_name,) = {entry.file for entry in index}
    records_df = read_archive(
        spark, str(tmp_path), task_bytes=sum(entry.length for entry in index) // 5
    )
    actual = records_df.select(
        "page_id", "payload", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, html.encode()) for n, _, html in pages
    ]
    assert len({row.task for row in actual}) == 5

    # Zero out all but two frames to verify that the filtered read skips the rest.
    data = bytearray((tmp_path / file_name).read_bytes())
    for entry in (entry for entry in index if entry.page_id not in (7, 150)):
        data[entry.offset : entry.offset + entry.length] = bytes(entry.length)
    (tmp_path / file_name).write_bytes(data)
    filtered_records = read_archive(
        spark, str(tmp_path), "page_id IN (7, 150)"
    ).collect()
    assert [row.payload.decode() for row in filtered_records] == [
        pages[7][2],
        pages[150][2],
    ]


def test_empty_input(spark, tmp_path):
    assert (
        write_archive(documents(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    )
    assert (
        read_archive(spark, str(tmp_path)).collect()
        == []
        == list(tmp_path.glob("*.zst"))
    )

"""Tests for reading and writing WARC archives, using synthetic pages."""

import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from leadflow.llm import jobs
from leadflow.llm.warc import read_archives, write_archives
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


def read_warc_records(path):
    """Yield (record, compressed size) for each zstd frame, following the spec independently of the production reader."""
    data = path.read_bytes()
    magic, size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    data = data[8 + size :]
    while data:
        assert zstandard.get_frame_parameters(data).dict_id == dictionary.dict_id() != 0
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        yield decompressor.decompress(data), len(data) - len(decompressor.unused_data)
        data = decompressor.unused_data


def test_writes_one_dictionary_compressed_frame_per_record(spark, medium_dir, out):
    pages = read_rows(medium_dir, "pages")
    expected = sorted(
        expected_index_row(page["page_id"], page["html"]) for page in pages
    )
    assert collect_sorted_tuples(jobs.warc_archive(spark, medium_dir, out)) == expected
    records, sizes = zip(
        *(
            entry
            for path in Path(out).glob("*.warc.zst")
            for entry in read_warc_records(path)
        )
    )
    assert len(records) == len(pages) and sum(sizes) < 0.9 * sum(
        len(zstandard.compress(entry)) for entry in records
    )
    for record in records:
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )


def test_large_duplicates_become_revisit_records_referring_to_max_id(
    spark, out, no_broadcast
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (None, large_html),
        *((n, large_html) for n in range(1, 2001)),
        (2000, large_html),
        (3000, small_html),
        (3001, small_html),
    ]
    write_archives(
        create_df(
            spark,
            [(n, f"http://site.example/{n}", html) for n, html in rows],
            PAGES_SCHEMA,
        ),
        out,
    )
    expected = [
        expected_index_row(n, html, 2000 if html == large_html and n != 2000 else None)
        for n, html in rows
    ]
    assert collect_sorted_tuples(read_archives(spark, out), *INDEX_COLUMNS) == expected


def test_edge_case_pages_round_trip_across_multiple_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        " ".join(random_words(1, 500_000)),
        "last",
    ]
    urls = [
        None,
        "http://site.example/é x\r\nWARC-Type: forged",
        *["http://site.example/"] * len(texts),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, zip(range(len(texts)), urls, texts), PAGES_SCHEMA),
        "payload",
        "digest",
    ).coalesce(1)
    output_dir = str(tmp_path / "odd name")
    assert write_archives(pages_df, output_dir, file_bytes=300).count() > 2
    (Path(output_dir) / "part-left-by-a-lost-task.warc.zst").write_bytes(b"half")
    _, urls, payloads = zip(
        *collect_sorted_tuples(
            read_archives(spark, output_dir), "page_id", "url", "payload"
        )
    )
    assert list(payloads) == [(text or "").encode() for text in texts]
    assert urls[:2] == (
        "about:blank",
        "http://site.example/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    )


def test_reading_truncated_archive_raises(spark, out):
    write_archives(
        create_df(
            spark,
            [(n, None, " ".join(random_words(n, 99))) for n in range(9)],
            PAGES_SCHEMA,
        ).coalesce(1),
        out,
    )
    (path,) = Path(out).glob("*.warc.zst")
    path.write_bytes(path.read_bytes()[: -list(read_warc_records(path))[-1][1]])
    with pytest.raises(Exception, match="8 of its 9 records"):
        read_archives(spark, out).collect()


def test_empty_input_commits_output_that_cannot_be_overwritten(spark, out):
    assert (
        write_archives(create_df(spark, [], PAGES_SCHEMA), out).isEmpty()
        and read_archives(spark, out).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, [], PAGES_SCHEMA), out)

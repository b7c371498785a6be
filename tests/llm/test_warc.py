"""Tests for the WARC file layout and write/read round trip. All pages are synthetic."""

import hashlib
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from callweave.llm.queries import archived_pages, read_table
from callweave.llm.sparse_join import sparse_left_join
from callweave.llm.warc import find_orphaned_revisits, read_archives, write_archives
from callweave.storage.scratch import Measured
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    sort_rows,
    collect_sorted_rows,
    collect_plan_metrics,
)


def pages(spark, rows):
    return make_df(spark, "page_id bigint, url string, html string", rows).repartition(
        2
    )


def iter_frames(path: Path):
    """Yield each frame's compressed size and decompressed content, parsing the file with only zstandard."""
    data = path.read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    data = data[8 + size :]
    while data:
        header = zstandard.get_frame_parameters(data)
        assert header.dict_id == dictionary.dict_id() != 0 and header.has_checksum
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(data)
        assert header.content_size == len(record)
        yield len(data) - len(decompressor.unused_data), record
        data = decompressor.unused_data


def test_writes_one_dictionary_compressed_frame_per_record(spark, sample_dir, tmp_path):
    source_df = read_table(spark, sample_dir, "pages")
    written_files = write_archives(source_df, str(tmp_path / "archive")).collect()
    frames = [
        frame
        for path in (tmp_path / "archive").glob("*.warc.zst")
        for frame in iter_frames(path)
    ]
    assert (
        len(frames) == sum(file.records for file in written_files) == source_df.count()
    )
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for _, record in frames
    )
    assert sum(size for size, _ in frames) < 0.8 * sum(
        len(zstandard.compress(record)) for _, record in frames
    )


def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = generate_text(1, 900_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    rows = [
        (1, "http://a.example/", large_html),
        (9, None, large_html),
        (None, "http://b.example/", large_html),
        (1, "http://a.example/", large_html),
        (2, "http://c.example/ü x\r\nWARC-Type: revisit", small_html),
        (3, "", small_html),
        (4, "http://d.example/", None),
        (5, "http://e.example/", warc_like_html),
        (6, "http://f.example/", huge_html),
    ]
    folder = str(tmp_path / "an archive 100%")
    write_archives(
        with_conflicting_columns(pages(spark, rows), "payload", "digest", "original"),
        folder,
    )
    records = read_archives(spark, folder).toArrow()
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_duplicate = html == large_html and page_id != 9
        record_fields = (
            ("revisit", 9, None) if is_duplicate else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                f"sha1:{hashlib.sha1(payload).hexdigest()}",
                *record_fields,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_rows(records, *columns) == sort_rows(expected)
    urls = dict(collect_sorted_rows(records, "page_id", "url"))
    assert (urls[2], urls[9]) == (
        "http://c.example/ü%20x%0D%0AWARC-Type:%20revisit",
        "about:blank",
    )


def test_rejects_truncated_file_and_non_empty_output_folder(spark, tmp_path):
    folder = str(tmp_path / "archive")
    write_archives(pages(spark, [(1, None, None)]), folder)
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, [(2, None, None)]), folder)
    (file,) = Path(folder).glob("*.warc.zst")
    file.write_bytes(file.read_bytes()[:-6])
    with pytest.raises(PythonException, match="ends within a record"):
        read_archives(spark, folder).collect()


def test_huge_first_page_does_not_degrade_dictionary_compression(
    spark, sample_dir, tmp_path
):
    source_df = read_table(spark, sample_dir, "pages")
    huge_page_df = pages(spark, [(-1, None, "<p>again</p>" * 400_000)])
    sizes = []
    for name, input_df in (
        ("plain", source_df),
        ("led", huge_page_df.union(source_df)),
    ):
        write_archives(input_df.coalesce(1), str(tmp_path / name))
        (file,) = (tmp_path / name).glob("*.warc.zst")
        sizes.append(
            sum(size for size, record in iter_frames(file) if len(record) < 4_000_000)
        )
    assert sizes[1] == pytest.approx(sizes[0], rel=0.05)


def test_reports_orphaned_revisits(spark, tmp_path):
    rows = [(page_id, None, "ab"[page_id % 2] * 1_000) for page_id in range(4)]
    write_archives(pages(spark, rows), str(tmp_path / "archive"))
    records_df = read_archives(spark, str(tmp_path / "archive"))
    assert collect_sorted_rows(
        find_orphaned_revisits(records_df.filter("page_id != 3")),
        "page_id",
        "refers_to",
    ) == [(1, 3)]


def test_sparse_join_without_broadcast_shuffles_only_matching_rows(spark, as_if_large):
    flags = Measured(spark.range(0, 50_000, 100).selectExpr("id", "true AS marked"))
    joined_df = sparse_left_join(spark.range(50_000), flags, ["id"])
    assert collect_plan_metrics(joined_df)["shuffled"] < 3 * flags.count
    assert collect_sorted_rows(joined_df.groupBy("marked").count()) == [
        (None, 49_500),
        (True, 500),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path / "archive")).count() == 0
    assert read_archives(spark, str(tmp_path / "archive")).count() == 0


def test_query_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        archived_pages(spark, sample_dir),
        run_sql_definition(sample_dir, "archive_records"),
    )

import gzip
import tracemalloc
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from cabstand.frames import create_small_df
from cabstand.llm.warc_reader import _iter_archive_chunks, read_archives
from cabstand.llm.warc_writer import warc_round_trip, write_archives
from tests.llm.corpora import generate_text, table, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref


def build_resource_record(payload, length=None):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nContent-Length: {length or len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def test_round_trip_handles_edge_case_pages(spark, tmp_path):
    # Synthetic content that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    bodies = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        fake_boundary,
        generate_text(1, 50_000),
        *["hot " * 30] * 400,
    ]
    pages = [
        (500 - i, [None, "http://a.example/é", fake_boundary][i % 3], html)
        for i, html in enumerate(bodies)
    ]
    pages += [pages[4], pages[5], (None, None, "é" * 50)]
    with_conflicting_columns(create_small_df(spark, pages, PAGE_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    assert Counter(warc_round_trip(spark, str(tmp_path)).collect()) == Counter(
        expected_records(pages)
    )


def test_chunks_have_running_digest_and_revisits_reference_response(spark, tmp_path):
    warc_dir = str(tmp_path / "a b")
    payload = generate_text(1, 200).encode()
    pages = create_small_df(
        spark,
        [
            (page_id, f"http://{page_id}.example", payload.decode())
            for page_id in (1, 2)
        ],
        PAGE_SCHEMA,
    )
    write_archives(pages, warc_dir, chunk_bytes=7)
    *chunks, revisit = (
        read_archives(spark, warc_dir, chunk_bytes=100)
        .orderBy("record_type", "chunk_number")
        .collect()
    )

    assert [chunk.data for chunk in chunks] == [
        payload[i : i + 100] for i in range(0, len(payload), 100)
    ]
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    assert all(
        chunk.sha256_so_far == sha256(payload[: chunk.bytes_so_far]).hexdigest()
        for chunk in chunks
    )
    assert (revisit.data, revisit.headers["warc-refers-to"]) == (
        b"",
        chunks[0].record_id,
    )
    assert revisit.record_id != chunks[0].record_id


def test_archives_roll_over_and_hold_one_gzip_member_per_record(spark, tmp_path):
    pages = create_small_df(
        spark, [(i, None, generate_text(i)) for i in range(30)], PAGE_SCHEMA
    ).coalesce(1)
    paths = write_archives(pages, str(tmp_path), archive_bytes=3_000)

    assert len(paths) > 1 and {path.name for path in tmp_path.iterdir()} == {
        Path(path).name for path in paths
    }
    remaining = b"".join(path.read_bytes() for path in tmp_path.iterdir())
    record_count = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        remaining = decompressor.unused_data
        record_count = record_count + 1
    assert record_count == 30


def test_streams_large_record_with_bounded_memory(tmp_path):
    payload = bytes(64 << 20)
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(build_resource_record(payload), 1)
    )

    tracemalloc.start()
    digests = [
        chunk[-3]
        for chunk in _iter_archive_chunks(f"file:{tmp_path}/huge.warc.gz", 1 << 20)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert (len(digests), digests[-1]) == (
        64,
        sha256(payload).hexdigest(),
    ) and peak_bytes < 8 << 20


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        build_resource_record(b"\xff\r\n\r\n") + build_resource_record(b"")
    )
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [(row.record_number, row.data) for row in rows] == [
        (0, b"\xff\r\n\r\n"),
        (1, b""),
    ]
    assert rows[0].headers["note"] == "one two"


# Intentionally corrupt records: truncated payload, wrong Content-Length and non-WARC data.
@pytest.mark.parametrize(
    "damaged",
    [
        build_resource_record(b"abcdef")[:-6],
        build_resource_record(b"abcdef", 3),
        b"junk",
    ],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(build_resource_record(b"sound") + damaged)
    with pytest.raises(PythonException, match="record 1 of .*damaged.warc"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path)) == []
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_round_trip_matches_reference_on_test_pages(spark, test_data):
    expected = expected_records(table(test_data, "pages", "page_id", "url", "html"))
    assert Counter(
        warc_round_trip(spark, str(test_data / "sf0.01")).collect()
    ) == Counter(expected)

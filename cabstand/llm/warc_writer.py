"""Write web pages as WARC archives (ISO 28500) with deduplicated payloads.

Spark finds duplicate payloads, renders the headers and splits the records into numbered chunks. Tasks stream the
chunks into archives, one gzip member per record.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from cabstand.llm.expressions import let, or_empty
from cabstand.llm.rows import join_annotations
from cabstand.llm.tables import read_pages
from cabstand.llm.warc_reader import CHUNK_BYTES, RECORD_END, read_archives
from cabstand.sources.files import Folder, as_uri
from cabstand.workspace import concurrently, scratch_folder, materialize_to_scratch

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30

# The WARC standard's profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_CONCURRENT_MOVES = 64
_GZIP_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _record_id(page: Column, warc_date: str) -> Column:
    """Build a name-based UUID, so that a revisit record can reference its response record without a lookup."""
    hex_digest = sha2(concat(to_json(page), "digest", lit(warc_date)), 256)
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).+", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _target_uri(page: Column) -> Column:
    escaped_url = regexp_replace(regexp_replace(page["url"], "\r", "%0D"), "\n", "%0A")
    return when(page.isNotNull(), coalesce(escaped_url, lit("about:blank")))


def _format_header_block(first_line: str, headers: dict[str, Column]) -> Column:
    """Format a header block, omitting headers with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_records(
    pages: DataFrame, warc_date: str, min_revisit_bytes: int
) -> DataFrame:
    """Build one record per page: ``record_id``, the headers in ``head``, and ``payload`` (empty for revisits)."""
    payload = col("payload")
    page = col("page")
    original = col("original")
    hashed_pages = pages.select(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "url").alias(
            "page"
        ),
        or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2(payload, 256))
    by_digest = hashed_pages.groupBy("digest")
    duplicates = by_digest.agg(
        F.min(page).alias("original"), count("*").alias("members")
    ).filter("members > 1")
    annotated_pages = join_annotations(
        hashed_pages, materialize_to_scratch(duplicates, "payloads"), "digest", page
    )

    is_revisit = original.isNotNull()
    http_head = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original, warc_date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": original["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_head)
        + when(is_revisit, 0).otherwise(length(payload)),
    }
    revisit_target = when(
        (original != page) & (length(payload) >= min_revisit_bytes), original
    )
    records = annotated_pages.withColumns(
        {"original": revisit_target, "record_id": _record_id(page, warc_date)}
    )
    return records.select(
        "record_id",
        concat(_format_header_block("WARC/1.1", warc_headers), http_head)
        .cast("binary")
        .alias("head"),
        when(is_revisit, lit(b"")).otherwise(payload).alias("payload"),
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each record into consecutive ``chunk_number`` and ``data`` rows, prepending ``head`` to the first chunk."""

    def split_payload(payload: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            data = payload.substr(offset + 1, lit(chunk_bytes))
            is_last = offset + chunk_bytes >= length(payload)
            return struct(
                when(offset == 0, concat("head", data)).otherwise(data), is_last
            )

        offsets = sequence(
            lit(0), greatest(length(payload) - 1, lit(0)), lit(chunk_bytes)
        )
        return transform(offsets, build_chunk).cast(
            "array<struct<data: binary, is_last: boolean>>"
        )

    exploded_chunks = posexplode(let(col("payload"), split_payload)).alias(
        "chunk_number", "chunk"
    )
    return records.select("record_id", exploded_chunks).select(
        "record_id", "chunk_number", "chunk.*"
    )


def _write_archive(
    path: str, chunks: Iterator[tuple[bytes, bool]], archive_bytes: int
) -> None:
    """Write chunks until the iterator is exhausted or the archive reaches ``archive_bytes`` at a record boundary."""
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    with filesystem.open_output_stream(fs_path, compression=None) as archive:
        compressor = None
        for data, is_last in chunks:
            compressor = compressor or zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
            archive.write(compressor.compress(data))
            if is_last:
                archive.write(compressor.compress(RECORD_END) + compressor.flush())
                compressor = None
                if archive.tell() >= archive_bytes:
                    return


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> list[str]:
    """Write one record per ``page_id``, ``url`` and ``html`` row to new archives in a folder, and return their paths.

    Among duplicate payloads of at least ``min_revisit_bytes``, the page with the smallest id (nulls last, then by URL)
    becomes the response record and the rest become revisits. A null ``html`` is written as an empty payload and a
    null URL as ``about:blank``. Duplicate rows produce identical records. Other columns are ignored, and empty input
    produces no archives. ``captured_at`` defaults to now. Archives are staged and published only after all are
    complete; output from failed attempts is never published.
    """
    target = Folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    chunks = _split_into_chunks(
        _build_records(pages, warc_date, min_revisit_bytes), chunk_bytes
    )
    with target.staging() as staging:
        staging_uri = as_uri(target / staging)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_chunks = chain.from_iterable(
                zip(batch["data"], batch["is_last"]) for batch in batches
            )
            chunk_iter = (
                (data.as_py(), is_last.as_py()) for data, is_last in arrow_chunks
            )
            for first_chunk in chunk_iter:
                name = f"pages-{uuid.uuid4().hex}.warc.gz"
                _write_archive(
                    f"{staging_uri}/{name}",
                    chain([first_chunk], chunk_iter),
                    archive_bytes,
                )
                yield pa.record_batch({"name": [name]})

        file_names = [
            row.name
            for row in chunks.mapInArrow(write_partition, "name string").collect()
        ]
        # Move files concurrently, because each move is a copy on an object store.
        concurrently(
            pages.sparkSession,
            lambda name: target.move(f"{staging}/{name}", name),
            file_names,
            _MAX_CONCURRENT_MOVES,
        )
    return [target / name for name in file_names]


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the stored record metadata for each page."""
    folder = scratch_folder(spark, "warc")
    write_archives(read_pages(spark, data_dir), folder)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    declared_bytes = regexp_extract("http_head", "Content-Length: ([0-9]+)", 1).cast(
        "long"
    )
    declared_digest = substring_index(headers["warc-payload-digest"], ":", -1)
    records = read_archives(spark, folder).filter("is_last")
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("sha256_so_far"))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )

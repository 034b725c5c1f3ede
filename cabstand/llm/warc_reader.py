"""Read WARC archives (ISO 28500) as a DataFrame of chunks, so that no record has to fit in memory."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.frames import create_small_df
from cabstand.sources.files import Folder, as_uri

CHUNK_BYTES = 64 << 10
RECORD_END = b"\r\n\r\n"

_CHUNK_SCHEMA = (
    "archive string, record_number long, record_id string, record_type string, chunk_number long, is_last boolean, "
    "data binary, bytes_so_far long, sha256_so_far string, headers map<string, string>, http_head string"
)
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_MAX_HEADER_BYTES = 16 << 20


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first empty line, stopping after ``max_bytes`` bytes."""
    header_block = bytearray()
    while (line := stream.readline(max_bytes - len(header_block))).strip(b"\r\n"):
        header_block += line
    return bytes(header_block + line)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse a record's headers, keyed by lowercase name. Unfolds lines and joins the values of repeated headers."""
    if not header_block.startswith(b"WARC/") or not header_block.endswith(RECORD_END):
        raise ValueError("the record has no complete WARC header")
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    headers = {}
    for line in unfolded.split("\r\n")[1:-2]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _iter_record_chunks(
    stream: BinaryIO, headers: dict[str, str], chunk_bytes: int
) -> Iterator[tuple]:
    size = int(headers["content-length"])
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_header_block(stream, min(size, _MAX_HEADER_BYTES)) if is_http else b""
    )
    size = size - len(http_head)
    bytes_read = 0
    digest = hashlib.sha256()
    record_metadata = headers.get("warc-record-id"), headers.get("warc-type")
    for chunk_number in count():
        expected_bytes = min(chunk_bytes, size - bytes_read)
        data = stream.read(max(expected_bytes, 0))
        digest.update(data)
        bytes_read += len(data)
        if len(data) != expected_bytes or (
            bytes_read == size and stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise ValueError("the record is not as long as its header says")
        yield *record_metadata, chunk_number, bytes_read == size, data, bytes_read, digest.hexdigest(), headers, http_head.decode(
            "latin-1"
        )
        if bytes_read == size:
            return


def _iter_archive_chunks(path: str, chunk_bytes: int) -> Iterator[tuple]:
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    with io.BufferedReader(
        filesystem.open_input_stream(fs_path), CHUNK_BYTES
    ) as stream:
        for record_number in count():
            try:
                if not (header_block := _read_header_block(stream, _MAX_HEADER_BYTES)):
                    return
                yield from (
                    (path, record_number, *chunk)
                    for chunk in _iter_record_chunks(
                        stream, _parse_headers(header_block), chunk_bytes
                    )
                )
            except (KeyError, OSError, ValueError) as error:
                raise OSError(
                    f"cannot read record {record_number} of {path}: {error}"
                ) from error


def _batch_chunks(chunks: Iterable[tuple], data_index: int) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk[data_index]) + _ROW_OVERHEAD_BYTES
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``*.warc`` and ``*.warc.gz`` files into one row per ``record_id`` and ``chunk_number``.

    ``data`` holds up to ``chunk_bytes`` of the payload; an empty payload has one empty chunk. ``bytes_so_far`` and
    ``sha256_so_far`` are cumulative, so they describe the full payload when ``is_last`` is true.
    Every row includes its record's ``headers`` and ``http_head``. Each task streams one archive, and a corrupt
    archive fails the job with an error naming the file. The folder must be on a file system that Arrow supports.
    """
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        chunks = (
            chunk for path in paths for chunk in _iter_archive_chunks(path, chunk_bytes)
        )
        for rows in _batch_chunks(chunks, arrow_schema.get_field_index("data")):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    entries = Folder(spark, folder).entries()
    path_rows = [
        (as_uri(entry.path),)
        for entry in entries
        if entry.name.endswith((".warc", ".warc.gz"))
    ]
    return (
        create_small_df(spark, path_rows, "path string")
        .repartitionByRange(max(len(path_rows), 1), "path")
        .mapInArrow(read_partition, schema)
    )

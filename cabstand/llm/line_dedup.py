"""Corpus-wide deduplication of repeated line blocks, such as menus, footers and disclaimers.

Uses content-defined chunking: each text is split at the local minima of a rolling hash over its line hashes.
Boundaries depend only on nearby lines, so the interior of a shared block yields the same chunks at any offset.
Chunk hashes identify duplicate candidates, and only those are compared byte by byte.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    get,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cabstand.llm.expressions import NON_WHITESPACE, map_range_gaps, let, or_empty
from cabstand.llm.rows import (
    join_annotations,
    document_key,
    pack_rows,
    split_by_key_bitmap,
    unpack_rows,
)
from cabstand.llm.tables import read_documents
from cabstand.workspace import materialize_to_scratch

WINDOW_LINES = 2


def _split_lines(text: Column | str) -> Column:
    return split(or_empty(text), "\n")


def _chunk_text(lines: Column, chunk: Column) -> Column:
    return concat_ws("\n", F.slice(lines, chunk["start"] + 1, chunk["length"]))


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of the ``window_lines`` lines ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return coalesce(
            shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits)),
            lit(0),
        )

    def hash_window(line_hash: Column, index: Column) -> Column:
        previous_hashes = (
            rotate_left(get(hashes, index - lag), lag) for lag in range(1, window_lines)
        )
        return reduce(
            lambda acc, value: acc.bitwiseXOR(value), previous_hashes, line_hash
        )

    return transform(hashes, hash_window)


def _split_into_chunks(lines: Column, window_lines: int) -> Column:
    """Return chunks as line ranges with ``start``, ``length`` and ``end``. Only ``end`` covers trailing blank lines.

    Blank lines are ignored when choosing boundaries. Local minima are never adjacent, so every chunk has at least
    two non-blank lines.
    """

    def find_chunk_starts(rolling: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            is_minimum = (get(rolling, index - 1) > rolling[index]) & (
                rolling[index] <= get(rolling, index + 1)
            )
            return (index < F.size(rolling) - 1) & (
                (index == 0) | ((index >= 2) & is_minimum)
            )

        return F.filter(transform(rolling, lambda _, index: index), is_boundary)

    def build_chunks(nonblank_indices: Column) -> Column:
        def build_chunk(boundary: Column, next_boundary: Column) -> Column:
            start = nonblank_indices[boundary]
            last = nonblank_indices[
                coalesce(next_boundary, F.size(nonblank_indices)) - 1
            ]
            end = coalesce(get(nonblank_indices, next_boundary), F.size(lines))
            return struct(
                start.alias("start"),
                (last - start + 1).alias("length"),
                end.alias("end"),
            )

        rolling = let(
            transform(nonblank_indices, lambda index: xxhash64(lines[index])),
            lambda hashes: _rolling_hashes(hashes, window_lines),
        )
        return let(
            let(rolling, find_chunk_starts),
            lambda starts: transform(
                starts, lambda start, i: build_chunk(start, get(starts, i + 1))
            ),
        )

    return let(
        array_compact(
            transform(
                lines, lambda line, index: when(line.rlike(NON_WHITESPACE), index)
            )
        ),
        build_chunks,
    )


def _fingerprint(content: Column) -> Column:
    return xxhash64(content)


def _find_duplicate_chunks(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the duplicate chunks to drop, as a ``removed`` array per document ``key``."""

    def extract_chunks(lines: Column) -> Column:
        return transform(
            _split_into_chunks(lines, window_lines),
            lambda chunk: struct(chunk, _chunk_text(lines, chunk)),
        )

    chunk_columns = inline(let(_split_lines("text"), extract_chunks)).alias(
        "chunk", "content"
    )
    chunks = docs.select(document_key().alias("key"), "text").select(
        "key", chunk_columns
    )
    chunks = chunks.withColumn("hash", _fingerprint(col("content")))
    duplicate_hashes = materialize_to_scratch(
        chunks.groupBy("hash").count().filter("count > 1"), "shared_chunks"
    )
    candidates, _ = split_by_key_bitmap(chunks, duplicate_hashes, "hash")
    candidates = materialize_to_scratch(
        candidates.select("hash", "content", struct("key", "chunk").alias("place")),
        "suspects",
    )

    # Anti-join against the first occurrences by location to avoid joining on the duplicated content.
    first_occurrences = candidates.groupBy("hash", "content").agg(
        F.min("place").alias("place")
    )
    duplicates = candidates.join(first_occurrences, "place", "left_anti").select(
        "place.*"
    )
    return duplicates.groupBy("key").agg(
        sort_array(collect_set("chunk")).alias("removed")
    )


def _remove_duplicate_chunks(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return packed documents with their ``removed`` chunks (null if none) and deduplicated ``text``."""
    removals = materialize_to_scratch(
        _find_duplicate_chunks(docs, window_lines), "removed_chunks"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_slices = map_range_gaps(
            col("removed"),
            F.size(lines),
            lambda position, size: F.slice(lines, position, size),
        )
        return concat_ws("\n", flatten(retained_slices))

    text = when(col("removed").isNull(), col("row.text")).otherwise(
        let(_split_lines("row.text"), rebuild_text)
    )
    return join_annotations(
        pack_rows(docs, key=document_key()), removals, "key"
    ).withColumn("text", text)


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_removed_chunks`` and ``n_removed_lines``.

    Keeps the first occurrence in the document with the smallest ID. Chunks average three lines and have at least
    two, so a single repeated line is preserved, as are the edges of a shared block that are chunked together with
    other lines. A later duplicate of an entire multi-line text loses all its words. Null, blank and single-line
    texts are returned unchanged. Duplicate rows are treated as one document and get the same result.
    """
    n_lines = aggregate(
        "removed", lit(0), lambda acc, chunk: acc + chunk["end"] - chunk["start"]
    )
    return unpack_rows(
        _remove_duplicate_chunks(docs, window_lines),
        text=col("text"),
        n_removed_chunks=coalesce(array_size("removed"), lit(0)).cast("long"),
        n_removed_lines=coalesce(n_lines, lit(0)).cast("long"),
    )


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop documents that become blank."""
    cleaned = _remove_duplicate_chunks(docs, window_lines)
    return unpack_rows(
        cleaned.filter(col("removed").isNull() | col("text").rlike(NON_WHITESPACE)),
        text=col("text"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the number of chunks and lines removed."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_removed_chunks", "n_removed_lines", "text")

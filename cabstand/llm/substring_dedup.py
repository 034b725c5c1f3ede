"""Exact deduplication of long byte substrings using a distributed sparse suffix array.

Only suffixes that start at content-defined anchors and whose prefix occurs more than once are sorted;
``suffix_buckets`` explains why no duplicates are missed. They are range-partitioned on sampled boundaries, and each
bucket is sorted with multikey quicksort. Matches that may cross a bucket boundary, such as a passage shared by
thousands of documents, are sorted again from right to left. The few windows still on a bucket boundary after that
pass are compared directly.

Repeated passages of a given word count are found the same way, after replacing each word with a fixed-width hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cabstand.frames import union_all
from cabstand.llm.expressions import map_range_gaps, let, or_empty
from cabstand.llm.rows import (
    join_annotations,
    salted_join,
    pack_rows,
    attach_document_text,
    summarize_distinct_texts,
    text_digest,
    unpack_rows,
)
from cabstand.llm.suffix_buckets import WORD_BYTES, ByteWindows, hashed_words
from cabstand.llm.tables import read_documents
from cabstand.session import changed_settings
from cabstand.workspace import shuffle_partitions, materialize_to_scratch

MIN_BYTES = 400
PASSAGE_WORDS = 51
BUCKET_BYTES = 32 << 20

# Spark collects whole suffixes to choose the range boundaries, so keep the sample small.
_SAMPLE_SIZE_CONFIG_KEY = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
_SAMPLES = 50_000
_SAMPLES_PER_BUCKET = (4, 20)

_PIECE_SCHEMA = "text_id long, start int, end int, anchor int, bytes binary"
_RANGE_ARRAY_TYPE = "array<struct<start: int, end: int>>"
_PREFIX_ARRAY_TYPE = "array<struct<lead: bigint, start: int, anchor: int, size: int>>"
_TEXT_SUMMARY_TYPE = (
    f"struct<pieces: {_PREFIX_ARRAY_TYPE}, repeats: {_RANGE_ARRAY_TYPE}, n_bytes: int>"
)


def _build_text_summaries(
    docs: DataFrame, data: Column, windows: ByteWindows
) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_TEXT_SUMMARY_TYPE))

    def summarize(texts: pa.Array) -> pa.Array:
        byte_strings = (text.as_py() for text in texts)
        return pa.array(
            [(*windows.outline(text), len(text)) for text in byte_strings], arrow_type
        )

    return (
        summarize_distinct_texts(docs, arrow_udf(summarize, _TEXT_SUMMARY_TYPE)(data))
        .select("*", "summary.*")
        .drop("summary")
    )


def _find_candidate_pieces(
    docs: DataFrame, data: Column, texts: DataFrame
) -> DataFrame:
    """Return the pieces whose prefix hash (``lead``) occurs more than once, along with their bytes."""
    pieces = texts.select("text_id", inline("pieces"))
    shared_prefixes = materialize_to_scratch(
        pieces.groupBy("lead").agg(count("*").alias("members")).where("members > 1"),
        "leads",
    )
    grouped_pieces = salted_join(
        pieces, shared_prefixes, "lead", struct("text_id", "start")
    ).groupBy("text_id")
    candidates = grouped_pieces.agg(
        collect_list(struct("start", "anchor", "size")).alias("suspects")
    )
    candidates = attach_document_text(
        docs,
        materialize_to_scratch(
            candidates.join(texts.select("text_id", "key"), "text_id"), "wanted"
        ),
    )

    def extract_piece(piece: Column) -> Column:
        start, size = piece["start"], piece["size"]
        return struct(
            start, start + size, piece["anchor"], col("data").substr(start + 1, size)
        )

    piece_columns = inline(transform("suspects", extract_piece)).alias(
        "start", "end", "anchor", "bytes"
    )
    return (
        materialize_to_scratch(candidates.drop("key"), "suspects")
        .withColumn("data", data)
        .select("text_id", piece_columns)
    )


def _compare_in_buckets(
    pieces: DataFrame, windows: ByteWindows, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated ranges found within each bucket, and the unresolved pieces, reversed for the next pass."""

    def compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bucket := list(batches):
            yield from windows.compare(pa.Table.from_batches(bucket)).to_batches()

    [total_bytes] = pieces.agg(F.sum(col("end") - col("start"))).first()
    n_buckets = max(
        math.ceil((total_bytes or 0) / bucket_bytes),
        shuffle_partitions(pieces.sparkSession),
    )
    # Using the position as a tiebreaker lets boundaries fall between equal suffixes, which prevents skewed buckets.
    suffix = substr("bytes", col("anchor") + 1)
    buckets = pieces.repartitionByRange(n_buckets, suffix, "text_id", "start")
    min_samples, max_samples = _SAMPLES_PER_BUCKET
    sample_size = min(max(_SAMPLES // n_buckets, min_samples), max_samples)
    with changed_settings(
        pieces.sparkSession, {_SAMPLE_SIZE_CONFIG_KEY: str(sample_size)}
    ):
        results = materialize_to_scratch(
            buckets.mapInArrow(compare_bucket, _PIECE_SCHEMA), "buckets"
        )
    return results.where("bytes IS NULL").select(
        "text_id", "start", "end"
    ), results.where("bytes IS NOT NULL")


def _compare_directly(pieces: DataFrame, length: int) -> DataFrame:
    """Return the windows that occur more than once in ``pieces``. Each bucket emits at most one copy of a window."""
    offset = explode(sequence(lit(0), F.length("bytes") - length)).alias("skipped")
    windows = pieces.select("*", offset).selectExpr(
        "text_id",
        "start + skipped AS start",
        f"substr(bytes, skipped + 1, {length}) AS bytes",
    )
    with_counts = windows.withColumn(
        "copies", count("*").over(Window.partitionBy("bytes"))
    )
    return with_counts.where("copies > 1").selectExpr(
        "text_id", "start", f"start + {length} AS end"
    )


def _merge_ranges(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent ranges, given their independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (end < get(starts, i + 1))
    )
    return arrays_zip(merged_starts.alias("start"), merged_ends.alias("end"))


def _find_repeated_ranges(
    docs: DataFrame, data: Column, windows: ByteWindows, bucket_bytes: int
) -> DataFrame:
    """Return, per text ``digest``, the ranges (``runs``) covered by repeated windows in its binary form ``data``."""
    texts = _build_text_summaries(docs, data, windows)
    forward_ranges, unresolved = _compare_in_buckets(
        _find_candidate_pieces(docs, data, texts), windows, bucket_bytes
    )
    backward_ranges, unresolved = _compare_in_buckets(unresolved, windows, bucket_bytes)
    exact_duplicates = texts.where(
        (col("members") > 1) & (col("n_bytes") >= windows.length)
    )
    ranges = [
        exact_duplicates.selectExpr("text_id", "0 AS start", "n_bytes AS end"),
        texts.select("text_id", inline("repeats")),
        forward_ranges,
        backward_ranges.selectExpr("text_id", "-end AS start", "-start AS end"),
        _compare_directly(unresolved, windows.length),
    ]
    sorted_bounds = (
        sort_array(collect_list(bound)).alias(bound) for bound in ("start", "end")
    )
    by_text = texts.join(
        union_all(ranges).groupBy("text_id").agg(*sorted_bounds), "text_id", "left"
    )
    by_text = by_text.where("start IS NOT NULL OR members > 1")
    return materialize_to_scratch(
        by_text.select(
            "digest", "members", _merge_ranges(col("start"), col("end")).alias("runs")
        ),
        "ranges",
    )


def _find_repeated_passages(
    docs: DataFrame, n_words: int, bucket_bytes: int
) -> DataFrame:
    def to_word_offsets(byte_range: Column) -> Column:
        return struct(
            *(
                (byte_range[bound] / WORD_BYTES).cast("int").alias(bound)
                for bound in ("start", "end")
            )
        )

    data = arrow_udf(hashed_words, "binary")(or_empty("text").cast("binary"))
    ranges = _find_repeated_ranges(
        docs, data, ByteWindows(n_words * WORD_BYTES, WORD_BYTES), bucket_bytes
    )
    return ranges.select(
        "digest", "members", transform("runs", to_word_offsets).alias("passages")
    )


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never span two.
    Adds ``n_bytes``, the ``removed`` ranges as ``start`` and ``end`` UTF-8 byte offsets, and ``kept_bytes``. The new
    ``text`` is ``kept_bytes`` without the partial characters left at range boundaries. Shorter texts are unchanged,
    and null text stays null and has zero bytes. Duplicate rows count as separate occurrences. Each task sorts at most
    about ``bucket_bytes`` and needs roughly five times that much memory.

    A repeated passage is not removed if it is shorter than ``min_bytes`` or its copies differ in whitespace. Setting
    ``passage_words`` adds a ``passages`` column that reports those too: the ranges covered by repeated n-grams of that
    many words, as ``start`` and ``end`` word offsets in the input. Words are compared by 64-bit hash.
    """
    empty_ranges = array().cast(_RANGE_ARRAY_TYPE)
    extra_columns = {}
    ranges = _find_repeated_ranges(
        docs, or_empty("text").cast("binary"), ByteWindows(min_bytes), bucket_bytes
    )
    ranges = ranges.withColumnRenamed("runs", "removed")
    if passage_words:
        passages = _find_repeated_passages(docs, passage_words, bucket_bytes)
        ranges = materialize_to_scratch(
            ranges.join(passages, ["digest", "members"], "full"), "repeats"
        )
        extra_columns["passages"] = coalesce("passages", empty_ranges)
    rows = join_annotations(
        pack_rows(docs, digest=text_digest()), ranges, "digest", col("row.doc_id")
    )
    removed = coalesce("removed", empty_ranges)

    def get_kept_segments(data: Column) -> Column:
        return map_range_gaps(
            removed,
            F.length(data),
            lambda pos, size: data.substr(pos, size).cast("string"),
        )

    def strip_partial_chars(segment: Column) -> Column:
        return regexp_replace(make_valid_utf8(segment), r"\A�{1,3}|�\z", "")

    segments = let(or_empty("row.text").cast("binary"), get_kept_segments)
    text = concat_ws("", transform(segments, strip_partial_chars))
    return unpack_rows(
        rows,
        text=when(col("removed").isNull(), col("row.text")).otherwise(text),
        n_bytes=octet_length(or_empty("row.text")).cast("long"),
        removed=removed,
        kept_bytes=concat_ws("", segments).cast("binary"),
        **extra_columns,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the byte count of repeated substrings of 400+ bytes and the digest of the remaining bytes.

    Repeated passages of over 50 words, and the words in them, are counted even if they are too short to be removed.
    """
    n_kept = F.length("kept_bytes")
    n_passage_words = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(
        read_documents(spark, data_dir), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - n_kept).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        F.size("passages").cast("long").alias("n_passages"),
        n_passage_words.alias("n_passage_words"),
    )

"""Audit paginated API feeds: pagination progress, record fields and page overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    unhex,
)

from cabstand.functions.json_values import json_type, flatten_variant
from cabstand.operators.hints import prevent_filter_pushdown
from cabstand.operators.paging import (
    PAGE_KEY,
    find_feed_ends,
    extract_live_records,
    build_live_page_buckets,
    filter_live_pages,
    adjust_for_duplicate_pages,
    get_page_states,
)
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint


def summarize_feed_progress(pages: DataFrame) -> DataFrame:
    """Return each feed's live page and ride counts, end reason and number of stale pages past the end."""
    page_states = checkpoint(get_page_states(pages))
    feed_ends = find_feed_ends(page_states)
    live_pages = filter_live_pages(page_states, build_live_page_buckets(feed_ends))
    ride_counts = live_pages.groupBy("feed_id").agg(
        F.sum("record_count").alias("rides")
    )
    return feed_ends.join(ride_counts, "feed_id", "left").selectExpr(
        "feed_id",
        "end_page - 1 AS live_pages",
        "coalesce(rides, 0) AS rides",
        "end_reason",
        "stale_pages",
    )


def profile_json_fields(pages: DataFrame) -> DataFrame:
    """Count occurrences of each field path and JSON type in the live records, at any nesting depth.

    Paths use dot notation, with ``[]`` for array elements. Only per-page counts are shuffled.
    """

    def encode_type_and_path(node: Column) -> Column:
        segments = transform(
            node["path"], lambda key: coalesce(concat(lit("."), key), lit("[]"))
        )
        return concat(json_type(node["value"]), array_join(segments, ""))

    fields = sort_array(transform(flatten_variant(col("record")), encode_type_and_path))
    flagged_fields = transform(
        "fields",
        lambda field, i: struct(field, ~field.eqNullSafe(get("fields", i - 1))),
    )
    field_counts = (
        extract_live_records(pages)
        .withColumn("fields", prevent_filter_pushdown(fields))
        .select(*PAGE_KEY, inline(flagged_fields).alias("field", "is_first"))
        .groupBy(*PAGE_KEY, "field")
        .agg(count("*").alias("occurrences"), count_if("is_first").alias("rides"))
    )
    type_and_path = split("field", r"\.", 2)
    return (
        adjust_for_duplicate_pages(field_counts, pages, "occurrences", "rides")
        .groupBy(
            type_and_path[1].alias("field_path"), type_and_path[0].alias("json_type")
        )
        .agg(F.sum("occurrences").alias("occurrences"), F.sum("rides").alias("rides"))
    )


def count_page_overlaps(pages: DataFrame) -> DataFrame:
    """For each feed with live pages, count all rides and those duplicated from the previous page.

    Offset pagination repeats records when new ones arrive during a download. Records match if they have
    the same keys and values, regardless of key order; duplicates on adjacent pages are matched one to one.
    """
    ride_hash = unhex(sha2(to_json("record"), 256)).alias("ride")
    ride_counts = (
        extract_live_records(pages)
        .groupBy(*PAGE_KEY, ride_hash)
        .agg(count("*").alias("n"))
    )
    return (
        adjust_for_duplicate_pages(ride_counts, pages, "n")
        .selectExpr(
            "feed_id",
            "ride",
            "stack(2, page_number, n, 0L, page_number + 1, 0L, n) AS (page, here, before)",
        )
        .groupBy("feed_id", "page", "ride")
        .agg(F.sum("here").alias("here"), F.sum("before").alias("before"))
        .groupBy("feed_id")
        .agg(
            F.sum("here").alias("rides"),
            F.sum(least("here", "before")).alias("repeated_rides"),
        )
    )


def scan_paged_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pagination progress and the end reason for each feed's saved pages."""
    return summarize_feed_progress(read_table(spark, data_dir, "ride_pages"))


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema observed in the ride API's records."""
    return profile_json_fields(read_table(spark, data_dir, "ride_pages"))


def page_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rides duplicated from the previous page, which a load would double-count."""
    return count_page_overlaps(read_table(spark, data_dir, "ride_pages"))

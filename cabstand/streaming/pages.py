"""Streaming aggregation of saved API pages, which can arrive out of order or as duplicates.

A page is live (included in the totals) once all preceding pages have arrived, so one late page can unblock any
number of pending pages. Keyed streaming state would process each feed in a single task, so state is stored in a
table instead, with three row kinds: the processed page count per ``feed``, the totals per ``page`` that may
still be pending, and the totals per ``day``. State size does not grow with the number of processed pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabstand.frames import build_schema, union_all
from cabstand.operators.dealing import in_place
from cabstand.operators.paging import (
    find_feed_ends,
    build_live_page_buckets,
    filter_live_pages,
)
from cabstand.reports.durations import compute_page_totals
from cabstand.sources import warehouse
from cabstand.sources.table_writes import recover_pending_swaps, replace_partitions
from cabstand.sources.tables import stream_table
from cabstand.streaming.batches import follow
from cabstand.workspace import checkpoint, scratch_folder

_STATE_SCHEMA = build_schema(
    feed_id="long",
    counted_pages="long",
    page_number="long",
    state="string",
    pickup_date="date",
    timed_rides="long",
    minutes="long",
    kind="string",
)
_STATE_ROW_KINDS = ("feed", "page", "day")


def _update_state(state: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Return the state updated with a batch of pages. Redelivered pages have no effect."""
    feed_offsets, stored_pages, daily_totals = (
        state.filter(col("kind") == kind) for kind in _STATE_ROW_KINDS
    )
    feed_offsets = feed_offsets.select("feed_id", "counted_pages")
    page_totals = compute_page_totals(new_pages).drop("rides")
    pending_pages = checkpoint(
        page_totals.union(stored_pages.select(*page_totals.columns))
        .distinct()
        .join(feed_offsets, "feed_id", "left")
        .fillna(0, ["counted_pages"])
        .filter("page_number > counted_pages")
    )
    # Rebase page numbers to 1 so the pending pages can be processed as a regular feed.
    rebased_pages = pending_pages.withColumn(
        "page_number", col("page_number") - col("counted_pages")
    )
    feed_ends = checkpoint(find_feed_ends(rebased_pages))
    live_pages = filter_live_pages(rebased_pages, build_live_page_buckets(feed_ends))
    increments = live_pages.filter("timed_rides > 0").select(
        "pickup_date", "timed_rides", "minutes"
    )

    feed_offsets = feed_offsets.union(
        feed_ends.selectExpr("feed_id", "end_page - 1")
    ).groupBy("feed_id")
    daily_totals = increments.union(daily_totals.select(*increments.columns)).groupBy(
        "pickup_date"
    )
    state_dfs = (
        feed_offsets.agg(F.sum("counted_pages").alias("counted_pages")),
        pending_pages,
        daily_totals.agg(
            F.sum("timed_rides").alias("timed_rides"), F.sum("minutes").alias("minutes")
        ),
    )
    tagged_dfs = (
        df.withColumn("kind", lit(kind))
        for kind, df in zip(_STATE_ROW_KINDS, state_dfs, strict=True)
    )
    return union_all(tagged_dfs, fill_missing=True)


def _daily_means(state: DataFrame) -> DataFrame:
    daily_totals = state.filter("kind = 'day'")
    return daily_totals.selectExpr(
        "pickup_date", "timed_rides AS rides", "minutes / timed_rides AS mean_minutes"
    )


def maintain_ride_durations(
    pages: DataFrame, table: str, progress: str, every: str | None = None
) -> None:
    """Update ``table`` with the timed ride count and mean duration in minutes per UTC day, across all live pages."""
    state = f"{table}_state"
    warehouse.create_table_if_not_exists(
        pages.sparkSession, state, _STATE_SCHEMA, partitioned_by="kind"
    )
    warehouse.create_table_if_not_exists(
        pages.sparkSession, table, _daily_means(pages.sparkSession.table(state)).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        recover_pending_swaps(spark, state)
        replace_partitions(
            _update_state(spark.table(state), batch_df),
            state,
            _STATE_ROW_KINDS,
            in_place,
        )
        warehouse.replace_table(_daily_means(spark.table(state)), table)

    follow(pages, process_batch, table, progress, every)


def stream_ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved pages into a table of daily mean ride durations, and return it."""
    table = f"{warehouse.create_scratch_dataset(spark, 'live')}.ride_durations"
    maintain_ride_durations(
        stream_table(spark, data_dir, "ride_pages"),
        table,
        scratch_folder(spark, "progress"),
    )
    return spark.table(table)

"""Streaming jobs for trips and trip revisions.

These jobs do not use watermarks. Trips can arrive weeks late, and a single meter reporting a far-future
timestamp would advance the watermark past every valid trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cabstand.functions.clock import day_of, month_start
from cabstand.functions.money import revenue
from cabstand.operators.merge import get_latest_per_key
from cabstand.operators.zones import look_up
from cabstand.plans.revisions import VERSION_COLUMN
from cabstand.plans.upsert import insert_new, merge_into
from cabstand.services import pickup_time, trip_key
from cabstand.sources import warehouse
from cabstand.sources.tables import read_table, stream_table
from cabstand.streaming.batches import follow
from cabstand.workspace import scratch_folder

MONTH_COLUMN = "pickup_month"


def _with_month(trips: DataFrame) -> DataFrame:
    return trips.withColumn(MONTH_COLUMN, month_start(pickup_time(trips)))


def maintain_zone_revenue(
    trips: DataFrame,
    zones: DataFrame,
    table: str,
    progress: str,
    every: str | None = None,
) -> None:
    """Update ``table`` with the trip count and revenue per pickup date and zone name from a stream of trips.

    The state has one row per date and zone regardless of trip volume, so each micro-batch overwrites the table.
    """
    pickup = pickup_time(trips)
    totals = (
        look_up(
            trips.filter(pickup.isNotNull()),
            zones,
            "pulocationid",
            zone_name="zone_name",
        )
        .groupBy(day_of(pickup).alias("pickup_date"), "zone_name")
        .agg(count("*").alias("trips"), revenue())
    )
    warehouse.create_table_if_not_exists(trips.sparkSession, table, totals.schema)
    follow(
        totals,
        lambda batch_df: warehouse.replace_table(batch_df, table),
        table,
        progress,
        every,
        whole_result=True,
    )


def maintain_distinct_trips(
    trips: DataFrame, table: str, progress: str, every: str | None = None
) -> None:
    """Append a stream of trips to ``table``, dropping duplicates no matter how late they arrive.

    Deduplicating with streaming state would require retaining every trip indefinitely. The table already
    holds them, so each micro-batch is checked against the table partitions for its pickup months.
    """
    trips_with_month = _with_month(trips)
    warehouse.create_table_if_not_exists(
        trips.sparkSession, table, trips_with_month.schema, partitioned_by=MONTH_COLUMN
    )
    follow(
        trips_with_month,
        lambda batch_df: insert_new(batch_df, table, batch_df.columns),
        table,
        progress,
        every,
    )


def create_versioned_master(trips: DataFrame, table: str) -> None:
    """Create or replace the ``merge_revision_stream`` master table, partitioned by pickup month, with null versions."""
    initial_trips = _with_month(trips).select(
        lit(None).cast("bigint").alias(VERSION_COLUMN), "*"
    )
    warehouse.replace_table(initial_trips, table, partitioned_by=MONTH_COLUMN)


def merge_revision_stream(
    revisions: DataFrame,
    table: str,
    key: Sequence[str],
    progress: str,
    every: str | None = None,
) -> None:
    """Upsert a stream of revisions into the master table. ``key`` must include the pickup time.

    Each row stores its version, so stale, duplicate or replayed revisions never overwrite it.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        merge_into(
            _with_month(get_latest_per_key(batch_df, key, VERSION_COLUMN)),
            table,
            [*key, MONTH_COLUMN],
            VERSION_COLUMN,
        )

    follow(revisions, upsert_batch, table, progress, every)


def stream_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the green trips into a table of daily revenue by pickup zone, and return it."""
    table = f"{warehouse.create_scratch_dataset(spark, 'live')}.zone_revenue"
    trips = stream_table(spark, data_dir, "green_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    maintain_zone_revenue(trips, zones, table, scratch_folder(spark, "progress"))
    return spark.table(table)


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the for-hire trips into a deduplicated table, and return it."""
    table = f"{warehouse.create_scratch_dataset(spark, 'live')}.fhv_distinct"
    maintain_distinct_trips(
        stream_table(spark, data_dir, "fhv_trips"),
        table,
        scratch_folder(spark, "progress"),
    )
    return spark.table(table).drop(MONTH_COLUMN)


def stream_merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the yellow revisions into a master table of yellow trips, and return the full table."""
    table = f"{warehouse.create_scratch_dataset(spark, 'live')}.yellow_revised"
    trips = read_table(spark, data_dir, "yellow_trips")
    revisions = stream_table(spark, data_dir, "yellow_revisions")
    create_versioned_master(trips, table)
    merge_revision_stream(
        revisions, table, trip_key(trips), scratch_folder(spark, "progress")
    )
    return spark.table(table).drop(MONTH_COLUMN)

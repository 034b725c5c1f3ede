"""Ride duration reports, computed directly from saved API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    try_divide,
)
from pyspark.sql.types import StructType

from cabstand.functions.clock import day_of, minutes_crossed
from cabstand.functions.json_values import parse_utc_timestamp
from cabstand.operators.hints import repartition_if_small
from cabstand.operators.paging import (
    PAGE_KEY,
    find_feed_ends,
    build_live_page_buckets,
    filter_live_pages,
    parse_pages,
)
from cabstand.sources.rides import DROPOFF_KEY, PICKUP_KEY
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint

_RIDE_TIMES_SCHEMA = StructType().add(PICKUP_KEY, "string").add(DROPOFF_KEY, "string")
_TOTAL_COLUMNS = ("rides", "timed_rides", "minutes")


def compute_page_totals(pages: DataFrame) -> DataFrame:
    """Return the page ``state`` and total ``rides``, ``timed_rides`` and ``minutes`` per page and UTC pickup date.

    A page without rides produces one row. Pages are partially aggregated before the shuffle. Duplicates of a page
    are identical, so they are included in the sums, which are then divided by the number of copies.
    """
    pickup, dropoff = (
        parse_utc_timestamp(col("ride")[key]) for key in _RIDE_TIMES_SCHEMA.names
    )
    totals_with_duplicates = (
        parse_pages(repartition_if_small(pages), _RIDE_TIMES_SCHEMA)
        .select(
            *PAGE_KEY, "state", posexplode_outer("records").alias("position", "ride")
        )
        .withColumn("pickup", pickup)
        .withColumn("minutes", minutes_crossed(col("pickup"), dropoff))
        .groupBy(*PAGE_KEY, "state", day_of(col("pickup")).alias("pickup_date"))
        .agg(
            count("position").alias("rides"),
            count("minutes").alias("timed_rides"),
            F.sum("minutes").alias("minutes"),
            count_if(coalesce("position", lit(0)) == 0).alias("first_rows"),
        )
    )
    copy_count = F.sum("first_rows").over(Window.partitionBy(*PAGE_KEY))
    deduplicated_totals = {
        name: call_function("div", col(name), copy_count) for name in _TOTAL_COLUMNS
    }
    return totals_with_duplicates.withColumns(deduplicated_totals).drop("first_rows")


def compute_overall_duration(totals: DataFrame) -> DataFrame:
    """Aggregate live pages from ``compute_page_totals`` into ride count, rides with both times and mean minutes."""
    return filter_live_pages(
        totals, build_live_page_buckets(find_feed_ends(totals))
    ).agg(
        coalesce(F.sum("rides"), lit(0)).alias("rides"),
        coalesce(F.sum("timed_rides"), lit(0)).alias("timed_rides"),
        try_divide(F.sum("minutes"), F.sum("timed_rides")).alias("mean_minutes"),
    )


def mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration of API rides, measured in minute boundaries crossed."""
    return compute_overall_duration(
        checkpoint(compute_page_totals(read_table(spark, data_dir, "ride_pages")))
    )

"""Trip distance reports."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    row_number,
    when,
)

from cabstand.functions.clock import (
    day_of,
    minutes_crossed,
    month_label,
    month_start,
    in_time_range,
)
from cabstand.functions.money import revenue
from cabstand.operators.zones import name_both_ends
from cabstand.services import dropoff_time, pickup_time
from cabstand.sources.tables import read_table

BAND_LIMITS = (1, 3, 7, 10)


def distance_band(miles: Column, limits: Sequence[float] = BAND_LIMITS) -> Column:
    """Return the band label for a distance. Lower bounds are exclusive and upper bounds are inclusive."""
    band = when(miles.isNull(), "unknown").when(
        miles <= limits[0], f"up_to_{limits[0]}"
    )
    for low, high in pairwise(limits):
        band = band.when(miles <= high, f"{low}_to_{high}")
    return band.otherwise(f"over_{limits[-1]}")


def count_by_distance(
    trips: DataFrame, start: str, end: str, over: float, up_to: float
) -> DataFrame:
    """Count trips with a drop-off time in ``[start, end)`` and a distance in ``(over, up_to]`` miles."""
    miles = col("trip_distance")
    matching_trips = trips.filter(
        in_time_range(dropoff_time(trips), start, end)
        & (miles > over)
        & (miles <= up_to)
    )
    return matching_trips.agg(count("*").alias("trips"))


def summarise_bands(
    trips: DataFrame, limits: Sequence[float] = BAND_LIMITS
) -> DataFrame:
    """Compute trip count, revenue and mean duration in minutes per drop-off month and distance band."""
    dropoff = dropoff_time(trips)
    band = distance_band(col("trip_distance"), limits)
    return (
        trips.groupBy(month_start(dropoff).alias("dropoff_month"), band.alias("band"))
        .agg(
            count("*").alias("trips"),
            revenue(),
            avg(minutes_crossed(pickup_time(trips), dropoff)).alias("mean_minutes"),
        )
        .withColumn("dropoff_month", month_label(col("dropoff_month")))
    )


def get_longest_trip_per_day(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the longest trip per pickup date with zone names. Break ties by earliest pickup, then lowest zone IDs."""
    candidates = trips.select(
        day_of(pickup_time(trips)).alias("pickup_date"),
        pickup_time(trips).alias("pickup_datetime"),
        "trip_distance",
        "pulocationid",
        "dolocationid",
    ).filter(col("pickup_datetime").isNotNull() & col("trip_distance").isNotNull())
    # Spark keeps only each task's top row per date before the shuffle, so high-volume dates do not cause skew.
    distance_window = Window.partitionBy("pickup_date").orderBy(
        desc("trip_distance"),
        "pickup_datetime",
        asc_nulls_last("pulocationid"),
        asc_nulls_last("dolocationid"),
    )
    longest_trips = candidates.withColumn(
        "place", row_number().over(distance_window)
    ).filter(col("place") == 1)
    return name_both_ends(longest_trips, zones, "left").drop(
        "pulocationid", "dolocationid", "place"
    )


def count_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips dropped off in October 2019 with a distance over one mile and up to three miles."""
    trips = read_table(spark, data_dir, "green_trips")
    return count_by_distance(trips, "2019-10-01", "2019-11-01", over=1, up_to=3)


def distance_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green trip count, revenue and mean duration by drop-off month and distance band."""
    return summarise_bands(read_table(spark, data_dir, "green_trips"))


def longest_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest green trip per day, to help identify distance outliers."""
    return get_longest_trip_per_day(
        read_table(spark, data_dir, "green_trips"),
        read_table(spark, data_dir, "taxi_zones"),
    )

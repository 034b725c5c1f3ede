"""Reports that rank trips by tip amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, rank

from cabstand.functions.clock import month_label, month_start, in_time_range
from cabstand.operators.ranking import rank_descending
from cabstand.operators.zones import name_both_ends
from cabstand.services import pickup_time
from cabstand.sources.tables import read_table


def rank_tips(
    trips: DataFrame, zones: DataFrame, zone_name: str, start: str, end: str
) -> DataFrame:
    """Return trips from ``zone_name`` to a known zone, picked up in ``[start, end)``, with a ``tip_rank`` column.

    ``tip_rank`` defines the order: null tips first, as SQL databases sort them, then descending tip amount.
    """
    period_trips = trips.filter(in_time_range(pickup_time(trips), start, end))
    zone_trips = name_both_ends(period_trips, zones).filter(
        col("pickup_zone") == zone_name
    )
    return rank_descending(zone_trips, "tip_amount", "tip_rank")


def get_top_tips_per_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the largest tip per month and pickup zone, with one row for each drop-off zone where it occurred."""
    pickup = pickup_time(trips)
    tipped_trips = trips.filter(pickup.isNotNull() & (col("tip_amount") > 0))
    tip_window = Window.partitionBy("pickup_month", "pickup_zone").orderBy(
        desc("top_tip")
    )
    return (
        name_both_ends(tipped_trips, zones)
        # Pre-aggregate so that many trips tied on the same tip do not skew a window partition.
        .groupBy(
            month_start(pickup).alias("pickup_month"),
            "pickup_zone",
            "dropoff_zone",
            col("tip_amount").alias("top_tip"),
        )
        .agg(count("*").alias("trips"))
        .withColumn("place", rank().over(tip_window))
        .filter(col("place") == 1)
        .withColumn("pickup_month", month_label(col("pickup_month")))
        .drop("place")
    )


def tips_from_zone(
    spark: SparkSession, data_dir: str, zone_name: str = "East Marrow North"
) -> DataFrame:
    """Return October 2019 green trips from ``zone_name`` with their drop-off zone, ranked by tip."""
    trips = read_table(spark, data_dir, "green_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    return rank_tips(trips, zones, zone_name, "2019-10-01", "2019-11-01")


def top_tip_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-off zones with the largest green trip tip for each month and pickup zone."""
    trips = read_table(spark, data_dir, "green_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    return get_top_tips_per_month(trips, zones)

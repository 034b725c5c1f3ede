"""Graph analysis with zones as nodes and observed trips as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cabstand.functions.clock import whole_seconds
from cabstand.operators.graphs import page_rank, shortest_paths
from cabstand.operators.quantiles import cumulative_counts, nearest_rank
from cabstand.services import dropoff_time, pickup_time
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint

# Durations outside this range are more likely meter errors than real travel times.
_LEG_SECONDS = (60, 10_800)
_MIN_LEG_TRIPS = 3


def _trips_to_edges(trips: DataFrame) -> DataFrame:
    trips_with_zones = trips.filter(
        col("pulocationid").isNotNull() & col("dolocationid").isNotNull()
    )
    return trips_with_zones.withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target"}
    )


def rank_zones(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank score, with edges weighted by trip count."""
    routes = (
        _trips_to_edges(trips)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(routes).toDF(
        "locationid", "score", "outgoing_trips", "incoming_trips"
    )


def compute_median_leg_durations(trips: DataFrame) -> DataFrame:
    """Return the median duration in seconds as ``weight`` for each ``source``/``target`` pair with enough trips."""
    valid_trips = (
        _trips_to_edges(trips)
        .withColumn("seconds", whole_seconds(pickup_time(trips), dropoff_time(trips)))
        .filter(
            (col("source") != col("target")) & col("seconds").between(*_LEG_SECONDS)
        )
    )
    return (
        cumulative_counts(valid_trips, ["source", "target"], "seconds")
        .filter(col("group_rows") >= _MIN_LEG_TRIPS)
        .groupBy("source", "target")
        .agg(nearest_rank("seconds", 50).alias("weight"))
    )


def compute_shortest_travel_times(trips: DataFrame) -> DataFrame:
    """Compute shortest paths for all reachable zone pairs, with edges weighted by median leg duration."""
    legs = checkpoint(compute_median_leg_durations(trips))
    return (
        shortest_paths(legs)
        .join(legs, ["source", "target"], "left")
        .toDF("from_id", "to_id", "travel_seconds", "legs", "direct_seconds")
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank score in the yellow trip graph."""
    return rank_zones(read_table(spark, data_dir, "yellow_trips"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-to-zone travel time matrix, using shortest paths over yellow routes."""
    return compute_shortest_travel_times(read_table(spark, data_dir, "yellow_trips"))

"""Week-ahead demand forecasting and hourly demand clustering by pickup zone."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_agg,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from cabstand.frames import create_small_df
from cabstand.functions.clock import day_of
from cabstand.operators.hints import broadcast_if_small
from cabstand.services import pickup_time
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint

_DAYS_PER_WEEK = 7
_RECENT_WEEKS = 4
# At this many recent trips, a zone's weekly seasonality has the same weight as the citywide prior.
_SEASONALITY_PRIOR_TRIPS = 1_000
# Noise allowance: how far a low-volume zone's daily count can randomly exceed twice its usual value.
_CHANCE_TRIPS = 10

_HOURS_PER_DAY = 24
_CLUSTERING_ATTEMPTS = 20


def forecast_week(trips: DataFrame, first_day: str) -> DataFrame:
    """Return actual and forecast daily pickups for the week from ``first_day``, for zones with an earlier pickup.

    The forecast distributes the zone's recent weekly volume across weekdays using a weighted average of zone
    and citywide seasonality. Low-volume zones have too few trips to estimate seasonality, so they shrink towards
    the citywide pattern. A spike far above the same weekday in all other weeks, such as a festival, is capped first.
    """
    start_date = lit(first_day).cast("date")
    highest, second_highest = (
        element_at(sort_array("earlier"), index) for index in (-1, -2)
    )
    spike_excess = greatest(highest - 2 * second_highest - _CHANCE_TRIPS, lit(0))
    recent, volume = col("recent"), col("volume")
    daily_pickups = (
        _daily_pickups_with_history(trips, start_date)
        .withColumn(
            "recent",
            sum(col("earlier")[week] for week in range(_RECENT_WEEKS)) - spike_excess,
        )
        .withColumn("volume", F.sum(recent).over(Window.partitionBy("pulocationid")))
    )
    day_window = Window.partitionBy("day")
    city_share = (F.sum(recent).over(day_window) + 1) / (
        F.sum(volume).over(day_window) + _DAYS_PER_WEEK
    )
    smoothed_share = (recent + _SEASONALITY_PRIOR_TRIPS * city_share) / (
        volume + _SEASONALITY_PRIOR_TRIPS
    )
    return daily_pickups.select(
        "pulocationid",
        date_add(start_date, col("day")).alias("pickup_date"),
        "actual_trips",
        (volume / _RECENT_WEEKS * smoothed_share).alias("forecast_trips"),
    )


def _daily_pickups_with_history(trips: DataFrame, start_date: Column) -> DataFrame:
    """Count pickups per known zone and ``day`` of the week from ``start_date``, with weekly lags in ``earlier``."""
    offset = col("offset")
    min_offset = lit(-_DAYS_PER_WEEK * _RECENT_WEEKS - 1)
    lags_sql = ", ".join(
        f"coalesce(pickups[day - {_DAYS_PER_WEEK * weeks}], 0)"
        for weeks in range(1, _RECENT_WEEKS + 1)
    )
    return (
        trips.withColumn("offset", datediff(day_of(pickup_time(trips)), start_date))
        .filter(col("pulocationid").isNotNull() & (offset < _DAYS_PER_WEEK))
        .groupBy("pulocationid", greatest(offset, min_offset).alias("offset"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.min(offset).alias("first"),
            map_from_entries(array_agg(struct(offset, "count"))).alias("pickups"),
        )
        .filter(col("first") < 0)
        .withColumn("day", explode(lit(list(range(_DAYS_PER_WEEK)))))
        .selectExpr(
            "pulocationid",
            "day",
            "coalesce(pickups[day], 0) AS actual_trips",
            f"array({lags_sql}) AS earlier",
        )
    )


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the trip count and a ``profile`` of 24 hourly shares for each zone with at least ``min_trips`` pickups."""
    pickup = pickup_time(trips)
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)"
        for hour in range(_HOURS_PER_DAY)
    )
    return (
        trips.filter(pickup.isNotNull() & col("pulocationid").isNotNull())
        .groupBy("pulocationid", F.hour(pickup).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("trips"), expr(f"array({shares_sql})").alias("profile")
        )
        .filter(col("trips") >= min_trips)
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster the zones' hourly profiles with k-means, run until the assignments converge.

    Clusters are numbered from 1 in order of their smallest zone id and are never empty: if k-means
    produces an empty cluster, it is retried with a different seed.
    """
    profiles = checkpoint(build_hourly_profiles(trips, min_trips)).withColumn(
        "features", array_to_vector("profile")
    )
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.selectExpr(
            "pulocationid", "trips", "1L AS cluster_id", "0D AS centre_distance"
        )

    for seed in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(k=num_clusters, seed=seed, maxIter=1_000, tol=1e-9).fit(profiles)
        assignments = model.transform(profiles)
        clusters = sorted(
            assignments.groupBy("prediction").agg(F.min("pulocationid")).collect(),
            key=lambda row: row[1],
        )
        if len(clusters) == num_clusters:
            break
    else:
        raise RuntimeError(
            f"k-means found fewer than {num_clusters} clusters in {_CLUSTERING_ATTEMPTS} attempts"
        )

    centroids = model.clusterCenters()
    cluster_lookup = create_small_df(
        trips.sparkSession,
        [
            (label, cluster_id, centroids[label].tolist())
            for cluster_id, (label, _) in enumerate(clusters, start=1)
        ],
        "prediction int, cluster_id bigint, centre array<double>",
    )
    squared_diffs = zip_with(
        "profile",
        "centre",
        lambda share, centroid_share: F.pow(share - centroid_share, 2),
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast_if_small(cluster_lookup), "prediction").select(
        "pulocationid", "trips", "cluster_id", distance.alias("centre_distance")
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: str = "2024-07-25"
) -> DataFrame:
    """Return one week of forecast and actual daily yellow pickups for each zone."""
    return forecast_week(read_table(spark, data_dir, "yellow_trips"), first_day)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group yellow pickup zones into four clusters with similar hourly demand, such as commuter and nightlife zones."""
    return cluster_zones(read_table(spark, data_dir, "yellow_trips"))

"""Approximate aggregations using sketches whose size does not grow with the number of trips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    when,
)

from cabstand.frames import union_all
from cabstand.functions.clock import elapsed_seconds
from cabstand.functions.hashing import fingerprint
from cabstand.services import dropoff_time, pickup_time, trip_key
from cabstand.sources import warehouse
from cabstand.sources.tables import read_services, read_table

_ROUTE_KEY = ["pulocationid", "dolocationid"]

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Capacity of the frequent-items sketch. The count error is at most 3.5 N / capacity for N rows.
_TRACKED_ROUTES = 10_000
# Number of intermediate tasks that merge the per-partition sketches before the final merge.
_MERGING_TASKS = 256


def build_file_sketches(trips: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of trip keys and routes for each file."""
    has_route = col("pulocationid").isNotNull() & col("dolocationid").isNotNull()
    return trips.groupBy("file_name").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(fingerprint(trip_key(trips)), _HLL_REGISTER_BITS).alias("trips"),
        hll_sketch_agg(
            when(has_route, fingerprint(_ROUTE_KEY)), _HLL_REGISTER_BITS
        ).alias("routes"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per file from ``build_file_sketches``, plus a total row with a null ``file_name``."""
    agg_exprs = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("distinct_trips"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
    ]
    return (
        sketches.groupBy("file_name")
        .agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
    )


def estimate_duration_quantiles(
    trips: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of positive trip durations, in seconds, for each pickup zone ID."""
    pickup = pickup_time(trips)
    dropoff = dropoff_time(trips)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        elapsed_seconds(pickup, dropoff), probabilities, _QUANTILE_ACCURACY
    )
    columns = [
        quantiles[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        trips.filter(dropoff > pickup)
        .groupBy("pulocationid")
        .agg(count("*").alias("trips"), *columns)
    )


def estimate_frequent_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes estimated to have at least ``min_share`` of trips. The error is at most 0.035% of all trips."""
    sketches = (
        trips.dropna(subset=_ROUTE_KEY)
        .select(
            concat_ws(">", *_ROUTE_KEY).alias("route"),
            (spark_partition_id() % _MERGING_TASKS).alias("task"),
        )
        .groupBy("task")
        .agg(
            expr(f"approx_top_k_accumulate(route, {_TRACKED_ROUTES})").alias("sketch"),
            count("*").alias("trips"),
        )
    )
    # At most 1 / min_share routes can reach the threshold, so this k is large enough to include them all.
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_ROUTES}), {math.ceil(2 / min_share)})"
    zone_ids = split("item", ">")
    return (
        # Group by a constant: a global aggregation fails when there are no sketches to combine.
        sketches.groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("top"), F.sum("trips").alias("all_trips"))
        .select(inline("top"), "all_trips")
        .filter(col("count") >= col("all_trips") * min_share)
        .select(
            zone_ids[0].cast("bigint").alias("pulocationid"),
            zone_ids[1].cast("bigint").alias("dolocationid"),
            col("count").alias("estimated_trips"),
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct yellow trips and routes, per file and overall, from stored per-file sketches."""
    table = (
        f"{warehouse.create_scratch_dataset(spark, 'sketches')}.yellow_file_sketches"
    )
    return estimate_distinct_counts(
        warehouse.replace_table(
            build_file_sketches(read_table(spark, data_dir, "yellow_trips")), table
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of yellow trips per pickup zone."""
    return estimate_duration_quantiles(read_table(spark, data_dir, "yellow_trips"))


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent zone-to-zone routes across all three services."""
    return estimate_frequent_routes(
        union_all(
            trips.select(*_ROUTE_KEY)
            for trips in read_services(spark, data_dir).values()
        )
    )

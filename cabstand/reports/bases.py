"""Reports on for-hire vehicle (FHV) dispatch bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    dayofmonth,
    lit,
    stack,
    when,
)

from cabstand.functions.clock import day_of, month_label, month_start
from cabstand.functions.text import normalize_base_number, parse_base_number
from cabstand.operators.graphs import connected_components
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint


def summarise_base_activity(trips: DataFrame) -> DataFrame:
    """Count trips, shared rides, trips without a zone, active days and pickup zones per dispatching base and month."""
    pickup = col("pickup_datetime")
    unlocated_trips = when(col("pulocationid").isNull(), col("trips")).otherwise(0)
    # Track each month's active days in a bitmask. Two distinct counts in one aggregation
    # would duplicate every row before the shuffle.
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), dayofmonth(day_of(pickup))
    )
    zone_activity = (
        trips.filter(pickup.isNotNull())
        .groupBy(
            normalize_base_number(col("dispatching_base_num")).alias("base_number"),
            month_start(pickup).alias("month"),
            "pulocationid",
        )
        .agg(
            count("*").alias("trips"),
            count("sr_flag").alias("shared"),
            bit_or(day_bit).alias("days"),
        )
    )
    return zone_activity.groupBy(
        "base_number", month_label(col("month")).alias("pickup_month")
    ).agg(
        F.sum("trips").alias("trips"),
        F.sum("shared").alias("shared_trips"),
        F.sum(unlocated_trips).alias("unlocated_trips"),
        bit_count(bit_or("days")).cast("bigint").alias("active_days"),
        count("pulocationid").alias("pickup_zones"),
    )


def find_operator_networks(trips: DataFrame) -> DataFrame:
    """Group bases into connected components, with an edge between each trip's dispatching and affiliated base.

    The group ID is the smallest base number in the component. Invalid base numbers create no edges.
    """
    dispatching_base = col("sender")
    affiliated_base = col("owner")
    base_pairs = checkpoint(
        trips.groupBy("dispatching_base_num", "affiliated_base_number")
        .agg(count("*").alias("trips"))
        .select(
            parse_base_number(col("dispatching_base_num")).alias("sender"),
            parse_base_number(col("affiliated_base_number")).alias("owner"),
            "trips",
        )
    )
    bases = (
        base_pairs.select(
            stack(
                lit(2),
                dispatching_base,
                "trips",
                affiliated_base,
                lit(0).cast("bigint"),
            ).alias("node", "trips")
        )
        .filter(col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("trips").alias("dispatched_trips"))
    )
    components = connected_components(
        base_pairs.select(
            dispatching_base.alias("source"), affiliated_base.alias("target")
        )
    )
    return bases.join(components, "node", "left").selectExpr(
        "node AS base_number",
        "coalesce(component, node) AS group_id",
        "coalesce(size, 1) AS group_size",
        "dispatched_trips",
    )


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly FHV activity per normalized base number."""
    return summarise_base_activity(read_table(spark, data_dir, "fhv_trips"))


def fhv_base_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator networks formed by FHV bases that dispatch each other's vehicles."""
    return find_operator_networks(read_table(spark, data_dir, "fhv_trips"))

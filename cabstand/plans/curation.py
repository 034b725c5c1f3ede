"""Curated trip tables: validated, deduplicated, and unified across services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cabstand.frames import union_with_labels
from cabstand.functions.clock import ends_within_a_day, minutes_crossed, month_label
from cabstand.functions.money import revenue
from cabstand.operators.zones import look_up, name_both_ends
from cabstand.services import dropoff_time, pickup_time, time_column
from cabstand.sources import warehouse
from cabstand.sources.tables import read_services, read_table
from cabstand.workspace import concurrently

MAX_MILES = 200
VALID = "valid"

_FACT_COLUMNS = (
    "service",
    "pickup_month",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "pickup_zone",
    "dropoff_zone",
    "trip_minutes",
    "trip_distance",
    "total_amount",
)


def with_quality_verdict(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first data quality check each trip fails, or ``valid``."""
    pickup = pickup_time(trips)
    dropoff = dropoff_time(trips)
    miles = col("trip_distance")
    fare = col("fare_amount")
    verdict = (
        when(pickup.isNull() | dropoff.isNull(), "missing_time")
        .when(~ends_within_a_day(pickup, dropoff), "bad_duration")
        .when(miles.isNull() | (miles <= 0) | (miles > MAX_MILES), "bad_distance")
        .when(fare.isNull() | (fare <= 0), "bad_fare")
        .when(
            col("listed_pickup").isNull() | col("listed_dropoff").isNull(),
            "unknown_zone",
        )
        .otherwise(VALID)
    )
    with_zones = look_up(
        trips, zones, "pulocationid", "left", listed_pickup="locationid"
    )
    with_zones = look_up(
        with_zones, zones, "dolocationid", "left", listed_dropoff="locationid"
    )
    return with_zones.withColumn("verdict", verdict).drop(
        "listed_pickup", "listed_dropoff"
    )


def split_by_quality(
    trips: DataFrame, zones: DataFrame, clean_table: str, quarantine_table: str
) -> DataFrame:
    """Write valid trips to ``clean_table`` and invalid trips, with their verdict, to ``quarantine_table``.

    Returns the trip count and revenue per file and verdict, computed from the two written tables.
    """
    validated = with_quality_verdict(trips, zones)
    is_valid = col("verdict") == VALID
    outputs = {
        clean_table: validated.filter(is_valid).drop("verdict"),
        quarantine_table: validated.filter(~is_valid),
    }
    clean, quarantine = concurrently(
        trips.sparkSession,
        lambda table: warehouse.replace_table(outputs[table], table),
        outputs,
    )
    return (
        quarantine.unionByName(clean.withColumn("verdict", lit(VALID)))
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("trips"), revenue())
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips across files, keeping the minimum ``file_name`` and the occurrence count as ``copies``."""
    value_columns = [name for name in trips.columns if name != "file_name"]
    # min() on a string forces a sort-based aggregate, which is faster with a high-cardinality column first.
    pickup_column = time_column(trips, "pickup")
    return (
        trips.groupBy(
            pickup_column, *(name for name in value_columns if name != pickup_column)
        )
        .agg(F.min("file_name").alias("file_name"), count("*").alias("copies"))
        .selectExpr("file_name", *value_columns, "copies")
    )


def trip_facts(trips_by_service: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Union all services' trips into a common schema. Columns a service lacks are null, and no rows are dropped."""

    def select_common_columns(trips: DataFrame) -> DataFrame:
        pickup = pickup_time(trips)
        dropoff = dropoff_time(trips)
        meter_columns = ("trip_distance", "total_amount")
        return trips.select(
            month_label(pickup).alias("pickup_month"),
            pickup.alias("pickup_datetime"),
            dropoff.alias("dropoff_datetime"),
            "pulocationid",
            "dolocationid",
            minutes_crossed(pickup, dropoff).alias("trip_minutes"),
            *(
                name if name in trips.columns else lit(None).cast("double").alias(name)
                for name in meter_columns
            ),
        )

    return name_both_ends(
        union_with_labels("service", trips_by_service, select_common_columns),
        zones,
        "left",
    ).select(*_FACT_COLUMNS)


def trip_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the yellow trips into clean and quarantine tables, and count the verdicts per file."""
    dataset = warehouse.create_scratch_dataset(spark, "quality")
    trips = read_table(spark, data_dir, "yellow_trips")
    zones = read_table(spark, data_dir, "taxi_zones")
    return split_by_quality(
        trips, zones, f"{dataset}.yellow_clean", f"{dataset}.yellow_quarantine"
    )


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yellow trips without the duplicates caused by retries and overlapping files."""
    table = f"{warehouse.create_scratch_dataset(spark, 'dedupe')}.yellow_distinct"
    return warehouse.replace_table(
        deduplicate_trips(read_table(spark, data_dir, "yellow_trips")), table
    )


def all_services_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow, green and for-hire trips to one fact table with zone names and durations."""
    table = f"{warehouse.create_scratch_dataset(spark, 'facts')}.trip_facts"
    facts = trip_facts(
        read_services(spark, data_dir), read_table(spark, data_dir, "taxi_zones")
    )
    return warehouse.replace_table(facts, table)

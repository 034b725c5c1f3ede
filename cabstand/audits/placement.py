"""Find trips that are in the wrong monthly file or have no match in the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, year

from cabstand.frames import union_with_labels
from cabstand.functions.clock import day_of, month_label, month_start
from cabstand.operators.zones import look_up
from cabstand.services import PARQUET_SUFFIX, YELLOW, Service, pickup_time
from cabstand.sources.tables import read_services, read_table


def count_trips_by_file_and_month(
    trips: DataFrame, service: Service, suffix: str = PARQUET_SUFFIX
) -> DataFrame:
    """Count trips by file and pickup month, and report how many months late they arrived (negative if early)."""

    def to_month_index(date_col: Column) -> Column:
        return year(date_col).cast("bigint") * 12 + month(date_col)

    pickup_date = day_of(pickup_time(trips))
    pickup_month = col("month")
    file_month = service.file_month(suffix)
    return (
        trips.groupBy("file_name", month_start(pickup_date).alias("month"))
        .agg(
            count("*").alias("trips"),
            F.min(pickup_date).alias("first_day"),
            F.max(pickup_date).alias("last_day"),
        )
        .select(
            "file_name",
            month_label(pickup_month).alias("pickup_month"),
            file_month.alias("file_month"),
            (
                to_month_index(file_month.cast("date")) - to_month_index(pickup_month)
            ).alias("months_late"),
            "trips",
            "first_day",
            "last_day",
        )
    )


def find_unmatched_zone_ids(
    trips_by_service: dict[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Return null and unmatched zone IDs by service and role, with their share of the service's trips."""

    def count_zone_ids(df: DataFrame) -> DataFrame:
        zone_ids = df.selectExpr(
            "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (zone_role, locationid)"
        )
        return zone_ids.groupBy("zone_role", "locationid").agg(
            count("*").alias("trips")
        )

    window = Window.partitionBy("service", "zone_role")
    counts = union_with_labels("service", trips_by_service, count_zone_ids)
    shares = counts.withColumn("trip_share", col("trips") / F.sum("trips").over(window))
    return look_up(shares, zones, "locationid", "left_anti")


def file_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips in each monthly yellow file belong to other months."""
    return count_trips_by_file_and_month(
        read_table(spark, data_dir, "yellow_trips"), YELLOW
    )


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that an inner join to the zone lookup would silently drop."""
    return find_unmatched_zone_ids(
        read_services(spark, data_dir), read_table(spark, data_dir, "taxi_zones")
    )

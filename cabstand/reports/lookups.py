"""Exploratory queries on a loaded table: sample rows, time range, distinct IDs and rows with anomalous values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabstand.operators.sampling import stratified_sample
from cabstand.services import pickup_time
from cabstand.sources.tables import read_table


def get_pickup_time_range(trips: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest pickup times. Useful for detecting faulty clocks."""
    pickup = pickup_time(trips)
    return trips.agg(
        F.min(pickup).alias("first_pickup"), F.max(pickup).alias("last_pickup")
    )


def preview_trips(spark: SparkSession, data_dir: str, num_rows: int = 100) -> DataFrame:
    """Return up to ``num_rows`` arbitrary green trips."""
    return read_table(spark, data_dir, "green_trips").limit(num_rows)


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest pickup times of green trips."""
    return get_pickup_time_range(read_table(spark, data_dir, "green_trips"))


def trips_with_distance(
    spark: SparkSession, data_dir: str, miles: float = 515.89
) -> DataFrame:
    """Return the full records of green trips with exactly the given distance, to inspect a suspicious value."""
    return read_table(spark, data_dir, "green_trips").filter(
        col("trip_distance") == miles
    )


def zero_fare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips with a fare of zero."""
    # Parquet predicate pushdown distinguishes -0.0 from 0.0, so equality would skip row groups containing only -0.0.
    return (
        read_table(spark, data_dir, "yellow_trips")
        .filter(col("fare_amount").between(-0.0, 0.0))
        .drop("file_name")
    )


def distinct_pickup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pickup zone IDs of yellow trips, including null."""
    return read_table(spark, data_dir, "yellow_trips").select("pulocationid").distinct()


def sample_trips_by_zone(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Return a deterministic stratified sample of yellow trips (1% by default) that covers every pickup zone."""
    sample = stratified_sample(
        read_table(spark, data_dir, "yellow_trips"), "pulocationid", one_in
    )
    return sample.withColumnRenamed("group_rows", "zone_rows")

"""Traffic reports: hourly zone flow, peak concurrency and service share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    hour,
    inline,
    lit,
    max_by,
    minute,
    struct,
    when,
)

from cabstand.frames import union_with_labels
from cabstand.functions.clock import (
    day_of,
    ends_within_a_day,
    iso_weekday,
    month_label,
    month_start,
)
from cabstand.operators.csv_typing import parse_csv_lines, select_valid_rows
from cabstand.operators.zones import look_up
from cabstand.services import SERVICES, dropoff_time, pickup_time
from cabstand.sources.landing import read_archived_deliveries
from cabstand.sources.tables import read_table


def count_hourly_flow(trips: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per zone and hour of the week. Each counts even if the other lacks a zone or time."""

    def build_event(zone_col: str, event_time: Column, is_pickup: bool) -> Column:
        return struct(
            col(zone_col).alias("locationid"),
            event_time.alias("time"),
            lit(is_pickup).alias("is_pickup"),
        )

    events = array(
        build_event("pulocationid", pickup_time(trips), True),
        build_event("dolocationid", dropoff_time(trips), False),
    )
    event_time = col("time")
    return (
        trips.select(inline(events))
        .filter(col("locationid").isNotNull() & event_time.isNotNull())
        .groupBy(
            "locationid",
            iso_weekday(event_time).cast("bigint").alias("iso_weekday"),
            hour(event_time).cast("bigint").alias("hour_of_day"),
        )
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )


def _concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Return the net change in active trips at each timestamp, with each day starting from zero.

    A trip that spans midnight restarts at 00:00, so each day can be processed independently.
    """
    pickup = pickup_time(trips)
    dropoff = dropoff_time(trips)
    midnight = day_of(dropoff).cast("timestamp_ntz")

    def build_delta(event_time: Column, delta: int) -> Column:
        return struct(event_time.alias("instant"), lit(delta).alias("change"))

    deltas = array(
        build_delta(pickup, 1),
        build_delta(when((pickup < midnight) & (midnight < dropoff), midnight), 1),
        build_delta(when(midnight < dropoff, dropoff), -1),
    )
    return (
        trips.filter(ends_within_a_day(pickup, dropoff))
        .select(inline(deltas))
        .filter(col("instant").isNotNull())
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per day and the first timestamp at which it is reached.

    A trip is active during ``[pickup, dropoff)``. The running sum is computed within each minute and
    then across the day's 1,440 minutes, so no single task processes all events of a high-volume day.
    """
    event_time = col("instant")
    minute_window = Window.partitionBy("trip_date", "minute").orderBy(event_time)
    minute_stats = (
        _concurrency_deltas(trips)
        .withColumns(
            {
                "trip_date": day_of(event_time),
                "minute": hour(event_time) * 60 + minute(event_time),
            }
        )
        .withColumn("fall", -F.sum("change").over(minute_window))
        .groupBy("trip_date", "minute")
        .agg(
            F.sum("change").alias("change"),
            F.min(struct("fall", event_time)).alias("highest"),
        )
    )
    active_at_minute_start = F.sum("change").over(
        Window.partitionBy("trip_date").orderBy("minute")
    ) - col("change")
    return (
        minute_stats.withColumn("level", active_at_minute_start - col("highest.fall"))
        .groupBy("trip_date")
        .agg(
            F.max("level").alias("peak_trips"),
            max_by("highest.instant", struct("level", -col("minute"))).alias(
                "peak_time"
            ),
        )
    )


def compute_service_share(
    trips_by_service: dict[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Compute each service's share of trips per pickup month and borough. Unknown boroughs are null."""

    def count_by_zone(trips: DataFrame) -> DataFrame:
        valid_trips = trips.filter(pickup_time(trips).isNotNull())
        return valid_trips.groupBy(
            month_start(pickup_time(trips)).alias("month"), "pulocationid"
        ).count()

    month_borough_window = Window.partitionBy("pickup_month", "borough")
    return (
        look_up(
            union_with_labels("service", trips_by_service, count_by_zone),
            zones,
            "pulocationid",
            "left",
            borough="borough",
        )
        .groupBy(month_label(col("month")).alias("pickup_month"), "borough", "service")
        .agg(F.sum("count").alias("trips"))
        .withColumn(
            "trip_share", col("trips") / F.sum("trips").over(month_borough_window)
        )
    )


def hourly_zone_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow pickups, drop-offs and net inflow per zone and hour of the week."""
    return count_hourly_flow(read_table(spark, data_dir, "yellow_trips"))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent yellow trips per day, a proxy for fleet size."""
    return compute_daily_peak_concurrency(read_table(spark, data_dir, "yellow_trips"))


def service_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's monthly share of trips by borough directly from the raw CSV lines."""
    deliveries = read_archived_deliveries(spark, data_dir).on_all_cores()
    trips_by_service = {
        name: select_valid_rows(parse_csv_lines(deliveries.monthly(service), service))
        for name, service in SERVICES.items()
    }
    return compute_service_share(
        trips_by_service, read_table(spark, data_dir, "taxi_zones")
    )

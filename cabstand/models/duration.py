"""Predict trip duration from distance, zones and pickup time."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    when,
)

from cabstand.functions.clock import elapsed_minutes, iso_weekday, timestamp_literal
from cabstand.models.effects import fit_and_save
from cabstand.services import dropoff_time, pickup_time
from cabstand.sources.tables import read_table
from cabstand.workspace import scratch_folder

_MAX_MILES = 100
_DURATION_RANGE_MINUTES = (1, 180)

_CATEGORICAL_COLUMNS = ("pulocationid", "dolocationid", "hour", "distance_class")
_TYPICAL_PACES = (3, 5)


def timed_trips(trips: DataFrame) -> DataFrame:
    """Return the pickup time, zones, distance and minutes of trips with a plausible distance and duration."""
    miles = col("trip_distance")
    minutes = elapsed_minutes(pickup_time(trips), dropoff_time(trips)).alias(
        "actual_minutes"
    )
    durations = trips.select(
        pickup_time(trips), "pulocationid", "dolocationid", miles, minutes
    )
    return durations.filter(
        (miles > 0)
        & (miles <= _MAX_MILES)
        & col("actual_minutes").between(*_DURATION_RANGE_MINUTES)
    )


def _add_features(trips: DataFrame) -> DataFrame:
    pickup = pickup_time(trips)
    # Starting and stopping add a fixed time overhead, equivalent to about a third of a mile.
    log_miles = log(greatest("trip_distance", lit(0.0)) + 1 / 3)
    return trips.withColumns(
        {
            "hour": hour(pickup) + when(iso_weekday(pickup) > 5, 24).otherwise(0),
            "distance_class": floor(log_miles * 2),
            "log_miles": log_miles,
        }
    )


def train_duration_model(timed: DataFrame, path: str) -> PipelineModel:
    """Fit and save a log-linear model of minutes per mile, with multiplicative zone, hour and distance effects."""
    log_pace = log("actual_minutes") - col("log_miles")
    aggregated_trips = (
        _add_features(timed)
        .groupBy(*_CATEGORICAL_COLUMNS)
        .agg(avg(log_pace).alias("label"), count("*").alias("weight"))
    )
    return fit_and_save(
        aggregated_trips,
        LinearRegression(solver="l-bfgs"),
        [math.log(pace) for pace in _TYPICAL_PACES],
        path,
    )


def predict_minutes(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``, clipped to the duration range used for training."""
    minutes = exp(col("prediction") + col("log_miles"))
    min_minutes, max_minutes = map(lit, _DURATION_RANGE_MINUTES)
    clipped_minutes = least(greatest(minutes, min_minutes), max_minutes)
    return model.transform(_add_features(trips)).select(
        *trips.columns, clipped_minutes.alias("predicted_minutes")
    )


def duration_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-06-01"
) -> DataFrame:
    """Train on yellow trips that start before ``cutoff``, and predict the duration of the remaining trips."""
    trips = timed_trips(read_table(spark, data_dir, "yellow_trips"))
    is_train = pickup_time(trips) < timestamp_literal(cutoff)
    model = train_duration_model(
        trips.filter(is_train), scratch_folder(spark, "duration_model")
    )
    return predict_minutes(model, trips.filter(~is_train))

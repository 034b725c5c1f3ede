"""Multivariate anomaly scoring of trip distance, duration and charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    rint,
    signum,
    sqrt,
    when,
)

from cabstand.frames import union_with_labels
from cabstand.functions.clock import elapsed_minutes
from cabstand.functions.money import total_charge_cents, to_dollars
from cabstand.models.tariff import fit_tariff
from cabstand.operators.quantiles import cumulative_counts, nearest_rank
from cabstand.services import FLAT_RATE, GREEN, YELLOW, dropoff_time, pickup_time
from cabstand.sources.tables import read_services

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Features are log-scaled, so for a near-constant feature a 10% difference counts as one standard deviation.
_MIN_SPREAD = 0.1
# Bin width of the value counts used to compute quartiles.
_STEP = 0.001
ANOMALY_SCORE = 6.0


def _signed_log(value: Column) -> Column:
    """Apply a signed log1p transform, which handles the zero and negative values that faulty meters report."""
    return signum(value) * log1p(F.abs(value))


def _build_features(trips: DataFrame) -> dict[str, Column]:
    """Build features that are roughly constant across a service's valid trips."""
    miles = col("trip_distance")
    minutes = col("trip_minutes")
    fare = col("fare_amount")
    [tariff] = fit_tariff(trips).collect()
    expected_fare = (
        lit(tariff.base_fare) + miles * tariff.per_mile + minutes * tariff.per_minute
    )
    is_metered = ~col("ratecodeid").eqNullSafe(FLAT_RATE)
    return {
        "distance": _signed_log(miles),
        "duration": _signed_log(minutes),
        "speed": _signed_log(miles * 4) - _signed_log(minutes),
        "fare": when(is_metered, _signed_log(fare) - _signed_log(expected_fare)),
        "flat_fare": when(~is_metered, _signed_log(fare)),
        "total": _signed_log(col("total_amount"))
        - _signed_log(to_dollars(total_charge_cents(trips))),
        "tip": _signed_log(col("tip_amount") / greatest(F.abs(fare), lit(1.0))),
    }


def score_trips(trips: DataFrame) -> DataFrame:
    """Return every trip of one metered service with its ``anomaly_score``, ``main_signal`` and ``is_anomaly``.

    The features are distance, duration, speed, fare relative to the fitted tariff or flat rate, total relative
    to the charges, and tip. Each is converted to a robust z-score using the median and interquartile range, so
    outliers cannot inflate the scale. The score is the L2 norm of the z-scores; a null feature contributes 0.
    """
    pickup = pickup_time(trips)
    dropoff = dropoff_time(trips)
    features = _build_features(trips)
    trip_features = trips.withColumn(
        "trip_minutes", elapsed_minutes(pickup, dropoff)
    ).withColumns(features)
    unpivoted = trip_features.unpivot([], list(features), "signal", "value").dropna()
    counts = cumulative_counts(
        unpivoted.withColumn("value", rint(col("value") / _STEP) * _STEP),
        ["signal"],
        "value",
    )
    feature_stats = counts.groupBy("signal").agg(
        *(nearest_rank("value", percentile) for percentile in (25, 50, 75))
    )
    quartiles = {name: values for name, *values in feature_stats.collect()}

    def robust_z_score(name: str) -> Column:
        q1, median, q3 = quartiles.get(name, (0, 0, 0))
        scale = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)
        return coalesce(F.abs(col(name) - median) / scale, lit(0.0))

    z_scores = {name: robust_z_score(name) for name in features}
    score = sqrt(sum(col(name) * col(name) for name in features))
    main_signal = coalesce(
        *(when(col(name) == greatest(*features), name) for name in features)
    )
    return trip_features.withColumns(z_scores).select(
        "vendorid",
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "trip_minutes",
        "fare_amount",
        "tip_amount",
        "total_amount",
        score.alias("anomaly_score"),
        when(score > 0, main_signal).alias("main_signal"),
        (score >= ANOMALY_SCORE).alias("is_anomaly"),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every yellow and green trip against the baseline for its service."""
    return union_with_labels(
        "service", read_services(spark, data_dir, [YELLOW, GREEN]), score_trips
    )

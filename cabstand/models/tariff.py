"""Estimate a service's tariff from its metered fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from cabstand.frames import union_with_labels
from cabstand.functions.clock import elapsed_minutes
from cabstand.services import GREEN, STANDARD_RATE, YELLOW, dropoff_time, pickup_time
from cabstand.sources.tables import read_services

# Trips above any of these limits are excluded as likely meter errors.
_UPPER_LIMITS = {"miles": 100, "minutes": 180, "fare": 500}
# Below this fraction of unexplained variance, miles and minutes are collinear and the fit has no unique solution.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariff(trips: DataFrame) -> DataFrame:
    """Return one row with the least-squares base fare, per-mile rate and per-minute rate of standard-rate trips.

    The fit is computed from means and covariances in a single pass. Estimates are null if there is no unique solution.
    """
    metered_trips = trips.filter(col("ratecodeid") == STANDARD_RATE).select(
        col("trip_distance").alias("miles"),
        elapsed_minutes(pickup_time(trips), dropoff_time(trips)).alias("minutes"),
        col("fare_amount").alias("fare"),
    )
    for name, limit in _UPPER_LIMITS.items():
        metered_trips = metered_trips.filter((col(name) > 0) & (col(name) <= limit))

    miles_var = var_pop("miles")
    minutes_var = var_pop("minutes")
    miles_minutes_cov = covar_pop("miles", "minutes")
    fare_miles_cov = covar_pop("fare", "miles")
    fare_minutes_cov = covar_pop("fare", "minutes")
    determinant = miles_var * minutes_var - miles_minutes_cov * miles_minutes_cov
    # Floating-point error can give a constant column a nonzero variance, so compare min and max instead.
    both_vary = (F.min("miles") < F.max("miles")) & (
        F.min("minutes") < F.max("minutes")
    )
    determinant = when(
        both_vary & (determinant > miles_var * minutes_var * _COLLINEARITY_TOLERANCE),
        determinant,
    )
    per_mile = (
        fare_miles_cov * minutes_var - fare_minutes_cov * miles_minutes_cov
    ) / determinant
    per_minute = (
        fare_minutes_cov * miles_var - fare_miles_cov * miles_minutes_cov
    ) / determinant
    residual_var = (
        var_pop("fare") - per_mile * fare_miles_cov - per_minute * fare_minutes_cov
    )
    return metered_trips.agg(
        count("*").alias("trips"),
        (avg("fare") - per_mile * avg("miles") - per_minute * avg("minutes")).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        sqrt(F.abs(residual_var)).alias("rmse"),
    )


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate tariffs to the yellow and green trips."""
    return union_with_labels(
        "service", read_services(spark, data_dir, [YELLOW, GREEN]), fit_tariff
    )

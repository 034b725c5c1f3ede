"""Predict whether a trip paid by card will be tipped."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, floor, hour, log1p, when

from cabstand.functions.clock import timestamp_literal
from cabstand.models.effects import fit_and_save
from cabstand.services import CARD_PAYMENT, pickup_time
from cabstand.sources.tables import read_table
from cabstand.workspace import scratch_folder

_CATEGORICAL_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "hour",
    "distance_class",
)


def card_trips(trips: DataFrame) -> DataFrame:
    """Select pre-tip attributes and the ``tipped`` label for paid card trips. Cash tips are not recorded."""
    pickup = pickup_time(trips)
    tip = col("tip_amount")
    is_paid_by_card = (col("payment_type") == CARD_PAYMENT) & (col("fare_amount") > 0)
    return trips.filter(is_paid_by_card & tip.isNotNull() & pickup.isNotNull()).select(
        "vendorid",
        pickup,
        "pulocationid",
        "dolocationid",
        "ratecodeid",
        "trip_distance",
        (tip > 0).alias("tipped"),
    )


def _add_features(trips: DataFrame) -> DataFrame:
    miles = col("trip_distance")
    distance_class = floor(2 * log1p(when(miles > 0, miles)))
    return trips.withColumns(
        {"hour": hour(pickup_time(trips)), "distance_class": distance_class}
    )


def train_tip_model(trips: DataFrame, path: str) -> PipelineModel:
    """Fit and save a logistic regression model that predicts ``tipped``."""
    label = col("tipped").cast("double").alias("label")
    aggregated_trips = (
        _add_features(trips)
        .groupBy(*_CATEGORICAL_COLUMNS, label)
        .agg(count("*").alias("weight"))
    )
    return fit_and_save(aggregated_trips, LogisticRegression(), [0.0, 1.0], path)


def predict_tipping(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``tip_probability``."""
    tip_probability = vector_to_array(col("probability"))[1]
    return model.transform(_add_features(trips)).select(
        *trips.columns, tip_probability.alias("tip_probability")
    )


def tip_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-06-01"
) -> DataFrame:
    """Train on yellow card trips that start before ``cutoff``, and score the remaining trips."""
    trips = card_trips(read_table(spark, data_dir, "yellow_trips"))
    is_train = pickup_time(trips) < timestamp_literal(cutoff)
    model = train_tip_model(trips.filter(is_train), scratch_folder(spark, "tip_model"))
    return predict_tipping(model, trips.filter(~is_train))

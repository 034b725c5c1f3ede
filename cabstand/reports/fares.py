"""Fare distribution by pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cabstand.functions.money import to_cents
from cabstand.operators.quantiles import cumulative_counts, nearest_rank
from cabstand.sources.tables import read_table

_PERCENTILES = (25, 50, 75, 99)


def summarise_fare_distribution(trips: DataFrame) -> DataFrame:
    """Compute exact percentiles of positive fares per zone and count outliers above Tukey's upper outer fence."""
    zone_window = Window.partitionBy("pulocationid")
    percentiles = {
        f"p{percent}": nearest_rank("fare_amount", percent).over(zone_window)
        for percent in _PERCENTILES
    }
    upper_fence = to_cents("p75") + 3 * (to_cents("p75") - to_cents("p25"))
    return (
        cumulative_counts(
            trips.filter(col("fare_amount") > 0), ["pulocationid"], "fare_amount"
        )
        .withColumns(percentiles)
        .groupBy("pulocationid", col("group_rows").alias("trips"), *percentiles)
        .agg(
            F.sum(
                when(
                    to_cents("fare_amount") > upper_fence, col("value_rows")
                ).otherwise(0)
            ).alias("high_fares")
        )
    )


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact yellow fare percentiles and the number of high-fare outliers per pickup zone."""
    return summarise_fare_distribution(read_table(spark, data_dir, "yellow_trips"))

"""Check that each trip's total amount equals the sum of its charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from cabstand.frames import union_with_labels
from cabstand.functions.clock import month_label, month_start
from cabstand.functions.money import to_cents, total_charge_cents, to_dollars
from cabstand.services import GREEN, YELLOW, pickup_time
from cabstand.sources.tables import read_services


def billing_gaps(trips: DataFrame) -> DataFrame:
    """Aggregate billed trips, mismatched totals and over- and underbilled amounts by pickup month and vendor."""
    diff_cents = col("gap")
    return (
        trips.filter(col("total_amount").isNotNull())
        .withColumn("gap", to_cents("total_amount") - total_charge_cents(trips))
        .groupBy(month_start(pickup_time(trips)).alias("pickup_month"), "vendorid")
        .agg(
            count("*").alias("billed_trips"),
            count_if(diff_cents != 0).alias("mismatched_trips"),
            to_dollars(F.sum(greatest(diff_cents, lit(0)))).alias("overbilled"),
            to_dollars(F.sum(greatest(-diff_cents, lit(0)))).alias("underbilled"),
        )
        .withColumn("pickup_month", month_label(col("pickup_month")))
    )


def charge_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report billing discrepancies in yellow and green trips, which bound the error in the revenue reports."""
    return union_with_labels(
        "service", read_services(spark, data_dir, [YELLOW, GREEN]), billing_gaps
    )

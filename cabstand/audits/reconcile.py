"""Row-level reconciliation of copied files against their source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from cabstand.functions.hashing import checksum
from cabstand.operators.joins import isin_null_safe
from cabstand.workspace import checkpoint


def reconcile(source: DataFrame, lake: DataFrame) -> DataFrame:
    """Return the lake's missing and extra row counts, and a status, for each ``file_name`` on either side.

    Row counts and checksums identify matching, missing and lake-only files without shuffling rows. In the
    remaining files, identical rows are matched one to one, which detects both duplicated and modified rows.
    The two sides are unioned and counted by value, which is null-safe and handles duplicates cheaply.
    """
    is_source = col("is_source")
    delta = col("excess")
    combined_df = source.withColumn("is_source", lit(True)).unionByName(
        lake.withColumn("is_source", lit(False))
    )
    file_stats = checkpoint(
        combined_df.groupBy("file_name", is_source)
        .agg(count("*").alias("rows"), checksum(source.columns).alias("checksum"))
        .groupBy("file_name")
        .agg(
            F.sum(when(is_source, col("rows")).otherwise(0)).alias("source_rows"),
            F.sum(when(~is_source, col("rows")).otherwise(0)).alias("lake_rows"),
            (
                F.min(struct("rows", "checksum")) != F.max(struct("rows", "checksum"))
            ).alias("differs"),
        )
    )
    mismatched_files = [
        name for (name,) in file_stats.filter("differs").select("file_name").collect()
    ]
    unmatched_counts = (
        combined_df.filter(isin_null_safe("file_name", mismatched_files))
        .groupBy(*source.columns)
        .agg(F.sum(when(is_source, 1).otherwise(-1)).alias("excess"))
        .groupBy("file_name")
        .agg(
            F.sum(greatest(delta, lit(0))).alias("lost"),
            F.sum(greatest(-delta, lit(0))).alias("surplus"),
        )
    )
    return file_stats.join(unmatched_counts, "file_name", "left").selectExpr(
        "file_name",
        "source_rows",
        "lake_rows",
        "coalesce(lost, greatest(source_rows - lake_rows, 0)) AS lost_rows",
        "coalesce(surplus, greatest(lake_rows - source_rows, 0)) AS surplus_rows",
        """CASE WHEN lake_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'stray'
                WHEN differs THEN 'different' ELSE 'verified' END AS status""",
    )

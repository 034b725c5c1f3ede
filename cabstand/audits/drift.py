"""Detect data drift, such as changed units or codes, between consecutive files that both load without error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from cabstand.operators.ranking import magnitude_bucket, weight_before
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint

_SERIES_KEYS = ["file_name", "column_name"]


def compute_value_drift(trips: DataFrame) -> DataFrame:
    """Compare each file's numeric columns with those of the previous file, ordered by file name.

    ``drift`` is the exact two-sample Kolmogorov-Smirnov statistic of the non-null values, or null if either file
    has none. The trips are scanned once; all later steps use the aggregated value counts.
    """
    numeric_exprs = [
        f"'{name.lower()}', double({name}), {name if dtype == 'bigint' else '0L'}"
        for name, dtype in trips.dtypes
        if dtype in ("bigint", "double")
    ]
    # ``whole`` distinguishes integers that are too large to represent exactly as doubles.
    stack_expr = f"stack({len(numeric_exprs)}, {', '.join(numeric_exprs)}) AS (column_name, value, whole)"
    counts = checkpoint(
        trips.selectExpr("file_name", stack_expr)
        .groupBy(*_SERIES_KEYS, "value", "whole")
        .count()
    )

    window = Window.partitionBy("column_name").orderBy("file_name")
    file_pairs = checkpoint(
        counts.groupBy(*_SERIES_KEYS)
        .agg(
            F.sum("count").alias("rows"),
            expr("sum(if(value IS NULL, 0, count)) AS size"),
        )
        .withColumn("null_share", expr("(rows - size) / rows"))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(window)
                for name in ("file_name", "null_share", "size")
            }
        )
        .filter("previous_size IS NOT NULL")
    )
    # Scale both CDFs to a common denominator so that each value changes their difference by an integer.
    step_expr = "stack(2, file_name, previous_size, previous_file_name, -size) AS (source, step)"
    cdf_steps = (
        counts.withColumnRenamed("file_name", "source")
        .filter("value IS NOT NULL")
        .join(
            file_pairs.selectExpr(*_SERIES_KEYS, step_expr), ["source", "column_name"]
        )
        .groupBy(*_SERIES_KEYS, "value", "whole")
        .agg(
            expr(
                "sum(CAST(count AS decimal(18, 0)) * CAST(step AS decimal(18, 0))) AS step"
            )
        )
    )
    cdf_diffs = weight_before(
        cdf_steps,
        _SERIES_KEYS,
        magnitude_bucket(col("value")),
        ["value", "whole"],
        "step",
    )
    max_diffs = cdf_diffs.groupBy(*_SERIES_KEYS).agg(
        expr("double(max(abs(weight_before))) AS gap")
    )
    return file_pairs.join(max_diffs, _SERIES_KEYS, "left").selectExpr(
        *_SERIES_KEYS,
        "previous_file_name AS previous_file",
        "null_share",
        "previous_null_share",
        "try_divide(gap, double(size) * previous_size) AS drift",
    )


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure value drift between consecutive monthly yellow trip files."""
    return compute_value_drift(read_table(spark, data_dir, "yellow_trips"))

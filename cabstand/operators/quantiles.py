"""Exact quantiles from value counts, for low-cardinality measures such as cents or seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count rows per group and value (``value_rows``), cumulatively (``rows_up_to``) and per group (``group_rows``).

    The window runs over distinct values, so its size does not depend on how many rows a group has.
    """
    value_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("value_rows"))
        .withColumns(
            {
                "rows_up_to": F.sum("value_rows").over(
                    value_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "group_rows": F.sum("value_rows").over(group_window),
            }
        )
    )


def nearest_rank(value_col: str, percentile: int) -> Column:
    """Build an aggregate for the nearest-rank ``percentile`` (0-100) over the output of ``cumulative_counts``."""
    return F.min(
        when(col("rows_up_to") * 100 >= col("group_rows") * percentile, col(value_col))
    )

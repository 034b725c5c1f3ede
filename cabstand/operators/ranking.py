"""Running totals and ranks over groups too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lead,
    lit,
    log1p,
    map_from_arrays,
    row_number,
    signum,
)

from cabstand.operators.hints import broadcast_if_few_rows
from cabstand.operators.joins import join_null_safe
from cabstand.workspace import checkpoint

# Exceeds the absolute ``magnitude_bucket`` of any finite double.
_BUCKET_LIMIT = 12_000


def magnitude_bucket(value: Column) -> Column:
    """Assign a number to a log-scale bucket, so that a few thousand buckets cover any range of amounts."""
    return floor(signum(value) * log1p(F.abs(value)) * 16)


def weight_before(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add ``weight_before``, the exclusive running total of weights per group, and ``group_weight``, the group total.

    Rows are ordered by ``bucket``, nulls first, and then by ``order_by``. Each bucket is its own window
    partition, and only the bucket totals go through the group-level window.
    """
    bucketed = df.withColumn("_band", bucket)
    key_cols = [*group_cols, "_band"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_band")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*key_cols)
        .agg(F.sum(weight_col).alias("_band_weight"))
        .select(
            *key_cols,
            (F.sum("_band_weight").over(offset_window) - col("_band_weight")).alias(
                "_offset"
            ),
            F.sum("_band_weight").over(group_window).alias("group_weight"),
        )
    )
    bucket_window = (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = bucketed.withColumn(
        "weight_before", F.sum(weight_col).over(bucket_window) - col(weight_col)
    )
    return (
        join_null_safe(running_totals, offsets, key_cols)
        .withColumn("weight_before", col("weight_before") + col("_offset"))
        .drop("_band", "_offset")
    )


def rank_descending(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Rank all rows by a numeric column in descending order, nulls first. Ties share a rank.

    Only distinct values are ranked, per bucket, so the input rows never go through a window. Each bucket's last
    value carries its totals, which give the rank offsets of later buckets and decide whether to broadcast the ranks.
    """
    value = col(value_col)
    bucket = coalesce(-magnitude_bucket(value), lit(-_BUCKET_LIMIT))
    bucket_window = Window.partitionBy("_band").orderBy(value.desc())
    window_exprs = {
        "_rows_so_far": F.sum("_rows").over(bucket_window),
        "_values_so_far": row_number().over(bucket_window),
        "_is_last": lead("_rows").over(bucket_window).isNull(),
    }
    value_counts = (
        df.groupBy(value_col).agg(count("*").alias("_rows")).withColumn("_band", bucket)
    )
    value_counts = checkpoint(value_counts.withColumns(window_exprs))
    bucket_totals = sorted(
        value_counts.filter("_is_last")
        .select("_band", "_rows_so_far", "_values_so_far")
        .collect()
    )
    buckets, row_counts, distinct_counts = (
        [row[i] for row in bucket_totals] for i in range(3)
    )

    first_ranks = map_from_arrays(
        lit(buckets), lit([*accumulate(row_counts, initial=1)][:-1])
    )
    rank = (
        first_ranks.cast("map<bigint, bigint>")[col("_band")]
        + col("_rows_so_far")
        - col("_rows")
    )
    ranks = value_counts.select(value_col, rank.alias(rank_col))
    return join_null_safe(
        df, broadcast_if_few_rows(ranks, sum(distinct_counts)), [value_col]
    )

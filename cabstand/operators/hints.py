"""Optimizer hints and the size checks that decide when to apply them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, explode

from cabstand.workspace import checkpoint

MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_ROWS = 500_000

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 64 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. The estimate is huge when the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is known to be small; otherwise return it unchanged.

    The size of an aggregate is unknown. If it has one row per row of ``bounded_by``, pass that to be checked instead.
    """
    size_bytes = estimated_bytes(df if bounded_by is None else bounded_by)
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def broadcast_if_few_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count``, an exact count or upper bound, is small enough."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, and add a broadcast hint if it is small enough.

    Spark would also switch to a broadcast join, but only after shuffling the other side.
    """
    checkpointed = checkpoint(df)
    return broadcast_if_few_rows(checkpointed, checkpointed.count())


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether ``df`` is known to be too small for Spark to schedule a task on every core."""
    return (
        estimated_bytes(df)
        < df.sparkSession.sparkContext.defaultParallelism * _MIN_SPLIT_BYTES / 2
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than cores, to parallelize expensive parsing.

    A large scan is returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and underutilizes_cores(df)
        else df
    )


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression so that filtering on it does not recompute it.

    Spark pushes a filter below a projection by inlining the projected expressions, which re-evaluates
    them for every reference. It does not push such a filter below a generator.
    """
    return explode(array(value))

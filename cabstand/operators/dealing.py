"""Repartitioning strategies for writing partitioned tables.

Without repartitioning, every task writes a small file to every partition. Repartitioning by the partition column
alone sends a skewed partition to a single task. These partitioners avoid both problems.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cabstand.frames import create_small_df
from cabstand.functions.hashing import ROW_INDEX_COLUMN, salt_sql
from cabstand.functions.quoting import quoted
from cabstand.operators.hints import broadcast_if_few_rows, underutilizes_cores
from cabstand.operators.joins import join_null_safe

# Takes a DataFrame and the name of the partition column.
Partitioner = Callable[[DataFrame, str], DataFrame]

_MIN_FILE_ROWS = 250_000
MAX_FILE_ROWS = 5_000_000


def count_rows_by_partition(rows: DataFrame, column: str) -> dict[str | None, int]:
    """Collect row counts keyed by partition value as a string. The result is no larger than a catalog partition list."""
    return dict(
        rows.groupBy(column)
        .count()
        .selectExpr(f"string({quoted(column)})", "count")
        .collect()
    )


def _target_rows_per_file(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per file: the rows per core, clamped to keep file sizes reasonable."""
    return min(
        max(total_rows // spark.sparkContext.defaultParallelism, _MIN_FILE_ROWS),
        MAX_FILE_ROWS,
    )


def make_file_partitioner(
    row_counts: Mapping[str | None, int], rows_per_file: int | None = None
) -> Partitioner:
    """Build a partitioner from known row counts: large partitions get one task per file, and small ones share tasks.

    The partitioner uses and then drops the column added by ``with_row_index``, if present.
    """

    def repartition_for_write(rows: DataFrame, column: str) -> DataFrame:
        spark = rows.sparkSession
        total_rows = sum(row_counts.values())
        target_rows = rows_per_file or _target_rows_per_file(spark, total_rows)
        num_tasks = max(
            2 * math.ceil(total_rows / target_rows),
            spark.sparkContext.defaultParallelism,
        )
        file_counts = {
            value: math.ceil(count / target_rows)
            for value, count in row_counts.items()
            if count > target_rows
        }
        if not file_counts:
            return rows.drop(ROW_INDEX_COLUMN).repartition(num_tasks, column)
        task_offsets = accumulate(file_counts.values(), initial=0)
        salt_plan = create_small_df(
            spark,
            zip(file_counts, file_counts.values(), task_offsets),
            "value string, _files int, _first int",
        )
        salt_plan = salt_plan.select(
            col("value").cast(rows.schema[column].dataType).alias(column),
            "_files",
            "_first",
        )
        task_id_sql = f"pmod(coalesce(_first + {salt_sql(rows, '_files')}, hash({quoted(column)})), {num_tasks})"
        joined_rows = join_null_safe(
            rows, broadcast_if_few_rows(salt_plan, len(file_counts)), [column], "left"
        )
        assigned_rows = joined_rows.withColumn("_task", expr(task_id_sql)).drop(
            "_files", "_first", ROW_INDEX_COLUMN
        )
        return assigned_rows.repartitionById(num_tasks, "_task").drop("_task")

    return repartition_for_write


def gathered(rows: DataFrame, column: str) -> DataFrame:
    """Repartition to write a few evenly sized files per partition. Counts the rows first unless the input is small."""
    return make_file_partitioner(
        {} if underutilizes_cores(rows) else count_rows_by_partition(rows, column)
    )(rows, column)


def in_place(rows: DataFrame, column: str) -> DataFrame:
    """Skip the shuffle for input that is already grouped by partition, such as one source file per month."""
    return rows

"""Build, query and maintain trip tables partitioned by drop-off day and sorted by vendor."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cabstand.frames import create_small_df, union_all
from cabstand.functions.clock import day_of, timestamp_literal
from cabstand.functions.hashing import with_row_index
from cabstand.functions.money import to_cents, to_dollars, revenue
from cabstand.operators.dealing import MAX_FILE_ROWS, make_file_partitioner
from cabstand.operators.hints import broadcast_if_few_rows
from cabstand.operators.joins import isin_null_safe, join_null_safe
from cabstand.services import dropoff_time
from cabstand.sources import warehouse
from cabstand.sources.files import Folder
from cabstand.sources.table_writes import (
    recover_pending_swaps,
    replace_files,
    replace_partitions,
)
from cabstand.sources.tables import read_table

DAY_COLUMN = "dropoff_date"
SORT_COLUMNS = ("vendorid",)


def with_day(trips: DataFrame) -> DataFrame:
    return trips.withColumn(DAY_COLUMN, day_of(dropoff_time(trips)))


def store_by_day(trips: DataFrame, table: str) -> DataFrame:
    """Create or replace a table with one partition per drop-off day and one for null timestamps."""
    return warehouse.replace_table(
        with_day(trips), table, partitioned_by=DAY_COLUMN, clustered_by=SORT_COLUMNS
    )


def prune_day_partitions(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Filter to the day partitions from ``start`` to ``end``. A table not partitioned by day is returned unchanged.

    Spark does not know that the day is derived from the timestamp, so a timestamp filter alone scans every partition.
    """
    if DAY_COLUMN not in trips.columns:
        return trips
    return trips.filter(
        col(DAY_COLUMN).between(
            day_of(timestamp_literal(start)), day_of(timestamp_literal(end))
        )
    )


def filter_by_dropoff_range(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Return the trips dropped off from ``start`` to ``end``, inclusive. A date without a time means midnight."""
    return prune_day_partitions(trips, start, end).filter(
        dropoff_time(trips).between(timestamp_literal(start), timestamp_literal(end))
    )


def replace_file_trips(trips: DataFrame, file_name: str, table: str) -> None:
    """Load one source file's trips, replacing any rows previously loaded from that file.

    Late-arriving rows share partitions with rows from other source files, so overwriting partitions would lose data.
    A new source file only appends data files, and a reload rewrites just the data files that contain its earlier rows.
    The first load creates the table. Tables not partitioned by day are loaded the same way.
    """
    spark = trips.sparkSession
    rows_to_write = trips.withColumn("file_name", lit(file_name))
    if not warehouse.table_exists(spark, table):
        warehouse.create_dataset_for(spark, table)
        store_by_day(rows_to_write, table)
        return
    recover_pending_swaps(spark, table)
    existing = spark.table(table)
    rows_to_write, sort_columns = (
        (with_day(rows_to_write), SORT_COLUMNS)
        if DAY_COLUMN in existing.columns
        else (rows_to_write, ())
    )
    is_same_source = col("file_name").eqNullSafe(file_name)
    file_path = col("_metadata.file_path")
    if files_to_replace := [
        file
        for (file,) in existing.filter(is_same_source)
        .select(file_path)
        .distinct()
        .collect()
    ]:
        rows_to_write = rows_to_write.unionByName(
            existing.filter(file_path.isin(files_to_replace) & ~is_same_source)
        )
    replace_files(rows_to_write, table, files_to_replace, ordered_by=sort_columns)


def summarise_day_partitions(trips: DataFrame) -> DataFrame:
    """Return the row count, revenue and data file count of each day partition."""
    by_file = trips.groupBy(DAY_COLUMN, "_metadata.file_name").agg(
        count("*").alias("rows"), F.sum(to_cents("total_amount")).alias("billed")
    )
    return by_file.groupBy(DAY_COLUMN).agg(
        F.sum("rows").alias("row_count"),
        to_dollars(F.sum("billed")).alias("revenue"),
        count("*").alias("files"),
    )


def _find_multi_file_days(trips: DataFrame, location: str) -> list[str | None]:
    """Return the compaction candidates: days with multiple files. Uses the file listing, so no file is opened."""
    file_counts = Counter(unquote(path.split("/")[-2]) for path in trips.inputFiles())
    return [
        day
        for day, folder in Folder(trips.sparkSession, location).partitions().items()
        if file_counts[folder] > 1
    ]


def compact(
    spark: SparkSession,
    table: str,
    rows_per_file: int = MAX_FILE_ROWS,
    sort_columns: Sequence[str] = SORT_COLUMNS,
) -> DataFrame:
    """Compact the partitions that have more files than needed, and report every day's file count before and after.

    Planning uses only the file listing and the row counts of partitions with more than one file.
    """
    layout = recover_pending_swaps(spark, table)
    existing = spark.table(table)
    candidates = existing.filter(
        isin_null_safe(DAY_COLUMN, _find_multi_file_days(existing, layout.location))
    )
    day_stats = (
        summarise_day_partitions(candidates)
        .selectExpr(f"string({DAY_COLUMN})", "row_count", "files")
        .collect()
    )
    fragmented = {
        day: row_count
        for day, row_count, file_count in day_stats
        if file_count > math.ceil(row_count / rows_per_file)
    }
    trips = with_row_index(existing).filter(isin_null_safe(DAY_COLUMN, fragmented))
    replace_partitions(
        trips,
        table,
        fragmented,
        make_file_partitioner(fragmented, rows_per_file),
        sort_columns,
    )

    before = create_small_df(
        spark, day_stats, "day string, rows long, files long"
    ).selectExpr(f"date(day) AS {DAY_COLUMN}", "files")
    after = summarise_day_partitions(spark.table(table)).withColumnRenamed(
        "files", "files_after"
    )
    return join_null_safe(
        after, broadcast_if_few_rows(before, len(day_stats)), [DAY_COLUMN], "left"
    ).selectExpr(
        DAY_COLUMN,
        "row_count",
        "revenue",
        "coalesce(files, files_after) AS files_before",
        "files_after",
    )


def summarise_by_day_and_vendor(trips: DataFrame) -> DataFrame:
    """Return the row count, first and last drop-off time, and revenue per day and vendor."""
    dropoff = dropoff_time(trips)
    return trips.groupBy(DAY_COLUMN, "vendorid").agg(
        count("*").alias("row_count"),
        F.min(dropoff).alias("first_dropoff"),
        F.max(dropoff).alias("last_dropoff"),
        revenue(),
    )


def count_file_rows_by_day(trips: DataFrame, file_name: str) -> DataFrame:
    """Return each day's row counts from ``file_name`` and from all other source files, plus its total revenue."""
    is_new = col("file_name").eqNullSafe(file_name)
    return trips.groupBy(DAY_COLUMN).agg(
        count_if(~is_new).alias("old_rows"),
        count_if(is_new).alias("new_rows"),
        revenue(),
    )


def _store_yellow_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{warehouse.create_scratch_dataset(spark, 'days')}.yellow_by_day"
    return store_by_day(read_table(spark, data_dir, "yellow_trips"), table)


def ctas_partition_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yellow trips partitioned by drop-off day and clustered by vendor, and summarise them by both."""
    return summarise_by_day_and_vendor(_store_yellow_by_day(spark, data_dir))


def vendors_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the unpartitioned and partitioned tables for vendors with a drop-off from 1 to 15 March 2024."""
    layouts = {
        "plain": read_table(spark, data_dir, "yellow_trips"),
        "partitioned": _store_yellow_by_day(spark, data_dir),
    }
    return union_all(
        filter_by_dropoff_range(trips, "2024-03-01", "2024-03-15").select(
            lit(layout).alias("layout"), "vendorid"
        )
        for layout, trips in layouts.items()
    ).distinct()

"""Upserts and insert-only merges for partitioned tables. Both are idempotent and safe to retry after a failure.

Include the partition column in the key whenever it is derived from the key, as a pickup month is from a
pickup time. This prunes the scan to the partitions present in the source rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct

from cabstand.functions.hashing import ROW_INDEX_COLUMN, with_row_index
from cabstand.functions.quoting import quoted
from cabstand.operators.dealing import (
    in_place,
    make_file_partitioner,
    count_rows_by_partition,
)
from cabstand.operators.hints import broadcast_if_few_rows
from cabstand.operators.joins import (
    anti_join_large_table,
    isin_null_safe,
    join_null_safe,
)
from cabstand.operators.merge import require_unique_keys
from cabstand.operators.skew import SkewedJoin
from cabstand.sources.table_writes import append, recover_pending_swaps, replace_files
from cabstand.workspace import checkpoint, meanwhile

# Word index and bit mask for a per-file bitmap (64-bit words) of the rows that a merge replaces.
_WORD = f"shiftright({ROW_INDEX_COLUMN}, 6)"
_BIT = f"shiftleft(1L, int({ROW_INDEX_COLUMN} & 63))"


def _partition_column(spark: SparkSession, table: str) -> str:
    partition_column = recover_pending_swaps(spark, table).partitioned_by
    if partition_column is None:
        raise ValueError(f"{table} must be partitioned for keyed writes")
    return partition_column


def _select_merge_candidates(
    target: DataFrame,
    key_columns: Sequence[str],
    partition_column: str,
    partitions: Collection,
) -> DataFrame:
    """Prune the target to ``partitions`` if the partition column is part of the key; otherwise return all rows."""
    return (
        target.filter(isin_null_safe(partition_column, partitions))
        if partition_column in key_columns
        else target
    )


def _find_changed_files(
    target: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> set[str]:
    """Return the files in which at least one update differs from the existing row."""
    old, new = (
        df.select("_file", ROW_INDEX_COLUMN, struct(*map(quoted, columns)))
        for df in (target, updates)
    )
    joined = old.toDF("file", "place", "old").join(
        new.toDF("file", "place", "new"), ["file", "place"]
    )
    return {
        file
        for (file,) in joined.filter("old != new").select("file").distinct().collect()
    }


def _exclude_updated_rows(
    target: DataFrame, updates: DataFrame, bitmap_words: int
) -> DataFrame:
    """Return the target rows that are not updated. Avoids shuffling them if the bitmap is small enough to broadcast."""
    bitmap = updates.groupBy("_file", expr(f"{_WORD} AS _word")).agg(
        expr(f"bit_or({_BIT}) AS _bits")
    )
    with_bitmap = target.withColumn("_word", expr(_WORD)).join(
        broadcast_if_few_rows(bitmap, bitmap_words), ["_file", "_word"], "left"
    )
    return with_bitmap.filter(f"coalesce(_bits, 0) & {_BIT} = 0")


def merge_into(
    source: DataFrame,
    table: str,
    key_columns: Sequence[str],
    version_column: str | None = None,
) -> None:
    """Upsert ``source`` into ``table``: update the rows with matching keys and insert the rest.

    Every matched target row takes all the source values, so duplicate keys in the target are preserved. With
    ``version_column``, a row is updated only if the source version is higher or the target version is null. Duplicate
    keys in ``source`` fail the merge before anything is written. Only files with changed rows are rewritten.
    """
    spark = source.sparkSession
    columns = source.columns
    partition_column = _partition_column(spark, table)
    source = checkpoint(source)
    target = with_row_index(spark.table(table)).withColumn(
        "_file", col("_metadata.file_path")
    )
    version = lit(None) if version_column is None else col(version_column)
    with meanwhile(spark, lambda: require_unique_keys(source, key_columns)):
        rows_per_partition = Counter(count_rows_by_partition(source, partition_column))
    candidates = _select_merge_candidates(
        target, key_columns, partition_column, rows_per_partition
    )

    # Find the rows to update and attach their new values without scanning the target's value columns.
    target_keys = candidates.select(
        *key_columns,
        ROW_INDEX_COLUMN,
        "_file",
        col(partition_column).alias("_from"),
        version.alias("_held"),
    )
    matches = checkpoint(
        SkewedJoin.plan(candidates, key_columns, rows_per_partition.total())(
            target_keys, source
        )
    )
    updates = (
        matches
        if version_column is None
        else matches.filter(col("_held").isNull() | (version > col("_held")))
    )
    inserts = join_null_safe(
        source, matches.select(*key_columns).distinct(), key_columns, "left_anti"
    )
    update_stats = updates.groupBy(
        "_file", col("_from").cast("string"), col(partition_column).cast("string")
    )
    update_stats = update_stats.agg(
        count("*"), expr(f"least(count(*), max({_WORD}) + 1)")
    ).collect()

    def read_target_files(files: Collection[str]) -> DataFrame:
        partitions = {
            old_partition for file, old_partition, *_ in update_stats if file in files
        }
        return target.filter(
            isin_null_safe(partition_column, partitions) & col("_file").isin(*files)
        )

    changed_files = {
        file
        for file, old_partition, new_partition, *_ in update_stats
        if version_column or old_partition != new_partition
    }
    if files_to_compare := {file for file, *_ in update_stats} - changed_files:
        changed_files |= _find_changed_files(
            read_target_files(files_to_compare), updates, columns
        )
    for file, _, new_partition, row_count, _ in update_stats:
        rows_per_partition[new_partition] += row_count * (file in changed_files)

    unchanged_rows = _exclude_updated_rows(
        read_target_files(changed_files),
        updates,
        sum(bitmap_words for *_, bitmap_words in update_stats),
    )
    updated_rows = updates.filter(col("_file").isin(*changed_files)).select(
        *map(quoted, columns), ROW_INDEX_COLUMN
    )
    repartitioned = make_file_partitioner(rows_per_partition)(
        updated_rows.unionByName(inserts.withColumn(ROW_INDEX_COLUMN, lit(0))),
        partition_column,
    )
    replace_files(
        unchanged_rows.select(*map(quoted, columns)).unionByName(repartitioned),
        table,
        changed_files,
        in_place,
    )


def insert_new(source: DataFrame, table: str, key_columns: Sequence[str]) -> None:
    """Append one row for each key that is not yet in the table. Existing files are never rewritten."""
    spark = source.sparkSession
    partition_column = _partition_column(spark, table)
    deduplicated = checkpoint(source.dropDuplicates(list(key_columns)))
    rows_per_partition = count_rows_by_partition(deduplicated, partition_column)
    candidates = _select_merge_candidates(
        spark.table(table), key_columns, partition_column, rows_per_partition
    )
    append(
        anti_join_large_table(deduplicated, candidates, key_columns),
        table,
        make_file_partitioner(rows_per_partition),
    )

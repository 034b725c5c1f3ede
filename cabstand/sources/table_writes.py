"""Incremental writes to warehouse tables: append rows, or replace partitions or individual files.

``INSERT OVERWRITE`` deletes a partition just before moving the new one into place. If the new rows were derived
from the old ones, a crash at that point loses the only copy. It also cannot clear a partition that receives no
rows. Instead, new partitions are written once to a journal in the table's folder and swapped in from there.
The next writer to the table completes any interrupted swap.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cabstand.functions.quoting import quoted, quote_table_name, sql_string_literal
from cabstand.operators.dealing import Partitioner, gathered
from cabstand.sources.files import REPLACED_DIR, Folder
from cabstand.sources.warehouse import (
    TableLayout,
    repartition_and_sort,
    get_table_layout,
    table_exists,
)
from cabstand.workspace import concurrently

_JOURNAL_DIR = "_journal"
_PENDING_FILE = "pending.json"
_DROPPED = "dropped"
_APPLIED = "applied"

# Callback that stages the new rows in the given subfolder of the table's folder.
_StagingWriter = Callable[[TableLayout, Folder, str], None]


def _align_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate and reorder columns to match the table. Spark inserts by position and would cast 1.9 to integer 1."""
    target_df = df.sparkSession.table(table)
    actual, expected = (
        {name.lower(): dtype for name, dtype in frame.dtypes}
        for frame in (df, target_df)
    )
    if actual != expected:
        raise ValueError(
            f"the rows do not fit {table}: {sorted(actual.items() ^ expected.items())}"
        )
    return df.selectExpr(*map(quoted, target_df.columns))


def _prepare_for_write(
    df: DataFrame,
    table: str,
    layout: TableLayout,
    deal: Partitioner,
    sort_columns: Sequence[str],
) -> DataFrame:
    return _align_to_table_schema(
        repartition_and_sort(
            df, layout.partitioned_by, sort_columns or layout.clustered_by, deal
        ),
        table,
    )


def append(
    df: DataFrame,
    table: str,
    deal: Partitioner = gathered,
    ordered_by: Sequence[str] = (),
) -> None:
    """Append rows to a table, matching columns by name. Not idempotent: repeating the call adds duplicates.

    The writers in this module sort each file by ``ordered_by``, which defaults to the table's clustering columns.
    """
    layout = recover_pending_swaps(df.sparkSession, table)
    _prepare_for_write(df, table, layout, deal, ordered_by).write.insertInto(table)


def replace_partitions(
    df: DataFrame,
    table: str,
    values: Collection[str | None],
    deal: Partitioner = gathered,
    ordered_by: Sequence[str] = (),
) -> None:
    """Overwrite the partitions listed in ``values`` with ``df``, clearing any that receive no rows.

    ``df`` may read from the partitions being replaced. Other partitions are unaffected.
    """
    _stage_and_swap(
        df.sparkSession,
        table,
        _make_staging_writer(df, table, deal, ordered_by),
        partitions=values,
    )


def commit_staged_partitions(
    spark: SparkSession, table: str, written: str, values: Collection[str | None]
) -> None:
    """Like ``replace_partitions``, but for partitions already staged in the table's subfolder ``written``."""
    _stage_and_swap(
        spark,
        table,
        lambda _, table_dir, name: table_dir.move(written, name),
        partitions=values,
    )


def replace_files(
    df: DataFrame,
    table: str,
    files: Collection[str],
    deal: Partitioner = gathered,
    ordered_by: Sequence[str] = (),
) -> None:
    """Replace the given data files, identified by ``_metadata.file_path``, with the rows of ``df``.

    ``df`` may read from those files, which are archived in the table's ``_replaced`` folder. Others are unaffected.
    """
    _stage_and_swap(
        df.sparkSession,
        table,
        _make_staging_writer(df, table, deal, ordered_by),
        files=files,
    )


def _make_staging_writer(
    df: DataFrame, table: str, deal: Partitioner, sort_columns: Sequence[str]
) -> _StagingWriter:
    def write(layout: TableLayout, table_dir: Folder, name: str) -> None:
        _prepare_for_write(df, table, layout, deal, sort_columns).write.parquet(
            table_dir / name, partitionBy=layout.partitioned_by
        )

    return write


def _stage_and_swap(
    spark: SparkSession,
    table: str,
    fill: _StagingWriter,
    partitions: Collection[str | None] | None = None,
    files: Collection[str] = (),
) -> None:
    layout = recover_pending_swaps(spark, table)
    if not layout.is_managed:
        raise ValueError(f"{table} does not own its rows")
    if partitions is not None and layout.partitioned_by is None:
        raise ValueError(f"{table} is not partitioned")
    if partitions is not None and not partitions:
        return
    table_dir = Folder(spark, layout.location)
    journal, remove = table_dir.new_subfolder(f"{_JOURNAL_DIR}/swap")
    try:
        fill(layout, table_dir, f"{journal}/rows")
        staged_partitions = set(table_dir.partitions(f"{journal}/rows"))
        if partitions is not None and (
            unexpected_partitions := staged_partitions - set(partitions)
        ):
            raise ValueError(
                f"the rows fall into partitions of {table} that were not named: {unexpected_partitions}"
            )
    except Exception:
        remove()
        raise
    depth = 1 if layout.partitioned_by is None else 2
    old_files = [unquote("/".join(path.split("/")[-depth:])) for path in files]
    manifest = {
        "filled": [*staged_partitions],
        "old_partitions": [*(partitions or ())],
        "old_files": old_files,
    }
    table_dir.write_line(f"{journal}/{_PENDING_FILE}", json.dumps(manifest))
    _apply_journal(spark, table, layout, journal)
    # Delete the pending manifest first so that a partially deleted journal is never replayed.
    remove(_PENDING_FILE)
    remove()


def recover_pending_swaps(spark: SparkSession, table: str) -> TableLayout:
    """Complete any interrupted table, partition or file replacement, and return the table's layout."""
    table_exists(spark, table)
    layout = get_table_layout(spark, table)
    table_dir = Folder(spark, layout.location)
    for entry in table_dir.entries(_JOURNAL_DIR):
        journal = f"{_JOURNAL_DIR}/{entry.name}"
        if table_dir.exists(f"{journal}/{_PENDING_FILE}") and not table_dir.exists(
            f"{journal}/{_APPLIED}"
        ):
            _apply_journal(spark, table, layout, journal)
            table_dir.write_line(f"{journal}/{_APPLIED}", "")
    return layout


def _apply_journal(
    spark: SparkSession, table: str, layout: TableLayout, journal: str
) -> None:
    """Apply a pending journal. Safe to retry after a failure at any point."""

    def alter_partitions(
        action: str, values: Collection[str | None], separator: str = " "
    ) -> None:
        if values:
            specs = (
                f"PARTITION ({quoted(layout.partitioned_by)} = {sql_string_literal(value)})"
                for value in values
            )
            spark.sql(
                f"ALTER TABLE {quote_table_name(table)} {action} {separator.join(specs)}"
            )

    def archive_file(name: str) -> None:
        table_dir.create(f"{REPLACED_DIR}/{name}".rpartition("/")[0])
        table_dir.resume_move(name, f"{REPLACED_DIR}/{name}")

    table_dir = Folder(spark, layout.location)
    manifest = json.loads(table_dir.first_line(f"{journal}/{_PENDING_FILE}"))
    if not table_dir.exists(f"{journal}/{_DROPPED}"):
        old_partitions = (
            table_dir.partitions().keys() & manifest["old_partitions"]
            if manifest["old_partitions"]
            else ()
        )
        # Dropping partitions deletes their files. Add them first in case a failed write left any unregistered.
        alter_partitions("ADD IF NOT EXISTS", old_partitions)
        alter_partitions("DROP IF EXISTS", old_partitions, ", ")
        table_dir.write_line(f"{journal}/{_DROPPED}", "")
    concurrently(spark, archive_file, manifest["old_files"])
    staged_names = [entry.name for entry in table_dir.entries(f"{journal}/rows")]
    concurrently(
        spark,
        lambda name: table_dir.resume_move(f"{journal}/rows/{name}", name),
        staged_names,
    )
    alter_partitions("ADD IF NOT EXISTS", manifest["filled"])
    spark.catalog.refreshTable(table)

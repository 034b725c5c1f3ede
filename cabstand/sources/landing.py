"""Readers for raw trip CSV files in the landing zone, exposed as per-file headers and unparsed lines.

Headers drift from month to month and some lines are malformed, so files are read as text and parsed
later, each against its own header. This needs only one pass for any number of files and layouts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from cabstand.frames import create_small_df, union_all
from cabstand.operators.hints import repartition_if_small
from cabstand.services import Service
from cabstand.sources.files import Entry, Folder, ensure_readable, read_with_file_name
from cabstand.sources.tables import SCHEMAS, read_table

_LINES_SCHEMA = {"header": True, "sep": "\n", "quote": "\r"}
_LINES_SCHEMA = "file_name string, csv_line string, line_id struct<part: string, split: bigint, position: bigint>"

# Bounds on the amount of compressed input that one task should parse and write.
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 64 << 20
# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class Deliveries:
    """A set of raw CSV files: ``files`` (file_name, header_line) and ``lines`` (file_name, line_id, csv_line).

    Sorting by ``line_id`` restores a file's original line order. Empty lines are not records and are excluded.
    """

    files: DataFrame
    lines: DataFrame

    def named(self, condition: Column) -> Deliveries:
        """Filter to the files whose ``file_name`` satisfies the condition."""
        return Deliveries(self.files.filter(condition), self.lines.filter(condition))

    def monthly(self, service: Service) -> Deliveries:
        """Filter to the files whose names fully match the service's monthly gzip file pattern."""
        name = col("file_name")
        # The prefix filter is redundant with the regex, but it can be pushed down to the scan.
        return self.named(
            name.startswith(service.name) & name.rlike(rf"\A{service.file_pattern()}\z")
        )

    def on_all_cores(self) -> Deliveries:
        """Repartition the lines for parsing if the input is too small to use all cores."""
        return Deliveries(self.files, repartition_if_small(self.lines))


def read_archived_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Read the CSV files archived line by line in a data folder's ``csv_files`` and ``csv_lines`` tables."""
    lines_df = read_table(spark, data_dir, "csv_lines").filter(col("csv_line") != "")
    return Deliveries(read_table(spark, data_dir, "csv_files"), lines_df)


def list_landed_files(spark: SparkSession, landing: str) -> list[str]:
    """List the entry names in a landing folder. A missing folder is an error, not an empty delivery."""
    folder = Folder(spark, landing)
    if not folder.exists():
        raise FileNotFoundError(f"there is no landing folder {folder.path}")
    return [entry.name for entry in folder.entries()]


def find_months(
    spark: SparkSession, service: Service, months: Sequence[str] | None, landing: str
) -> tuple[list[str], list[str]]:
    """Split ``months`` into landed and missing months. None selects all landed months."""
    landed = sorted(
        filter(None, map(service.month_of, list_landed_files(spark, landing)))
    )
    requested = landed if months is None else sorted(set(months))
    return [month for month in requested if month in landed], [
        month for month in requested if month not in landed
    ]


def read_landing(
    spark: SparkSession, landing: str, names: Collection[str] | None = None
) -> Deliveries:
    """Read the named uncompressed or gzip files from a landing folder, or all files by default.

    A large delivery may be a folder of part files, which must all start with the same header.
    """
    folder = Folder(spark, landing)
    entries = [
        entry for entry in folder.entries() if names is None or entry.name in names
    ]
    if missing := set(names or ()) - {entry.name for entry in entries}:
        raise FileNotFoundError(f"not in {folder.path}: {sorted(missing)}")
    entries = ensure_readable(spark, entries)
    part_dirs = {
        entry: Folder(spark, entry.path) if entry.is_folder else folder
        for entry in entries
    }
    parts = {
        entry: _list_part_files(part_dirs[entry]) if entry.is_folder else [entry]
        for entry in entries
    }
    headers = {entry: _read_header(part_dirs[entry], parts[entry]) for entry in entries}
    bytes_per_core = (
        sum(part.size for entry in entries for part in parts[entry])
        / spark.sparkContext.defaultParallelism
    )

    reader = _single_split_reader(spark)
    scans = []
    entries_by_header = defaultdict(list)
    for entry in entries:
        required_header = headers[entry] if len(parts[entry]) > 1 else ""
        if num_partitions := _repartition_count(parts[entry], bytes_per_core):
            scans.append(
                _scan_lines(reader, [entry], required_header).repartition(
                    num_partitions
                )
            )
        else:
            entries_by_header[required_header].append(entry)
    scans += [
        _scan_lines(reader, group, required_header)
        for required_header, group in entries_by_header.items()
    ]
    files_df = create_small_df(
        spark, [(entry.name, headers[entry]) for entry in entries], SCHEMAS["csv_files"]
    )
    return Deliveries(
        files_df, union_all([create_small_df(spark, [], _LINES_SCHEMA), *scans])
    )


def _list_part_files(folder: Folder) -> list[Entry]:
    """List a multipart delivery's files. Names that Spark skips mark in-progress writes and are excluded."""
    return [part for part in folder.entries() if not part.is_skipped_by_spark]


def _read_header(folder: Folder, parts: Sequence[Entry]) -> str:
    return next(filter(None, (folder.first_line(part.name) for part in parts)), "")


def _single_split_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that assigns one split per task, so a file's first line is its task's first row.

    Spark's CSV reader would drop the headers automatically, but it also drops whitespace-only lines. Splits are
    planned with the config of the session that created the scan, so this reader uses a cloned session.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    cloned_session.conf().unset("spark.sql.files.maxPartitionNum")
    reader = spark.read
    reader._jreader = cloned_session.read()
    return reader


def _repartition_count(parts: Sequence[Entry], bytes_per_core: float) -> int:
    """Return the target partition count for a delivery, or 0 if it does not need repartitioning.

    Gzip is not splittable, so one task must decompress a whole file. If a file exceeds one core's share of the
    input, repartitioning parallelizes the parsing and writing, which are far more expensive.
    """
    task_bytes = max(bytes_per_core, _MIN_TASK_BYTES)
    if not any(part.name.endswith(".gz") and part.size > task_bytes for part in parts):
        return 0
    return math.ceil(
        sum(part.size for part in parts) / min(task_bytes, _MAX_TASK_BYTES)
    )


def _scan_lines(
    reader: DataFrameReader, entries: Sequence[Entry], required_header: str
) -> DataFrame:
    """Read the non-empty data lines. If ``required_header`` is set, fail on any part that does not start with it."""
    line, line_id = col("value"), col("line_id")
    line_id_expr = struct(
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
    )
    is_header = (line_id["split"] == 0) & (line_id["position"] % _ROWS_PER_TASK == 0)
    if required_header:
        error_msg = concat(
            line_id["part"],
            lit(f" does not start with its delivery's header {required_header}"),
        )
        is_header = when(
            is_header & (line != required_header), raise_error(error_msg)
        ).otherwise(is_header)

    def read_lines(paths: list[str]) -> DataFrame:
        return (
            reader.text(paths)
            .withColumn("line_id", line_id_expr)
            .filter(~is_header & (line != ""))
        )

    return read_with_file_name(read_lines, entries).toDF(
        "file_name", "csv_line", "line_id"
    )

"""Data lake storage: one Parquet output per source file, named after that file.

Outputs are never overwritten in place. A replacement is fully staged, then swapped in by renames that the next
writer can resume if interrupted. The old version is archived in ``_replaced``, which needs a retention policy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cabstand.frames import create_small_df, union_all
from cabstand.operators.conform import conform_to_schema
from cabstand.sources.files import (
    REPLACED_DIR,
    Entry,
    Folder,
    escape_glob,
    ensure_readable,
    read_with_file_name,
)
from cabstand.workspace import concurrently, unique_name

_PENDING_DIR = f"{REPLACED_DIR}/pending"


def raw_folder(lake: str) -> str:
    return f"{lake.rstrip('/')}/raw"


def rejected_folder(lake: str) -> str:
    return f"{lake.rstrip('/')}/rejected"


def _with_file_name(schema: StructType) -> StructType:
    return StructType([StructField("file_name", StringType()), *schema])


def commit_staged_output(folder: Folder, staged_path: str, name: str) -> None:
    """Commit the fully written output at ``staged_path`` as ``name``, replacing any existing version."""
    if not folder.exists(name):
        folder.move(staged_path, name)
        return
    swap_id = unique_name("swap")
    for version in ("old", "new"):
        folder.create(f"{REPLACED_DIR}/{swap_id}/{version}")
    folder.move(staged_path, f"{REPLACED_DIR}/{swap_id}/new/{name}")
    folder.write_line(f"{_PENDING_DIR}/{swap_id}", name)
    _swap(folder, swap_id, name)


def _swap(folder: Folder, swap_id: str, name: str) -> None:
    swap_dir = f"{REPLACED_DIR}/{swap_id}"
    if not folder.exists(f"{swap_dir}/retired"):
        folder.resume_move(name, f"{swap_dir}/old/{name}")
        folder.write_line(f"{swap_dir}/retired", "")
    folder.resume_move(f"{swap_dir}/new/{name}", name)
    folder.move(f"{_PENDING_DIR}/{swap_id}", f"{swap_dir}/done")


def _find_interrupted_swaps(folder: Folder) -> dict[str, str]:
    """Map the ID of each pending swap to its output name."""
    swap_ids = (
        entry.name for entry in folder.entries(_PENDING_DIR) if "." not in entry.name
    )
    return {
        swap_id: folder.first_line(f"{_PENDING_DIR}/{swap_id}") for swap_id in swap_ids
    }


def open_for_writing(spark: SparkSession, path: str) -> Folder:
    """Complete any interrupted swaps in an output folder and return the folder."""
    folder = Folder(spark, path)
    for swap_id, name in _find_interrupted_swaps(folder).items():
        _swap(folder, swap_id, name)
    return folder


def _list_complete_outputs(
    spark: SparkSession, path: str, list_fn: Callable[[Folder], list[Entry]]
) -> list[Entry]:
    """List the outputs selected by ``list_fn``. For a pending swap, use the version that is not being moved."""
    folder = Folder(spark, path)
    entries = list_fn(folder)
    for swap_id, name in _find_interrupted_swaps(folder).items():
        version = "old" if folder.exists(f"{REPLACED_DIR}/{swap_id}/retired") else "new"
        entries = [entry for entry in entries if entry.name != name]
        entries += list_fn(
            Folder(spark, folder / f"{REPLACED_DIR}/{swap_id}/{version}")
        )
    return ensure_readable(spark, entries)


def write_named_outputs(
    df: DataFrame, folder: str, outputs: Mapping[str, str], keep_empty: bool = True
) -> None:
    """Write one Parquet output per ``file_name``, named according to the ``outputs`` mapping.

    A single job writes all outputs, and existing ones are replaced only after it succeeds. A file with
    no rows produces an empty output with the full schema. If ``keep_empty`` is false, an empty output is
    written only to replace an existing one.
    """
    spark = df.sparkSession
    target = open_for_writing(spark, folder)
    schema = df.drop("file_name").schema
    with target.staging() as staging:
        df.write.partitionBy("file_name").parquet(target / f"{staging}/rows")
        partitions = target.partitions(f"{staging}/rows")
        if unmapped_files := partitions.keys() - outputs.keys():
            raise ValueError(f"no output is named for the rows of {unmapped_files}")
        existing_names = {entry.name for entry in target.entries()}

        def commit_output(file_name: str) -> None:
            name = outputs[file_name]
            staged_path = (
                f"{staging}/rows/{partitions.get(file_name) or unique_name('empty')}"
            )
            if file_name not in partitions:
                if not keep_empty and name not in existing_names:
                    return
                create_small_df(spark, [], schema).write.parquet(target / staged_path)
            commit_staged_output(target, staged_path, name)

        concurrently(spark, commit_output, outputs)


def read_named_outputs(
    spark: SparkSession, folder: str, names: Collection[str] | None, schema: StructType
) -> DataFrame:
    """Read the named outputs (all if None), which share ``schema``, into one DataFrame with ``file_name`` first."""
    entries = _list_complete_outputs(
        spark,
        folder,
        lambda root: [e for e in root.entries() if names is None or e.name in names],
    )
    if missing := set(names or ()) - {entry.name for entry in entries}:
        raise FileNotFoundError(f"not in {folder}: {sorted(missing)}")
    if not entries:
        return create_small_df(spark, [], _with_file_name(schema))
    return read_with_file_name(
        lambda paths: spark.read.schema(schema).parquet(*paths), entries
    )


def read_with_schema_drift(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: StructType,
    required: bool = False,
) -> DataFrame:
    """Read the Parquet files matching a glob pattern and conform them to ``schema``, with ``file_name`` first.

    Neither ``mergeSchema`` nor an explicit schema handles a column that is an integer in one file and
    a double in another, so files are grouped by schema and each group is read and conformed separately.
    If nothing matches, return an empty DataFrame, or raise ``FileNotFoundError`` if ``required`` is set.
    """
    entries = _list_complete_outputs(spark, folder, lambda root: root.matching(pattern))
    if required and not entries:
        raise FileNotFoundError(f"nothing in {folder} matches {pattern}")
    file_schemas = concurrently(
        spark, lambda entry: spark.read.parquet(escape_glob(entry.path)).schema, entries
    )
    groups = defaultdict(list)
    for entry, file_schema in zip(entries, file_schemas, strict=True):
        groups[file_schema].append(entry)

    def read_group(file_schema: StructType) -> DataFrame:
        df = read_with_file_name(
            lambda paths: spark.read.schema(file_schema).parquet(*paths),
            groups[file_schema],
        )
        return conform_to_schema(df, _with_file_name(schema))

    return (
        union_all(map(read_group, groups))
        if groups
        else create_small_df(spark, [], _with_file_name(schema))
    )

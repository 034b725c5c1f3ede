"""Manage datasets and plain Parquet tables in the Spark catalog.

A dataset is a Spark database, and tables are named ``dataset.table``. Plain Parquet has no
transactions, so concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.functions.quoting import quoted, quote_table_name, sql_string_literal
from cabstand.operators.dealing import Partitioner, gathered
from cabstand.sources.files import Folder
from cabstand.workspace import concurrently, scratch_folder

# Stored as a table option so that later writes use the same sort order.
_CLUSTER_OPTION = "clustered_by"
_INCOMING = "___incoming"
_OUTGOING = "___outgoing"


@dataclass(frozen=True)
class TableLayout:
    """Catalog metadata describing a table's location and storage layout."""

    location: str
    is_managed: bool
    partitioned_by: str | None
    clustered_by: Sequence[str]


def _columns_ddl(schema: StructType) -> str:
    return (
        "("
        + ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        + ")"
    )


def create_dataset(
    spark: SparkSession, dataset: str, location: str | None = None
) -> None:
    location_clause = (
        f"LOCATION {sql_string_literal(Folder(spark, location).path)}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_table_name(dataset)} {location_clause}"
    )


def create_dataset_for(spark: SparkSession, table: str) -> None:
    """Create the table's dataset if the table name is qualified."""
    if dataset := table.rpartition(".")[0]:
        create_dataset(spark, dataset)


def create_scratch_dataset(spark: SparkSession, label: str) -> str:
    """Create an empty dataset in the shared scratch space and return its name."""
    location = scratch_folder(spark, label)
    dataset = location.rpartition("/")[2]
    create_dataset(spark, dataset, location)
    return dataset


def dataset_location(spark: SparkSession, dataset: str) -> str:
    return spark.catalog.getDatabase(dataset).locationUri


def list_tables(spark: SparkSession, dataset: str) -> list[str]:
    """List the table names in a dataset, excluding temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote_table_name(dataset)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def get_table_layout(spark: SparkSession, table: str) -> TableLayout:
    [(metadata_json,)] = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quote_table_name(table)} AS JSON"
    ).collect()
    metadata = json.loads(metadata_json)
    partitioned_by, *extra_partition_columns = metadata.get("partition_columns") or [
        None
    ]
    if extra_partition_columns:
        raise ValueError(f"{table} is partitioned by more than one column")
    return TableLayout(
        location=metadata.get("location", ""),
        is_managed=metadata["type"] == "MANAGED",
        partitioned_by=partitioned_by,
        clustered_by=json.loads(
            metadata.get("storage_properties", {}).get(_CLUSTER_OPTION, "[]")
        ),
    )


def replace_external_table(
    spark: SparkSession, table: str, path: str, schema: StructType | None = None
) -> None:
    """Create or replace an external table over the Parquet files at ``path``, which may be a glob.

    If ``schema`` is omitted, it is inferred from the files. Replacing or dropping the table does not delete them.
    """
    if spark.catalog.tableExists(table):
        if get_table_layout(spark, table).is_managed:
            raise ValueError(
                f"{table} owns its rows; replacing it by an external table would delete them"
            )
        spark.sql(f"DROP TABLE {quote_table_name(table)}")
    columns = _columns_ddl(schema) if schema else ""
    spark.sql(
        f"CREATE TABLE {quote_table_name(table)} {columns} USING parquet LOCATION {sql_string_literal(path)}"
    )


def replace_external_tables(
    spark: SparkSession, paths: Mapping[str, str], schema: StructType | None = None
) -> None:
    """Register an external table for each ``table: path``."""
    concurrently(
        spark,
        lambda table: replace_external_table(spark, table, paths[table], schema),
        paths,
    )


def table_exists(spark: SparkSession, table: str) -> bool:
    """Complete any interrupted replacement of the table, then return whether it exists."""
    if spark.catalog.tableExists(table + _OUTGOING):
        _finish_table_replacement(spark, table)
    return spark.catalog.tableExists(table)


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_table_name(table)} RENAME TO {quote_table_name(new_name)}"
    )


def _update_partition_locations(spark: SparkSession, table: str) -> None:
    """Sync partition locations after a rename. Some catalogs leave them stale, and DROP deletes what they point to."""
    if get_table_layout(spark, table).partitioned_by is not None:
        spark.sql(f"REPAIR TABLE {quote_table_name(table)} SYNC PARTITIONS")


def _finish_table_replacement(spark: SparkSession, table: str) -> None:
    """Complete a table swap once the old table has been renamed. Safe to retry after a failure."""
    if not spark.catalog.tableExists(table):
        _update_partition_locations(spark, table + _OUTGOING)
        _rename(spark, table + _INCOMING, table)
    _update_partition_locations(spark, table)
    spark.sql(f"DROP TABLE {quote_table_name(table + _OUTGOING)}")


def create_table_if_not_exists(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partitioned_by: str | None = None,
) -> None:
    """Create an empty table if it does not exist. An existing table keeps its data."""
    if table_exists(spark, table):
        return
    partition_clause = (
        f"PARTITIONED BY ({quoted(partitioned_by)})" if partitioned_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(table)} {_columns_ddl(schema)} USING parquet {partition_clause}"
    )


def repartition_and_sort(
    rows: DataFrame,
    partitioned_by: str | None,
    clustered_by: Sequence[str],
    deal: Partitioner,
) -> DataFrame:
    """Repartition ``rows`` and sort within partitions as the table's partitioning and clustering require."""
    if partitioned_by is None:
        return rows.sortWithinPartitions(*clustered_by) if clustered_by else rows
    repartitioned_df = deal(rows, partitioned_by)
    return (
        repartitioned_df.sortWithinPartitions(partitioned_by, *clustered_by)
        if clustered_by
        else repartitioned_df
    )


def replace_table(
    rows: DataFrame,
    table: str,
    partitioned_by: str | None = None,
    clustered_by: Sequence[str] = (),
    deal: Partitioner = gathered,
) -> DataFrame:
    """Create or replace the table from ``rows``, sorting each file by ``clustered_by``, and return the new table.

    An existing table remains until its replacement is fully written, so ``rows`` may read from it.
    It is dropped only after the replacement is renamed into place; the next writer completes an interrupted swap.
    """
    spark = rows.sparkSession
    exists = table_exists(spark, table)
    output_table = table + _INCOMING if exists else table
    writer = repartition_and_sort(
        rows, partitioned_by, clustered_by, deal
    ).write.option(_CLUSTER_OPTION, json.dumps(clustered_by))
    writer.saveAsTable(
        output_table, format="parquet", mode="overwrite", partitionBy=partitioned_by
    )
    if exists:
        _rename(spark, table, table + _OUTGOING)
        _finish_table_replacement(spark, table)
    return spark.table(table)

"""A service's master table: all its trips, each tagged with its source file name.

The table is partitioned by ``file_name``, so loading a month touches only that month's files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cabstand.functions.money import revenue
from cabstand.operators.dealing import in_place
from cabstand.plans.screening import LineCounts, screen
from cabstand.services import Service, parquet_name
from cabstand.sources import warehouse
from cabstand.sources.files import Folder
from cabstand.sources.lake import raw_folder, rejected_folder, write_named_outputs
from cabstand.sources.landing import find_months
from cabstand.sources.table_writes import commit_staged_partitions, append


def create_master(spark: SparkSession, service: Service, dataset: str) -> str:
    """Create the dataset and master table if they do not exist, and return the table name."""
    table = service.master_table(dataset)
    warehouse.create_dataset(spark, dataset)
    warehouse.create_table_if_not_exists(
        spark, table, service.master_schema, partitioned_by="file_name"
    )
    return table


def read_master(spark: SparkSession, service: Service, dataset: str) -> DataFrame:
    """Read the master table with ``file_name`` first; the catalog lists partition columns last."""
    return spark.table(service.master_table(dataset)).selectExpr(
        *service.master_schema.names
    )


def _quarantine_path(spark: SparkSession, dataset: str) -> str:
    return rejected_folder(warehouse.dataset_location(spark, dataset))


def load_months(
    spark: SparkSession,
    service: Service,
    months: Sequence[str],
    landing_dir: str,
    lake: str | None,
    dataset: str,
    strict: bool = False,
) -> dict[str, LineCounts]:
    """Overwrite the master partitions for ``months`` from their landing files; a month with no rows is cleared.

    With a ``lake``, each month is first written there as Parquet and registered as an external table.
    Without one, malformed lines are quarantined under the dataset's directory. The parsed trips are staged in the
    master table's directory and committed by rename, so each is written once to the master and once to the lake.
    """
    file_names = {month: service.file_name(month) for month in months}
    master_table = create_master(spark, service, dataset)
    quarantine_dir = (
        _quarantine_path(spark, dataset) if lake is None else rejected_folder(lake)
    )
    table_location = warehouse.get_table_layout(spark, master_table).location
    with screen(
        spark,
        service,
        landing_dir,
        file_names.values(),
        quarantine_dir,
        strict,
        stage_in=table_location,
    ) as validated:
        if lake is not None:
            raw_dir = Folder(spark, raw_folder(lake))
            write_named_outputs(
                validated.trips,
                raw_dir.path,
                {name: parquet_name(name) for name in file_names.values()},
            )
            table_paths = {
                service.month_table(dataset, month): raw_dir / parquet_name(name)
                for month, name in file_names.items()
            }
            warehouse.replace_external_tables(spark, table_paths, service.schema)
        commit_staged_partitions(
            spark, master_table, validated.written, file_names.values()
        )
        return validated.counts


def append_months(
    spark: SparkSession,
    service: Service,
    months: Sequence[str] | None,
    landing_dir: str,
    dataset: str,
    strict: bool = False,
) -> dict[str, LineCounts]:
    """Load the ``months`` found in the landing directory into a staging table, and append it to the master table.

    Existing rows are kept, so this suits supplementary files. Not idempotent: appending a file twice duplicates its rows.
    """
    available_months, _ = find_months(spark, service, months, landing_dir)
    file_names = [service.file_name(month) for month in available_months]
    master_table = create_master(spark, service, dataset)
    with screen(
        spark,
        service,
        landing_dir,
        file_names,
        _quarantine_path(spark, dataset),
        strict,
    ) as validated:
        staged = warehouse.replace_table(
            validated.trips, f"{dataset}.{service.name}_tripdata_staged"
        )
    append(staged, master_table, in_place)
    return validated.counts


def aggregate_by_file(trips: DataFrame) -> DataFrame:
    """Return the row count and revenue per source file."""
    return trips.groupBy("file_name").agg(count("*").alias("row_count"), revenue())


def count_distinct_rows_by_file(trips: DataFrame) -> DataFrame:
    """Count total and distinct rows per source file, to detect files that were appended twice."""
    occurrence_counts = trips.groupBy(*trips.columns).count()
    return occurrence_counts.groupBy("file_name").agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )

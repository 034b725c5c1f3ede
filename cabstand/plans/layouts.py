"""Three table layouts for the same lake files: external, native (managed), and partitioned by day."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_extract,
)

from cabstand.frames import create_small_df, union_with_labels
from cabstand.functions.clock import timestamp_literal
from cabstand.functions.money import money_sum, revenue
from cabstand.plans.day_tables import (
    DAY_COLUMN,
    replace_file_trips,
    prune_day_partitions,
    filter_by_dropoff_range,
    store_by_day,
    with_day,
)
from cabstand.services import YELLOW, Service, dropoff_time
from cabstand.sources import warehouse
from cabstand.sources.files import Folder, escape_glob
from cabstand.sources.lake import raw_folder, read_with_schema_drift
from cabstand.sources.tables import read_table
from cabstand.workspace import concurrently, meanwhile

log = logging.getLogger(__name__)


def _external_table_name(service: Service, dataset: str) -> str:
    return f"{dataset}.{service.name}_tripdata_external"


def register_lake_files(
    spark: SparkSession, service: Service, lake: str, glob_pattern: str, dataset: str
) -> str:
    """Create or replace an external table over the raw lake files matching ``glob_pattern``; return its name.

    The schema is inferred from the files. If no file matches, the table is empty and uses the service's schema.
    """
    raw_dir = Folder(spark, raw_folder(lake))
    table = _external_table_name(service, dataset)
    warehouse.create_dataset(spark, dataset)
    if raw_dir.matching(glob_pattern):
        warehouse.replace_external_table(spark, table, raw_dir / glob_pattern)
    else:
        # Spark fails on a glob that matches nothing, but reads a missing directory as empty.
        log.warning("nothing in %s matches %s", raw_dir.path, glob_pattern)
        warehouse.replace_external_table(
            spark, table, raw_dir / "nothing", service.schema
        )
    return table


def count_external(spark: SparkSession, table: str) -> DataFrame:
    """Count the rows and distinct source files of a table created by ``register_lake_files``."""
    by_part_file = (
        spark.table(table).groupBy(col("_metadata.file_path").alias("part")).count()
    )
    lake_file = regexp_extract("part", ".*/raw/([^/]+)", 1)
    return by_part_file.agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count_distinct(lake_file).alias("source_files"),
    )


def _managed_table_names(service: Service, dataset: str) -> dict[str, str]:
    return {
        layout: f"{dataset}.{service.name}_tripdata_{layout}"
        for layout in ("native", "partitioned")
    }


def _write_managed_tables(trips: DataFrame, tables: dict[str, str]) -> dict[str, str]:
    writers = {"native": warehouse.replace_table, "partitioned": store_by_day}
    concurrently(
        trips.sparkSession,
        lambda layout: writers[layout](trips, tables[layout]),
        tables,
    )
    return tables


def build_layouts(
    spark: SparkSession, service: Service, lake: str, glob_pattern: str, dataset: str
) -> dict[str, str]:
    """Create or replace the external, native and partitioned tables; return their names by layout.

    The two managed tables have ``file_name`` and the service's columns, regardless of schema drift. The external
    table infers its schema from one file, so it can only read columns that have the same type in every file.
    """
    warehouse.create_dataset(spark, dataset)
    with meanwhile(
        spark, lambda: register_lake_files(spark, service, lake, glob_pattern, dataset)
    ):
        trips = read_with_schema_drift(
            spark, raw_folder(lake), glob_pattern, service.schema
        )
        return {
            "external": _external_table_name(service, dataset),
            **_write_managed_tables(trips, _managed_table_names(service, dataset)),
        }


def add_lake_file(
    spark: SparkSession, service: Service, lake: str, file_name: str, dataset: str
) -> None:
    """Load one raw lake file into the native and partitioned tables, replacing any rows previously loaded from it."""
    trips = read_with_schema_drift(
        spark, raw_folder(lake), escape_glob(file_name), service.schema, required=True
    )
    tables = _managed_table_names(service, dataset).values()
    if missing_tables := [
        table for table in tables if not warehouse.table_exists(spark, table)
    ]:
        raise ValueError(f"build the layouts first: there is no {missing_tables[0]}")
    concurrently(
        spark, lambda table: replace_file_trips(trips, file_name, table), tables
    )


def _query_each_layout(
    spark: SparkSession,
    tables: Mapping[str, str],
    query: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_with_labels(
        "layout", {layout: spark.table(name) for layout, name in tables.items()}, query
    )


def compare_layouts(
    spark: SparkSession, tables: Mapping[str, str], start: str, end: str
) -> DataFrame:
    """Count each table's rows, distinct pickup ids and zero fares, plus its trips and vendors in a drop-off range.

    The range is queried in a separate scan, so that the partitioned table can use partition pruning.
    """
    table_stats = (
        _query_each_layout(
            spark, tables, lambda trips: trips.select("pulocationid", "fare_amount")
        )
        .groupBy("layout", "pulocationid")
        .agg(count("*").alias("rows"), count_if(col("fare_amount") == 0).alias("free"))
        .groupBy("layout")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("pickup_ids"),
            F.sum("free").alias("zero_fares"),
        )
    )
    range_stats = (
        _query_each_layout(
            spark,
            tables,
            lambda trips: filter_by_dropoff_range(trips, start, end).select("vendorid"),
        )
        .groupBy("layout", "vendorid")
        .count()
        .groupBy("layout")
        .agg(F.sum("count").alias("window_trips"), count("*").alias("window_vendors"))
    )
    layouts = create_small_df(spark, [(layout,) for layout in tables], "layout string")
    return (
        layouts.join(table_stats, "layout", "left")
        .join(range_stats, "layout", "left")
        .fillna(0)
    )


def summarise_layout_contents(
    spark: SparkSession, tables: Mapping[str, str]
) -> DataFrame:
    """Summarise each table by source file and drop-off day, to reconcile the tables after maintenance."""
    trips = _query_each_layout(spark, tables, with_day)
    return trips.groupBy("layout", "file_name", DAY_COLUMN).agg(
        count("*").alias("row_count"),
        F.sum("passenger_count").alias("passengers"),
        money_sum("congestion_surcharge").alias("congestion"),
        revenue(),
    )


def measure_scan_costs(
    spark: SparkSession, tables: Mapping[str, str], start: str, end: str
) -> DataFrame:
    """Return each table's files, bytes and rows to scan for a drop-off range, and the number of matching trips."""

    def measure_scan(trips: DataFrame) -> DataFrame:
        in_range = dropoff_time(trips).between(
            timestamp_literal(start), timestamp_literal(end)
        )
        return (
            prune_day_partitions(trips, start, end)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .agg(count("*").alias("rows"), count_if(in_range).alias("found"))
            .agg(
                count("*").alias("files"),
                F.sum("file_size").alias("file_bytes"),
                F.sum("rows").alias("file_rows"),
                F.sum("found").alias("window_trips"),
            )
        )

    return _query_each_layout(spark, tables, measure_scan).fillna(0)


def layout_scan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scan costs with and without day partitioning for yellow drop-offs from 1 to 15 March 2024."""
    table_names = _managed_table_names(
        YELLOW, warehouse.create_scratch_dataset(spark, "layouts")
    )
    managed_tables = _write_managed_tables(
        read_table(spark, data_dir, "yellow_trips"), table_names
    )
    return measure_scan_costs(spark, managed_tables, "2024-03-01", "2024-03-15")

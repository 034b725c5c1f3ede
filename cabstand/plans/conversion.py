"""Conversion of gzip CSV files in the landing folder to typed Parquet in the lake."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cabstand.frames import create_small_df, union_all
from cabstand.plans.screening import LineCounts, screen
from cabstand.services import (
    SERVICES,
    Service,
    parquet_name,
    pickup_time,
    get_service_for_file,
)
from cabstand.sources import warehouse
from cabstand.sources.files import Folder, split_path
from cabstand.sources.lake import (
    raw_folder,
    read_named_outputs,
    rejected_folder,
    write_named_outputs,
)
from cabstand.sources.landing import list_landed_files
from cabstand.workspace import concurrently


def convert_files(
    spark: SparkSession,
    service: Service,
    landing: str,
    file_names: Collection[str],
    lake: str,
    strict: bool = False,
) -> dict[str, LineCounts]:
    """Write each ``<name>.csv.gz`` as ``raw/<name>.parquet`` in the lake, overwriting any existing output.

    Other file names raise an error. Malformed lines go to the lake's ``rejected`` folder, or fail a strict run.
    """
    output_names = {name: parquet_name(name) for name in file_names}
    with screen(
        spark, service, landing, file_names, rejected_folder(lake), strict
    ) as validated:
        write_named_outputs(validated.trips, raw_folder(lake), output_names)
        return validated.counts


def convert_folder(
    spark: SparkSession, landing: str, lake: str, strict: bool = False
) -> DataFrame:
    """Convert every service's monthly files and return a status row for each file in the landing folder.

    Converted files include the row count and pickup time range read back from the lake. Any other file,
    such as a partial download, gets the status ``refused``.
    """
    landed_files = list_landed_files(spark, landing)
    files_by_service = {
        service: [name for name in landed_files if service.month_of(name)]
        for service in SERVICES.values()
    }
    output_names = {
        name: parquet_name(name)
        for names in files_by_service.values()
        for name in names
    }

    def convert_service(service: Service) -> DataFrame:
        convert_files(spark, service, landing, files_by_service[service], lake, strict)
        converted = read_named_outputs(
            spark,
            raw_folder(lake),
            [output_names[name] for name in files_by_service[service]],
            service.schema,
        )
        return converted.select(
            col("file_name").alias("parquet_name"),
            pickup_time(converted).alias("pickup"),
        )

    file_stats = (
        union_all(concurrently(spark, convert_service, files_by_service))
        .groupBy("parquet_name")
        .agg(
            count("*").alias("rows"),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
        )
    )
    is_converted = col("parquet_name").isNotNull()
    return (
        create_small_df(
            spark,
            [(name, output_names.get(name)) for name in landed_files],
            "file_name string, parquet_name string",
        )
        .join(file_stats, "parquet_name", "left")
        .select(
            "file_name",
            when(is_converted, "converted").otherwise("refused").alias("status"),
            "parquet_name",
            when(is_converted, coalesce("rows", lit(0))).alias("row_count"),
            "first_pickup",
            "last_pickup",
        )
    )


def ingest_file(
    spark: SparkSession,
    path: str,
    lake: str,
    table: str,
    service: Service | None = None,
    strict: bool = False,
) -> LineCounts:
    """Convert one gzip CSV file and register its Parquet output in the lake as the external table ``table``."""
    landing, file_name = split_path(path)
    output_name = parquet_name(file_name)
    service = service or get_service_for_file(file_name)
    counts_by_file = convert_files(spark, service, landing, [file_name], lake, strict)
    warehouse.create_dataset_for(spark, table)
    warehouse.replace_external_table(
        spark, table, Folder(spark, raw_folder(lake)) / output_name, service.schema
    )
    return counts_by_file[file_name]

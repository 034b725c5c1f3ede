"""Readers for the tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabstand.frames import build_schema
from cabstand.services import FHV, GREEN, SERVICES, YELLOW, Service
from cabstand.sources.files import escape_glob

# Explicit schemas avoid running a Spark job to infer them from the Parquet footers.
SCHEMAS = {
    "yellow_trips": YELLOW.master_schema,
    "yellow_revisions": StructType(
        [*build_schema(revision_id="long"), *YELLOW.master_schema]
    ),
    "green_trips": GREEN.schema,
    "fhv_trips": FHV.schema,
    "taxi_zones": build_schema(
        locationid="long", borough="string", zone_name="string", service_zone="string"
    ),
    "csv_files": build_schema(file_name="string", header_line="string"),
    "csv_lines": build_schema(line_id="long", file_name="string", csv_line="string"),
    "ride_pages": build_schema(feed_id="long", page_number="long", body="string"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{escape_glob(data_dir.rstrip('/'))}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a table's files as a stream, in micro-batches of about ``batch_bytes``."""
    # The file source requires a folder or a glob. The braces make this a glob, so single-file tables work too.
    glob_path = table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(glob_path)
    )


def read_services(
    spark: SparkSession, data_dir: str, services: Iterable[Service] = SERVICES.values()
) -> dict[str, DataFrame]:
    """Return each service's trips, keyed by service name."""
    return {
        service.name: read_table(spark, data_dir, f"{service.name}_trips")
        for service in services
    }

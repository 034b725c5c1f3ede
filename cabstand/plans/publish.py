"""Copy monthly Parquet files into the lake and verify the integrity of each copy."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count, lit

from cabstand.frames import create_small_df
from cabstand.functions.hashing import checksum
from cabstand.functions.money import revenue
from cabstand.services import PARQUET_SUFFIX, Service
from cabstand.sources.files import Folder, escape_glob
from cabstand.sources.lake import open_for_writing, commit_staged_output, raw_folder
from cabstand.workspace import concurrently

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "file_month string, file_name string, status string, source_rows long, lake_rows long, lake_revenue double"


class PublishError(RuntimeError):
    """A file could not be copied, or the copy does not match the source."""


def _summary_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for the row count, an order-independent checksum and, for metered trips, the revenue."""
    is_metered = "total_amount" in (name.lower() for name in columns)
    return [
        count("*").alias("rows"),
        checksum(columns).alias("checksum"),
        revenue() if is_metered else lit(None).cast("double").alias("revenue"),
    ]


def _read_in_cloned_session(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file in a cloned session with the same configuration.

    In Spark 4.1 an observation leaves its session unserializable, and models trained in it can then fail to score.
    """
    return DataFrame(
        spark._jsparkSession.cloneSession().read().parquet(escape_glob(path)), spark
    )


def copy_verified(spark: SparkSession, source: str, target: str) -> tuple[Row, Row]:
    """Copy a Parquet file to a new path with the same schema, verify the copy, and return source and target metrics.

    The source is scanned only once: an ``Observation`` collects its metrics during the write.
    """
    source_df = _read_in_cloned_session(spark, source)
    aggregates = _summary_aggregates(source_df.columns)
    observation = Observation()
    source_df.observe(observation, *aggregates).write.parquet(target)
    target_df = spark.read.schema(source_df.schema).parquet(escape_glob(target))
    source_metrics = Row(**observation.get)
    target_metrics = target_df.agg(*aggregates).first()
    if source_metrics != target_metrics:
        raise PublishError(
            f"{target} holds {target_metrics}, but its source {source_metrics}"
        )
    return source_metrics, target_metrics


def publish_months(
    spark: SparkSession,
    service: Service,
    months: Sequence[str] | None,
    source: str,
    lake: str,
    attempts: int = 3,
    pause_seconds: float = 5,
) -> DataFrame:
    """Copy each month's file from the ``source`` directory to the lake's raw directory, and report its status.

    If ``months`` is None, all available months are published. Missing months are reported and skipped.
    An existing file is replaced only after the new copy is verified. If all ``attempts`` fail for a month,
    ``PublishError`` is raised and that month is left unchanged.
    """
    source_dir = Folder(spark, source)
    raw_dir = open_for_writing(spark, raw_folder(lake))
    if source_dir.path == raw_dir.path:
        raise ValueError(
            f"{source_dir.path} is the lake's own raw folder; publishing would overwrite the source"
        )
    if months is None:
        months = [
            month
            for entry in source_dir.entries()
            if (month := service.month_of(entry.name, PARQUET_SUFFIX))
        ]

    def publish_month(month: str) -> tuple:
        file_name = service.file_name(month, PARQUET_SUFFIX)
        if not source_dir.exists(file_name):
            log.warning("%s is missing from %s", file_name, source_dir.path)
            return month, file_name, "missing", 0, 0, None
        for attempt in range(1, attempts + 1):
            with raw_dir.staging() as staging_dir:
                try:
                    source_metrics, target_metrics = copy_verified(
                        spark,
                        source_dir / file_name,
                        raw_dir / f"{staging_dir}/{file_name}",
                    )
                except (PublishError, PySparkException, Py4JJavaError) as error:
                    if attempt == attempts:
                        raise PublishError(
                            f"could not publish {file_name} in {attempts} attempts"
                        ) from error
                    log.warning(
                        "attempt %d to publish %s failed: %s", attempt, file_name, error
                    )
                    time.sleep(pause_seconds)
                else:
                    commit_staged_output(
                        raw_dir, f"{staging_dir}/{file_name}", file_name
                    )
                    return (
                        month,
                        file_name,
                        "verified",
                        source_metrics.rows,
                        target_metrics.rows,
                        target_metrics.revenue,
                    )
        raise ValueError("attempts must be at least 1")

    return create_small_df(
        spark, concurrently(spark, publish_month, dict.fromkeys(months)), _REPORT_SCHEMA
    )

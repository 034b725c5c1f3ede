"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.hints import repartition_if_small
from cabstand.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "documents")))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return repartition_if_small(spark.read.parquet(table_path(data_dir, "pages")))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))

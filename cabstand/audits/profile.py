"""Column-level metadata and profiling statistics for loaded tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    when,
)
from pyspark.sql.types import DataType, FractionalType, IntegralType, TimestampNTZType

from cabstand.frames import create_small_df, build_schema, union_all
from cabstand.functions.quoting import quoted
from cabstand.sources import warehouse
from cabstand.sources.files import Folder
from cabstand.sources.tables import read_table

_TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips")
_COLUMN_METADATA_SCHEMA = (
    "table_name string, column_position bigint, column_name string, data_type string"
)
_VALUE_TYPES_BY_KIND = {
    "whole": "long",
    "fractional": "double",
    "time": "timestamp_ntz",
    "text": "string",
}


def _build_column_metadata(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    rows = [
        (table_name, position, column_name.lower(), dtype)
        for table_name, df in tables.items()
        for position, (column_name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return create_small_df(spark, rows, _COLUMN_METADATA_SCHEMA)


def describe_dataset(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the columns, data types and row count of every table in a dataset."""
    tables = {
        name: spark.table(f"{dataset}.{name}")
        for name in warehouse.list_tables(spark, dataset)
    }
    row_counts = [create_small_df(spark, [], "table_name string, row_count bigint")]
    for name, df in tables.items():
        row_counts.append(
            df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        )
    return _build_column_metadata(spark, tables).join(
        union_all(row_counts), "table_name"
    )


def _get_type_kind(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "whole"
    if isinstance(data_type, FractionalType):
        return "fractional"
    return "time" if isinstance(data_type, TimestampNTZType) else "text"


def _value_counts(table_name: str, df: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame of per-column value counts for each kind of data type in the table."""
    exprs_by_kind = defaultdict(list)
    for position, field in enumerate(df.schema, start=1):
        kind = _get_type_kind(field.dataType)
        exprs_by_kind[kind].append(
            f"{position}L, CAST({quoted(field.name)} AS {_VALUE_TYPES_BY_KIND[kind]})"
        )
    for kind, exprs in exprs_by_kind.items():
        unpivoted_df = df.selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (column_position, {kind})"
        )
        yield unpivoted_df.groupBy("column_position", kind).count().withColumn(
            "table_name", lit(table_name)
        )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, and min/max values or maximum length.

    Columns of the same type are unpivoted and counted by value. Each column is therefore read once, and only
    its distinct values are shuffled, rather than one copy of each row per distinct count.
    """
    count_dfs = [
        counts
        for table_name, df in tables.items()
        for counts in _value_counts(table_name, df)
    ]
    value_counts = union_all(
        [create_small_df(spark, [], build_schema(**_VALUE_TYPES_BY_KIND)), *count_dfs],
        fill_missing=True,
    )
    is_null = expr(" AND ".join(f"{kind} IS NULL" for kind in _VALUE_TYPES_BY_KIND))
    numeric_value = coalesce(col("whole").cast("double"), "fractional")
    profiles = value_counts.groupBy("table_name", "column_position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.max(length("text")).cast("bigint").alias("max_length"),
    )
    return (
        _build_column_metadata(spark, tables)
        .join(profiles, ["table_name", "column_position"], "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("column_position", "data_type")
    )


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trip tables and the zone lookup in a dataset, and describe it from the catalog."""
    dataset = warehouse.create_scratch_dataset(spark, "described")
    folder = Folder(spark, data_dir)
    paths = {
        f"{dataset}.{name}": folder / f"{name}.parquet"
        for name in (*_TRIP_TABLES, "taxi_zones")
    }
    warehouse.replace_external_tables(spark, paths)
    return describe_dataset(spark, dataset)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three trip tables."""
    return profile_columns(
        spark, {name: read_table(spark, data_dir, name) for name in _TRIP_TABLES}
    )

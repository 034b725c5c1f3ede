"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_schema(**columns: str) -> StructType:
    """Build a schema from simple type names. Unlike parsing DDL, this needs no active SparkSession."""
    return reduce(
        lambda schema, column: schema.add(*column), columns.items(), StructType()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics available to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def union_with_labels(
    label_column: str,
    dfs: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Align the schemas with ``transform`` and union the results, with each name in a leading ``label_column``."""
    return union_all(
        transform(df).select(lit(name).alias(label_column), "*")
        for name, df in dfs.items()
    )

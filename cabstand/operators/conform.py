"""Conform DataFrames to a target schema using lossless casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, raise_error, unix_micros, when
from pyspark.sql.types import (
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cabstand.functions.csv_fields import has_value_sql, parse_sql
from cabstand.functions.quoting import quoted


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, ignoring case. Missing columns are null; extras are dropped.

    A value that cannot be cast losslessly, such as 1.9 to an integer or an unparseable string to a
    timestamp, fails the job that reads it.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.columns):
        raise ValueError(f"column names must differ in more than case: {df.columns}")
    return df.select(
        *(
            _cast_lossless(source_fields.get(target.name.lower()), target).alias(
                target.name
            )
            for target in schema
        )
    )


def _cast_lossless(source: StructField | None, target: StructField) -> Column:
    if source is None or source.dataType == NullType():
        return lit(None).cast(target.dataType)
    value = col(quoted(source.name))
    if source.dataType == target.dataType:
        return value
    if (source.dataType, target.dataType) == (TimestampType(), TimestampNTZType()):
        # Writers without TIMESTAMP_NTZ support store these values as UTC. A cast would use the session time zone.
        since_epoch = unix_micros(value) * expr("INTERVAL 1 MICROSECOND")
        return lit("1970-01-01").cast(target.dataType) + since_epoch
    if source.dataType == StringType():
        converted = expr(parse_sql(quoted(source.name), target.dataType))
        is_lossy = expr(has_value_sql(quoted(source.name))) & converted.isNull()
    else:
        converted = value.try_cast(target.dataType)
        is_lossy = ~converted.try_cast(source.dataType).eqNullSafe(value)
    error_message = concat(
        lit(f"{target.name} cannot be a {target.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return when(is_lossy, raise_error(error_message)).otherwise(converted)

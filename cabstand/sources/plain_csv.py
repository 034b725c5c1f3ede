"""Read and write generic CSV files with RFC 4180 quoting and no declared schema."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_CSV_OPTIONS = {"header": True, "escape": '"'}
_WIDENED_TYPES = {IntegerType(): LongType(), TimestampType(): TimestampNTZType()}


def build_csv_reader(
    spark: SparkSession, null_value: str | None = "N/A", multiline: bool = True
) -> DataFrameReader:
    """Build a CSV reader that fails on malformed records and on headers that differ from the first file's.

    Unquoted empty fields and ``null_value`` are read as null. If no field contains line breaks, disable
    ``multiline`` to make the files splittable.
    """
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": multiline,
    }
    # Without a dedicated null sentinel, Spark would also read quoted empty strings as null.
    return spark.read.format("csv").options(
        nullValue=null_value or uuid.uuid4().hex, **strict_options, **_CSV_OPTIONS
    )


def read_csv_infer_schema(
    spark: SparkSession,
    path: str,
    null_value: str | None = "N/A",
    string_columns: Collection[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read uncompressed or gzip CSV files that share a header, lowercasing names and inferring types from all rows.

    ``string_columns`` remain strings, so a code such as ``007`` is not parsed as a number. Integers are read as
    ``long`` and timestamps as ``timestamp_ntz``, matching the trip tables. The files are re-read with that schema
    because casting afterwards would shift timestamps that fall in a daylight-saving gap.
    """
    schema = StructType()
    for field in (
        build_csv_reader(spark, null_value, multiline)
        .load(path, inferSchema=True)
        .schema
    ):
        name = field.name.lower()
        schema.add(
            name,
            (
                StringType()
                if name in string_columns
                else _WIDENED_TYPES.get(field.dataType, field.dataType)
            ),
        )
    return build_csv_reader(spark, null_value, multiline).load(path, schema=schema)


def export_csv(df: DataFrame, folder: str) -> None:
    """Write gzip CSV to a new folder. It round-trips through ``read_csv_infer_schema`` with ``null_value=None``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **whitespace_options,
        **_CSV_OPTIONS,
    )
    writer.csv(folder, compression="gzip")

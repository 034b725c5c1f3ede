"""Parse CSV lines into typed rows and identify malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, when
from pyspark.sql.types import StringType, TimestampNTZType

from cabstand.functions.csv_fields import has_value_sql, parse_sql, split_fields
from cabstand.functions.text import ascii_lower
from cabstand.operators.hints import broadcast_if_small, prevent_filter_pushdown
from cabstand.services import Service
from cabstand.sources.landing import Deliveries

_LINE_COLUMNS = ("line_id", "file_name", "reason", "bad_column", "csv_line")


def parse_header_names() -> Column:
    """Split ``header_line`` into lowercase column names."""
    return split_fields(ascii_lower(col("header_line")))


def parse_csv_lines(deliveries: Deliveries, service: Service) -> DataFrame:
    """Parse each line with the service's schema, setting ``reason`` and ``bad_column`` for malformed lines.

    Fields are matched by their file's header, ignoring case and order. Columns missing from the header
    are null, and columns not in the schema are dropped without validation. ``reason`` is ``field_count``,
    ``bad_number`` or ``bad_timestamp``, and ``bad_column`` is the leftmost field that fails to parse.
    """
    column_positions = (
        broadcast_if_small(deliveries.files)
        .select("file_name", parse_header_names().alias("header"))
        .selectExpr(
            "*",
            *(
                f"int(array_position(header, '{name}')) - 1 AS {name}_at"
                for name in service.columns
            ),
        )
    )
    non_string_cols = [
        column.name for column in service.schema if column.dataType != StringType()
    ]
    timestamp_cols = [
        column.name
        for column in service.schema
        if column.dataType == TimestampNTZType()
    ]
    invalid_positions = (
        f"IF({name} IS NULL AND {has_value_sql(f'{name}_text')}, {name}_at, NULL)"
        for name in non_string_cols
    )
    first_invalid_column = expr(
        f"IF(is_complete, get(header, least({', '.join(invalid_positions)})), NULL)"
    )
    # Keep extraction, parsing and validation separate, or the generated code is too large for the JVM to compile.
    parsed_lines = (
        deliveries.lines.join(column_positions, "file_name")
        .withColumn("fields", split_fields("csv_line"))
        .selectExpr(
            "*",
            "size(fields) = size(header) AS is_complete",
            *(f"get(fields, {name}_at) AS {name}_text" for name in service.columns),
        )
        .selectExpr(
            "*",
            *(
                f"{parse_sql(f'{c.name}_text', c.dataType)} AS {c.name}"
                for c in service.schema
            ),
        )
        .withColumn("bad_column", prevent_filter_pushdown(first_invalid_column))
    )
    bad_column = col("bad_column")
    reason = (
        when(~col("is_complete"), "field_count")
        .when(bad_column.isin(timestamp_cols), "bad_timestamp")
        .when(bad_column.isNotNull(), "bad_number")
    )
    return parsed_lines.withColumn("reason", reason).selectExpr(
        *_LINE_COLUMNS, *service.columns
    )


def select_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_csv_lines``, with ``file_name`` and the service's columns."""
    return parsed_lines.filter(col("reason").isNull()).drop(
        "line_id", "reason", "bad_column", "csv_line"
    )


def select_malformed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_csv_lines``, with their raw text and rejection reason."""
    return parsed_lines.filter(col("reason").isNotNull()).select(*_LINE_COLUMNS)


def limit_lines_per_file(lines: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` lines of each file, numbered from 1 in ``row_no``.

    For limits up to 1,000, Spark applies the per-file limit within each task before the shuffle.
    """
    file_window = Window.partitionBy("file_name").orderBy("line_id")
    first_lines = lines.withColumn("row_no", row_number().over(file_window)).filter(
        col("row_no") <= limit
    )
    return first_lines.withColumn("row_no", col("row_no").cast("bigint"))

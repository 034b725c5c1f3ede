"""Infer column types for CSV files with an unknown or untrusted schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bit_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
    zip_with,
)

from cabstand.functions.csv_fields import (
    DOUBLE_PATTERN,
    INTEGER_PATTERN,
    NULL_TOKENS,
    TIMESTAMP_PATTERN,
    split_fields,
)
from cabstand.operators.csv_typing import limit_lines_per_file
from cabstand.operators.hints import broadcast_if_small
from cabstand.sources.landing import Deliveries, read_archived_deliveries
from cabstand.workspace import checkpoint

# One bit per format that a field matches. A bitwise AND gives the formats shared by all of a column's fields.
_PLAIN_INTEGER = 1
_INTEGER = 2
_DOUBLE = 4
_TIMESTAMP = 8
# Types from narrowest to widest, each mapped to (format required to infer it, format it accepts).
_TYPE_FORMATS = {
    "bigint": (_PLAIN_INTEGER, _INTEGER),
    "double": (_DOUBLE, _DOUBLE),
    "timestamp": (_TIMESTAMP, _TIMESTAMP),
}


def _format_bitmask(field: Column) -> Column:
    """Return a bitmask of the formats that a field matches, or null for a null token."""
    numeric_mask = (
        when(~field.rlike(INTEGER_PATTERN), _DOUBLE)
        .when(field.contains("."), _DOUBLE | _INTEGER)
        .otherwise(_DOUBLE | _INTEGER | _PLAIN_INTEGER)
    )
    return (
        when(field.isin(*NULL_TOKENS), None)
        .when(field.rlike(DOUBLE_PATTERN), numeric_mask)
        .when(
            field.rlike(TIMESTAMP_PATTERN)
            & field.try_cast("timestamp_ntz").isNotNull(),
            _TIMESTAMP,
        )
        .otherwise(0)
    )


def _filter_well_formed_rows(deliveries: Deliveries) -> DataFrame:
    """Return the lines whose field count matches their file's header."""
    header_widths = broadcast_if_small(deliveries.files).select(
        "file_name", _field_count("header_line").alias("width")
    )
    lines = deliveries.lines.join(header_widths, "file_name")
    return lines.filter(_field_count("csv_line") - col("width") == 0).drop("width")


def _field_count(line_col: str) -> Column:
    return octet_length(line_col) - octet_length(replace(line_col, lit(","))) + 1


def _infer_column_types(files: DataFrame, records: DataFrame) -> DataFrame:
    format_mask = col("forms")
    inferred_type = when(format_mask.isNull(), "unknown")
    for name, (format_bit, _) in _TYPE_FORMATS.items():
        inferred_type = inferred_type.when(
            format_mask.bitwiseAND(format_bit) != 0, name
        )
    column_stats = (
        records.select(
            "file_name", posexplode(split_fields("csv_line")).alias("index", "field")
        )
        .withColumn("forms", _format_bitmask(col("field")))
        .groupBy("file_name", "index")
        .agg(
            bit_and(format_mask).alias("forms"),
            count(format_mask).alias("value_count"),
            count_if(format_mask.isNull()).alias("null_count"),
        )
    )
    return (
        files.select(
            "file_name",
            posexplode(split_fields("header_line")).alias("index", "column_name"),
        )
        .join(column_stats, ["file_name", "index"], "left")
        .select(
            "file_name",
            (col("index").cast("bigint") + 1).alias("column_position"),
            "column_name",
            inferred_type.otherwise("string").alias("inferred_type"),
            *(
                coalesce(name, lit(0)).alias(name)
                for name in ("value_count", "null_count")
            ),
        )
    )


def infer_types(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per file; ``unknown`` if it has no values.

    A single ``2.0`` widens a column to double, and a single text value widens it to string.
    """
    return _infer_column_types(deliveries.files, _filter_well_formed_rows(deliveries))


def _quote_identifier(name: Column) -> Column:
    return concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))


def infer_columns_from_sample(
    deliveries: Deliveries, sample_rows: int = 100
) -> DataFrame:
    """Infer each file's ``columns`` (SQL type, DDL definition and accepted format) from its first rows."""
    inferred_type = col("inferred_type")
    sql_type = coalesce(
        *(when(inferred_type == name, name.upper()) for name in _TYPE_FORMATS),
        lit("STRING"),
    )
    accepted_format = coalesce(
        *(when(inferred_type == name, bit) for name, (_, bit) in _TYPE_FORMATS.items())
    )
    column_struct = struct(
        "column_position",
        sql_type.alias("type"),
        concat_ws(" ", _quote_identifier(col("column_name")), sql_type).alias(
            "definition"
        ),
        accepted_format.alias("form"),
    )
    types = _infer_column_types(
        deliveries.files,
        limit_lines_per_file(_filter_well_formed_rows(deliveries), sample_rows),
    )
    return types.groupBy("file_name").agg(
        sort_array(collect_list(column_struct)).alias("columns")
    )


def table_definitions(deliveries: Deliveries, sample_rows: int = 100) -> DataFrame:
    """Infer a CREATE TABLE statement from each file's first rows, and count all rows that violate that schema."""
    records = _filter_well_formed_rows(deliveries)
    columns = col("columns")
    schemas = checkpoint(infer_columns_from_sample(deliveries, sample_rows))
    type_mismatches = zip_with(
        split_fields("csv_line"),
        columns["form"],
        lambda field, format_bit: when(
            format_bit.isNotNull(), _format_bitmask(field).bitwiseAND(format_bit) == 0
        ),
    )
    invalid_counts = (
        records.join(
            broadcast_if_small(schemas, bounded_by=deliveries.files), "file_name"
        )
        .groupBy("file_name")
        .agg(count_if(array_contains(type_mismatches, True)).alias("unfit_records"))
    )
    table_name = _quote_identifier(regexp_replace("file_name", r"\W+", "_"))
    return schemas.join(invalid_counts, "file_name", "left").select(
        "file_name",
        array_join(columns["type"], ",").alias("column_types"),
        coalesce("unfit_records", lit(0)).alias("unfit_records"),
        format_string(
            "CREATE TABLE %s (%s)", table_name, array_join(columns["definition"], ", ")
        ).alias("ddl"),
    )


def infer_schema_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's DDL from its first 100 rows, and count the rows that violate it."""
    return table_definitions(read_archived_deliveries(spark, data_dir).on_all_cores())

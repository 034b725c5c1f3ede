"""Field formats and parsing for trip CSV files.

Every comma is a delimiter; there is no quoting or trimming. Each type has one accepted format, which
is stricter than Spark's casts: those would accept `` 7``, ``1e3`` or a date without a time.

The per-field expressions are SQL strings, so that a projection of twenty columns is parsed in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import split
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

NULL_TOKENS = ("", "N/A")

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

INTEGER_PATTERN = r"\A-?[0-9]{1,18}+(?:\.0++)?\z"
DOUBLE_PATTERN = r"\A-?(?:[0-9]*+\.)?[0-9]++\z"
TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN} {TIME_OF_DAY_PATTERN}\z"


def split_fields(line: Column | str) -> Column:
    return split(line, ",", -1)


def has_value_sql(field: str) -> str:
    """Return a SQL predicate that checks the field is not a null token."""
    return f"{field} NOT IN {NULL_TOKENS!r}"


def parse_sql(field: str, data_type: DataType) -> str:
    """Return SQL that parses the field as ``data_type``. Null tokens and malformed values become null."""
    match data_type:
        case LongType():
            # Files that went through a float column write the integer 2 as 2.0.
            condition = f"{field} RLIKE r'{INTEGER_PATTERN}'"
            value = f"bigint(substring_index({field}, '.', 1))"
        case DoubleType():
            condition = f"{field} RLIKE r'{DOUBLE_PATTERN}'"
            value = f"double({field})"
        case TimestampNTZType():
            condition = f"{field} RLIKE r'{TIMESTAMP_PATTERN}'"
            value = f"try_cast({field} AS timestamp_ntz)"
        case StringType():
            condition, value = has_value_sql(field), field
        case _:
            raise TypeError(f"CSV fields have no form for {data_type.simpleString()}")
    return f"CASE WHEN {condition} THEN {value} END"

"""Extract typed values from JSON using Spark's variant type.

``from_json`` would coerce a number to a string where a string is declared, or reject a record because
of one field. A variant preserves each value's JSON type, so only the mismatched value becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    create_map,
    flatten,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from cabstand.functions.csv_fields import DATE_PATTERN, TIME_OF_DAY_PATTERN

_TIMESTAMP_PATTERN = rf"\A{DATE_PATTERN}[ T]{TIME_OF_DAY_PATTERN}(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\([0-9]+,0\))$"
_LOCAL_TIMESTAMP_LENGTH = len("2019-06-01 00:00:00")


class ChoiceType(StructType):
    """A union of the types that one JSON path has across records.

    Each field's name is its column suffix, and its metadata lists the scalar ``kinds`` that it holds.
    """


def to_variant_schema(data_type: DataType) -> DataType:
    """Replace every scalar type with a variant, preserving the nesting of structs and arrays."""
    if isinstance(data_type, StructType) and not isinstance(data_type, ChoiceType):
        return StructType(
            [
                StructField(field.name, to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_variant_schema(data_type.elementType))
    return VariantType()


def parse_utc_timestamp(text: Column) -> Column:
    """A time such as ``2019-06-01 10:00:00`` or ``2019-06-01T06:00:00-04:00`` on the UTC clock; else null."""
    local_timestamp = substring(text, 1, _LOCAL_TIMESTAMP_LENGTH).try_cast(
        "timestamp_ntz"
    )
    offset = substring(text, _LOCAL_TIMESTAMP_LENGTH + 1, 6).cast(
        "interval hour to minute"
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        when(
            length(text) > _LOCAL_TIMESTAMP_LENGTH + 1, local_timestamp - offset
        ).otherwise(local_timestamp),
    )


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch."""
    variant_type = schema_of_variant(value)
    match data_type:
        case StringType() | LongType() | BooleanType():
            return when(
                variant_type == data_type.simpleString().upper(), value.cast(data_type)
            )
        case DoubleType():
            return when(
                substring_index(variant_type, "(", 1).isin(
                    "BIGINT", "DECIMAL", "DOUBLE"
                ),
                value.cast(data_type),
            )
        case TimestampNTZType():
            # No type check is needed: only a JSON string can match the timestamp pattern after the cast.
            return parse_utc_timestamp(value.cast("string"))
        case DecimalType():
            return when(
                variant_type.rlike(_INTEGER_TYPE_PATTERN), value.cast(data_type)
            )
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""
    type_by_first_char = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_map = create_map(
        *(lit(item) for pair in type_by_first_char.items() for item in pair)
    )
    return coalesce(
        try_element_at(type_map, to_json(value).substr(1, 1)), lit("number")
    )


def value_kind(value: Column) -> Column:
    """Refine ``json_type``: timestamps are ``time``, and numbers are ``fraction``, ``small``, ``long`` or ``wide``.

    ``small`` integers are exactly representable as doubles, ``long`` ones fit in 64 bits, and ``wide`` ones do not.
    """
    long_value = value.try_cast("bigint")
    integer_kind = (
        when(long_value.isNull(), "wide")
        .when(long_value.between(-(2**53), 2**53), "small")
        .otherwise("long")
    )
    variant_type = schema_of_variant(value)
    return (
        when(
            variant_type == "STRING",
            when(
                parse_utc_timestamp(value.cast("string")).isNull(), "string"
            ).otherwise("time"),
        )
        .when(variant_type.rlike(_INTEGER_TYPE_PATTERN), integer_kind)
        .otherwise(replace(json_type(value), lit("number"), lit("fraction")))
    )


def flatten_variant(record: Column) -> Column:
    """Return every nested ``value`` of a variant with its ``path``: an array of keys, with null for array elements."""

    def make_entry(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(value.try_cast("map<string, variant>"))
        elements = value.try_cast("array<variant>")
        return coalesce(
            transform(
                fields,
                lambda field: make_entry(
                    concat(path, array(field["key"])), field["value"]
                ),
            ),
            transform(
                elements,
                lambda element: make_entry(concat(path, array(lit(None))), element),
            ),
            array(),
        )

    def expand_level(levels: Column, _: Column) -> Column:
        next_level = array(flatten(transform(levels[0], get_children)))
        return when(size(levels[0]) > 0, concat(next_level, levels)).otherwise(levels)

    # The number of opening brackets bounds the nesting depth, and iterations past the deepest level are cheap.
    steps = regexp_extract_all(to_json(record), lit(r"[\[{]"), 0)
    root = array(array(make_entry(array(), record))).cast(
        "array<array<struct<path: array<string>, value: variant>>>"
    )
    return F.filter(
        flatten(aggregate(steps, root, expand_level)),
        lambda entry: size(entry["path"]) > 0,
    )

"""Normalization of nested JSON records into flat, typed tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, posexplode, when
from pyspark.sql.types import ArrayType, DataType, StructType

from cabstand.functions.json_values import (
    ChoiceType,
    cast_variant,
    to_variant_schema,
    value_kind,
)
from cabstand.functions.text import snake_case


def _iter_leaf_columns(
    value: Column, data_type: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, Column, DataType]]:
    """Yield the column name, expression and type of each scalar or array nested in ``value``."""
    name = "__".join(path) or "value"
    if isinstance(data_type, ChoiceType):
        for choice in data_type:
            if kinds := choice.metadata.get("kinds"):
                yield name + choice.name, when(
                    value_kind(value).isin(kinds), value
                ), choice.dataType
            else:
                yield from _iter_leaf_columns(
                    value.try_cast(to_variant_schema(choice.dataType)),
                    choice.dataType,
                    path,
                )
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_columns(
                value[field.name], field.dataType, (*path, snake_case(field.name))
            )
    else:
        yield name, value, data_type


def normalize(
    records: DataFrame, record_type: DataType, table: str, carried: Sequence[str]
) -> dict[str, DataFrame]:
    """Flatten the untyped column ``record`` into ``table``, and each nested array into a child table.

    Keys are converted to snake case, and nested keys are joined with ``__``. The ``carried`` columns are
    propagated to every table. Each child row has a ``list_index``, a ``_parent_id`` and a ``_row_id``
    derived from its parent's, so IDs are deterministic across task retries.
    """
    leaves = list(_iter_leaf_columns(col("record"), record_type))
    passthrough_cols = [name for name in records.columns if name != "record"]
    output_cols = [
        *passthrough_cols,
        *(
            f"{name}[]" if isinstance(dtype, ArrayType) else name
            for name, _, dtype in leaves
        ),
    ]
    if duplicate_cols := {name for name in output_cols if output_cols.count(name) > 1}:
        raise ValueError(
            f"several JSON keys of {table} would become the columns {sorted(duplicate_cols)}"
        )

    scalars = [
        cast_variant(value, dtype).alias(name)
        for name, value, dtype in leaves
        if not isinstance(dtype, ArrayType)
    ]
    tables = {table: records.select(*passthrough_cols, *scalars)}
    for name, value, dtype in leaves:
        if isinstance(dtype, ArrayType):
            elements = records.select(
                *carried,
                col("_row_id").alias("_parent_id"),
                posexplode(value).alias("list_index", "record"),
            ).withColumns(
                {
                    "list_index": col("list_index").cast("bigint"),
                    "_row_id": concat_ws("/", "_parent_id", lit(name), "list_index"),
                }
            )
            tables |= normalize(
                elements, dtype.elementType, f"{table}__{name}", carried
            )
    return tables

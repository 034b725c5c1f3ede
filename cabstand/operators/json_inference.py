"""Per-path schema inference for JSON records, so that every value maps to a column of a compatible type."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from cabstand.functions.json_values import ChoiceType, flatten_variant, value_kind

MAX_PATHS = 10_000


@dataclass
class _PathNode:
    """Counts of each value kind at a JSON path, and its child nodes by key. The key None denotes array elements."""

    kinds: Counter[str] = field(default_factory=Counter)
    steps: dict[str | None, _PathNode] = field(
        default_factory=lambda: defaultdict(_PathNode)
    )


def infer_record_type(records: DataFrame, max_paths: int = MAX_PATHS) -> StructType:
    """Infer the schema of the variant column ``record`` from all rows. Paths that are always null are omitted.

    If a path has mixed scalar types, the most frequent keeps the column name and the others get sibling columns such as
    ``<column>__v_text``. Raises ValueError above ``max_paths`` typed paths, which suggests the keys are dynamic data.
    """
    values = records.select(inline(flatten_variant(col("record"))))
    kind_counts = (
        values.groupBy("path", value_kind(col("value"))).count().take(max_paths + 1)
    )
    if len(kind_counts) > max_paths:
        raise ValueError(
            f"the records have more than {max_paths} paths; declare their type instead"
        )
    root = _PathNode()
    for path, kind, count in kind_counts:
        node = root
        for segment in path:
            node = node.steps[segment]
        node.kinds[kind] = count
    return _infer_object_type(root)


def _infer_object_type(node: _PathNode) -> StructType:
    field_types = (
        (key, _infer_type(node.steps[key]))
        for key in sorted(node.steps.keys() - {None})
    )
    return StructType(
        [StructField(key, data_type) for key, data_type in field_types if data_type]
    )


def _infer_type(node: _PathNode) -> DataType | None:
    element_type = _infer_type(node.steps[None]) if None in node.steps else None
    complex_types = filter(
        None, [_infer_object_type(node), element_type and ArrayType(element_type)]
    )
    choices = [
        *_infer_scalar_fields(node.kinds),
        *(StructField("", data_type) for data_type in complex_types),
    ]
    return (
        ChoiceType(choices)
        if len(choices) > 1
        else next((choice.dataType for choice in choices), None)
    )


def _infer_scalar_fields(counts: Counter[str]) -> list[StructField]:
    """Merge scalar kinds into one field where lossless. Timestamps stay text unless they outnumber other strings."""
    column_by_kind = {
        "time": "time" if counts["time"] > counts["string"] else "text",
        "small": "double" if counts["fraction"] else "integer",
        "long": "integer",
        "wide": "integer",
        "fraction": "double",
        "boolean": "boolean",
        "string": "text",
    }
    ddl_types = {
        "time": "timestamp_ntz",
        "text": "string",
        "integer": "decimal(38, 0)" if counts["wide"] else "bigint",
    }
    kinds_by_column = defaultdict(list)
    for kind in filter(counts.get, column_by_kind):
        kinds_by_column[column_by_kind[kind]].append(kind)
    ranked = sorted(
        kinds_by_column.items(), key=lambda item: -sum(map(counts.get, item[1]))
    )
    return [
        StructField(
            f"__v_{name}" if rank else "",
            DataType.fromDDL(ddl_types.get(name, name)),
            metadata={"kinds": kinds},
        )
        for rank, (name, kinds) in enumerate(ranked)
    ]

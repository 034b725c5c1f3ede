"""Null-safe joins and filters for nullable keys, such as trip keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cabstand.functions.quoting import quoted


def join_null_safe(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. The key columns appear once in the result."""
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def anti_join_large_table(
    df: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` (one per key) whose key is not in ``existing``, which may be far larger.

    A direct anti join would shuffle the existing table. Semi-joining it to the incoming keys first lets
    Spark broadcast those when they are few, and the matching keys are then deduplicated.
    """
    matched_keys = join_null_safe(
        existing.select(*key_cols), df.select(*key_cols), key_cols, "left_semi"
    ).distinct()
    return join_null_safe(df, matched_keys, key_cols, "left_anti")


def isin_null_safe(column: str, values: Collection) -> Column:
    """Build an ``isin`` predicate whose values may include None. Supports partition pruning."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | col(column).isNull() if None in values else in_values

"""Deduplication and validation of rows staged for a merge on a null-safe key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from cabstand.functions.quoting import quoted


class DuplicateKeyError(ValueError):
    """Raised when several staged rows share a key, making the merge ambiguous."""


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Uses an aggregate so hot keys are reduced map-side."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), version_col).alias("_newest")
    )
    return latest.select(*key_cols, "_newest.*").selectExpr(*map(quoted, df.columns))


def require_unique_keys(staged: DataFrame, key_cols: Sequence[str]) -> None:
    duplicate_keys = (
        staged.groupBy(*key_cols)
        .agg(count("*").alias("staged_rows"))
        .filter(col("staged_rows") > 1)
    )
    if examples := duplicate_keys.take(3):
        raise DuplicateKeyError(
            f"keys repeat in the staged rows, such as {[row.asDict() for row in examples]}"
        )

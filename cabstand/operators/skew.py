"""Joins for skewed tables, where a few hot keys may account for many of the rows.

Spark detects join skew from compressed partition sizes. Duplicates of a trip compress to almost nothing,
so it misses the skew caused by redelivered data. These joins salt the hot keys instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from cabstand.frames import create_small_df
from cabstand.functions.hashing import salt_sql
from cabstand.operators.hints import broadcast_if_few_rows
from cabstand.operators.joins import join_null_safe

ROWS_PER_SALT = 100_000

# A full trip row takes about 250 bytes in a broadcast table.
_MAX_BROADCAST_TRIPS = 200_000
_SAMPLED_ROWS_PER_SALT = 20
_MAX_SALTS = 1 << 16
# Only the hottest keys are salted. The rest have too small a share of the rows to cause skew.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class SkewedJoin:
    """A null-safe join on ``key`` that either broadcasts the right side or salts the left side's ``hot`` keys."""

    key: Sequence[str]
    hot: DataFrame | None = None
    broadcasts: bool = False

    @classmethod
    def plan(
        cls,
        left: DataFrame,
        key: Sequence[str],
        right_row_count: int | None = None,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> SkewedJoin:
        """Plan a broadcast if the right side is known to be small; otherwise sample the left side for hot keys.

        The sample affects only partitioning, never the join result.
        """
        if right_row_count is not None and right_row_count <= _MAX_BROADCAST_TRIPS:
            return cls(key, broadcasts=True)
        sampled = left.select(*key).sample(
            _SAMPLED_ROWS_PER_SALT / rows_per_salt, seed=0
        )
        num_salts = expr(
            f"int(least(ceil(count(*) / {_SAMPLED_ROWS_PER_SALT}), {_MAX_SALTS})) AS _salts"
        )
        salts_per_key = sampled.groupBy(*key).agg(num_salts).filter("_salts > 1")
        hot_keys = salts_per_key.orderBy(desc("_salts")).take(_MAX_HOT_KEYS)
        return cls(
            key,
            (
                broadcast_if_few_rows(
                    create_small_df(left.sparkSession, hot_keys, salts_per_key.schema),
                    len(hot_keys),
                )
                if hot_keys
                else None
            ),
        )

    def __call__(
        self, left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join like ``join_null_safe``. Only right-side rows with hot keys are replicated, once per salt."""
        if self.hot is None:
            return join_null_safe(
                left, broadcast(right) if self.broadcasts else right, self.key, how
            )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            return (
                join_null_safe(df, self.hot, self.key, "left")
                .withColumn("_salt", expr(salt_expr))
                .drop("_salts")
            )

        salted_left = add_salt(left, f"coalesce({salt_sql(left, '_salts')}, 0)")
        replicated_right = add_salt(
            right, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )
        return join_null_safe(
            salted_left, replicated_right, [*self.key, "_salt"], how
        ).drop("_salt")

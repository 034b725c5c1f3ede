"""Row fingerprints, table checksums and salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from cabstand.functions.quoting import quoted

ROW_INDEX_COLUMN = "_row_place"


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the column values that is sensitive to the position of nulls."""
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the flags.
    hash_args = ", ".join(f"{quoted(name)}, isnull({quoted(name)})" for name in columns)
    return expr(f"xxhash64({seed:d}, {hash_args})")


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum for comparing tables as multisets of rows, barring a 60-bit hash collision."""
    # Use a sum because duplicate rows would cancel out under XOR. 60 bits fit a compact decimal.
    return F.sum(shiftright(fingerprint(columns), 4).cast("decimal(18,0)"))


def with_row_index(parquet_df: DataFrame) -> DataFrame:
    """Add each row's index within its Parquet file, so that ``salt_sql`` can distinguish duplicate rows."""
    return parquet_df.withColumn(ROW_INDEX_COLUMN, col("_metadata.row_index"))


def salt_sql(df: DataFrame, n_buckets: str) -> str:
    """Return SQL for a uniform salt in ``[0, n_buckets)`` that, unlike a random salt, is stable across retries.

    The partition ID is added to separate identical rows in different partitions.
    """
    return f"int(pmod(bigint(hash({', '.join(map(quoted, df.columns))})) + spark_partition_id(), {n_buckets}))"

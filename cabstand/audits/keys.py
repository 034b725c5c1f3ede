"""Check the uniqueness of candidate keys for trip records, which have no primary key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from cabstand.frames import union_all
from cabstand.functions.money import to_cents, to_dollars
from cabstand.functions.quoting import quoted
from cabstand.operators.joins import join_null_safe
from cabstand.operators.skew import ROWS_PER_SALT, SkewedJoin
from cabstand.services import trip_key
from cabstand.sources.tables import read_table

_CandidateKeys = Mapping[str, Sequence[str]]


def _has_null(key: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in key))


def _group_nested_keys(candidates: _CandidateKeys) -> list[_CandidateKeys]:
    """Group candidate keys into chains in which each key is a superset of the previous one."""
    chains = []
    for candidate, key in sorted(
        candidates.items(), key=lambda item: len(set(item[1]))
    ):
        for chain in chains:
            if all(set(narrower_key) <= set(key) for narrower_key in chain.values()):
                chain[candidate] = key
                break
        else:
            chains.append({candidate: key})
    return chains


def _audit_by_sorting(
    df: DataFrame, chain: _CandidateKeys, partition_key: Sequence[str]
) -> DataFrame:
    """Audit nested keys with one shuffle and one sort, which makes the duplicates of every key adjacent."""
    sort_columns = dict.fromkeys(name for key in chain.values() for name in key)
    window = Window.partitionBy(*partition_key).orderBy(*sort_columns)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row_number = F.row_number().over(window).cast("bigint")

    def row_number_within_key(key: Sequence[str]) -> Column:
        changes = (
            ~lag(name).over(window).eqNullSafe(col(name))
            for name in key
            if name not in partition_key
        )
        is_group_start = reduce(or_, changes, row_number == 1)
        return (
            row_number
            - F.max(when(is_group_start, row_number)).over(running_window)
            + 1
        )

    row_number_cols = {
        candidate: f"_number_{index}" for index, candidate in enumerate(chain)
    }
    numbered_df = df.withColumns(
        {
            row_number_cols[name]: row_number_within_key(key)
            for name, key in chain.items()
        }
    )

    def build_key_stats(candidate: str, key: Sequence[str]) -> Column:
        key_row_number = col(row_number_cols[candidate])
        return struct(
            lit(candidate).alias("candidate"),
            count("*").alias("row_count"),
            count_if(key_row_number == 1).alias("distinct_keys"),
            count_if(key_row_number == 2).alias("repeated_keys"),
            F.max(key_row_number).alias("largest_group"),
            count_if(_has_null(key)).alias("null_rows"),
        )

    key_stats = array(
        *(build_key_stats(candidate, key) for candidate, key in chain.items())
    )
    return numbered_df.agg(key_stats.alias("audits")).select(inline("audits"))


def _audit_by_rollup(df: DataFrame, candidates: _CandidateKeys) -> DataFrame:
    """Audit each key by rolling up the counts of the next wider key that contains it.

    This costs one shuffle per key, but no task has to hold all rows for a single key value.
    """
    group_size, counts_by_key = col("_rows"), {}
    for key in sorted(set(map(frozenset, candidates.values())), key=len, reverse=True):
        superset_counts = [
            counts for columns, counts in counts_by_key.items() if key < columns
        ]
        source_df = (
            superset_counts[-1] if superset_counts else df.withColumn("_rows", lit(1))
        )
        counts_by_key[key] = source_df.groupBy(*sorted(key)).agg(
            F.sum(group_size).alias("_rows")
        )

    def build_key_stats(candidate: str, key: Sequence[str]) -> DataFrame:
        return counts_by_key[frozenset(key)].agg(
            lit(candidate).alias("candidate"),
            F.sum(group_size).alias("row_count"),
            count("*").alias("distinct_keys"),
            count_if(group_size > 1).alias("repeated_keys"),
            F.max(group_size).alias("largest_group"),
            F.sum(when(_has_null(key), group_size)).alias("null_rows"),
        )

    return union_all(
        build_key_stats(candidate, key) for candidate, key in candidates.items()
    )


def audit_keys(
    df: DataFrame, candidates: _CandidateKeys, hot_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """For each candidate key, count duplicate values and rows with a null in any key column.

    Rows that match on a key also match on its subsets, so nested keys need only one shuffle, on the narrowest key.
    A hot key with more than about ``hot_rows`` rows would overload a task, so its rows are rolled up instead.
    The skew estimate only selects the counting strategy; the counts are exact.
    """
    partial_stats = []
    for chain in _group_nested_keys(candidates):
        partition_key = sorted(min(map(set, chain.values()), key=len))
        hot_keys = SkewedJoin.plan(df, partition_key, rows_per_salt=hot_rows).hot
        non_skewed_df = (
            df
            if hot_keys is None
            else join_null_safe(df, hot_keys, partition_key, "left_anti")
        )
        partial_stats.append(_audit_by_sorting(non_skewed_df, chain, partition_key))
        if hot_keys is not None:
            partial_stats.append(
                _audit_by_rollup(
                    join_null_safe(df, hot_keys, partition_key, "left_semi"), chain
                )
            )

    key_stats = (
        union_all(partial_stats)
        .groupBy("candidate")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_keys").alias("distinct_keys"),
            F.sum("repeated_keys").alias("repeated_keys"),
            F.max("largest_group").alias("largest_group"),
            F.sum("null_rows").alias("null_rows"),
        )
        .orderBy(array_position(lit(list(candidates)), col("candidate")))
    )
    return key_stats.fillna(0).withColumn("is_unique", col("repeated_keys") == 0)


def compute_reversal_balances(trips: DataFrame) -> DataFrame:
    """Net reversals against charges with the same trip key and absolute amount; each reversal cancels one charge.

    Both sides are counted in one aggregation, which avoids a join explosion on heavily duplicated trips.
    """
    pickup_col, vendor_col, *other_key_cols = trip_key(trips)
    billed_cents = col("billed")
    amount_cents = col("amount")
    net_charge_count = col("charges") - col("reversals")
    return (
        trips.withColumn("billed", to_cents("total_amount"))
        .filter(billed_cents != 0)
        .groupBy(
            vendor_col, pickup_col, *other_key_cols, F.abs(billed_cents).alias("amount")
        )
        .agg(
            count_if(billed_cents > 0).alias("charges"),
            count_if(billed_cents < 0).alias("reversals"),
        )
        .filter(col("reversals") > 0)
        .withColumns(
            {
                "amount": to_dollars(amount_cents),
                "unmatched_reversals": greatest(-net_charge_count, lit(0)),
                "net_amount": to_dollars(amount_cents * net_charge_count),
            }
        )
    )


def merge_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five progressively wider candidate merge keys on the yellow trips."""
    trips = read_table(spark, data_dir, "yellow_trips").drop("file_name")
    key = trip_key(trips)
    candidates = {
        "vendor_pickup": key[:2],
        "vendor_times": key[:3],
        "vendor_times_zones": key,
        "vendor_times_zones_total": [*key, "total_amount"],
        "all_columns": trips.columns,
    }
    return audit_keys(trips, candidates)


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match yellow trips with negative totals to the charges they reverse."""
    return compute_reversal_balances(read_table(spark, data_dir, "yellow_trips"))

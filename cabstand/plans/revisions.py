"""Preview and merge corrected and late-arriving trips into a master table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from cabstand.functions.money import to_cents, to_dollars
from cabstand.operators.dealing import in_place
from cabstand.operators.merge import get_latest_per_key
from cabstand.operators.skew import SkewedJoin
from cabstand.plans.master import read_master
from cabstand.plans.upsert import merge_into
from cabstand.services import YELLOW, trip_key
from cabstand.sources import warehouse
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint

VERSION_COLUMN = "revision_id"


def merge_revisions(
    revisions: DataFrame, master_table: str, key_columns: Sequence[str]
) -> None:
    """Upsert the latest revision of each key into the master table."""
    merge_into(
        get_latest_per_key(revisions, key_columns, VERSION_COLUMN).drop(VERSION_COLUMN),
        master_table,
        key_columns,
    )


def preview_merge(
    master: DataFrame, revisions: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Report each revised key's merge action (insert, update or unchanged), changed columns and revenue change."""
    value_columns = sorted(
        name for name in master.columns if name not in (*key_columns, "file_name")
    )
    latest_revisions = checkpoint(
        revisions.select(*key_columns, VERSION_COLUMN, *value_columns)
        .distinct()
        .groupBy(*key_columns)
        .agg(
            F.max(VERSION_COLUMN).alias(VERSION_COLUMN),
            count("*").alias("versions"),
            max_by(struct(*value_columns), VERSION_COLUMN).alias("new"),
        )
    )
    skew_join = SkewedJoin.plan(master, key_columns, latest_revisions.count())
    diff_exprs = (
        expr(f"IF(bool_and({name} <=> new.{name}), NULL, '{name}')")
        for name in value_columns
    )
    diffs = (
        skew_join(master, latest_revisions)
        .groupBy(VERSION_COLUMN)
        .agg(
            count("*").alias("master_rows"),
            F.sum(to_cents("total_amount")).alias("billed"),
            concat_ws(",", *diff_exprs).alias("changed_columns"),
        )
    )
    match_count = col("master_rows")
    changed_columns = col("changed_columns")
    new_total_cents = coalesce(to_cents("new.total_amount"), lit(0)) * greatest(
        match_count, lit(1)
    )
    return (
        latest_revisions.join(diffs, VERSION_COLUMN, "left")
        .fillna({"master_rows": 0, "billed": 0, "changed_columns": ""})
        .select(
            VERSION_COLUMN,
            "versions",
            match_count,
            changed_columns,
            when(match_count == 0, "insert")
            .when(changed_columns != "", "update")
            .otherwise("unchanged")
            .alias("merge_action"),
            to_dollars(new_total_cents - col("billed")).alias("revenue_change"),
        )
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yellow trips to a master table, upsert their revisions, and return the full table."""
    trips = read_table(spark, data_dir, "yellow_trips")
    dataset = warehouse.create_scratch_dataset(spark, "merge")
    master_table = YELLOW.master_table(dataset)
    warehouse.replace_table(
        trips, master_table, partitioned_by="file_name", deal=in_place
    )
    merge_revisions(
        read_table(spark, data_dir, "yellow_revisions"), master_table, trip_key(trips)
    )
    return read_master(spark, YELLOW, dataset)


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that merging the yellow revisions into the yellow trips would make."""
    trips = read_table(spark, data_dir, "yellow_trips")
    return preview_merge(
        trips, read_table(spark, data_dir, "yellow_revisions"), trip_key(trips)
    )

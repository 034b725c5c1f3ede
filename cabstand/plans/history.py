"""Trip version history, used to reproduce a report as it was before later corrections.

The history table is append-only: each batch adds only its new revisions. The revision that supersedes each
version is computed at read time, so loads are idempotent and batches may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, rank, shiftright

from cabstand.operators.dealing import in_place, count_rows_by_partition
from cabstand.operators.joins import isin_null_safe, join_null_safe
from cabstand.operators.skew import SkewedJoin
from cabstand.plans.revisions import VERSION_COLUMN
from cabstand.plans.upsert import insert_new
from cabstand.services import trip_key
from cabstand.sources import warehouse
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint

FROM, UNTIL = "from_revision", "until_revision"

# Sort each trip's revisions in buckets of 65,536 ids, so no single task sorts all revisions of a hot key.
_RUN_BITS = 16


def create_history_table(trips: DataFrame, table: str) -> None:
    """Create or replace a history table containing only the original version of each trip."""
    originals = trips.select(
        lit(None).cast("bigint").alias(FROM), "*", lit("original").alias("kind")
    )
    warehouse.replace_table(originals, table, partitioned_by="kind", deal=in_place)


def append_new_revisions(revisions: DataFrame, table: str) -> None:
    """Append the revisions that are not yet in the history table."""
    insert_new(
        revisions.withColumnRenamed(VERSION_COLUMN, FROM).withColumn(
            "kind", lit("revision")
        ),
        table,
        [FROM, "kind"],
    )


def read_history(
    spark: SparkSession, table: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return every version with the ids of the revisions that created and superseded it, or null if there is none."""
    history = spark.table(table)
    originals = history.filter("kind = 'original'")
    revisions = history.filter("kind = 'revision'").withColumn(
        "_run", shiftright(FROM, _RUN_BITS)
    )
    key_window = Window.partitionBy(*key_columns).orderBy("_run")
    bucket_window = Window.partitionBy(*key_columns, "_run").orderBy(FROM)
    buckets = revisions.groupBy(*key_columns, "_run").agg(F.min(FROM).alias("_first"))
    buckets = checkpoint(
        buckets.withColumns(
            {
                "_next": lead("_first").over(key_window),
                "_number": rank().over(key_window),
            }
        )
    )

    first_revisions = buckets.filter("_number = 1").select(
        *key_columns, col("_first").alias(UNTIL)
    )
    originals = SkewedJoin.plan(originals, key_columns, first_revisions.count())(
        originals, first_revisions, "left"
    )
    next_revision = coalesce(lead(FROM).over(bucket_window), "_next")
    revisions = join_null_safe(revisions, buckets, [*key_columns, "_run"]).withColumn(
        UNTIL, next_revision
    )
    columns = [FROM, UNTIL, *history.drop(FROM, "kind").columns]
    return originals.select(*columns).union(revisions.select(*columns))


def get_snapshot_as_of(history: DataFrame, revision_id: int) -> DataFrame:
    """Return a snapshot of the trips with all revisions up to and including ``revision_id`` applied."""
    is_applied = col(FROM).isNull() | (col(FROM) <= revision_id)
    return history.filter(
        is_applied & (col(UNTIL).isNull() | (col(UNTIL) > revision_id))
    ).drop(FROM, UNTIL)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table of the yellow trips, append each file of revisions, and return all versions."""
    trips = read_table(spark, data_dir, "yellow_trips")
    revisions = read_table(spark, data_dir, "yellow_revisions")
    table = f"{warehouse.create_scratch_dataset(spark, 'history')}.yellow_history"
    create_history_table(trips, table)
    for file_name in count_rows_by_partition(revisions, "file_name"):
        append_new_revisions(
            revisions.filter(isin_null_safe("file_name", [file_name])), table
        )
    return read_history(spark, table, trip_key(trips))

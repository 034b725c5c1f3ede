import pytest
from pyspark.sql.functions import spark_partition_id

from cabstand.frames import create_small_df
from cabstand.operators import skew
from cabstand.operators.dealing import in_place
from cabstand.operators.joins import join_null_safe
from cabstand.operators.merge import DuplicateKeyError
from cabstand.operators.skew import SkewedJoin
from cabstand.plans.history import (
    FROM,
    UNTIL,
    get_snapshot_as_of,
    read_history,
    append_new_revisions,
    create_history_table,
)
from cabstand.plans.master import read_master
from cabstand.plans.revisions import merge_revisions, preview_merge
from cabstand.plans.upsert import merge_into
from cabstand.services import YELLOW
from cabstand.session import changed_settings
from cabstand.sources import table_writes, warehouse
from cabstand.sources.tables import SCHEMAS
from tests.comparing import assert_rows_equal, list_data_files
from tests.samples import Stop, column, create_dataframe, stop, trip, rows_to_tuples

MERGE_KEY = ["vendorid", "pulocationid"]

UNREVISED_TRIP = trip(vendorid=1, file_name="kept")
DUPLICATE_KEY_TRIPS = [
    trip(vendorid=None, file_name="emptied"),
    trip(vendorid=None, file_name="shared", tip_amount=None),
]
UNREVISED_SHARED_FILE_TRIP = trip(vendorid=3, file_name="shared")
MASTER_TRIPS = [UNREVISED_TRIP, *DUPLICATE_KEY_TRIPS, UNREVISED_SHARED_FILE_TRIP]

LATEST_REVISION = trip(
    vendorid=None,
    revision_id=9,
    file_name="revised",
    tip_amount=None,
    total_amount=12.5,
)
LATE_ARRIVING_TRIP = trip(vendorid=4, revision_id=5, file_name="revised")
REVISIONS = [
    LATEST_REVISION,
    LATEST_REVISION | {"revision_id": 2, "total_amount": 99.0},
    LATE_ARRIVING_TRIP,
    LATEST_REVISION,
    LATE_ARRIVING_TRIP,
]
EXPECTED_MERGED_TRIPS = [
    UNREVISED_TRIP,
    LATEST_REVISION,
    LATEST_REVISION,
    UNREVISED_SHARED_FILE_TRIP,
    LATE_ARRIVING_TRIP,
]


@pytest.fixture
def master(spark, dataset):
    warehouse.replace_table(
        create_dataframe(spark, MASTER_TRIPS),
        YELLOW.master_table(dataset),
        partitioned_by="file_name",
    )
    return YELLOW.master_table(dataset)


@pytest.fixture
def revisions(spark):
    return create_dataframe(spark, REVISIONS, SCHEMAS["yellow_revisions"])


def test_latest_revision_updates_all_rows_with_matching_key(
    spark, dataset, master, revisions
):
    unaffected_files = list_data_files(spark.table(master), "=kept")

    for _ in range(2):
        merge_revisions(revisions, master, MERGE_KEY)
        assert_rows_equal(
            read_master(spark, YELLOW, dataset), rows_to_tuples(EXPECTED_MERGED_TRIPS)
        )

    assert (
        unaffected_files
        and list_data_files(spark.table(master), "=kept") == unaffected_files
    )


@pytest.mark.parametrize("version", [None, "fare"])
def test_merge_rewrites_only_files_with_changed_rows(spark, dataset, version):
    table = f"{dataset}.trips"
    schema = "trip long, fare long, month string"
    trips_df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS trip", "1L AS fare", "'May 100%' AS month"
    )
    files_before = list_data_files(
        warehouse.replace_table(trips_df, table, partitioned_by="month", deal=in_place)
    )
    staged_df = create_small_df(
        spark, [(63, 2, "May 100%"), (300, 1, "May 100%")], schema
    )

    merge_into(staged_df, table, ["trip"], version)
    files_after = list_data_files(spark.table(table))
    merge_into(staged_df, table, ["trip"], version)

    assert len(files_before) == 4 and len(files_before & files_after) == 3
    assert list_data_files(spark.table(table)) == files_after
    assert_rows_equal(
        spark.table(table),
        [(trip_id, 1 + (trip_id == 63), "May 100%") for trip_id in range(400)],
    )


def test_duplicate_staged_key_fails_before_any_write(spark, master):
    files_before = list_data_files(spark.table(master))
    with pytest.raises(DuplicateKeyError):
        merge_into(create_dataframe(spark, DUPLICATE_KEY_TRIPS), master, MERGE_KEY)
    assert list_data_files(spark.table(master)) == files_before


def test_rerun_completes_interrupted_cross_partition_merge(
    spark, dataset, master, revisions, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table_writes, "concurrently", stop)
        merge_revisions(revisions, master, MERGE_KEY)

    merge_revisions(revisions, master, MERGE_KEY)

    assert_rows_equal(
        read_master(spark, YELLOW, dataset), rows_to_tuples(EXPECTED_MERGED_TRIPS)
    )


def test_preview_lists_columns_changed_in_any_matched_row(spark):
    revisions_df = create_dataframe(
        spark,
        [*REVISIONS, UNREVISED_SHARED_FILE_TRIP | {"revision_id": 7}],
        SCHEMAS["yellow_revisions"],
    )

    expected = [
        (9, 2, 2, "tip_amount,total_amount", "update", 5.0),
        (5, 1, 0, "", "insert", 10.0),
        (7, 1, 1, "", "unchanged", 0.0),
    ]
    assert_rows_equal(
        preview_merge(create_dataframe(spark, MASTER_TRIPS), revisions_df, MERGE_KEY),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_hot_key_and_matches_unsalted_join(spark, how):
    left_df = spark.range(0, 9_000, 1, 30).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS trip", "1 AS fare"
    )
    right_df = create_small_df(
        spark,
        [(1, 7), (4, 8), (-1, 9)] + [(None, 6)] * (how != "left_anti"),
        "trip long, tip long",
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }

    with changed_settings(spark, shuffle_join_conf):
        joined_df = SkewedJoin.plan(left_df, ["trip"], rows_per_salt=100)(
            left_df, right_df, how
        )
        assert_rows_equal(joined_df, join_null_safe(left_df, right_df, ["trip"], how))
        partition_counts_df = (
            joined_df.withColumn("task", spark_partition_id())
            .filter("trip IS NULL")
            .groupBy("task")
            .count()
        )
        assert max(column(partition_counts_df, "count")) <= 1_000


@pytest.mark.parametrize("broadcast_limit", [0, 10], ids=["salted", "broadcast"])
def test_merge_updates_all_rows_of_hot_key(
    spark, dataset, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "_MAX_BROADCAST_TRIPS", broadcast_limit)
    trips_df = spark.range(0, 900_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS trip", "1L AS fare", "'old' AS file"
    )
    warehouse.replace_table(trips_df, f"{dataset}.trips", partitioned_by="file")
    staged_df = create_small_df(
        spark,
        [(None, 2, "new"), (1, 3, "new"), (-1, 4, "new")],
        "trip long, fare long, file string",
    )

    merge_into(staged_df, f"{dataset}.trips", ["trip"])

    merged_df = spark.table(f"{dataset}.trips")
    expected = [("old", 1, 599_999), ("new", 2, 300_000), ("new", 3, 1), ("new", 4, 1)]
    assert_rows_equal(merged_df.groupBy("file", "fare").count(), expected)
    assert len(list_data_files(merged_df, "=new")) > 1


def test_history_handles_out_of_order_revisions(spark, dataset, revisions):
    table = f"{dataset}.history"
    later_revision = LATEST_REVISION | {"revision_id": 10**9, "total_amount": 1.0}
    create_history_table(create_dataframe(spark, MASTER_TRIPS), table)
    for batch_df in (
        create_dataframe(spark, [later_revision], revisions.schema),
        revisions,
        revisions,
    ):
        append_new_revisions(batch_df, table)

    history_df = read_history(spark, table, MERGE_KEY)

    original_versions = [
        (1, None, None),
        (3, None, None),
        (None, None, 2),
        (None, None, 2),
    ]
    revised_versions = [
        (None, 2, 9),
        (None, 9, 10**9),
        (None, 10**9, None),
        (4, 5, None),
    ]
    assert_rows_equal(
        history_df.select("vendorid", FROM, UNTIL), original_versions + revised_versions
    )
    assert_rows_equal(get_snapshot_as_of(history_df, 1), rows_to_tuples(MASTER_TRIPS))
    assert_rows_equal(
        get_snapshot_as_of(history_df, 9),
        rows_to_tuples(
            [
                UNREVISED_TRIP,
                LATEST_REVISION,
                UNREVISED_SHARED_FILE_TRIP,
                LATE_ARRIVING_TRIP,
            ]
        ),
    )

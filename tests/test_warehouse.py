from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from cabstand.audits.profile import describe_dataset
from cabstand.frames import create_small_df, build_schema
from cabstand.operators.dealing import (
    in_place,
    make_file_partitioner,
    count_rows_by_partition,
)
from cabstand.sources import warehouse
from cabstand.sources.files import Folder
from cabstand.sources.table_writes import (
    append,
    recover_pending_swaps,
    replace_partitions,
)
from tests.comparing import assert_rows_equal, list_data_files
from tests.samples import Stop, column, fail_after_calls, trip, write_parquet

SCHEMA = build_schema(n="long", part="string")
SPECIAL_CHARS_PARTITION_VALUE = "it's 100%/=\\"
INITIAL_ROWS = [(1, "a"), (2, "b"), (3, None), (4, SPECIAL_CHARS_PARTITION_VALUE)]


@pytest.fixture
def table(spark, dataset):
    warehouse.replace_table(
        create_small_df(spark, INITIAL_ROWS, SCHEMA),
        f"{dataset}.numbers",
        partitioned_by="part",
    )
    return f"{dataset}.numbers"


def test_create_table_if_not_exists_preserves_existing_rows(spark, table):
    warehouse.create_table_if_not_exists(spark, table, SCHEMA, partitioned_by="part")
    assert_rows_equal(spark.table(table), INITIAL_ROWS)


def test_append_matches_columns_by_name_and_rejects_type_mismatches(spark, table):
    append(create_small_df(spark, [("a", 5)], "PART string, n long"), table)
    with pytest.raises(ValueError, match="do not fit"):
        append(create_small_df(spark, [(1.9, "a")], "n double, part string"), table)

    assert_rows_equal(spark.table(table), [*INITIAL_ROWS, (5, "a")])


def test_replace_table_can_read_from_target_table(spark, table):
    warehouse.replace_table(
        spark.table(table).filter("n > 2"), table, partitioned_by="part"
    )
    assert_rows_equal(spark.table(table), INITIAL_ROWS[2:])


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.table(table).withColumn(
        "n", when(col("n") < 4, col("n")).otherwise(raise_error("no"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace_table(failing_df, table, partitioned_by="part")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        replace_partitions(failing_df, table, [part for _, part in INITIAL_ROWS])
    assert_rows_equal(spark.table(table), INITIAL_ROWS)

    assert_rows_equal(
        warehouse.replace_table(
            create_small_df(spark, INITIAL_ROWS[:1], SCHEMA), table
        ),
        INITIAL_ROWS[:1],
    )


@pytest.mark.parametrize("steps_done", range(4))
def test_interrupted_table_replacement_rolls_back_or_completes(
    spark, dataset, table, monkeypatch, steps_done
):
    def is_step(statement):
        return statement.startswith(("ALTER", "REPAIR", "DROP"))

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(spark, "sql", fail_after_calls(steps_done, spark.sql, is_step))
        warehouse.replace_table(
            spark.table(table).filter("n > 2"), table, partitioned_by="part"
        )

    warehouse.create_table_if_not_exists(spark, table, SCHEMA, partitioned_by="part")
    assert_rows_equal(
        spark.table(table), INITIAL_ROWS[2:] if steps_done else INITIAL_ROWS
    )
    assert_rows_equal(
        warehouse.replace_table(create_small_df(spark, INITIAL_ROWS, SCHEMA), table),
        INITIAL_ROWS,
    )
    assert warehouse.list_tables(spark, dataset) == ["numbers"]


def test_replace_partitions_overwrites_only_listed_partitions(spark, table):
    untouched_files = list_data_files(spark.table(table), "part=a")

    replace_partitions(
        create_small_df(spark, [(7, None), (8, "new")], SCHEMA),
        table,
        [None, "new", SPECIAL_CHARS_PARTITION_VALUE, "unused"],
    )

    assert_rows_equal(spark.table(table), [(1, "a"), (2, "b"), (7, None), (8, "new")])
    assert (
        untouched_files
        and list_data_files(spark.table(table), "part=a") == untouched_files
    )
    assert not list(
        Path(
            urlparse(warehouse.get_table_layout(spark, table).location).path, "_journal"
        ).iterdir()
    )


def test_replace_partitions_rejects_rows_for_unlisted_partitions(spark, table):
    with pytest.raises(ValueError, match="not named"):
        replace_partitions(create_small_df(spark, [(7, "b")], SCHEMA), table, ["a"])
    assert_rows_equal(spark.table(table), INITIAL_ROWS)


@pytest.mark.parametrize("steps_done", range(7))
def test_interrupted_partition_swap_rolls_back_or_completes(
    spark, table, monkeypatch, steps_done
):
    step_counter = count()

    def inject_failure(func, is_step):
        def wrapper(*args):
            if is_step(*args) and next(step_counter) >= steps_done:
                raise Stop
            return func(*args)

        return wrapper

    replacement_df = (
        spark.table(table)
        .filter("n < 4")
        .selectExpr("n * 10 AS n", "IF(n = 3, NULL, 'b') AS part")
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "move", inject_failure(Folder.move, lambda *_: True))
        patch.setattr(
            spark,
            "sql",
            inject_failure(spark.sql, lambda statement: statement.startswith("ALTER")),
        )
        replace_partitions(replacement_df, table, ["a", "b", None])
    recover_pending_swaps(spark, table)
    expected = (
        [(10, "b"), (20, "b"), (30, None), (4, SPECIAL_CHARS_PARTITION_VALUE)]
        if steps_done
        else INITIAL_ROWS
    )
    assert_rows_equal(spark.table(table), expected)

    append(create_small_df(spark, [(5, "a")], SCHEMA), table)
    recover_pending_swaps(spark, table)
    assert_rows_equal(spark.table(table), [*expected, (5, "a")])


def test_recovery_completes_swap_of_partially_moved_partition(
    spark, table, monkeypatch
):
    def move_one_file_then_fail(folder, name, new_name):
        first_file = folder.entries(name)[0].name
        Folder(spark, folder / new_name).create()
        folder.move(f"{name}/{first_file}", f"{new_name}/{first_file}")
        raise Stop

    three_file_df = spark.range(10, 13, 1, 3).selectExpr("id AS n", "'a' AS part")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "resume_move", move_one_file_then_fail)
        replace_partitions(three_file_df, table, ["a"], in_place)
    recover_pending_swaps(spark, table)

    assert_rows_equal(
        spark.table(table), [(10, "a"), (11, "a"), (12, "a"), *INITIAL_ROWS[1:]]
    )


def test_external_table_keeps_files_on_drop_and_cannot_replace_managed_table(
    spark, tmp_path, dataset, table
):
    first_path, second_path = (
        write_parquet(tmp_path / f"{n}.parquet", [trip(vendorid=n)]) for n in (1, 2)
    )
    for path in (first_path, second_path):
        warehouse.replace_external_table(spark, f"{dataset}.outside", path)
    assert column(spark.table(f"{dataset}.outside"), "vendorid") == [2]

    spark.sql(f"DROP TABLE {dataset}.outside")
    assert Path(first_path).exists() and Path(second_path).exists()
    with pytest.raises(ValueError, match="owns its rows"):
        warehouse.replace_external_table(spark, table, first_path)


def test_describe_dataset_reports_table_schemas_and_row_counts(spark, dataset, table):
    warehouse.create_table_if_not_exists(
        spark, f"{dataset}.unused", build_schema(Since="timestamp_ntz")
    )
    spark.range(1).createOrReplaceTempView("not_in_any_dataset")

    expected = [("numbers", 1, "n", "bigint", 4), ("numbers", 2, "part", "string", 4)]
    assert_rows_equal(
        describe_dataset(spark, dataset),
        [*expected, ("unused", 1, "since", "timestamp_ntz", 0)],
    )


def test_skewed_partition_of_identical_rows_is_split_across_tasks(spark):
    df = spark.range(0, 9_000, 1, 30).selectExpr(
        "1 AS n", "IF(id % 3 = 0, NULL, string(id % 100)) AS part"
    )

    repartitioned_df = make_file_partitioner(
        count_rows_by_partition(df, "part"), rows_per_file=500
    )(df, "part")

    rows_per_file_df = repartitioned_df.groupBy("part", spark_partition_id()).count()
    skewed_counts = column(rows_per_file_df.filter("part IS NULL"), "count")
    assert sum(skewed_counts) == 3_000 and max(skewed_counts) <= 1_000
    assert column(rows_per_file_df.filter("part IS NOT NULL"), "count") == [60] * 100

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cabstand.plans.day_tables import (
    DAY_COLUMN,
    replace_file_trips,
    compact,
    count_file_rows_by_day,
    filter_by_dropoff_range,
    store_by_day,
    with_day,
)
from cabstand.plans.layouts import (
    add_lake_file,
    build_layouts,
    summarise_layout_contents,
)
from cabstand.plans.publish import publish_months
from cabstand.services import YELLOW
from cabstand.sources import table_writes
from tests.comparing import assert_rows_equal, list_data_files
from tests.samples import Stop, column, create_dataframe, stop, trip, rows_to_tuples


@pytest.fixture
def table(dataset):
    return f"{dataset}.by_day"


def assert_files_ordered_by_vendor(table_df):
    for path in list_data_files(table_df):
        vendors = (
            pq.ParquetFile(urlparse(path).path)
            .read(["vendorid"])["vendorid"]
            .to_pylist()
        )
        assert vendors == sorted(
            vendors, key=lambda vendor: (vendor is not None, vendor)
        )


def create_fragmented_table(spark, table):
    """Create a table with one single-file partition and two fragmented by three appends, and return its trips."""
    initial_trips = [trip("2024-01-01")]
    store_by_day(create_dataframe(spark, initial_trips), table)
    batches = [
        [trip(day, vendorid=vendor) for day in ("2024-01-02", "2024-01-02", None)]
        for vendor in (2, None, 1)
    ]
    for trips in batches:
        table_writes.append(with_day(create_dataframe(spark, trips)), table)
    return sum(batches, initial_trips)


def test_table_is_partitioned_by_day_with_files_sorted_by_vendor(spark, table):
    trips = [
        trip(time, vendorid=vendor)
        for vendor in (2, None, 7, 1)
        for time in ("2024-03-09 23:55", None)
    ]

    table_df = store_by_day(create_dataframe(spark, trips), table)

    assert_rows_equal(table_df.drop(DAY_COLUMN), rows_to_tuples(trips))
    assert set(column(table_df, DAY_COLUMN)) == {date(2024, 3, 10), None}
    assert len(list_data_files(table_df)) == 2
    assert_files_ordered_by_vendor(table_df)


def test_dropoff_range_ends_at_midnight_and_prunes_partitions(spark, table):
    times = [
        "2024-02-29 23:59:59",
        "2024-03-01",
        "2024-03-15",
        "2024-03-15 00:00:01",
        "2024-03-16",
        None,
    ]
    trips_df = create_dataframe(
        spark, [trip(time, minutes=0, vendorid=i) for i, time in enumerate(times)]
    )
    table_df = store_by_day(trips_df, table)
    # Corrupt the files outside the date range so the query fails unless their partitions are pruned.
    for path in (
        list_data_files(table_df)
        - list_data_files(table_df, "=2024-03-01")
        - list_data_files(table_df, "=2024-03-15")
    ):
        with open(urlparse(path).path, "wb") as file:
            file.write(b"not Parquet")

    for df in (trips_df, table_df):
        assert column(
            filter_by_dropoff_range(df, "2024-03-01", "2024-03-15"), "vendorid"
        ) == [1, 2]


def test_late_arriving_rows_are_appended_to_partitions_and_replaced_on_reload(
    spark, table
):
    june_trips = [
        trip("2024-06-29", file_name="june"),
        trip("2024-06-30", file_name="june"),
        trip(None, file_name="june"),
    ]
    july_trips = [
        trip(time, file_name="july")
        for time in ("2024-06-30", "2024-07-01", "2024-07-01", None)
    ]
    revised_july_trips = [
        trip(time, file_name="july", vendorid=0)
        for time in ("2024-06-30", "2024-07-02")
    ]
    replace_file_trips(create_dataframe(spark, june_trips), "june", table)
    june_files = list_data_files(spark.table(table))

    replace_file_trips(create_dataframe(spark, july_trips), "july", table)
    assert june_files < list_data_files(spark.table(table))
    replace_file_trips(create_dataframe(spark, july_trips), "july", table)
    assert_rows_equal(
        spark.table(table).drop(DAY_COLUMN), rows_to_tuples(june_trips + july_trips)
    )
    replace_file_trips(create_dataframe(spark, revised_july_trips), "july", table)

    table_df = spark.table(table)
    assert_rows_equal(
        table_df.drop(DAY_COLUMN), rows_to_tuples(june_trips + revised_july_trips)
    )
    assert list_data_files(table_df, "=2024-06-29") < june_files
    assert_files_ordered_by_vendor(table_df)
    assert_rows_equal(
        count_file_rows_by_day(table_df, "july").filter(f"{DAY_COLUMN} = '2024-06-30'"),
        [(date(2024, 6, 30), 1, 1, 20.0)],
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    trips = create_fragmented_table(spark, table)
    unfragmented_files = list_data_files(spark.table(table), "=2024-01-01")

    report_df = compact(spark, table)

    assert_rows_equal(
        report_df,
        [
            (date(2024, 1, 1), 1, 10.0, 1, 1),
            (date(2024, 1, 2), 6, 60.0, 3, 1),
            (None, 3, 30.0, 3, 1),
        ],
    )
    table_df = spark.table(table)
    assert_rows_equal(table_df.drop(DAY_COLUMN), rows_to_tuples(trips))
    assert_files_ordered_by_vendor(table_df)
    compacted_files = list_data_files(table_df)
    assert unfragmented_files < compacted_files
    compact(spark, table)
    assert list_data_files(spark.table(table)) == compacted_files


def test_compaction_does_not_read_single_file_partitions(spark, table):
    create_fragmented_table(spark, table)
    # Corrupt the single-file partition so the job fails if compaction reads it.
    Path(
        urlparse(*list_data_files(spark.table(table), "=2024-01-01")).path
    ).write_bytes(b"not Parquet")

    compact(spark, table)

    assert len(list_data_files(spark.table(table))) == 3


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([], []),
        (
            [None, None, "2024-01-01"],
            [(None, 2, 20.0, 1, 1), (date(2024, 1, 1), 1, 10.0, 1, 1)],
        ),
    ],
)
def test_compaction_reports_every_partition_when_none_is_fragmented(
    spark, table, times, expected
):
    store_by_day(create_dataframe(spark, map(trip, times)), table)
    assert_rows_equal(compact(spark, table), expected)


def test_compaction_splits_large_partition_of_duplicates_into_balanced_files(
    spark, table
):
    store_by_day(create_dataframe(spark, []), table)
    for batch_size in (3_000, 1, 1, 1, 1):
        table_writes.append(
            with_day(create_dataframe(spark, [trip()] * batch_size)), table
        )

    assert_rows_equal(
        compact(spark, table, rows_per_file=1_000).select(
            "files_before", "files_after"
        ),
        [(5, 4)],
    )

    file_row_counts = column(
        spark.table(table).groupBy("_metadata.file_name").count(), "count"
    )
    assert sum(file_row_counts) == 3_004 and max(file_row_counts) <= 1_000


def test_compaction_interrupted_after_dropping_partitions_loses_no_rows(
    spark, table, monkeypatch
):
    trips = create_fragmented_table(spark, table)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table_writes, "concurrently", stop)
        compact(spark, table)

    assert column(compact(spark, table), "files_after") == [1, 1, 1]
    assert_rows_equal(spark.table(table).drop(DAY_COLUMN), rows_to_tuples(trips))


def test_compaction_sorts_table_written_by_plain_spark(spark, table):
    trips = [trip(vendorid=vendor) for vendor in (2, 1, None, 2, 1, 7, None, 1)]
    with_day(create_dataframe(spark, trips)).repartition(3).write.partitionBy(
        DAY_COLUMN
    ).saveAsTable(table)

    assert column(compact(spark, table), "files_after") == [1]
    assert_files_ordered_by_vendor(spark.table(table))


def test_incremental_monthly_load_handles_schema_drift(spark, tmp_path, lake, dataset):
    january, february, march = (
        f"yellow_tripdata_2024-0{month}.parquet" for month in (1, 2, 3)
    )
    source_dfs = {
        january: create_dataframe(spark, [trip("2024-01-15")]).withColumn(
            "passenger_count", lit(2.0)
        ),
        february: create_dataframe(
            spark, [trip("2024-02-15", vendorid=v) for v in (1, 7)]
        ).drop("congestion_surcharge"),
        march: create_dataframe(
            spark,
            [
                trip("2024-02-15", vendorid=2),
                trip("2024-03-15", congestion_surcharge=2.5),
            ],
        ),
    }
    for name, trips_df in source_dfs.items():
        trips_df.drop("file_name").write.parquet(str(tmp_path / name))

    publish_months(spark, YELLOW, ["2024-01", "2024-02"], str(tmp_path), lake)
    tables = build_layouts(spark, YELLOW, lake, "*.parquet", dataset)
    january_files = list_data_files(spark.table(tables["partitioned"]), "=2024-01-15")
    publish_months(spark, YELLOW, ["2024-03"], str(tmp_path), lake)
    for _ in range(2):
        add_lake_file(spark, YELLOW, lake, march, dataset)
    assert column(compact(spark, tables["partitioned"]), "files_after") == [1, 1, 1]

    expected = [
        (january, date(2024, 1, 15), 1, 2, None, 10.0),
        (february, date(2024, 2, 15), 2, 2, None, 20.0),
        (march, date(2024, 2, 15), 1, 1, None, 10.0),
        (march, date(2024, 3, 15), 1, 1, 2.5, 10.0),
    ]
    del tables["external"]
    assert_rows_equal(
        summarise_layout_contents(spark, tables),
        [(layout, *row) for layout in tables for row in expected],
    )
    table_df = spark.table(tables["partitioned"])
    assert_files_ordered_by_vendor(table_df)
    assert january_files < list_data_files(table_df)
    # Corrupt a file outside the date range so the query fails unless its partition is pruned.
    Path(urlparse(*january_files).path).write_bytes(b"not Parquet")
    assert column(
        filter_by_dropoff_range(table_df, "2024-02-01", "2024-03-01"), "vendorid"
    ) == [1, 2, 7]

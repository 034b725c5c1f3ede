"""Streaming jobs produce the same table regardless of row order, batching or restarts."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabstand.definitions import load_sql_definition
from cabstand.plans.master import aggregate_by_file, read_master
from cabstand.services import GREEN, YELLOW, trip_key
from cabstand.sources.tables import read_table, stream_table
from cabstand.streaming import batches, ingest, pages, trips
from tests.comparing import assert_matches_sql, assert_rows_equal, list_data_files
from tests.samples import Stop, trip, write_csv


@pytest.fixture
def awkward(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def stopped_after_writing(monkeypatch):
    """Run a job and fail it between the batch write and the checkpoint commit, forcing a replay on restart."""

    def follow_with_failure(stream, store, *args, **kwargs):
        def store_then_fail(batch_df):
            store(batch_df)
            raise Stop

        batches.follow(stream, store_then_fail, *args, **kwargs)

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            for module in (ingest, pages, trips):
                patch.setattr(module, "follow", follow_with_failure)
            job()

    return run


@pytest.fixture
def in_two_deliveries(spark, awkward, tmp_path, stopped_after_writing):
    """Stream a table's rows to a job in random order as two batches, replaying the first."""

    def run(table_name, job):
        rows = pq.read_table(f"{awkward}/{table_name}.parquet")
        shuffled_indices = Random(0).sample(range(len(rows)), len(rows))
        (tmp_path / f"{table_name}.parquet").mkdir()

        def process_available_files():
            job(
                stream_table(spark, str(tmp_path), table_name),
                str(tmp_path / "progress"),
            )

        pq.write_table(
            rows.take(shuffled_indices[::2]),
            tmp_path / f"{table_name}.parquet" / "first.parquet",
        )
        stopped_after_writing(process_available_files)
        pq.write_table(
            rows.take(shuffled_indices[1::2]),
            tmp_path / f"{table_name}.parquet" / "second.parquet",
        )
        process_available_files()
        process_available_files()

    return run


def test_zone_revenue_counts_every_trip_once(
    spark, awkward, dataset, in_two_deliveries
):
    table = f"{dataset}.revenue"
    zones_df = read_table(spark, awkward, "taxi_zones")
    in_two_deliveries(
        "green_trips",
        lambda stream, checkpoint: trips.maintain_zone_revenue(
            stream, zones_df, table, checkpoint
        ),
    )
    assert_matches_sql(
        spark.table(table),
        load_sql_definition("streaming/stream_zone_revenue"),
        awkward,
    )


def test_trips_are_deduplicated_across_batches(
    spark, awkward, dataset, in_two_deliveries
):
    table = f"{dataset}.trips"
    in_two_deliveries(
        "fhv_trips",
        lambda stream, checkpoint: trips.maintain_distinct_trips(
            stream, table, checkpoint
        ),
    )
    assert_matches_sql(
        spark.table(table).drop(trips.MONTH_COLUMN),
        load_sql_definition("streaming/stream_dedupe_trips"),
        awkward,
    )


def test_older_revision_never_overwrites_newer_revision(
    spark, awkward, dataset, in_two_deliveries
):
    table = f"{dataset}.master"
    master_df = read_table(spark, awkward, "yellow_trips")
    trips.create_versioned_master(master_df, table)

    def merge_revisions(stream, checkpoint):
        trips.merge_revision_stream(stream, table, trip_key(master_df), checkpoint)

    in_two_deliveries("yellow_revisions", merge_revisions)

    merged_df = spark.table(table).drop(trips.MONTH_COLUMN)
    assert_matches_sql(
        merged_df, load_sql_definition("streaming/stream_merge_revisions"), awkward
    )


def test_late_page_unblocks_subsequent_pages(
    spark, awkward, dataset, in_two_deliveries
):
    table = f"{dataset}.durations"
    in_two_deliveries(
        "ride_pages",
        lambda stream, checkpoint: pages.maintain_ride_durations(
            stream, table, checkpoint
        ),
    )
    assert_matches_sql(
        spark.table(table),
        load_sql_definition("streaming/stream_ride_durations"),
        awkward,
    )


def test_each_landed_file_is_loaded_exactly_once(
    spark, landing, lake, dataset, tmp_path, stopped_after_writing
):
    january, february, march = map(YELLOW.file_name, ["2019-01", "2019-02", "2019-03"])

    def run_ingest():
        ingest.watch_landing(
            spark, YELLOW, landing, lake, dataset, str(tmp_path / "progress")
        )
        return read_master(spark, YELLOW, dataset)

    write_csv(landing, february, [trip(), "made-up broken line", trip()])
    write_csv(landing, f"{march}/first.gz", [trip()])
    write_csv(landing, f"{january}.tmp", [trip()])
    write_csv(landing, GREEN.file_name("2019-01"), [trip()], GREEN.columns)
    stopped_after_writing(run_ingest)
    february_files = list_data_files(run_ingest(), "2019-02")

    late_file = write_csv(
        landing, january, [trip(total_amount=5.0)], list(reversed(YELLOW.columns))
    )
    os.utime(Path(late_file), (1e9, 1e9))
    write_csv(landing, f"{march}/second.gz", [trip()])
    master_df = run_ingest()

    assert_rows_equal(
        aggregate_by_file(master_df),
        [(january, 1, 5.0), (february, 2, 20.0), (march, 2, 20.0)],
    )
    all_files = list_data_files(master_df)
    assert february_files and february_files < all_files
    assert list_data_files(run_ingest()) == all_files

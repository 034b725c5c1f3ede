"""Tests for loading landing files into the lake and the master table. Malformed lines are synthetic."""

from pathlib import Path

import pytest

from cabstand.plans import backfill as backfill_module
from cabstand.plans.backfill import backfill, backfill_status
from cabstand.plans.conversion import convert_folder, ingest_file
from cabstand.plans.master import (
    append_months,
    count_distinct_rows_by_file,
    aggregate_by_file,
    load_months,
    read_master,
)
from cabstand.services import FHV, GREEN, YELLOW, month_range
from cabstand.sources.table_writes import append
from tests.comparing import assert_rows_equal, list_data_files
from tests.samples import Stop, at, create_dataframe, stop, trip, write_csv

JANUARY, FEBRUARY, MARCH = map(YELLOW.file_name, month_range("2019-01", "2019-03"))


@pytest.mark.parametrize("through_lake", [True, False])
def test_reload_overwrites_only_requested_months_and_clears_empty_month(
    spark, landing, lake, dataset, through_lake
):
    lake = lake if through_lake else None
    for name in (JANUARY, FEBRUARY, MARCH):
        write_csv(landing, name, [trip(), trip()])
    backfill(spark, YELLOW, None, landing, lake, dataset)
    january_files = list_data_files(read_master(spark, YELLOW, dataset), "2019-01")

    write_csv(landing, FEBRUARY, [trip(total_amount=99.0)])
    write_csv(landing, MARCH, [])
    backfill(spark, YELLOW, ["2019-02", "2019-03"], landing, lake, dataset)

    master_df = read_master(spark, YELLOW, dataset)
    assert_rows_equal(
        aggregate_by_file(master_df), [(JANUARY, 2, 20.0), (FEBRUARY, 1, 99.0)]
    )
    assert january_files and list_data_files(master_df, "2019-01") == january_files
    if through_lake:
        assert [
            spark.table(YELLOW.month_table(dataset, month)).count()
            for month in ("2019-02", "2019-03")
        ] == [1, 0]


def test_resume_overwrites_partial_month_and_skips_completed_months(
    spark, landing, dataset, monkeypatch
):
    for name in (JANUARY, FEBRUARY, MARCH):
        write_csv(landing, name, [trip(), trip()])

    def fail_during_february_load(spark, service, months, *args):
        if months == ["2019-02"]:
            append(
                create_dataframe(spark, [trip(file_name=FEBRUARY)]),
                YELLOW.master_table(dataset),
            )
            raise Stop
        return load_months(spark, service, months, *args)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(backfill_module, "load_months", fail_during_february_load)
        backfill(spark, YELLOW, None, landing, None, dataset, batch_bytes=1)
    january_files = list_data_files(read_master(spark, YELLOW, dataset), "2019-01")
    report = backfill(spark, YELLOW, None, landing, None, dataset, resume=True)

    assert (report.run, report.skipped) == (2, ["2019-01"])
    expected = [(JANUARY, 1, 2, 20.0), (FEBRUARY, 2, 2, 20.0), (MARCH, 2, 2, 20.0)]
    assert_rows_equal(backfill_status(spark, YELLOW, dataset), expected)
    assert (
        list_data_files(read_master(spark, YELLOW, dataset), "2019-01") == january_files
    )


def test_interrupted_reload_is_not_treated_as_complete(
    spark, landing, dataset, monkeypatch
):
    write_csv(landing, JANUARY, [trip()])
    backfill(spark, YELLOW, None, landing, None, dataset)
    write_csv(landing, JANUARY, [trip(), trip()])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(backfill_module, "load_months", stop)
        backfill(spark, YELLOW, None, landing, None, dataset)

    backfill(spark, YELLOW, None, landing, None, dataset, resume=True)

    assert_rows_equal(backfill_status(spark, YELLOW, dataset), [(JANUARY, 3, 2, 20.0)])


def test_appending_month_twice_duplicates_rows(spark, landing, dataset):
    write_csv(landing, JANUARY, [trip(), trip(), trip(vendorid=None)])
    write_csv(landing, FEBRUARY, [trip()], list(reversed(YELLOW.columns)))

    append_months(spark, YELLOW, None, landing, dataset)
    append_months(spark, YELLOW, ["2019-01"], landing, dataset)

    assert_rows_equal(
        count_distinct_rows_by_file(read_master(spark, YELLOW, dataset)),
        [(JANUARY, 6, 2), (FEBRUARY, 1, 1)],
    )
    assert (
        spark.table(f"{dataset}.yellow_tripdata_staged").columns
        == YELLOW.master_schema.names
    )


def test_convert_folder_rejects_invalid_names_and_converts_empty_files(
    spark, landing, lake
):
    write_csv(
        landing, JANUARY, [trip("2019-01-02"), trip(None), trip("2003-01-01"), "broken"]
    )
    write_csv(landing, FHV.file_name("2019-01"), [], FHV.columns)
    invalid_names = [
        "green_tripdata_2019-01.csv",
        ".fhv_tripdata_2019-03.csv.gz.tmp",
        "_notes.csv",
    ]
    for name in invalid_names:
        write_csv(landing, name, [trip()], GREEN.columns)

    expected = [
        (
            JANUARY,
            "converted",
            "yellow_tripdata_2019-01.parquet",
            3,
            at("2003-01-01"),
            at("2019-01-02"),
        ),
        (
            FHV.file_name("2019-01"),
            "converted",
            "fhv_tripdata_2019-01.parquet",
            0,
            None,
            None,
        ),
        *((name, "refused", None, None, None, None) for name in invalid_names),
    ]
    assert_rows_equal(convert_folder(spark, landing, lake), expected)
    assert sorted(path.name for path in Path(lake, "raw").iterdir()) == [
        row[2] for row in expected[1::-1]
    ]
    assert (
        spark.read.parquet(f"{lake}/raw/fhv_tripdata_2019-01.parquet").schema
        == FHV.schema
    )


def test_ingest_file_requires_gzip_csv(spark, landing, lake, dataset):
    path = write_csv(landing, JANUARY.removesuffix(".gz"), [trip()])
    with pytest.raises(ValueError, match="does not end in"):
        ingest_file(spark, path, lake, f"{dataset}.one_file")

"""End-to-end tests for the CLI commands. Malformed input is synthetic."""

import json
from pathlib import Path

import pytest

from cabstand import cli
from cabstand.queries import find_queries
from cabstand.services import YELLOW
from tests.samples import column, trip, write_csv, write_parquet

JANUARY = YELLOW.file_name("2019-01")
FEBRUARY = YELLOW.file_name("2019-02")


@pytest.fixture
def command(spark, capsys):
    def run_command(command_line):
        cli.run(spark, cli.parse_args(command_line.split()))
        return capsys.readouterr().out

    return run_command


def test_inspect_convert_and_ingest_commands(spark, command, landing, lake, dataset):
    path = write_csv(landing, JANUARY, [trip()], YELLOW.columns[:-1])

    assert "congestion_surcharge" in command(f"inspect headers --landing {landing}")
    assert "converted" in command(f"convert --landing {landing} --lake {lake}")
    command(f"ingest-file {path} --lake {lake} --table {dataset}_new.january")
    assert spark.table(f"{dataset}_new.january").count() == 1


def test_loads_parquet_source_files_into_warehouse_tables(
    spark, command, lake, dataset, tmp_path
):
    path = write_parquet(
        tmp_path / "source" / "yellow_tripdata_2024-01.parquet", [trip()]
    )
    source_option = f"--source {tmp_path}/source"

    assert "missing" in command(
        f"verify yellow {source_option} --lake {lake} --wildcard *.parquet"
    )
    assert "verified" in command(f"publish yellow {source_option} --lake {lake}")
    assert "verified" in command(
        f"verify yellow {source_option} --lake {lake} --wildcard *.parquet"
    )
    command(f"layouts yellow --lake {lake} --wildcard *.parquet --dataset {dataset}")
    assert spark.table(f"{dataset}.yellow_tripdata_partitioned").count() == 1
    write_parquet(f"{lake}/raw/yellow_tripdata_2024-02.parquet", [trip()])
    command(f"add-month yellow 2024-02 --lake {lake} --dataset {dataset}")
    assert spark.table(f"{dataset}.yellow_tripdata_native").count() == 2
    command(f"add-days yellow {path} --table {dataset}_new.days")
    with pytest.raises(FileNotFoundError):
        command(
            f"add-days yellow {tmp_path}/yellow_tripdata_2024-01.parquet --table {dataset}_new.days"
        )
    assert "2024-01-15" in command(f"compact {dataset}_new.days")


def test_loads_zone_lookup(spark, command, landing, dataset):
    path = write_csv(
        landing,
        "zones.csv",
        ['1,North,"A, B",'],
        ["LocationID", "Borough", "Zone", "service_zone"],
    )
    command(f"load-zones {path} --table {dataset}.zones")
    assert column(spark.table(f"{dataset}.zones"), "zone_name") == ["A, B"]


def test_loads_rides_from_paginated_api(spark, command, dataset, tmp_path):
    for page_number, page in enumerate([[{"vendor_name": "Tally"}], []], start=1):
        (tmp_path / f"{page_number}.json").write_text(json.dumps(page))

    command(f"load-rides --pages {tmp_path.as_uri()}/{{page}}.json --dataset {dataset}")

    assert column(spark.table(f"{dataset}.rides"), "vendor_name") == ["Tally"]


def test_queries_are_listed_and_run_by_name(
    spark, command, data_dirs, tmp_path, capsys
):
    cli.main(["queries"])
    assert "count_in_band" in capsys.readouterr().out

    command(f"--output {tmp_path}/out query count_in_band {data_dirs['empty']}")
    assert column(spark.read.parquet(f"{tmp_path}/out"), "trips") == [0]


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_queries() if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize(
    "line",
    [
        "query unknown .",
        "publish blue --source a --lake b",
        "publish fhv --source a --lake b --months 2019-13",
    ],
)
def test_invalid_arguments_exit_with_usage_error(line):
    with pytest.raises(SystemExit, match="2"):
        cli.parse_args(line.split())

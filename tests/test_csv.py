"""Tests for CSV reading, parsing and schema inference. Malformed lines are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id
from cabstand.audits.inference import infer_types, table_definitions
from cabstand.frames import create_small_df
from cabstand.operators.csv_typing import (
    select_malformed_lines,
    parse_csv_lines,
    select_valid_rows,
)
from cabstand.services import YELLOW
from cabstand.sources.landing import find_months, read_landing
from cabstand.sources.plain_csv import export_csv, read_csv_infer_schema
from tests.comparing import assert_rows_equal
from tests.samples import at, column, csv_line, trip, rows_to_tuples, write_csv


def read_typed_lines(spark, landing):
    return parse_csv_lines(read_landing(spark, landing), YELLOW)


def test_columns_are_mapped_by_header_per_file(spark, landing):
    row = trip(
        pulocationid=7, dolocationid=8, congestion_surcharge=2.5, airport_fee="anything"
    )
    write_csv(landing, "usual.csv.gz", [row])
    write_csv(
        landing,
        "reversed 100%+.csv",
        [row],
        [name.upper() for name in reversed(YELLOW.columns)],
    )
    write_csv(
        landing, "changed[1].csv.gz", [row], ["airport_fee", *YELLOW.columns[:-1]]
    )

    expected = [
        row | {"file_name": name} for name in ("usual.csv.gz", "reversed 100%+.csv")
    ]
    expected.append(
        row | {"file_name": "changed[1].csv.gz", "congestion_surcharge": None}
    )
    assert_rows_equal(
        select_valid_rows(read_typed_lines(spark, landing)), rows_to_tuples(expected)
    )


def test_parses_alternative_number_formats_and_null_markers(spark, landing):
    raw_row = trip(
        "2019-03-10 02:30",
        vendorid="2.0",
        passenger_count="N/A",
        extra=".3",
        store_and_fwd_flag=' "y',
    )
    write_csv(landing, "a.csv.gz", [raw_row, "", raw_row])

    expected_row = raw_row | {
        "file_name": "a.csv.gz",
        "vendorid": 2,
        "passenger_count": None,
        "extra": 0.3,
    }
    assert_rows_equal(
        select_valid_rows(read_typed_lines(spark, landing)),
        rows_to_tuples([expected_row, expected_row]),
    )


def test_malformed_lines_are_returned_verbatim_with_leftmost_error(spark, landing):
    header = list(reversed(YELLOW.columns))
    errors_by_line = {
        csv_line(trip(vendorid="1.9"), header): ("bad_number", "vendorid"),
        csv_line(trip(vendorid="x", total_amount="$7"), header): (
            "bad_number",
            "total_amount",
        ),
        csv_line(trip(tpep_pickup_datetime="2019-02-29 10:00:00"), header): (
            "bad_timestamp",
            "tpep_pickup_datetime",
        ),
        csv_line(trip(vendorid="x"), header) + ",": ("field_count", None),
        ",".join(header): ("bad_number", "congestion_surcharge"),
        '\0"#\\ ': ("field_count", None),
    }
    write_csv(landing, "a.csv.gz", [trip(), *errors_by_line], header)

    malformed_df = select_malformed_lines(read_typed_lines(spark, landing)).select(
        "csv_line", "reason", "bad_column"
    )
    assert_rows_equal(
        malformed_df, [(line, *error) for line, error in errors_by_line.items()]
    )


def test_handles_byte_order_mark_and_crlf_line_endings(spark, landing):
    header = ["\N{BYTE ORDER MARK}vendorid", "total_amount\r"]
    write_csv(landing, "a.csv", ["2,7.5\r"], header)
    assert_rows_equal(
        select_valid_rows(read_typed_lines(spark, landing)).select(
            "vendorid", "total_amount"
        ),
        [(2, 7.5)],
    )


def test_reads_part_file_directory_only_if_headers_match(spark, landing):
    write_csv(landing, "whole.csv.gz", [trip()])
    for part in range(3):
        write_csv(landing, f"parted.csv.gz/{part}.gz", [trip()])
    assert column(select_valid_rows(read_typed_lines(spark, landing)), "file_name") == [
        "parted.csv.gz"
    ] * 3 + ["whole.csv.gz"]

    write_csv(landing, "parted.csv.gz/3.gz", [trip()], list(reversed(YELLOW.columns)))
    with pytest.raises(Exception, match="3.gz"):
        read_typed_lines(spark, landing).collect()


def test_large_gzip_file_is_parsed_across_multiple_partitions(spark, landing):
    rng = Random(0)
    write_csv(
        landing,
        "large.csv.gz",
        [trip(store_and_fwd_flag=rng.randbytes(500).hex()) for _ in range(5_000)],
    )

    partition_counts_df = (
        select_valid_rows(read_typed_lines(spark, landing))
        .groupBy(spark_partition_id())
        .count()
    )
    assert sum(column(partition_counts_df, "count")) == 5_000
    assert max(column(partition_counts_df, "count")) < 2_000


def test_single_mismatched_value_widens_inferred_type(spark, landing):
    header = ["whole", "Pointed", "time", "mixed", "blank"]
    lines = [
        "1,1,2019-01-01 00:00:00,1,",
        "-2,2.0,N/A,2019-01-01 00:00:00,",
        "cut,short",
    ]
    write_csv(landing, "a.csv.gz", lines, header)
    write_csv(landing, "b.csv", [], ["Not Found"])

    expected = [
        (1, "whole", "bigint", 2, 0),
        (2, "Pointed", "double", 2, 0),
        (3, "time", "timestamp", 1, 1),
        (4, "mixed", "string", 2, 0),
        (5, "blank", "unknown", 0, 2),
        (1, "Not Found", "unknown", 0, 0),
    ]
    assert_rows_equal(
        infer_types(read_landing(spark, landing)).drop("file_name"), expected
    )


def test_rows_after_sample_can_violate_inferred_schema(spark, landing):
    write_csv(
        landing,
        "a.csv",
        ["1,"] * 100 + ["2.0,x", "1.9,", "two,"],
        ["riders", 'a "note"'],
    )

    ddl = 'CREATE TABLE "a_csv" ("riders" BIGINT, "a ""note""" STRING)'
    assert_rows_equal(
        table_definitions(read_landing(spark, landing)),
        [("a.csv", "BIGINT,STRING", 2, ddl)],
    )


def test_lookup_files_are_read_with_quoting_and_inferred_types(spark, landing):
    lines = ['1,"The ""Kettle"", Lower",2024-03-10 02:30:00', "2,N/A,"]
    zones_df = read_csv_infer_schema(
        spark, write_csv(landing, "zones.csv", lines, ["LocationID", "Zone", "Since"])
    )

    assert zones_df.dtypes == [
        ("locationid", "bigint"),
        ("zone", "string"),
        ("since", "timestamp_ntz"),
    ]
    assert_rows_equal(
        zones_df, [(1, 'The "Kettle", Lower', at("2024-03-10 02:30")), (2, None, None)]
    )


def test_missing_files_and_folders_raise_file_not_found(spark, landing):
    with pytest.raises(FileNotFoundError):
        read_landing(spark, landing, ["absent.csv"])
    with pytest.raises(FileNotFoundError):
        find_months(spark, YELLOW, None, f"{landing}/mistyped")


def test_read_landing_skips_only_headers_and_empty_lines(spark, landing):
    names = [f"{i}.csv.gz" for i in range(40)] + ["_first.csv.gz", ".second.csv.gz.tmp"]
    for name in names:
        write_csv(landing, name, ["7", " ", "", "\t", "n"], ["n"])

    landing_data = read_landing(spark, landing)

    assert_rows_equal(
        landing_data.lines.drop("line_id"),
        [(name, line) for name in names for line in ("7", " ", "\t", "n")],
    )
    assert_rows_equal(landing_data.files, [(name, "n") for name in names])


def test_column_with_single_space_value_is_inferred_as_string(spark, landing):
    write_csv(landing, "a.csv", ["7", " "], ["n"])
    assert column(infer_types(read_landing(spark, landing)), "inferred_type") == [
        "string"
    ]


def test_single_file_and_part_files_yield_same_lines(spark, landing):
    lines = [trip(vendorid=i) for i in range(30)] + [
        " ",
        "broken",
        ",".join(YELLOW.columns),
    ]
    write_csv(f"{landing}/whole", "a.csv.gz", lines)
    for part in range(3):
        write_csv(f"{landing}/parted", f"a.csv.gz/{part}.gz", lines[part::3])

    single_file_df, multipart_df = (
        read_typed_lines(spark, f"{landing}/{layout}").drop("line_id")
        for layout in ("whole", "parted")
    )
    assert single_file_df.count() == len(lines)
    assert_rows_equal(multipart_df, single_file_df)


def test_csv_export_round_trips(spark, tmp_path):
    notes = ["two\nlines", "three\r\nlines\r", "N/A", "", None, ' "a", \\b ']
    df = create_small_df(
        spark,
        [(n, f"00{n}", note) for n, note in enumerate(notes)],
        "n long, code string, note string",
    )
    export_csv(df.coalesce(1), str(tmp_path / "export"))
    assert_rows_equal(
        read_csv_infer_schema(spark, str(tmp_path / "export"), None, ["code", "note"]),
        df,
    )

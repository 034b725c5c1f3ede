from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cabstand.frames import create_small_df
from cabstand.functions import clock, hashing, money, text
from cabstand.functions.json_values import parse_utc_timestamp
from cabstand.services import (
    FHV,
    YELLOW,
    month_range,
    parquet_name,
    get_service_for_file,
)
from tests.samples import at


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in create_small_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def between(spark, function, *intervals):
    rows = [(at(start), at(end)) for start, end in intervals]
    return evaluate(
        spark, "a timestamp_ntz, b timestamp_ntz", rows, function(col("a"), col("b"))
    )


def test_minutes_crossed_counts_boundaries_not_elapsed_time(spark):
    cases = {
        ("2019-10-18 10:00:59", "2019-10-18 10:01:01"): 1,
        ("2019-10-18 10:00:00", "2019-10-18 10:00:59.999999"): 0,
        ("2019-10-18 12:00:00", "2019-10-18 11:58:30"): -2,
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10"): 1,
        ("2019-10-18 12:00:00", None): None,
    }
    assert between(spark, clock.minutes_crossed, *cases) == list(cases.values())


def test_durations_ignore_daylight_saving(spark):
    intervals = [
        ("2024-03-10 01:50", "2024-03-10 03:10"),
        ("2024-03-10 02:30", "2024-03-10 03:50"),
    ]
    intervals.append(("2024-11-03 00:50", "2024-11-03 02:10"))

    assert between(spark, clock.minutes_crossed, *intervals) == [80] * 3
    assert between(spark, clock.elapsed_minutes, *intervals) == [80.0] * 3


def test_ends_within_a_day_requires_positive_duration_up_to_24_wall_clock_hours(spark):
    start = "2024-03-09 12:00"
    ends = [start, "2024-03-10 12:00", "2024-03-10 12:00:00.000001"]
    assert between(spark, clock.ends_within_a_day, *((start, end) for end in ends)) == [
        False,
        True,
        False,
    ]


def test_money_functions_avoid_floating_point_error(spark):
    amounts = [(0.29,), (-0.29,), (1.15,), (0.125,), (-0.125,), (None,)]

    assert evaluate(spark, "a double", amounts, money.to_cents("a")) == [
        29,
        -29,
        115,
        13,
        -13,
        None,
    ]
    assert evaluate(spark, "a double", [(0.1,)] * 10, money.money_sum("a")) == [1.0]


def test_timestamps_with_offset_are_converted_to_utc(spark):
    cases = {
        "2019-06-01 10:00:00": datetime(2019, 6, 1, 10),
        "2019-06-01T10:00:00Z": datetime(2019, 6, 1, 10),
        "2019-05-31T22:30:00-04:00": datetime(2019, 6, 1, 2, 30),
        "2019-06-01 10:00:00+05:30": datetime(2019, 6, 1, 4, 30),
        "2019-06-01 10:00:00-00:30": datetime(2019, 6, 1, 10, 30),
        "2019-06-31 10:00:00": None,
        "2019-06-01 10:00:00+0530": None,
        "2019-06-01": None,
        "unknown": None,
    }
    assert evaluate(
        spark, "a string", zip(cases), parse_utc_timestamp(col("a"))
    ) == list(cases.values())


def test_base_number_normalization_only_trims_spaces_and_uppercases_ascii(spark):
    rows = [(" k7 ",), ("  ",), ("straße",), ("K7\t",), ("K",), (None,)]

    assert evaluate(spark, "a string", rows, text.normalize_base_number(col("a"))) == [
        "K7",
        None,
        "STRAßE",
        "K7\t",
        "K",
        None,
    ]
    assert (
        evaluate(spark, "a string", rows, text.parse_base_number(col("a")))
        == ["K7"] + [None] * 5
    )


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [(1, None), (None, 1), (1, 1), (None, None)]
    assert (
        len(
            set(
                evaluate(spark, "a long, b long", rows, hashing.fingerprint(["a", "b"]))
            )
        )
        == 4
    )


@pytest.mark.parametrize(
    ("key", "name"),
    [
        ("Trip_Pickup_DateTime", "trip_pickup_date_time"),
        ("PULocationID", "pu_location_id"),
        ("fare amt.", "fare_amt"),
        ("?", "unnamed"),
    ],
)
def test_snake_case(key, name):
    assert text.snake_case(key) == name


def test_month_range_is_inclusive():
    assert month_range("2019-11", "2020-02") == [
        "2019-11",
        "2019-12",
        "2020-01",
        "2020-02",
    ]
    assert (len(YELLOW.months), len(FHV.months)) == (31, 12)


@pytest.mark.parametrize(
    "months", [("2019-13", "2020-01"), ("2019-1", "2019-02"), ("2020-02", "2020-01")]
)
def test_invalid_month_ranges_are_rejected(months):
    with pytest.raises(ValueError):
        month_range(*months)


def test_monthly_file_names_must_match_pattern_exactly():
    name = "yellow_tripdata_2019-03.csv.gz"
    invalid_names = [
        name + ".tmp",
        name + "\n",
        name.removesuffix(".gz"),
        name.upper(),
        name.replace("yellow", "green"),
    ]

    assert (YELLOW.month_of(name), get_service_for_file(name)) == ("2019-03", YELLOW)
    assert parquet_name(name) == "yellow_tripdata_2019-03.parquet"
    assert [YELLOW.month_of(invalid_name) for invalid_name in invalid_names] == [
        None
    ] * 5

"""Tests that compare approximate aggregations and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cabstand.operators.sampling import stratified_sample
from cabstand.reports.estimates import (
    approx_busy_routes,
    approx_distinct_counts,
    approx_duration_quantiles,
)
from cabstand.reports.lookups import preview_trips, sample_trips_by_zone
from tests.comparing import assert_rows_equal, query_duckdb
from tests.samples import column


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, test_data, data_dirs):
    """Use the largest dataset instead of the default one, since sketches are exact on small inputs."""
    return data_dirs.get(request.param, str(test_data / "sf0.1"))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT file_name, count(*),
               count(DISTINCT row(vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)),
               count(DISTINCT pulocationid || '>' || dolocationid)
        FROM yellow_trips GROUP BY ROLLUP (file_name)
    """
    estimates = {
        name: counts
        for name, *counts in approx_distinct_counts(spark, data_dir).collect()
    }

    assert estimates == {
        name: [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]
        for name, row_count, *distinct_counts in query_duckdb(data_dir, sql)
    }


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT pulocationid, list_sort(list(epoch(tpep_dropoff_datetime - tpep_pickup_datetime)))
        FROM yellow_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY pulocationid
    """
    durations = dict(query_duckdb(data_dir, sql))
    estimates = approx_duration_quantiles(spark, data_dir).collect()

    assert_rows_equal(
        [row[:2] for row in estimates],
        [(zone, len(seconds)) for zone, seconds in durations.items()],
    )
    for zone, trip_count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(durations[zone], estimate)
            upper_rank = bisect_right(durations[zone], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * trip_count + 1
                and upper_rank >= (probability - 0.005) * trip_count - 1
            )


def test_busy_routes_include_all_heavy_hitters_and_exclude_infrequent_routes(
    spark, data_dir
):
    sql = """
        SELECT pulocationid, dolocationid
        FROM (FROM yellow_trips UNION ALL BY NAME FROM green_trips UNION ALL BY NAME FROM fhv_trips)
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    """
    route_counts = Counter(query_duckdb(data_dir, sql))
    total = route_counts.total()
    estimates = {
        (source, target): count
        for source, target, count in approx_busy_routes(spark, data_dir).collect()
    }

    assert {
        route for route, count in route_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert route_counts[route] >= 0.001 * total
        assert abs(estimate - route_counts[route]) <= math.ceil(0.0005 * total)


def test_preview_returns_subset_of_source_rows(spark, data_dir):
    source_counts = Counter(query_duckdb(data_dir, "SELECT * FROM green_trips"))
    preview_counts = Counter(map(tuple, preview_trips(spark, data_dir).collect()))
    assert preview_counts <= source_counts and preview_counts.total() == min(
        100, source_counts.total()
    )


def test_samples_one_percent_per_zone_without_file_bias(spark, data_dir):
    source_rows = query_duckdb(
        data_dir,
        "SELECT *, count(*) OVER (PARTITION BY pulocationid) FROM yellow_trips",
    )
    sample = sample_trips_by_zone(spark, data_dir).collect()

    assert Counter(map(tuple, sample)) <= Counter(source_rows)
    expected_counts = query_duckdb(
        data_dir,
        "SELECT pulocationid, ceil(count(*) / 100) FROM yellow_trips GROUP BY ALL",
    )
    assert Counter(row.pulocationid for row in sample) == dict(expected_counts)
    deviation_by_file = Counter(row.file_name for row in sample)
    for file_name, *_, zone_row_count in source_rows:
        deviation_by_file[file_name] -= math.ceil(zone_row_count / 100) / zone_row_count
    assert all(
        abs(deviation) <= 2 * math.sqrt(len(sample))
        for deviation in deviation_by_file.values()
    )


def test_duplicates_are_sampled_independently_regardless_of_partitioning(spark):
    value_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 600 ELSE id END"
    df = spark.range(30_000).selectExpr("1 AS zone", f"{value_expr} AS n")

    sample_counts = Counter(column(stratified_sample(df, "zone", 100), "n"))

    assert sample_counts == Counter(
        column(stratified_sample(df.repartition(5), "zone", 100), "n")
    )
    assert sample_counts.total() == 300
    assert 85 <= sample_counts.pop(-1) <= 115
    assert max(sample_counts.values()) <= 3


def test_undersampled_stratum_is_resampled(spark):
    df = spark.range(5_000).selectExpr("id % 50 AS zone", "id")
    sample_df = stratified_sample(df, "zone", 50, margin=0)
    assert column(sample_df, "zone") == sorted([*range(50)] * 2)

"""Test reports on small trip datasets against manually calculated results."""

from datetime import date

import pytest

from cabstand.frames import create_small_df
from cabstand.operators.ranking import rank_descending
from cabstand.reports.distances import (
    count_by_distance,
    get_longest_trip_per_day,
    summarise_bands,
)
from cabstand.reports.fares import summarise_fare_distribution
from cabstand.reports.tips import get_top_tips_per_month, rank_tips
from cabstand.reports.traffic import (
    compute_daily_peak_concurrency,
    count_hourly_flow,
    compute_service_share,
)
from cabstand.sources.tables import SCHEMAS
from tests.comparing import assert_rows_equal
from tests.samples import at, create_dataframe, trip

DAY = date(2024, 1, 15)
ZONES = [
    (1, "North", "Twin"),
    (2, "North", "Twin"),
    (3, "South", "Quay"),
    (4, None, None),
    (5, "South", "Mill"),
]


@pytest.fixture
def zones(spark):
    return create_small_df(
        spark, [(*zone, None) for zone in ZONES], SCHEMAS["taxi_zones"]
    )


def billed(zone_id, amount, pickup="2024-01-15 10:00"):
    return trip(pickup, pulocationid=zone_id, total_amount=amount)


def test_null_tips_rank_first_and_ties_share_rank(spark, zones):
    included_trips = [trip(tip_amount=tip) for tip in (0.0, None, 5.0, -1.0)] + [
        trip(pulocationid=2, tip_amount=5.0)
    ]
    excluded_trips = [trip(pulocationid=3), trip(dolocationid=99), trip("2024-02-01")]
    ranked_df = rank_tips(
        create_dataframe(spark, included_trips + excluded_trips),
        zones,
        "Twin",
        "2024-01-01",
        "2024-02-01",
    )
    assert_rows_equal(
        ranked_df.select("tip_amount", "tip_rank"),
        [(None, 1), (5.0, 2), (5.0, 2), (0.0, 4), (-1.0, 5)],
    )


def test_rank_descending_assigns_global_ranks_across_magnitudes(spark):
    amounts = [
        None,
        None,
        1.7e308,
        -1.7e308,
        0.0,
        -0.0,
        5e-324,
        *(cents / 100 for cents in range(-300, 900, 7)),
    ] * 2
    ranked_df = rank_descending(
        create_small_df(spark, zip(amounts), "amount double"), "amount", "rank"
    )

    def count_higher_ranked(amount):
        return (
            0
            if amount is None
            else sum(other is None or other > amount for other in amounts)
        )

    assert_rows_equal(
        ranked_df, [(amount, 1 + count_higher_ranked(amount)) for amount in amounts]
    )


def test_top_tips_per_month_includes_all_tied_zones(spark, zones):
    zone_tips = [(3, 7.0), (3, 7.0), (4, 7.0), (5, 6.0), (99, 8.0)]
    trips = [trip(dolocationid=zone_id, tip_amount=tip) for zone_id, tip in zone_tips]
    top_tips_df = get_top_tips_per_month(
        create_dataframe(spark, [*trips, trip("2024-02-01", tip_amount=0.0)]), zones
    )
    assert_rows_equal(
        top_tips_df,
        [("2024-01", "Twin", "Quay", 7.0, 2), ("2024-01", "Twin", None, 7.0, 1)],
    )


def test_distance_bands_exclude_lower_bound_and_use_dropoff_time(spark):
    distance_trips = [
        trip(trip_distance=miles) for miles in (1.0, 1.01, 3.0, 3.01, None)
    ]
    trips_df = create_dataframe(
        spark, [*distance_trips, trip("2023-12-31 23:50"), trip("2024-01-31 23:50")]
    )

    assert_rows_equal(
        count_by_distance(trips_df, "2024-01-01", "2024-02-01", over=1, up_to=3), [(3,)]
    )
    single_trip_bands = [
        ("2024-01", "up_to_1"),
        ("2024-01", "3_to_7"),
        ("2024-01", "unknown"),
        ("2024-02", "1_to_3"),
    ]
    assert_rows_equal(
        summarise_bands(trips_df),
        [
            ("2024-01", "1_to_3", 3, 30.0, 10.0),
            *((*band, 1, 10.0, 10.0) for band in single_trip_bands),
        ],
    )


def test_longest_trip_per_day_breaks_ties_by_earliest_pickup(spark, zones):
    tied_trips = [
        trip("2024-01-15 09:00", pulocationid=zone_id, dolocationid=99)
        for zone_id in (None, 3, 5)
    ]
    longest_trips_df = get_longest_trip_per_day(
        create_dataframe(
            spark, [*tied_trips, trip(), trip("2024-01-15", trip_distance=None)]
        ),
        zones,
    )
    assert_rows_equal(
        longest_trips_df, [(DAY, at("2024-01-15 09:00"), 2.0, "Quay", None)]
    )


def test_fare_at_upper_threshold_is_not_an_outlier(spark):
    fares = [1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 10.0, 10.01, 0.0, -5.0, None]
    distribution_df = summarise_fare_distribution(
        create_dataframe(
            spark, [trip(pulocationid=None, fare_amount=fare) for fare in fares]
        )
    )
    assert_rows_equal(distribution_df, [(None, 8, 2.0, 3.0, 4.0, 10.01, 1)])


def test_hourly_flow_counts_pickups_and_dropoffs_in_their_respective_hours(spark):
    trips_df = create_dataframe(
        spark,
        [
            trip("2024-01-14 23:55"),
            trip("2024-01-15 00:30", None, pulocationid=2),
            trip(None),
        ],
    )
    assert_rows_equal(
        count_hourly_flow(trips_df), [(1, 7, 23, 1, 0, -1), (2, 1, 0, 1, 1, 0)]
    )


def test_back_to_back_trips_are_not_concurrent(spark):
    pickup_times = [
        "2024-01-15 10:00",
        "2024-01-15 10:10",
        "2024-01-15 23:50",
        "2024-01-15 23:55",
    ]
    trips_df = create_dataframe(
        spark,
        [
            *map(trip, pickup_times),
            trip(minutes=0),
            trip(minutes=-5),
            trip(minutes=None),
        ],
    )
    assert_rows_equal(
        compute_daily_peak_concurrency(trips_df),
        [(DAY, 2, at("2024-01-15 23:55")), (date(2024, 1, 16), 1, at("2024-01-16"))],
    )


def test_service_shares_sum_to_one_per_borough(spark, zones):
    trips_by_service = {
        "a": [trip(), trip(), trip(pulocationid=2), trip(None)],
        "b": [trip(), trip(pulocationid=99)],
    }
    shares_df = compute_service_share(
        {
            service: create_dataframe(spark, trips)
            for service, trips in trips_by_service.items()
        },
        zones,
    )
    assert_rows_equal(
        shares_df.drop("pickup_month"),
        [("North", "a", 3, 0.75), ("North", "b", 1, 0.25), (None, "b", 1, 1.0)],
    )

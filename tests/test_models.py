"""Test models against exact solutions and held-out trips."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cabstand.models import duration, tipping
from cabstand.models.anomalies import score_trips, trip_anomaly_scores
from cabstand.models.demand import (
    cluster_zones,
    forecast_week,
    zone_demand_clusters,
    zone_demand_forecast,
)
from cabstand.models.tariff import fare_rate_fit, fit_tariff
from cabstand.sources.tables import read_table
from tests.comparing import assert_rows_equal, query_duckdb
from tests.samples import column, create_dataframe, trip


@pytest.fixture
def medium(test_data):
    return str(test_data / "sf0.01")


def to_numpy_columns(df):
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def test_tariff_fit_matches_numpy_least_squares(spark, data_dir):
    fits = {service: fit for service, *fit in fare_rate_fit(spark, data_dir).collect()}

    for service, prefix in (("yellow", "tpep"), ("green", "lpep")):
        sql = f"""
            SELECT 1, trip_distance, epoch({prefix}_dropoff_datetime - {prefix}_pickup_datetime) / 60 AS m, fare_amount
            FROM {service}_trips
            WHERE ratecodeid = 1 AND trip_distance > 0 AND trip_distance <= 100
              AND fare_amount > 0 AND fare_amount <= 500 AND m > 0 AND m <= 180
        """
        rows = np.array(query_duckdb(data_dir, sql)).reshape(-1, 4)
        coefficients, _, rank, _ = np.linalg.lstsq(rows[:, :3], rows[:, 3])
        expected_fit = (
            [
                *coefficients,
                np.sqrt(np.mean((rows[:, :3] @ coefficients - rows[:, 3]) ** 2)),
            ]
            if rank == 3
            else [None] * 4
        )
        assert fits[service] == pytest.approx([len(rows), *expected_fit], abs=1e-6)


@pytest.mark.parametrize(
    "legs", [[(0.1, 1), (0.2, 2), (0.3, 3), (0.7, 7)], [(0.1, 1), (0.1, 2), (0.1, 5)]]
)
def test_tariff_fit_is_null_for_collinear_features(spark, legs):
    trips = [
        trip(minutes=minutes, trip_distance=miles, fare_amount=3.0 + minutes)
        for miles, minutes in legs
    ]
    assert_rows_equal(
        fit_tariff(create_dataframe(spark, trips * 7)),
        [(len(trips) * 7, None, None, None, None)],
    )


def test_duration_model_beats_median_baseline_on_holdout(spark, medium):
    trips_df = duration.timed_trips(read_table(spark, medium, "yellow_trips"))
    training_df = trips_df.filter("tpep_pickup_datetime < '2024-06-01'")
    predictions = to_numpy_columns(duration.duration_model(spark, medium))

    mae = np.abs(
        predictions["predicted_minutes"] - predictions["actual_minutes"]
    ).mean()
    assert (
        mae
        <= 0.4
        * np.abs(
            np.median(to_numpy_columns(training_df)["actual_minutes"])
            - predictions["actual_minutes"]
        ).mean()
    )


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(spark, medium):
    predictions = to_numpy_columns(tipping.tip_model(spark, medium))
    tipped = predictions["tipped"]
    probabilities = predictions["tip_probability"]

    assert (probabilities[tipped][:, None] > probabilities[~tipped]).mean() >= 0.68
    assert probabilities.mean() == pytest.approx(tipped.mean(), abs=0.03)


@pytest.mark.parametrize(
    "history", [[], [trip(), trip(tip_amount=0.0, minutes=20, pulocationid=None)]]
)
@pytest.mark.parametrize(
    ("prepare", "train", "predict", "limits"),
    [
        (
            duration.timed_trips,
            duration.train_duration_model,
            duration.predict_minutes,
            (1, 180),
        ),
        (tipping.card_trips, tipping.train_tip_model, tipping.predict_tipping, (0, 1)),
    ],
    ids=["duration", "tip"],
)
def test_saved_model_scores_out_of_distribution_trips(
    spark, tmp_path, history, prepare, train, predict, limits
):
    model = train(prepare(create_dataframe(spark, history)), str(tmp_path / "model"))
    trip_with_nulls = trip(pulocationid=None, vendorid=None, trip_distance=None)
    trips_df = create_dataframe(
        spark,
        [
            trip_with_nulls,
            trip(dolocationid=-(2**62), trip_distance=1e9),
            trip(trip_distance=-3.0),
        ],
    )

    scored_df = predict(PipelineModel.load(str(tmp_path / "model")), trips_df)

    assert_rows_equal(scored_df, predict(model, trips_df))
    assert all(limits[0] <= row[-1] <= limits[1] for row in scored_df.collect())


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, medium):
    sql = "SELECT pulocationid, tpep_pickup_datetime::DATE, count(*) FROM yellow_trips GROUP BY ALL"
    counts = {
        (zone, day): trip_count
        for zone, day, trip_count in query_duckdb(medium, sql)
        if zone is not None and day is not None
    }
    start = date(2024, 7, 25)
    rows = zone_demand_forecast(spark, medium).collect()

    def compute_rmse(forecast_fn):
        return np.sqrt(
            np.mean([(forecast_fn(row) - row.actual_trips) ** 2 for row in rows])
        )

    def get_lagged_count(row, day, lag_days):
        return counts.get((row.pulocationid, day - timedelta(lag_days)), 0)

    known_zones = {zone for zone, day in counts if day < start}
    forecast_keys = [
        (zone, start + timedelta(days)) for zone in known_zones for days in range(7)
    ]
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, counts.get(key, 0)) for key in forecast_keys]
    )
    assert compute_rmse(lambda row: row.forecast_trips) <= min(
        compute_rmse(lambda row: get_lagged_count(row, row.pickup_date, 7)),
        compute_rmse(
            lambda row: np.mean(
                [get_lagged_count(row, start, days) for days in range(1, 29)]
            )
        ),
    )


def test_forecast_has_no_data_leakage_from_target_week(spark):
    training_trips = [
        trip("2024-07-24 23:59"),
        trip("2003-01-01", pulocationid=2),
        trip(None, pulocationid=3),
    ]
    future_trips = [
        trip("2024-07-25"),
        trip("2024-07-26", pulocationid=4),
        trip("2024-08-01"),
    ]

    without_future_df, with_future_df = (
        forecast_week(create_dataframe(spark, trips), "2024-07-25")
        for trips in (training_trips, training_trips + future_trips)
    )

    assert_rows_equal(
        with_future_df.drop("actual_trips"), without_future_df.drop("actual_trips")
    )
    assert column(with_future_df, "pulocationid") == [1] * 7 + [2] * 7
    assert sum(column(with_future_df, "actual_trips")) == 1


def test_forecast_is_robust_to_single_day_spike(spark):
    baseline_trips = [
        trip(f"{date(2024, 7, 25) - timedelta(days)} 12:00") for days in range(1, 29)
    ] * 20
    forecast_df = forecast_week(
        create_dataframe(spark, baseline_trips + [trip("2024-07-10")] * 3_000),
        "2024-07-25",
    )
    assert column(forecast_df, "forecast_trips") == pytest.approx([20] * 7, rel=0.4)


def test_zones_are_assigned_to_nearest_centroid(spark, medium):
    sql = """SELECT pulocationid, list(hour(tpep_pickup_datetime)) FROM yellow_trips
             WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
             GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1"""
    hours_by_zone = dict(query_duckdb(medium, sql))
    profiles = np.array(
        [
            np.bincount(pickup_hours, minlength=24) / len(pickup_hours)
            for pickup_hours in hours_by_zone.values()
        ]
    )
    zones = to_numpy_columns(
        zone_demand_clusters(spark, medium).orderBy("pulocationid")
    )

    assert list(zip(zones["pulocationid"], zones["trips"])) == [
        (zone, len(pickup_hours)) for zone, pickup_hours in hours_by_zone.items()
    ]
    assert list(dict.fromkeys(zones["cluster_id"])) == [1, 2, 3, 4]
    centroids = np.array(
        [
            profiles[zones["cluster_id"] == cluster].mean(axis=0)
            for cluster in (1, 2, 3, 4)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert zones["centre_distance"] == pytest.approx(
        distances[np.arange(len(hours_by_zone)), zones["cluster_id"] - 1]
    )
    assert zones["centre_distance"] == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([], []), ([5, 5], [1, 1]), ([9, 3, 9, 22, 3], [1, 2, 1, 3, 2])],
)
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, hours, clusters):
    trips = [
        trip(f"2024-01-01 {hour:02}:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    clusters_df = cluster_zones(create_dataframe(spark, trips), min_trips=1)
    assert_rows_equal(
        clusters_df, [(zone, 1, cluster, 0.0) for zone, cluster in enumerate(clusters)]
    )


def test_flags_only_injected_anomalies(spark):
    def make_metered_trip(miles, minutes, **overrides):
        fare = overrides.pop("fare", 3 + 2.5 * miles + 0.2 * minutes)
        return (
            trip(
                minutes=minutes,
                trip_distance=miles,
                fare_amount=fare,
                total_amount=fare + 1,
            )
            | overrides
        )

    rng = Random(0)
    normal_trips = [
        make_metered_trip(miles, miles * rng.uniform(3, 6))
        for miles in (rng.uniform(0.5, 12) for _ in range(500))
    ]
    anomalous_trips = [
        make_metered_trip(400.0, 2, vendorid=11, fare=1003.4),
        make_metered_trip(2.0, 8, vendorid=12, fare=600.0),
        make_metered_trip(2.0, 8, vendorid=13, total_amount=300.0),
        make_metered_trip(2.0, 8, vendorid=14, tip_amount=200.0, total_amount=209.6),
        make_metered_trip(9.0, 30, vendorid=15, ratecodeid=2, fare=6300.0),
    ]
    normal_trips += [
        make_metered_trip(miles, 30, ratecodeid=2, fare=63.0)
        for miles in (6.0, 7.0, 8.0, 9.0, 10.0)
    ]
    trip_with_nulls = trip(
        None, trip_distance=None, fare_amount=None, tip_amount=None, total_amount=None
    )

    scored_df = score_trips(
        create_dataframe(spark, [*normal_trips, *anomalous_trips, trip_with_nulls])
    )

    anomalies_df = scored_df.filter("is_anomaly").select("vendorid", "main_signal")
    assert_rows_equal(
        anomalies_df,
        [(11, "speed"), (12, "fare"), (13, "total"), (14, "tip"), (15, "flat_fare")],
    )


def test_every_trip_has_finite_anomaly_score(spark, data_dir):
    scores = to_numpy_columns(trip_anomaly_scores(spark, data_dir))["anomaly_score"]

    [(trip_count,)] = query_duckdb(
        data_dir,
        "SELECT count(*) FROM (FROM yellow_trips UNION ALL BY NAME FROM green_trips)",
    )
    assert len(scores) == trip_count
    assert np.isfinite(scores).all()

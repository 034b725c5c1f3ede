"""Audit tests on small trip and file samples with hand-computed expected results."""

from collections import Counter
from datetime import date
from itertools import product
from math import nan

import pytest

from cabstand.audits.billing import billing_gaps
from cabstand.audits.drift import compute_value_drift
from cabstand.audits.keys import audit_keys, compute_reversal_balances
from cabstand.audits.placement import (
    count_trips_by_file_and_month,
    find_unmatched_zone_ids,
)
from cabstand.frames import create_small_df
from cabstand.services import YELLOW
from cabstand.sources.tables import SCHEMAS
from tests.comparing import assert_rows_equal
from tests.samples import create_dataframe, trip


def test_null_counts_as_distinct_key_value(spark):
    df = create_small_df(
        spark,
        [(1, None, 1), (1, None, 2), (1, 5, 3), (None, 5, 4)],
        "a long, b long, c long",
    )
    expected = [
        ("a", 4, 2, 1, 3, 1, False),
        ("ab", 4, 3, 1, 2, 3, False),
        ("c", 4, 4, 0, 1, 0, True),
    ]
    assert_rows_equal(
        audit_keys(df, {name: list(name) for name in ("a", "ab", "c")}), expected
    )


@pytest.mark.parametrize(
    ("copies", "hot_rows"), [(0, 20), (1, 100_000), (1, 20), (30, 20)]
)
def test_key_counts_are_exact_with_and_without_hot_keys(spark, copies, hot_rows):
    edge_cases = list(
        product([1, None], [0.0, -0.0, nan, 1.5, None], ["y", "Y", "", None])
    )
    rows = (
        edge_cases
        + edge_cases[::3]
        + [
            (2, 0.0, "y"),
            (2, -0.0, "z"),
            (2, -0.0, "y"),
            (3, nan, None),
            (3, nan, None),
        ]
    ) * copies
    candidate_keys = {name: list(name) for name in ("abc", "a", "ba", "ab", "ac", "b")}

    def compute_expected_audit(name):
        counts = Counter(
            tuple(row["abc".index(col_name)] for col_name in name) for row in rows
        )
        duplicate_keys = sum(count > 1 for count in counts.values())
        null_rows = sum(count for key, count in counts.items() if None in key)
        return (
            name,
            len(rows),
            len(counts),
            duplicate_keys,
            max(counts.values(), default=0),
            null_rows,
            duplicate_keys == 0,
        )

    audit_df = audit_keys(
        create_small_df(spark, rows, "a long, b double, c string"),
        candidate_keys,
        hot_rows,
    )
    assert audit_df.collect() == [
        compute_expected_audit(name) for name in candidate_keys
    ]


def test_each_reversal_offsets_one_charge_of_equal_amount(spark):
    trips = [
        trip(vendorid=None, total_amount=amount)
        for amount in (5.0, 5.0, -5.0, -7.0, -7.0, 7.0, 9.0, 0.0, None)
    ]
    balances = compute_reversal_balances(
        create_dataframe(spark, [*trips, trip(total_amount=-9.0)])
    )
    expected = [
        (None, 5.0, 2, 1, 0, 5.0),
        (None, 7.0, 1, 2, 1, -7.0),
        (1, 9.0, 0, 1, 1, -9.0),
    ]
    assert_rows_equal(balances.select("vendorid", *balances.columns[5:]), expected)


def test_counts_late_and_early_trips_by_month(spark):
    trips = create_dataframe(
        spark,
        map(
            trip,
            ["2023-12-31 23:59:59", "2024-01-01", "2024-01-31", "2024-02-01", None],
        ),
    )
    expected = [
        ("2023-12", 1, 1, date(2023, 12, 31), date(2023, 12, 31)),
        ("2024-01", 0, 2, date(2024, 1, 1), date(2024, 1, 31)),
        ("2024-02", -1, 1, date(2024, 2, 1), date(2024, 2, 1)),
        (None, None, 1, None, None),
    ]
    assert_rows_equal(
        count_trips_by_file_and_month(trips, YELLOW).drop("file_name", "file_month"),
        expected,
    )


def test_null_and_unknown_zone_ids_are_unmatched(spark):
    trips = create_dataframe(
        spark,
        [trip(), trip(), trip(pulocationid=None, dolocationid=1), trip(dolocationid=1)],
    )
    unmatched_df = find_unmatched_zone_ids(
        {"yellow": trips},
        create_small_df(spark, [(1, None, None, None)], SCHEMAS["taxi_zones"]),
    )
    assert_rows_equal(
        unmatched_df,
        [("yellow", "pickup", None, 1, 0.25), ("yellow", "dropoff", 2, 2, 0.5)],
    )


def test_overbilling_and_underbilling_do_not_cancel_out(spark):
    valid = [
        trip(),
        trip(fare_amount=0.1, tip_amount=0.2, total_amount=0.3),
        trip(tip_amount=None, total_amount=9.0),
    ]
    invalid = [trip(total_amount=10.01), trip(extra=2.5), trip(total_amount=None)]
    assert_rows_equal(
        billing_gaps(create_dataframe(spark, valid + invalid)),
        [("2024-01", 1, 5, 2, 0.01, 2.5)],
    )


def test_drift_equals_kolmogorov_smirnov_statistic(spark):
    large_int = 2**60
    rows = [("a", large_int, 0.0), ("a", None, 1.0), ("c", large_int + 1, None)]
    rows += [("b", large_int + 1, x) for x in (-0.0, 1.0, 1.0, 2.0)]
    expected = [
        *[("b", "n", "a", 0.0, 0.5, 1.0), ("b", "x", "a", 0.0, 0.0, 0.25)],
        *[("c", "n", "b", 0.0, 0.0, 0.0), ("c", "x", "b", 1.0, 0.0, None)],
    ]
    assert_rows_equal(
        compute_value_drift(
            create_small_df(spark, rows, "file_name string, n long, x double")
        ),
        expected,
    )

"""Test fetching, end-of-feed detection and flattening of paginated JSON. All pages, valid or malformed, are synthetic."""

import json
from decimal import Decimal

import pytest

from cabstand.audits.feeds import (
    summarize_feed_progress,
    profile_json_fields,
    count_page_overlaps,
)
from cabstand.frames import create_small_df
from cabstand.operators import holding
from cabstand.plans.rides import api_rides_replace_load, load_rides, normalize_json
from cabstand.session import changed_settings
from cabstand.sources.api import fetch_pages
from tests.comparing import assert_rows_equal
from tests.samples import at, column, create_pages_dataframe

FEED_SCHEMA = "feed_id long, url string"


def test_paginates_to_end_of_feed_without_total_count(spark, tmp_path):
    bodies_by_feed = {
        1: [[{"n": 1}] * 2] * 30 + [[]],
        2: [[]],
        3: [[{"n": 3}]] * 8,
        4: [[{"n": 4}], {"error": "busy"}, [{}]],
    }
    for feed_id, pages in bodies_by_feed.items():
        for page_number, body in enumerate(pages, start=1):
            (tmp_path / f"{feed_id}-{page_number}.json").write_text(json.dumps(body))
    feeds_df = create_small_df(
        spark,
        [
            (feed_id, f"{tmp_path.as_uri()}/{feed_id}-{{page}}.json")
            for feed_id in bodies_by_feed
        ],
        FEED_SCHEMA,
    )

    pages = fetch_pages(feeds_df, str(tmp_path / "archive"), max_requests=2)

    assert pages.count() == 31 + 1 + 8 + 2
    expected = [
        (1, 30, 60, "empty", 0),
        (2, 0, 0, "empty", 0),
        (3, 8, 8, "absent", 0),
        (4, 1, 1, "broken", 0),
    ]
    assert_rows_equal(summarize_feed_progress(pages), expected)


def test_fetch_fails_on_unreadable_page_or_invalid_url_template(spark, tmp_path):
    (tmp_path / "1").mkdir()
    feeds_df = create_small_df(
        spark, [(1, f"{tmp_path.as_uri()}/{{page}}")], FEED_SCHEMA
    )

    with pytest.raises(Exception, match="Is a directory"):
        fetch_pages(
            feeds_df, str(tmp_path / "archive"), max_requests=1, pause_seconds=0
        )
    with pytest.raises(ValueError, match="URL has no"):
        fetch_pages(
            create_small_df(spark, [(1, tmp_path.as_uri())], FEED_SCHEMA),
            str(tmp_path / "other"),
        )


def test_long_feed_ends_at_first_missing_page(spark):
    pages_df = (
        spark.range(1, 3_501)
        .filter("id != 3000")
        .selectExpr("1L AS feed_id", "id AS page_number", "'[{}]' AS body")
    )
    last_page_df = create_pages_dataframe(spark, [(1, 2**63 - 1, [{}])])
    assert_rows_equal(
        summarize_feed_progress(pages_df.union(pages_df).union(last_page_df)),
        [(1, 2_999, 2_999, "absent", 501)],
    )


@pytest.mark.parametrize(
    "source_bytes", [0, 100 << 40], ids=["cached", "too large to cache"]
)
def test_load_overwrites_and_links_parent_and_child_tables(
    spark, dataset, monkeypatch, source_bytes
):
    monkeypatch.setattr(holding, "estimated_bytes", lambda _: source_bytes)
    ride_with_tolls = {
        "vendor_name": "Tally",
        "Surcharges": [{"Kind": "toll", "Amt": 6}] * 2,
    }
    page = (1, 1, [{"vendor_name": "Plain"}, ride_with_tolls])
    previous_load = load_rides(
        create_pages_dataframe(spark, [(7, 1, [ride_with_tolls] * 5)]), dataset
    )

    load = load_rides(
        create_pages_dataframe(
            spark, [page, page, (1, 2, "[{"), (1, 3, [ride_with_tolls])]
        ),
        dataset,
    )

    assert load.table_rows == {"rides": 2, "rides__surcharges": 2}
    assert_rows_equal(load.broken_feeds, [(1, 2)])
    rides_df = spark.table(f"{dataset}.rides")
    surcharges_df = spark.table(f"{dataset}.rides__surcharges")
    joined_df = surcharges_df.join(
        rides_df, surcharges_df["_parent_id"] == rides_df["_row_id"]
    )
    assert_rows_equal(
        joined_df.select("vendor_name", "list_index", "amt"),
        [("Tally", 0, 6.0), ("Tally", 1, 6.0)],
    )
    assert len({*column(rides_df, "_row_id"), *column(surcharges_df, "_row_id")}) == 4
    assert (
        {*column(rides_df, "_load_id"), *column(surcharges_df, "_load_id")}
        == {load.load_id}
        != {previous_load.load_id}
    )


def test_load_flattens_records_using_inferred_schema(spark, dataset):
    records = [
        {
            "startTime": "2019-06-01T06:00:00-04:00",
            "Fare": {"net amt": 7, "OBJECT<": True},
            "unused": None,
            "code": 1,
        },
        {
            "startTime": "2019-06-01 11:00:00",
            "Fare": {"net amt": 7.5},
            "code": "x",
            "stops": [{"tags": ["a", "b"]}],
        },
        {"startTime": "unknown", "nothing": []},
    ]
    pages_df = create_pages_dataframe(
        spark, [(1, 1, records), (1, 2, "[{"), (1, 3, [{"stale": 1}])]
    )

    load = load_rides(pages_df, dataset, "trips", record_type=None)

    assert load.table_rows == {"trips": 3, "trips__stops": 1, "trips__stops__tags": 2}
    trips_df = spark.table(f"{dataset}.trips").drop(
        "feed_id", "page_number", "_load_id", "_row_id"
    )
    assert (
        trips_df.columns[1:]
        == "fare__object fare__net_amt code code__v_text start_time start_time__v_text".split()
    )
    expected = [
        (0, True, 7.0, 1, None, at("2019-06-01 10:00"), None),
        (1, None, 7.5, None, "x", at("2019-06-01 11:00"), None),
        (2, None, None, None, None, None, "unknown"),
    ]
    assert_rows_equal(trips_df, expected)
    tags_df = spark.table(f"{dataset}.trips__stops__tags").select(
        "_parent_id", "list_index", "value"
    )
    assert_rows_equal(tags_df, [("1/1/1/stops/0", 0, "a"), ("1/1/1/stops/0", 1, "b")])


def test_load_rejects_column_name_collisions(spark, dataset):
    with pytest.raises(ValueError, match="fare_amt"):
        load_rides(
            create_pages_dataframe(spark, [(1, 1, [{"fareAmt": 1, "Fare_Amt": 2}])]),
            dataset,
            record_type=None,
        )


def test_inferred_schema_matches_declared_ride_schema(spark, data_dirs):
    declared_df = api_rides_replace_load(spark, data_dirs["ordinary"])
    inferred_df = normalize_json(spark, data_dirs["ordinary"])

    text_variant_dtypes = {
        f"trip_{event}_date_time__v_text": "string" for event in ("pickup", "dropoff")
    }
    assert dict(inferred_df.dtypes) == dict(declared_df.dtypes) | text_variant_dtypes
    assert_rows_equal(inferred_df.select(*declared_df.columns), declared_df)


def test_overlaps_count_only_duplicates_from_previous_page(spark):
    ride = {"a": 1, "b": [2]}
    reordered_ride = {"b": [2], "a": 1}
    other_ride = {"a": 1, "b": None}
    pages = [
        (1, 1, [ride, other_ride]),
        (1, 2, [reordered_ride, ride]),
        (1, 3, [other_ride]),
        (1, 5, [other_ride]),
        (2, 1, [ride, ride]),
    ]
    assert_rows_equal(
        count_page_overlaps(create_pages_dataframe(spark, pages * 2)),
        [(1, 5, 1), (2, 2, 0)],
    )


@pytest.mark.parametrize("allow_repeated_keys", ["true", "false"])
def test_valid_pages_load_regardless_of_duplicate_key_setting(
    spark, dataset, allow_repeated_keys
):
    duplicate_keys_body = (
        '[{"vendor_name": "a", "vendor_name": "b", "x": {"y": 1, "y": 2}}]'
    )
    pages_df = create_pages_dataframe(
        spark,
        [
            (1, 1, duplicate_keys_body),
            (1, 2, [{"driverNote": "n" * 20_000_001}]),
            (1, 3, [{}]),
        ],
    )

    with changed_settings(
        spark, {"spark.sql.variant.allowDuplicateKeys": allow_repeated_keys}
    ):
        assert_rows_equal(summarize_feed_progress(pages_df), [(1, 3, 3, "absent", 0)])
        load_rides(pages_df, dataset)

    rides_df = spark.table(f"{dataset}.rides").selectExpr(
        "vendor_name", "length(driver_note)"
    )
    assert_rows_equal(rides_df, [("b", None), (None, 20_000_001), (None, None)])


def test_valid_page_exceeding_parser_limits_fails_job(spark):
    with pytest.raises(Exception, match="page 1 is sound, but too large"):
        summarize_feed_progress(
            create_pages_dataframe(
                spark, [(1, 1, '[{"a": 1, "a": ' + "1" * 2_000 + "}]")]
            )
        ).collect()


def test_invalid_body_cannot_bypass_validation_by_spoofing_end_marker(spark):
    bodies = [
        '[{}],"end of the page body"',
        '[{}],[{"end of page":0}]]',
        '[{"a":1,"a":NaN}]',
        '[{"a":1,"a":2},3]',
    ]
    pages_df = create_pages_dataframe(
        spark, [(feed_id, 1, body) for feed_id, body in enumerate(bodies)]
    )
    assert column(summarize_feed_progress(pages_df), "end_reason") == ["broken"] * len(
        bodies
    )


def test_type_conflicts_preserve_values_without_affecting_other_records(spark, dataset):
    typical_record = {
        "name": "a",
        "Pay": {"amt": 1.5},
        "fees": [{"n": 1}],
        "note": "2019-06-01 10:00:00",
        "id": 10**19,
    }
    conflicting_record = {
        "name": True,
        "Pay": "cash",
        "fees": 2**60 + 1,
        "note": "left a bag",
        "id": 10**19 + 1,
    }
    records = [
        typical_record,
        typical_record,
        conflicting_record,
        {"fees": 0.5},
        {"fees": 2},
    ]

    load = load_rides(
        create_pages_dataframe(spark, [(1, 1, records)]), dataset, record_type=None
    )

    rides_df = spark.table(f"{dataset}.rides").orderBy("ride_index")
    non_null_values = [
        {name: row[name] for name in rides_df.columns[5:] if row[name] is not None}
        for row in rides_df.collect()
    ]
    assert load.table_rows == {"rides": 5, "rides__fees": 2}
    assert non_null_values == [
        *[
            {
                "name": "a",
                "pay__amt": 1.5,
                "note": at("2019-06-01 10:00"),
                "id": Decimal(10**19),
            }
        ]
        * 2,
        {
            "name__v_boolean": True,
            "pay": "cash",
            "fees__v_integer": 2**60 + 1,
            "note__v_text": "left a bag",
            "id": Decimal(10**19 + 1),
        },
        {"fees": 0.5},
        {"fees": 2.0},
    ]


def test_load_truncates_stale_child_tables(spark, dataset):
    for table, record in (
        ("rides", {"stops": [1]}),
        ("rides__old", {"stops": [1]}),
        ("rides", {"fare": 1}),
    ):
        load_rides(
            create_pages_dataframe(spark, [(1, 1, [record])]),
            dataset,
            table,
            record_type=None,
        )

    assert [
        spark.table(f"{dataset}.{name}").count()
        for name in ("rides__stops", "rides__old__stops")
    ] == [0, 1]


def test_field_profile_counts_nested_paths_without_python_udfs(spark):
    pages = [
        (
            1,
            1,
            [
                {"a": {"b": 1}, "a.b": 2.5, "c": [[None, None], []]},
                {"a": "x", "": False},
            ],
        ),
        (1, 3, [{"z": 1}]),
    ]
    profile_df = profile_json_fields(create_pages_dataframe(spark, pages * 2))

    expected = [
        ("a", "object", 1, 1),
        ("a", "string", 1, 1),
        ("a.b", "number", 2, 1),
        ("", "boolean", 1, 1),
    ]
    assert_rows_equal(
        profile_df,
        [
            *expected,
            ("c", "array", 1, 1),
            ("c[]", "array", 2, 1),
            ("c[][]", "null", 2, 1),
        ],
    )
    assert "Arrow" not in profile_df._jdf.queryExecution().executedPlan().toString()

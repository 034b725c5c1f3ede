"""Test the physical plan properties that determine whether queries scale to large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col

from cabstand.audits.inference import infer_columns_from_sample
from cabstand.audits.keys import audit_keys
from cabstand.operators.csv_typing import parse_csv_lines, select_valid_rows
from cabstand.operators.paging import FILLED, parse_pages
from cabstand.plans.curation import trip_facts
from cabstand.queries import find_queries
from cabstand.services import GREEN
from cabstand.session import changed_settings
from cabstand.sources.landing import read_archived_deliveries, read_landing
from cabstand.sources.tables import read_services, read_table
from tests.samples import trip, write_csv

QUERIES = find_queries()
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8_000


@pytest.fixture
def tables(data_dirs):
    return data_dirs["ordinary"]


def get_query_plan(df, mode="formatted"):
    untruncated_plan_conf = {"spark.sql.debug.maxToStringFields": "1000"}
    with changed_settings(df.sparkSession, untruncated_plan_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("count_in_band", "LessThanOrEqual(trip_distance,3.0)", 2),
        ("fare_percentiles", "GreaterThan(fare_amount,0.0)", 2),
        ("trips_with_distance", "EqualTo(trip_distance,515.89)", 20),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tables, name, pushed, columns
):
    plan = get_query_plan(QUERIES[name](spark, tables))
    filters, schema = re.search(r"PushedFilters: (.*)\nReadSchema: (.*)", plan).groups()
    assert pushed in filters
    assert schema.count(":") == columns


@pytest.mark.parametrize("name", ["longest_trip_per_day", "top_tip_per_zone"])
def test_top_n_queries_apply_group_limit_before_shuffle(spark, tables, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(QUERIES[name](spark, tables), "simple"),
    )


def test_schema_inference_limits_sample_before_shuffle(spark, tables):
    plan = get_query_plan(
        infer_columns_from_sample(read_archived_deliveries(spark, tables)), "simple"
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_nested_key_audit_uses_single_scan(spark, tables):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_query_plan(QUERIES["merge_key_audit"](spark, tables), "simple").count(
                "FileScan"
            )
            == 1
        )


def test_nested_key_audit_uses_single_shuffle_and_sort(spark, tables):
    plan = get_query_plan(QUERIES["merge_key_audit"](spark, tables), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*FileScan", plan)
    assert plan.partition("Exchange SinglePartition")[2].count("Sort [") == 1


def test_key_audit_excludes_hot_key_rows_from_sort(spark):
    skewed_df = spark.range(2_000).selectExpr(
        "if(id % 5 = 0, NULL, id) AS a", "id AS b"
    )
    plan = get_query_plan(
        audit_keys(skewed_df, {"a": ["a"], "ab": ["a", "b"]}, hot_rows=100), "simple"
    )
    assert re.search(
        r"Sort \[.*\n.*Exchange hashpartitioning.*\n.*BroadcastHashJoin .*LeftAnti",
        plan,
    )


def test_sampling_filters_full_rows_before_shuffle(spark, tables):
    plan = get_query_plan(QUERIES["sample_trips_by_zone"](spark, tables), "simple")
    between_shuffle_and_scan = plan[: plan.index("FileScan")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search("Filter .*_is_listed", between_shuffle_and_scan)


def test_fact_table_requires_no_shuffle(spark, tables):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            trip_facts(
                read_services(spark, tables), read_table(spark, tables, "taxi_zones")
            )
        )
    assert not re.search(r"\bExchange|Python", plan)


def test_csv_parsing_splits_once_and_stays_within_jit_limit(spark, landing):
    write_csv(landing, "a.csv.gz", [trip()], GREEN.columns)
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        trips_df = select_valid_rows(
            parse_csv_lines(read_landing(spark, landing), GREEN)
        )
        assert get_query_plan(trips_df, "simple").count("split(csv_line") == 1
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(trips_df, "codegen")
                    ),
                )
            )
            < HUGE_METHOD_BYTES
        )


def test_page_json_is_parsed_once(spark, tables):
    non_empty_pages_df = parse_pages(read_table(spark, tables, "ride_pages")).filter(
        col("state") == FILLED
    )
    assert get_query_plan(non_empty_pages_df, "simple").count("parseJson") == 1

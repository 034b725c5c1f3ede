from datetime import UTC
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, col

from cabstand.audits.reconcile import reconcile
from cabstand.frames import create_small_df, build_schema
from cabstand.operators.conform import conform_to_schema
from cabstand.plans import publish
from cabstand.plans.layouts import (
    build_layouts,
    compare_layouts,
    count_external,
    layout_scan_costs,
)
from cabstand.plans.publish import PublishError, copy_verified, publish_months
from cabstand.services import FHV, YELLOW, month_range
from cabstand.session import changed_settings
from cabstand.sources.files import REPLACED_DIR, Folder, as_uri
from cabstand.sources.lake import (
    open_for_writing,
    read_with_schema_drift,
    read_named_outputs,
    write_named_outputs,
)
from tests.comparing import assert_rows_equal, query_duckdb
from tests.samples import (
    Stop,
    at,
    column,
    create_dataframe,
    fail_after_calls,
    trip,
    rows_to_tuples,
    write_parquet,
)

JANUARY, FEBRUARY, MARCH = (
    YELLOW.file_name(month, ".parquet") for month in month_range("2024-01", "2024-03")
)
NARROW_SCHEMA = build_schema(riders="long", fare="double", start="timestamp_ntz")
DST_GAP_TIMESTAMP = at("2024-03-10 02:30")


def test_reads_files_with_schema_drift_as_one_table(spark, tmp_path):
    write_parquet(
        tmp_path / "a.parquet",
        [{"riders": 1, "fare": 2.5, "start": DST_GAP_TIMESTAMP}],
        NARROW_SCHEMA,
    )
    write_parquet(
        tmp_path / "b.parquet",
        [{"FARE": 3, "RIDERS": 2.0}],
        build_schema(FARE="integer", RIDERS="double"),
    )
    tz_aware_schema = build_schema(start="timestamp", fee="double")
    write_parquet(
        tmp_path / "c.parquet/part",
        [{"start": DST_GAP_TIMESTAMP.replace(tzinfo=UTC), "fee": 1.0}],
        tz_aware_schema,
    )
    write_parquet(tmp_path / "d.other", [{}], NARROW_SCHEMA)

    df = read_with_schema_drift(spark, str(tmp_path), "*.parquet", NARROW_SCHEMA)

    assert df.dtypes[1:] == [
        ("riders", "bigint"),
        ("fare", "double"),
        ("start", "timestamp_ntz"),
    ]
    expected = [
        ("a.parquet", 1, 2.5, DST_GAP_TIMESTAMP),
        ("b.parquet", 2, 3.0, None),
        ("c.parquet", None, None, DST_GAP_TIMESTAMP),
    ]
    assert_rows_equal(df, expected)


def test_conform_to_schema_parses_strings(spark):
    raw_df = create_small_df(
        spark,
        [("2.0", "N/A", "2024-03-10 02:30:00")],
        "riders string, fare string, start string",
    )
    assert_rows_equal(
        conform_to_schema(raw_df, NARROW_SCHEMA), [(2, None, DST_GAP_TIMESTAMP)]
    )


@pytest.mark.parametrize(
    ("value", "schema"),
    [
        (1.9, "riders double"),
        (1e30, "riders double"),
        (2**53 + 1, "fare long"),
        ("yesterday", "start string"),
    ],
)
def test_conform_to_schema_rejects_lossy_casts(spark, value, schema):
    with pytest.raises(Exception, match="cannot be a"):
        conform_to_schema(
            create_small_df(spark, [(value,)], schema), NARROW_SCHEMA
        ).collect()


def test_publish_is_idempotent(spark, tmp_path, lake):
    write_parquet(tmp_path / JANUARY, [trip(), trip(), trip(total_amount=None)])
    write_parquet(tmp_path / MARCH, [trip()])

    expected = [
        ("2024-01", JANUARY, "verified", 3, 3, 20.0),
        ("2024-02", FEBRUARY, "missing", 0, 0, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            publish_months(spark, YELLOW, ["2024-01", "2024-02"], str(tmp_path), lake),
            expected,
        )

    assert {path.name for path in Path(lake, "raw").iterdir()} == {
        JANUARY,
        REPLACED_DIR,
    }
    assert_rows_equal(
        spark.read.parquet(f"{lake}/raw/{JANUARY}"),
        spark.read.parquet(str(tmp_path / JANUARY)),
    )


def add_post_write_hook(monkeypatch, hook):
    original_write = DataFrameWriter.parquet

    def write_with_hook(writer, path):
        original_write(writer, path)
        hook()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_hook)


@pytest.mark.parametrize(
    ("trips", "billed"),
    [
        ([trip(), trip(), trip(None, store_and_fwd_flag=None), {}], 30.0),
        ([{}], None),
        ([], None),
    ],
)
def test_copy_verification_does_not_reread_source(
    spark, tmp_path, lake, monkeypatch, trips, billed
):
    source_path = write_parquet(tmp_path / JANUARY, trips)
    # Corrupt the source after the copy so that any attempt to reread it fails.
    add_post_write_hook(
        monkeypatch, lambda: Path(source_path).write_bytes(b"not Parquet")
    )

    source_metrics, target_metrics = copy_verified(spark, source_path, lake)

    assert source_metrics.asDict() == target_metrics.asDict()
    assert (source_metrics.rows, source_metrics.revenue) == (len(trips), billed)
    assert_rows_equal(spark.read.parquet(lake), rows_to_tuples(trips, YELLOW.schema))


@pytest.mark.parametrize(
    "arriving", [[trip()], [trip()] * 3, [trip(), trip(vendorid=None)]]
)
def test_copy_verification_rejects_missing_duplicated_or_modified_rows(
    spark, tmp_path, lake, monkeypatch, arriving
):
    source_path = write_parquet(tmp_path / JANUARY, [trip()] * 2)
    add_post_write_hook(
        monkeypatch,
        lambda: create_dataframe(spark, arriving, YELLOW.schema).write.save(
            lake, mode="overwrite"
        ),
    )

    with pytest.raises(PublishError, match="but its source"):
        copy_verified(spark, source_path, lake)


def test_copy_uses_session_compression_codec(spark, tmp_path, lake):
    with changed_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        copy_verified(spark, write_parquet(tmp_path / JANUARY, [trip()]), lake)
    assert list(Path(lake).glob("*.gz.parquet"))


def test_model_scoring_works_after_publish_in_same_session(spark, tmp_path, lake):
    copy_verified(spark, write_parquet(tmp_path / JANUARY, [trip()]), lake)

    training_df = spark.range(2).select(
        col("id").alias("label"), array_to_vector(array("id")).alias("features")
    )
    assert column(
        LogisticRegression(maxIter=2).fit(training_df).transform(training_df),
        "prediction",
    ) == [0, 1]


@pytest.mark.parametrize("failures", [2, 3])
def test_publish_attempts_copy_up_to_three_times(
    spark, tmp_path, lake, monkeypatch, failures
):
    write_parquet(tmp_path / FHV.file_name("2024-01", ".parquet"), [trip()], FHV.schema)
    attempts = []

    def flaky_copy(*args):
        attempts.append(args)
        if len(attempts) <= failures:
            raise PublishError("the copy differs")
        return copy_verified(*args)

    monkeypatch.setattr(publish, "copy_verified", flaky_copy)
    if failures < 3:
        assert column(
            publish_months(spark, FHV, None, str(tmp_path), lake, pause_seconds=0),
            "status",
        ) == ["verified"]
    else:
        with pytest.raises(PublishError, match="in 3 attempts"):
            publish_months(spark, FHV, None, str(tmp_path), lake, pause_seconds=0)
    assert len(attempts) == 3


def test_corrupt_redelivery_preserves_published_copy(spark, tmp_path, lake):
    source_path = Path(write_parquet(tmp_path / JANUARY, [trip()] * 3))
    publish_months(spark, YELLOW, None, str(tmp_path), lake)
    # Corrupt the Parquet data pages but leave the footer readable.
    source_path.write_bytes(
        source_path.read_bytes()[:4] + b"\xff" * 400 + source_path.read_bytes()[404:]
    )

    with pytest.raises(PublishError):
        publish_months(spark, YELLOW, None, str(tmp_path), lake, attempts=1)

    assert_rows_equal(
        spark.read.parquet(f"{lake}/raw/{JANUARY}"),
        rows_to_tuples([trip()] * 3, YELLOW.schema),
    )


@pytest.mark.parametrize("steps_done", range(6))
def test_overwrite_interrupted_at_any_step_leaves_one_complete_copy(
    spark, lake, monkeypatch, steps_done
):
    def write_trips(vendor_id):
        write_named_outputs(
            create_dataframe(spark, [trip(vendorid=vendor_id)] * 2),
            lake,
            {JANUARY: JANUARY},
        )

    def read_vendor_ids():
        return column(
            read_with_schema_drift(spark, lake, "*", YELLOW.schema), "vendorid"
        )

    write_trips(1)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "move", fail_after_calls(steps_done, Folder.move))
        write_trips(2)
    assert read_vendor_ids() in ([1, 1], [2, 2])

    open_for_writing(spark, lake)
    assert (
        read_vendor_ids()
        == column(spark.read.parquet(f"{lake}/{JANUARY}"), "vendorid")
        == [1 + (steps_done > 1)] * 2
    )


def test_reads_files_that_spark_treats_as_hidden(spark, lake):
    trips = [trip(file_name=name) for name in ("_late.parquet", ".resent.parquet")]
    write_named_outputs(
        create_dataframe(spark, trips),
        lake,
        {row["file_name"]: row["file_name"] for row in trips},
    )
    write_parquet(f"{lake}/_one file.parquet", [trip()])

    expected = rows_to_tuples([*trips, trip(file_name="_one file.parquet")])
    assert_rows_equal(read_named_outputs(spark, lake, None, YELLOW.schema), expected)
    assert_rows_equal(read_with_schema_drift(spark, lake, "*", YELLOW.schema), expected)


def test_publish_refuses_to_overwrite_source(spark, lake):
    source_path = write_parquet(f"{lake}/raw/{JANUARY}", [trip()])
    with pytest.raises(ValueError, match="overwrite the source"):
        publish_months(spark, YELLOW, None, f"{lake}/raw/", lake)
    assert Path(source_path).exists()


def test_reconcile_detects_missing_extra_duplicated_and_modified_rows(spark):
    def create_files_df(**rows_by_file):
        return create_dataframe(
            spark,
            [
                row | {"file_name": name}
                for name, rows in rows_by_file.items()
                for row in rows
            ],
        )

    trip_a = trip(pulocationid=None, dolocationid=5)
    trip_b = trip(pulocationid=5, dolocationid=None)
    source_df = create_files_df(
        same=[trip_a, trip_a, trip_b],
        gone=[trip_a],
        short=[trip_a, trip_a, trip_b],
        doubled=[trip_a],
        altered=[trip_a, trip_a],
    )
    lake_df = create_files_df(
        same=[trip_b, trip_a, trip_a],
        extra=[trip_a, trip_a],
        short=[trip_a],
        doubled=[trip_a, trip_a],
        altered=[trip_a, trip_b],
    )

    expected = [
        ("same", 3, 3, 0, 0, "verified"),
        ("gone", 1, 0, 1, 0, "missing"),
        ("extra", 0, 2, 0, 2, "stray"),
        ("short", 3, 1, 2, 0, "different"),
        ("doubled", 1, 2, 0, 1, "different"),
        ("altered", 2, 2, 1, 1, "different"),
    ]
    assert_rows_equal(reconcile(source_df, lake_df), expected)


def test_all_layouts_load_matching_files_and_return_same_results(spark, lake, dataset):
    boundary_trip = trip("2024-03-14 23:50", vendorid=None, pulocationid=None)
    trips = [
        trip("2024-02-29 23:50"),
        boundary_trip,
        trip("2024-03-14 23:51", vendorid=7),
        trip(None, fare_amount=0.0),
    ]
    write_parquet(f"{lake}/raw/{FEBRUARY}", trips[:1])
    write_parquet(f"{lake}/raw/{MARCH}/first", trips[1:2])
    write_parquet(f"{lake}/raw/{MARCH}/second", trips[2:])
    write_parquet(f"{lake}/raw/yellow_tripdata_2023-12.parquet", trips)
    lake_files = sorted(Path(lake).rglob("*"))

    for _ in range(2):
        tables = build_layouts(
            spark, YELLOW, lake, "yellow_tripdata_2024-0*.parquet", dataset
        )

    for table in tables.values():
        assert_rows_equal(
            spark.table(table).select(*YELLOW.columns),
            rows_to_tuples(trips, YELLOW.schema),
        )
    comparison_df = compare_layouts(spark, tables, "2024-03-01", "2024-03-15")
    assert_rows_equal(
        comparison_df,
        [(layout, 4, 2, 1, 2, 2) for layout in ("external", "native", "partitioned")],
    )
    assert_rows_equal(count_external(spark, tables["external"]), [(4, 2)])
    assert sorted(Path(lake).rglob("*")) == lake_files


def test_partitioned_layout_prunes_partitions_outside_date_range(spark, data_dir):
    sql = """
        SELECT count(*), count(*) FILTER (day BETWEEN '2024-03-01' AND '2024-03-15'),
               count(*) FILTER (tpep_dropoff_datetime BETWEEN '2024-03-01' AND '2024-03-15')
        FROM (SELECT *, tpep_dropoff_datetime::DATE AS day FROM yellow_trips)
    """
    [(total_rows, partition_rows, matching_rows)] = query_duckdb(data_dir, sql)

    costs_df = layout_scan_costs(spark, data_dir).select(
        "layout", "file_rows", "window_trips"
    )
    assert_rows_equal(
        costs_df,
        [
            ("native", total_rows, matching_rows),
            ("partitioned", partition_rows, matching_rows),
        ],
    )


@pytest.mark.parametrize(
    ("path", "uri"),
    [
        ("s3a://lake/a b", "s3://lake/a%20b"),
        ("hdfs://name:8020/s3a:", "hdfs://name:8020/s3a:"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(path, uri):
    assert as_uri(path) == uri

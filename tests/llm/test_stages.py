import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from cabstand.llm.stages import run_stages, compute_stage_counts
from tests.comparing import assert_rows_equal
from tests.llm.corpora import corpus

ROWS = [(1, "one two", "a"), (2, None, "a"), (3, "three", None), (4, None, "b")]


def with_text(spark, docs, data_dir):
    return docs.filter("text IS NOT NULL")


def doubled(spark, docs, data_dir):
    return docs.union(docs)


def failing(spark, docs, data_dir):
    return docs.withColumn(
        "text", when(col("doc_id") < 3, col("text")).otherwise(raise_error("stopped"))
    )


@pytest.fixture
def folders(spark, tmp_path):
    corpus(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path), str(tmp_path / "work [1]")


def test_failed_run_resumes_after_last_completed_stage(spark, folders):
    data_dir, work_dir = folders
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark, data_dir, [("filled", with_text), ("twice", failing)], work_dir
        )

    resumed = run_stages(
        spark, data_dir, [("filled", failing), ("twice", doubled)], work_dir
    )
    rerun = run_stages(
        spark, data_dir, [("filled", failing), ("twice", failing)], work_dir
    )

    for tables in (resumed, rerun):
        assert_rows_equal(tables["twice"], corpus(spark, [ROWS[0], ROWS[2]] * 2))


def test_rejects_work_dir_from_another_job(spark, folders):
    data_dir, work_dir = folders
    run_stages(spark, data_dir, [("filled", with_text)], work_dir)

    with pytest.raises(ValueError, match="another job"):
        run_stages(
            spark, data_dir, [("twice", doubled), ("filled", with_text)], work_dir
        )
    corpus(spark, ["more"]).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="another job"):
        run_stages(spark, data_dir, [("filled", with_text)], work_dir)


def test_rejects_duplicate_stage_names(spark, folders):
    data_dir, work_dir = folders
    with pytest.raises(ValueError, match="names that differ"):
        run_stages(
            spark, data_dir, [("filled", with_text), ("filled", doubled)], work_dir
        )


def test_stage_counts_are_grouped_by_stage_and_source(spark, folders):
    data_dir, work_dir = folders
    stage_counts = compute_stage_counts(
        run_stages(spark, data_dir, [("filled", with_text)], work_dir)
    )

    input_counts = [
        ("documents", "a", 2, 2),
        ("documents", None, 1, 1),
        ("documents", "b", 1, 0),
    ]
    assert_rows_equal(
        stage_counts, [*input_counts, ("filled", "a", 1, 2), ("filled", None, 1, 1)]
    )

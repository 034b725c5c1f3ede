"""Build a training mix from raw documents: filter, deduplicate lines and documents, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
preserve their input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cabstand.llm.decontamination import benchmark_items, drop_contaminated
from cabstand.llm.line_dedup import drop_repeated_lines
from cabstand.llm.mixing import assign_cyclic_weights, mix_sources
from cabstand.llm.near_duplicates import drop_near_duplicates
from cabstand.llm.quality import drop_low_quality
from cabstand.llm.stages import run_stages, compute_stage_counts
from cabstand.session import build_session
from cabstand.workspace import scratch_folder


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that appear in an earlier document, and drop documents left empty as a result."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1 to the same total word count, one row per document and ``epoch``."""
    return _recompute_n_chars(mix_sources(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage as Parquet for the next.

    Reusing an earlier run's ``work_dir`` resumes after its last completed stage. ``report`` is a new output
    directory for a table of row and word counts per source after each stage.
    """
    stage_outputs = run_stages(
        spark, sf_dir, STAGES, work_dir or scratch_folder(spark, "pipeline")
    )
    if report:
        compute_stage_counts(stage_outputs).write.parquet(report)
    *_, mixed_df = stage_outputs.values()
    return mixed_df


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a data folder's documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    parser.add_argument(
        "--work-dir",
        help="shared folder for the stages; name it again to resume a stopped run",
    )
    parser.add_argument(
        "--report",
        help="new folder for the rows and words of each source after each stage",
    )
    given = parser.parse_args()
    with build_session("corpus pipeline") as session:
        run(session, given.data_dir, given.work_dir, given.report).write.parquet(
            given.output
        )

"""Resumable execution of corpus pipeline stages, with per-stage row and word counts.

Each stage attempt writes its own table to the work directory. A marker file then records the successful attempt, so
tables are never moved or overwritten, and partial output is never read.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cabstand.frames import union_with_labels
from cabstand.llm.expressions import WORD, count_matches
from cabstand.llm.tables import read_documents
from cabstand.sources.files import Folder, escape_glob
from cabstand.workspace import materialize_to_path, unique_name

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUT_FILES = ("documents.parquet", "benchmark.parquet")
_JOB_MANIFEST_FILE = "job.json"


def _ensure_job_manifest(
    work_folder: Folder, data_folder: Folder, stage_names: Sequence[str]
) -> None:
    """Write the job manifest, or verify that the manifest from a previous run matches this job."""
    sizes = {
        table: data_folder.size(table)
        for table in _INPUT_FILES
        if data_folder.exists(table)
    }
    manifest = json.dumps(
        {"data": data_folder.path, "bytes": sizes, "stages": stage_names}
    )
    if not work_folder.exists(_JOB_MANIFEST_FILE):
        work_folder.write_line(_JOB_MANIFEST_FILE, manifest)
    elif (existing := work_folder.first_line(_JOB_MANIFEST_FILE)) != manifest:
        raise ValueError(
            f"{work_folder.path} holds the stages of another job, {existing}; choose a new folder for {manifest}"
        )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages and return the input ``documents`` and each stage's output, keyed by name in execution order.

    Stages already completed in ``work_dir`` are loaded instead of rerun. A work directory previously used with other
    stage names, input path or input sizes is rejected. Other changes are not detected and require a new directory.
    """
    work_folder = Folder(spark, work_dir)
    stage_names = [name for name, _ in stages]
    docs = read_documents(spark, data_dir)
    tables = {"documents": docs}
    if len({*tables, *stage_names}) <= len(stage_names):
        raise ValueError(
            f"the stages {stage_names} need names that differ from each other and from 'documents'"
        )
    _ensure_job_manifest(work_folder, Folder(spark, data_dir), stage_names)

    for name, stage in stages:
        marker_file = f"{name}.finished"
        if work_folder.exists(marker_file):
            log.info("%s has finished in an earlier run", name)
            docs = spark.read.parquet(
                escape_glob(work_folder / work_folder.first_line(marker_file))
            )
        else:
            attempt_name = unique_name(name)
            docs = materialize_to_path(
                stage(spark, docs, data_dir), work_folder / attempt_name
            )
            work_folder.write_line(marker_file, attempt_name)
        tables[name] = docs
    return tables


def compute_stage_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Count ``rows`` and ``words`` by ``stage`` and ``source`` in ``run_stages`` output, omitting empty groups."""
    word_count = coalesce(F.sum(count_matches(col("text"), WORD)), lit(0))
    aggregates = count("*").alias("rows"), word_count.alias("words")
    return union_with_labels(
        "stage", tables, lambda docs: docs.groupBy("source").agg(*aggregates)
    )

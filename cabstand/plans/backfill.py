"""Backfill of a range of months into a master table, with a ledger for resuming interrupted runs."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cabstand.frames import create_small_df, build_schema
from cabstand.plans.master import (
    create_master,
    aggregate_by_file,
    load_months,
    read_master,
)
from cabstand.plans.screening import LineCounts
from cabstand.services import Service
from cabstand.sources import warehouse
from cabstand.sources.files import Folder
from cabstand.sources.landing import find_months
from cabstand.sources.table_writes import append

log = logging.getLogger(__name__)

BATCH_BYTES = 256 << 30

_LEDGER_SCHEMA = build_schema(
    file_name="string",
    run="long",
    is_complete="boolean",
    loaded_rows="long",
    rejected_lines="long",
)


@dataclass(frozen=True)
class BackfillResult:
    """Summary of a run: the files ``loaded``, the months ``skipped`` as already complete, and the months ``missing``."""

    run: int
    loaded: dict[str, LineCounts]
    skipped: list[str]
    missing: list[str]


def _ledger_table(service: Service, dataset: str) -> str:
    return f"{dataset}.{service.name}_tripdata_ledger"


def read_ledger(spark: SparkSession, service: Service, dataset: str) -> DataFrame:
    """Return the latest ledger entry for each file: its run, completion status and line counts."""
    entries = spark.table(_ledger_table(service, dataset))
    latest = entries.groupBy("file_name").agg(
        F.max(struct(*_LEDGER_SCHEMA.names[1:])).alias("last")
    )
    return latest.select("file_name", "last.*")


def backfill_status(spark: SparkSession, service: Service, dataset: str) -> DataFrame:
    """Return each file in the ledger with the run that completed it, if any, and its master table rows and revenue."""
    completed_in_run = when(col("is_complete"), col("run")).alias("completed_in_run")
    files = read_ledger(spark, service, dataset).select("file_name", completed_in_run)
    return files.join(
        aggregate_by_file(read_master(spark, service, dataset)), "file_name", "left"
    ).fillna(0, ["row_count"])


def _batch_months_by_size(
    bytes_by_month: Mapping[str, int], batch_bytes: int
) -> Iterator[list[str]]:
    batch, current_bytes = [], 0
    for month, month_bytes in bytes_by_month.items():
        if batch and current_bytes + month_bytes > batch_bytes:
            yield batch
            batch, current_bytes = [], 0
        batch.append(month)
        current_bytes += month_bytes
    if batch:
        yield batch


def backfill(
    spark: SparkSession,
    service: Service,
    months: Sequence[str] | None,
    landing: str,
    lake: str | None,
    dataset: str,
    *,
    strict: bool = False,
    resume: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> BackfillResult:
    """Load the files for ``months``, or all landed months if None, through the lake into the master table.

    Missing months are reported without failing the run. A run overwrites only the months it loads,
    so it can also reload redelivered files. With ``resume``, months marked complete in the ledger are
    skipped. Months are loaded and marked complete in batches of about ``batch_bytes``, so small months
    share Spark jobs and an interruption loses at most one batch of work.
    """
    landed, missing = find_months(spark, service, months, landing)
    if missing:
        log.warning("no %s file has landed for %s", service.name, ", ".join(missing))
    create_master(spark, service, dataset)
    ledger = _ledger_table(service, dataset)
    history = (
        read_ledger(spark, service, dataset).collect()
        if spark.catalog.tableExists(ledger)
        else []
    )
    run_id = 1 + max((entry.run for entry in history), default=0)
    completed = {
        service.month_of(entry.file_name) for entry in history if entry.is_complete
    }
    skipped = [month for month in landed if resume and month in completed]
    remaining = [month for month in landed if month not in skipped]

    def append_to_ledger(entries: list[tuple]) -> None:
        if entries:
            append(create_small_df(spark, entries, _LEDGER_SCHEMA).coalesce(1), ledger)

    warehouse.create_table_if_not_exists(spark, ledger, _LEDGER_SCHEMA)
    loaded = {}
    landing_folder = Folder(spark, landing)
    for batch in _batch_months_by_size(
        {month: landing_folder.size(service.file_name(month)) for month in remaining},
        batch_bytes,
    ):
        # Mark reloaded months incomplete first, or an interrupted reload would still appear complete.
        append_to_ledger(
            [
                (service.file_name(month), run_id, False, None, None)
                for month in batch
                if month in completed
            ]
        )
        counts_by_file = load_months(
            spark, service, batch, landing, lake, dataset, strict
        )
        append_to_ledger(
            [
                (name, run_id, True, counts.loaded, counts.rejected)
                for name, counts in counts_by_file.items()
            ]
        )
        loaded |= counts_by_file
    return BackfillResult(run_id, loaded, skipped, missing)

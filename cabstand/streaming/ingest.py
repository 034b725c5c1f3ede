"""Watch the landing folder and ingest each monthly file as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from cabstand.plans.master import create_master, load_months
from cabstand.services import Service
from cabstand.sources.files import escape_glob
from cabstand.sources.landing import find_months
from cabstand.streaming.batches import follow

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# The file source stops tracking and ignores files this much older than the newest. Copied files keep their
# original modification times, so the limit is set high to avoid skipping late-arriving months.
_MAX_FILE_AGE = "36500d"


def watch_landing(
    spark: SparkSession,
    service: Service,
    landing: str,
    lake: str | None,
    dataset: str,
    progress: str,
    *,
    strict: bool = False,
    every: str | None = None,
) -> None:
    """Ingest each of the service's monthly gzip files into its master table exactly once, even across restarts.

    The stream has one row per new file. Each micro-batch loads the months those files belong to, parsing each
    with its own header. Loading a month overwrites its rows, so replaying a batch is idempotent, and a
    multipart month is complete once its last part is loaded, regardless of how the parts are batched.
    """
    master_table = create_master(spark, service, dataset)
    new_files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
        .load(escape_glob(landing))
    )
    path_pattern = f"/{service.file_pattern()}(?:/[^/]+)?$"

    def load_batch(batch_df: DataFrame) -> None:
        batch_months = [month for (month,) in batch_df.distinct().collect()]
        months, _ = find_months(batch_df.sparkSession, service, batch_months, landing)
        if months:
            load_months(
                batch_df.sparkSession, service, months, landing, lake, dataset, strict
            )

    follow(
        new_files_df.select(regexp_extract("path", path_pattern, 1).alias("month")),
        load_batch,
        master_table,
        progress,
        every,
    )

"""Persistence for expensive intermediate DataFrames that feed several outputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cabstand.operators.hints import estimated_bytes
from cabstand.sources.files import Folder, escape_glob
from cabstand.workspace import scratch_root

_CACHED_SOURCE_BYTES_PER_CORE = 512 << 20


@contextmanager
def held(rows: DataFrame, source: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. ``source`` is the scan they are derived from.

    The rows are cached on the executors, which recompute lost blocks. If the source is too large for
    executor memory and disk, the rows are written to the shared scratch space instead.
    """
    spark = rows.sparkSession
    if (
        estimated_bytes(source)
        <= _CACHED_SOURCE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        try:
            yield rows.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            rows.unpersist()
    else:
        scratch = Folder(spark, scratch_root(spark))
        with scratch.staging() as staging:
            rows.write.parquet(scratch / f"{staging}/rows")
            yield spark.read.schema(rows.schema).parquet(
                escape_glob(scratch / f"{staging}/rows")
            )

"""Write streams to tables in micro-batches using ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cabstand.session import changed_settings

# Each state store partition writes a file per micro-batch, so use few partitions for small state.
_STATE_PARTITIONS = "8"


def follow(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    table: str,
    progress: str,
    every: str | None = None,
    whole_result: bool = False,
) -> None:
    """Run a streaming query that passes each micro-batch to ``write_batch``, which writes to ``table``.

    ``progress`` is the checkpoint location, so a restart resumes where the last run stopped.
    An interrupted batch is replayed, so ``write_batch`` must be idempotent. The call returns once all
    available data is processed, unless ``every`` sets a trigger interval such as ``"5 minutes"``.
    ``whole_result`` selects complete output mode, intended for aggregations with few groups.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .outputMode("complete" if whole_result else "append")
        .option("checkpointLocation", progress)
        .trigger(
            **({"availableNow": True} if every is None else {"processingTime": every})
        )
    )
    # A streaming query captures the session config when it starts.
    with changed_settings(
        spark,
        {"spark.sql.shuffle.partitions": _STATE_PARTITIONS} if whole_result else {},
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    # Micro-batches write through a separate session, so this session's cached file listing may be stale.
    spark.catalog.refreshTable(table)

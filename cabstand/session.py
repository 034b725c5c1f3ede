"""Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The master, memory, shuffle partitions and spark.checkpoint.dir are cluster-specific and set via spark-submit.
_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let a task write a few month partitions concurrently instead of sorting its rows by month first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Allow one sketch per zone before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def build_session(
    app_name: str = "cabstand", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def changed_settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

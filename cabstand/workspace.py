"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cabstand.session import changed_settings

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a folder in its warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{scratch_root(spark)}/cabstand/{unique_name(label)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared scratch storage, truncating its lineage."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but as Parquet, which gives Spark size statistics and column pruning."""
    return materialize_to_path(df, scratch_folder(df.sparkSession, label))


def materialize_to_path(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and read it back. Upstream shuffle files are cleaned up."""
    spark = df.sparkSession
    with changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, raising the first failure."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run an independent Spark action in a background thread. On exit, wait for it and propagate any failure."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()

"""Builders for small test inputs. All trips, files and pages are synthetic."""

from __future__ import annotations

import gzip
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.frames import create_small_df
from cabstand.services import YELLOW
from cabstand.sources.tables import SCHEMAS

_DEFAULT_TRIP = {
    "file_name": "yellow_tripdata_2024-01.parquet",
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.0,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 1,
    "dolocationid": 2,
    "payment_type": 1,
    "fare_amount": 9.0,
    "tip_amount": 1.0,
    "total_amount": 10.0,
    "dispatching_base_num": "K1",
}


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def trip(
    pickup: str | datetime | None = "2024-01-15 10:00",
    minutes: float | None = 10,
    **values: object,
) -> dict:
    """Build a trip record usable with any service's schema, with ``values`` overriding the defaults."""
    start = at(pickup)
    end = (
        None if start is None or minutes is None else start + timedelta(minutes=minutes)
    )
    times = {"pickup": start, "dropoff": end}
    time_cols = {
        f"{prefix}{name}_datetime": time
        for prefix in ("tpep_", "lpep_", "")
        for name, time in times.items()
    }
    return _DEFAULT_TRIP | time_cols | values


def rows_to_tuples(
    rows: Iterable[Mapping], schema: StructType = YELLOW.master_schema
) -> list[tuple]:
    return [tuple(row.get(name) for name in schema.names) for row in rows]


def create_dataframe(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = YELLOW.master_schema,
) -> DataFrame:
    return create_small_df(spark, rows_to_tuples(rows, schema), schema)


def write_parquet(
    path: Path | str, rows: Iterable[Mapping], schema: StructType = YELLOW.schema
) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def csv_line(row: Mapping | str, header: Sequence[str] = YELLOW.columns) -> str:
    if isinstance(row, str):
        return row
    return ",".join(
        "" if row.get(name.lower()) is None else str(row[name.lower()])
        for name in header
    )


def write_csv(
    directory: str,
    name: str,
    rows: Iterable[Mapping | str],
    header: Sequence[str] = YELLOW.columns,
) -> str:
    """Write trip records or raw lines to a CSV file, gzip-compressed if ``name`` ends in ``.gz``."""
    path = Path(directory) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(
        f"{line}\n"
        for line in [",".join(header), *(csv_line(row, header) for row in rows)]
    ).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(path)


def build_page_rows(pages: Iterable[tuple[int, int, object]]) -> list[tuple]:
    """Build page rows, serializing list bodies to JSON and leaving raw text and None unchanged."""
    return [
        (feed, number, json.dumps(body) if isinstance(body, list) else body)
        for feed, number, body in pages
    ]


def create_pages_dataframe(
    spark: SparkSession, pages: Iterable[tuple[int, int, object]]
) -> DataFrame:
    return create_small_df(spark, build_page_rows(pages), SCHEMAS["ride_pages"])


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls last."""
    return sorted(
        (row[name] for row in df.collect()), key=lambda value: (value is None, value)
    )


class Stop(Exception):
    """Raised to simulate a job interruption."""


def stop(*_: object, **__: object) -> None:
    raise Stop


def fail_after_calls(
    max_calls: int, func: Callable, predicate: Callable[..., bool] = lambda *_: True
) -> Callable:
    """Wrap ``func`` so that calls matching ``predicate`` raise ``Stop`` after the first ``max_calls`` matches."""
    call_counter = count()

    def wrapper(*args: object) -> object:
        if predicate(*args) and next(call_counter) >= max_calls:
            raise Stop
        return func(*args)

    return wrapper

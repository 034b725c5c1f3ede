"""Schemas and file and table naming conventions for the three trip services."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CSV_SUFFIX = ".csv.gz"
PARQUET_SUFFIX = ".parquet"
MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"

CARD_PAYMENT = 1
STANDARD_RATE = 1
FLAT_RATE = 2

_TEXT_COLUMNS = {"store_and_fwd_flag", "dispatching_base_num", "affiliated_base_number"}
_INTEGER_COLUMNS = {
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "trip_type",
    "sr_flag",
}


def _column_type(name: str) -> DataType:
    if name.endswith("_datetime"):
        return TimestampNTZType()
    if name in _TEXT_COLUMNS:
        return StringType()
    return LongType() if name in _INTEGER_COLUMNS else DoubleType()


@dataclass(frozen=True)
class Service:
    """A trip service definition. ``history`` holds the first and last month of a full backfill."""

    name: str
    columns: tuple[str, ...]
    history: tuple[str, str]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, _column_type(name)) for name in self.columns]
        )

    @property
    def master_schema(self) -> StructType:
        """The service schema with a leading ``file_name`` column for each row's source file."""
        return StructType([StructField("file_name", StringType()), *self.schema])

    @property
    def months(self) -> list[str]:
        return month_range(*self.history)

    def file_name(self, month: str, suffix: str = CSV_SUFFIX) -> str:
        return f"{self.name}_tripdata_{month}{suffix}"

    def file_pattern(self, suffix: str = CSV_SUFFIX) -> str:
        """Return a regex for the service's monthly file names, with the month as its only capture group."""
        return f"{self.name}_tripdata_({MONTH_PATTERN}){re.escape(suffix)}"

    def month_of(self, file_name: str, suffix: str = CSV_SUFFIX) -> str | None:
        """Extract the month from a file name, or return None if it does not match the service's pattern."""
        match = re.fullmatch(self.file_pattern(suffix), file_name)
        return match[1] if match else None

    def file_month(self, suffix: str = CSV_SUFFIX) -> Column:
        """Extract the month from the ``file_name`` column, or null if it does not match the service's pattern."""
        return nullif(
            regexp_extract("file_name", rf"\A{self.file_pattern(suffix)}\z", 1), lit("")
        )

    def master_table(self, dataset: str) -> str:
        return f"{dataset}.{self.name}_tripdata_master"

    def month_table(self, dataset: str, month: str) -> str:
        return f"{dataset}.{self.name}_tripdata_{month.replace('-', '_')}"


# Each service's columns are listed in source file order.
YELLOW = Service(
    "yellow",
    (
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
    history=("2019-01", "2021-07"),
)
GREEN = Service(
    "green",
    (
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
    history=("2019-01", "2021-07"),
)
FHV = Service(
    "fhv",
    (
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "sr_flag",
        "affiliated_base_number",
    ),
    history=("2019-01", "2019-12"),
)
SERVICES = {service.name: service for service in (YELLOW, GREEN, FHV)}


def month_range(first_month: str, last_month: str) -> list[str]:
    """Return the months from ``first_month`` to ``last_month``, inclusive, as ``YYYY-MM`` strings."""
    for month in (first_month, last_month):
        if not re.fullmatch(MONTH_PATTERN, month):
            raise ValueError(f"{month!r} is not a month of the form YYYY-MM")
    if first_month > last_month:
        raise ValueError(
            f"the range {first_month} to {last_month} ends before it starts"
        )
    start, end = (
        int(month[:4]) * 12 + int(month[5:]) - 1 for month in (first_month, last_month)
    )
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}" for index in range(start, end + 1)
    ]


def get_service_for_file(file_name: str) -> Service:
    """Infer the service from the file name prefix."""
    for service in SERVICES.values():
        if file_name.startswith(f"{service.name}_tripdata_"):
            return service
    raise ValueError(
        f"cannot tell the service from the name {file_name!r}; pass it explicitly"
    )


def parquet_name(csv_name: str) -> str:
    """Convert a gzip CSV file name to its Parquet file name in the data lake."""
    if not csv_name.endswith(CSV_SUFFIX):
        raise ValueError(f"{csv_name!r} does not end in {CSV_SUFFIX}")
    return csv_name.removesuffix(CSV_SUFFIX) + PARQUET_SUFFIX


def time_column(trips: DataFrame, event_type: str) -> str:
    """Return the name of the ``pickup`` or ``dropoff`` timestamp column, whose prefix varies by service."""
    matches = [
        name
        for name in trips.columns
        if name.lower().endswith(f"{event_type}_datetime")
    ]
    if len(matches) != 1:
        raise ValueError(
            f"expected one {event_type} time among the columns, found {matches}"
        )
    return matches[0]


def pickup_time(trips: DataFrame) -> Column:
    return col(time_column(trips, "pickup"))


def dropoff_time(trips: DataFrame) -> Column:
    return col(time_column(trips, "dropoff"))


def trip_key(trips: DataFrame) -> list[str]:
    """Return the columns that approximate a natural key for metered trips. The key is nullable and not unique.

    Pickup time comes first because Spark sorts fastest when the leading column has high cardinality.
    """
    return [
        time_column(trips, "pickup"),
        "vendorid",
        time_column(trips, "dropoff"),
        "pulocationid",
        "dolocationid",
    ]

"""Load paginated JSON API responses into tables, with a full refresh on every run."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, posexplode
from pyspark.sql.types import StructType

from cabstand.functions.json_values import to_variant_schema
from cabstand.functions.quoting import quote_table_name
from cabstand.operators.hints import materialize_lookup, repartition_if_small
from cabstand.operators.holding import held
from cabstand.operators.json_inference import infer_record_type
from cabstand.operators.normalize import normalize
from cabstand.operators.paging import (
    PAGE_KEY,
    find_feed_ends,
    extract_live_records,
    build_live_page_buckets,
    filter_live_pages,
    parse_pages,
)
from cabstand.sources import warehouse
from cabstand.sources.rides import RIDE_SCHEMA
from cabstand.sources.tables import read_table
from cabstand.workspace import checkpoint, concurrently, unique_name

log = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("_load_id", "_row_id", "_parent_id")


@dataclass(frozen=True)
class RideLoadResult:
    """Result of a load. ``broken_feeds`` lists the feeds truncated by a broken page, with that page's number."""

    load_id: str
    table_rows: dict[str, int]
    broken_feeds: DataFrame


def _list_child_tables(spark: SparkSession, dataset: str, table: str) -> set[str]:
    """List the existing child tables of ``table``, excluding those of other root tables that share its prefix."""
    prefixed_tables = {
        name
        for name in warehouse.list_tables(spark, dataset)
        if name.startswith(f"{table.lower()}__")
    }
    child_tables = {
        name
        for name in prefixed_tables
        if "_parent_id" in spark.table(f"{dataset}.{name}").columns
    }
    other_root_prefixes = tuple(f"{name}__" for name in prefixed_tables - child_tables)
    return {name for name in child_tables if not name.startswith(other_root_prefixes)}


def load_rides(
    pages: DataFrame,
    dataset: str,
    table: str = "rides",
    record_type: StructType | None = RIDE_SCHEMA,
) -> RideLoadResult:
    """Overwrite ``table`` with the records from the live pages, and write a child table for each array field.

    If ``record_type`` is None, the schema is inferred from all records. Child tables from earlier loads
    that have no matching array in this load are truncated.
    """
    spark = pages.sparkSession
    schema = (
        infer_record_type(extract_live_records(pages))
        if record_type is None
        else record_type
    )
    load_id = unique_name("load")
    warehouse.create_dataset(spark, dataset)

    with held(
        parse_pages(
            repartition_if_small(pages), to_variant_schema(schema)
        ).dropDuplicates(PAGE_KEY),
        pages,
    ) as parsed:
        feed_ends = checkpoint(find_feed_ends(parsed))
        records = (
            filter_live_pages(
                parsed, materialize_lookup(build_live_page_buckets(feed_ends))
            )
            .select(*PAGE_KEY, posexplode("records").alias("ride_index", "record"))
            .withColumns(
                {
                    "ride_index": col("ride_index").cast("bigint"),
                    "_load_id": lit(load_id),
                    "_row_id": concat_ws("/", *PAGE_KEY, "ride_index"),
                }
            )
        )
        tables = normalize(
            records, schema, table, carried=[*PAGE_KEY, "ride_index", "_load_id"]
        )
        for stale_table in _list_child_tables(spark, dataset, table) - tables.keys():
            spark.sql(f"TRUNCATE TABLE {quote_table_name(f'{dataset}.{stale_table}')}")

        def write_table(name: str) -> int:
            return warehouse.replace_table(tables[name], f"{dataset}.{name}").count()

        table_rows = dict(
            zip(tables, concurrently(spark, write_table, tables), strict=True)
        )

    log.info("%s stored %s in %s", load_id, table_rows, dataset)
    return RideLoadResult(
        load_id,
        table_rows,
        feed_ends.filter(col("end_reason") == "broken").select("feed_id", "end_page"),
    )


def _load_saved_pages(
    spark: SparkSession, data_dir: str, record_type: StructType | None = RIDE_SCHEMA
) -> str:
    dataset = warehouse.create_scratch_dataset(spark, "rides")
    load_rides(
        read_table(spark, data_dir, "ride_pages"), dataset, record_type=record_type
    )
    return dataset


def api_rides_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved API pages and return the rides, without lineage columns or the currently unused rate code."""
    return spark.table(f"{_load_saved_pages(spark, data_dir)}.rides").drop(
        *_LINEAGE_COLUMNS, "rate_code"
    )


def normalize_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved API pages with schema inference and return the rides."""
    return spark.table(
        f"{_load_saved_pages(spark, data_dir, record_type=None)}.rides"
    ).drop(*_LINEAGE_COLUMNS)


def normalize_json_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved API pages and return the surcharges child table, with each parent ride's position."""
    return spark.table(f"{_load_saved_pages(spark, data_dir)}.rides__surcharges").drop(
        *_LINEAGE_COLUMNS
    )

"""Load the zone lookup CSV into the schema that the zone reports expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.conform import conform_to_schema
from cabstand.operators.merge import require_unique_keys
from cabstand.sources import warehouse
from cabstand.sources.files import escape_glob
from cabstand.sources.plain_csv import build_csv_reader
from cabstand.sources.tables import SCHEMAS


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV with the columns LocationID, Borough, Zone and service_zone, in any case and order.

    Empty and ``N/A`` fields become null; all other text is preserved as is.
    """
    raw_zones = build_csv_reader(spark).load(escape_glob(path))
    raw_zones = raw_zones.toDF(
        *(
            "zone_name" if name == "zone" else name
            for name in map(str.lower, raw_zones.columns)
        )
    )
    if missing_columns := set(SCHEMAS["taxi_zones"].names) - set(raw_zones.columns):
        raise ValueError(f"{path} has no column for {sorted(missing_columns)}")
    return conform_to_schema(raw_zones.replace("", None), SCHEMAS["taxi_zones"])


def load_zones(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Overwrite ``table`` from a zone CSV. Fails on duplicate location ids, which would duplicate trips in joins."""
    zones = read_zones(spark, path)
    require_unique_keys(zones, ["locationid"])
    warehouse.create_dataset_for(spark, table)
    return warehouse.replace_table(zones, table)

"""Load, validate and analyse trip records. A command that fails exits with a non-zero status."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabstand.audits.deliveries import header_drift
from cabstand.audits.inference import infer_types, table_definitions
from cabstand.audits.profile import describe_dataset, profile_columns
from cabstand.audits.reconcile import reconcile
from cabstand.frames import create_small_df
from cabstand.operators.dealing import MAX_FILE_ROWS
from cabstand.plans.backfill import BATCH_BYTES, backfill
from cabstand.plans.conversion import convert_folder, ingest_file
from cabstand.plans.database_loads import load_file, load_monthly_tables, measure_tables
from cabstand.plans.day_tables import replace_file_trips, compact
from cabstand.plans.layouts import add_lake_file, build_layouts
from cabstand.plans.master import append_months
from cabstand.plans.publish import publish_months
from cabstand.plans.revisions import merge_revisions
from cabstand.plans.rides import load_rides
from cabstand.plans.zone_lookup import load_zones
from cabstand.queries import find_queries
from cabstand.services import PARQUET_SUFFIX, SERVICES, Service, month_range, trip_key
from cabstand.session import build_session
from cabstand.sources.api import PAGE_PLACEHOLDER, fetch_pages
from cabstand.sources.database import Database
from cabstand.sources.files import escape_glob, split_path
from cabstand.sources.lake import raw_folder, read_with_schema_drift
from cabstand.sources.landing import read_landing
from cabstand.sources.plain_csv import read_csv_infer_schema
from cabstand.sources.rides import RIDE_SCHEMA
from cabstand.streaming.ingest import watch_landing
from cabstand.workspace import scratch_folder

PASSWORD_ENV_VAR = "CABSTAND_DB_PASSWORD"

Command = Callable[[SparkSession, Namespace], object]


def _parse_service(name: str) -> Service:
    if name not in SERVICES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(SERVICES)}")
    return SERVICES[name]


def _parse_months(text: str) -> list[str]:
    start_month, _, end_month = text.partition(":")
    try:
        return month_range(start_month, end_month or start_month)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGUMENTS = {
    "service": {"type": _parse_service, "help": "yellow, green or fhv"},
    "file": {"help": "path of the file"},
    "table": {"help": "name of the table"},
    "month": {"metavar": "YYYY-MM"},
    "dataset": {"help": "name of the dataset"},
    "name": {"help": "one of the names that the command 'queries' lists"},
    "data_dir": {"help": "folder with the tables as <table>.parquet"},
    "report": {"choices": ["types", "ddl", "headers"]},
    "--service": {
        "type": _parse_service,
        "help": "by default told from the file's name",
    },
    "--months": {
        "type": _parse_months,
        "metavar": "YYYY-MM[:YYYY-MM]",
        "help": "by default all that are there",
    },
    "--landing": {"required": True, "help": "folder of the delivered CSV files"},
    "--source": {"required": True, "help": "folder of the delivered Parquet files"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--dataset": {"required": True, "help": "warehouse dataset, created if absent"},
    "--table": {"required": True, "help": "name of the table to write"},
    "--wildcard": {
        "required": True,
        "help": "such as 'yellow_tripdata_2024-0*.parquet'",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on malformed lines instead of setting them aside",
    },
    "--quarantine": {
        "help": "folder for malformed lines; by default in the scratch space"
    },
    "--resume": {
        "action": "store_true",
        "help": "leave out the months that earlier runs completed",
    },
    "--batch-gib": {
        "type": int,
        "default": BATCH_BYTES >> 30,
        "help": "how much input is completed at a time",
    },
    "--progress": {
        "required": True,
        "help": "folder that records which files have been read",
    },
    "--every": {
        "help": "keep watching at this interval, such as '10 minutes'; by default stop when done"
    },
    "--url": {
        "required": True,
        "help": "JDBC URL, such as jdbc:postgresql://host:5432/trips",
    },
    "--user": {"help": f"database user; the password is read from ${PASSWORD_ENV_VAR}"},
    "--batch-rows": {
        "type": int,
        "default": Database.batch_rows,
        "help": "rows per insert batch",
    },
    "--connections": {
        "type": int,
        "default": Database.max_connections,
        "help": "most writers at a time",
    },
    "--pages": {
        "required": True,
        "help": "an API's URL with {page} in it, or a Parquet folder of saved pages",
    },
    "--into": {"default": "rides", "help": "name of the table in the dataset"},
    "--infer": {
        "action": "store_true",
        "help": "infer the fields instead of using the declared ride schema",
    },
    "--revisions": {
        "required": True,
        "help": "Parquet path of whole rows with a revision_id",
    },
    "--key": {
        "nargs": "+",
        "help": "key columns; by default the vendor, both times and both zones",
    },
    "--rows-per-file": {
        "type": int,
        "default": MAX_FILE_ROWS,
        "help": "the size of file to aim for",
    },
}
_LOCATION_OPTIONS = ("--landing", "--lake", "--dataset")
_DATABASE_OPTIONS = ("--url", "--user", "--batch-rows", "--connections")
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arg_names
        return handler

    return register


def _database_from_args(given: Namespace) -> Database:
    return Database(
        given.url,
        given.user,
        os.environ.get(PASSWORD_ENV_VAR),
        given.batch_rows,
        given.connections,
    )


@_register_command(
    "backfill",
    "service",
    "--months",
    *_LOCATION_OPTIONS,
    "--strict",
    "--resume",
    "--batch-gib",
)
def _backfill(spark: SparkSession, given: Namespace) -> object:
    """Load or reload monthly CSV files through the lake into a service's master table."""
    options = {
        "strict": given.strict,
        "resume": given.resume,
        "batch_bytes": given.batch_gib << 30,
    }
    return backfill(
        spark,
        given.service,
        given.months,
        given.landing,
        given.lake,
        given.dataset,
        **options,
    )


@_register_command(
    "watch", "service", *_LOCATION_OPTIONS, "--progress", "--strict", "--every"
)
def _watch(spark: SparkSession, given: Namespace) -> None:
    """Incrementally load new monthly CSV files."""
    locations = given.landing, given.lake, given.dataset, given.progress
    watch_landing(
        spark, given.service, *locations, strict=given.strict, every=given.every
    )


@_register_command(
    "append", "service", "--months", "--landing", "--dataset", "--strict"
)
def _append(spark: SparkSession, given: Namespace) -> object:
    """Append monthly CSV files to the master table without replacing existing rows."""
    return append_months(
        spark, given.service, given.months, given.landing, given.dataset, given.strict
    )


@_register_command("convert", "--landing", "--lake", "--strict")
def _convert(spark: SparkSession, given: Namespace) -> DataFrame:
    """Convert all monthly gzip CSV files in a landing folder to Parquet in the lake."""
    return convert_folder(spark, given.landing, given.lake, given.strict)


@_register_command("ingest-file", "file", "--lake", "--table", "--service", "--strict")
def _ingest_file(spark: SparkSession, given: Namespace) -> object:
    """Convert one gzip CSV file and register it as an external table."""
    return ingest_file(
        spark, given.file, given.lake, given.table, given.service, given.strict
    )


@_register_command("publish", "service", "--months", "--source", "--lake")
def _publish(spark: SparkSession, given: Namespace) -> DataFrame:
    """Copy monthly Parquet files into the lake and verify each copy."""
    return publish_months(spark, given.service, given.months, given.source, given.lake)


@_register_command("verify", "service", "--source", "--lake", "--wildcard")
def _verify(spark: SparkSession, given: Namespace) -> DataFrame:
    """Reconcile the lake's Parquet files with their sources, row by row."""
    folders = given.source, raw_folder(given.lake)
    return reconcile(
        *(
            read_with_schema_drift(spark, folder, given.wildcard, given.service.schema)
            for folder in folders
        )
    )


@_register_command("layouts", "service", "--lake", "--wildcard", "--dataset")
def _layouts(spark: SparkSession, given: Namespace) -> object:
    """Build the external, native and day-partitioned tables from the matching lake files."""
    return build_layouts(
        spark, given.service, given.lake, given.wildcard, given.dataset
    )


@_register_command("add-month", "service", "month", "--lake", "--dataset")
def _add_month(spark: SparkSession, given: Namespace) -> None:
    """Load a published month into the native and day-partitioned tables, replacing its existing rows."""
    add_lake_file(
        spark,
        given.service,
        given.lake,
        given.service.file_name(given.month, PARQUET_SUFFIX),
        given.dataset,
    )


@_register_command("add-days", "service", "file", "--table")
def _add_days(spark: SparkSession, given: Namespace) -> None:
    """Load a Parquet file into a day-partitioned table with file lineage, replacing that file's existing rows."""
    folder, name = split_path(given.file)
    replace_file_trips(
        read_with_schema_drift(
            spark, folder, escape_glob(name), given.service.schema, required=True
        ),
        name,
        given.table,
    )


@_register_command("compact", "table", "--rows-per-file")
def _compact(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compact the fragmented partitions of a day-partitioned table."""
    return compact(spark, given.table, given.rows_per_file)


@_register_command("merge", "table", "--revisions", "--key")
def _merge(spark: SparkSession, given: Namespace) -> None:
    """Upsert corrected and late-arriving trips into a master table."""
    revisions = spark.read.parquet(given.revisions)
    merge_revisions(revisions, given.table, given.key or trip_key(revisions))


@_register_command("load-zones", "file", "--table")
def _load_zones(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load the zone lookup CSV file into a warehouse table for the zone reports."""
    return load_zones(spark, given.file, given.table)


@_register_command(
    "load-db",
    "file",
    "--table",
    *_DATABASE_OPTIONS,
    "--service",
    "--quarantine",
    "--strict",
)
def _load_db(spark: SparkSession, given: Namespace) -> object:
    """Load one trip CSV file into a freshly created database table."""
    options = {
        "service": given.service,
        "quarantine": given.quarantine,
        "strict": given.strict,
    }
    return load_file(
        spark, given.file, _database_from_args(given), given.table, **options
    )


@_register_command(
    "load-db-months",
    "service",
    "--months",
    "--landing",
    *_DATABASE_OPTIONS,
    "--quarantine",
    "--strict",
)
def _load_db_months(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load each monthly CSV file into a separate database table."""
    database = _database_from_args(given)
    options = {"quarantine": given.quarantine, "strict": given.strict}
    tables = load_monthly_tables(
        spark, given.service, given.landing, database, given.months, **options
    )
    return measure_tables(spark, given.service, database, list(tables))


@_register_command("load-db-lookup", "file", "--table", *_DATABASE_OPTIONS)
def _load_db_lookup(spark: SparkSession, given: Namespace) -> str:
    """Load any CSV file, such as the zone lookup, into a database table with inferred types."""
    return f"{_database_from_args(given).replace(read_csv_infer_schema(spark, given.file), given.table)} rows"


@_register_command("load-rides", "--pages", "--dataset", "--into", "--infer")
def _load_rides(spark: SparkSession, given: Namespace) -> DataFrame:
    """Fully refresh the rides tables from a paginated JSON API, and list feeds truncated by a broken page."""
    if PAGE_PLACEHOLDER in given.pages:
        feeds = create_small_df(spark, [(1, given.pages)], "feed_id long, url string")
        pages = fetch_pages(feeds, scratch_folder(spark, "pages"))
    else:
        pages = spark.read.parquet(given.pages, recursiveFileLookup=True)
    result = load_rides(
        pages, given.dataset, given.into, None if given.infer else RIDE_SCHEMA
    )
    print(result.load_id, result.table_rows)
    return result.broken_feeds


@_register_command("inspect", "report", "--landing")
def _inspect(spark: SparkSession, given: Namespace) -> DataFrame:
    """Report the inferred types, table definitions or header drift of the files in a landing folder."""
    reports = {"types": infer_types, "ddl": table_definitions, "headers": header_drift}
    return reports[given.report](read_landing(spark, given.landing))


@_register_command("describe", "dataset")
def _describe(spark: SparkSession, given: Namespace) -> DataFrame:
    """List a dataset's tables with their columns, types and row counts."""
    return describe_dataset(spark, given.dataset).orderBy(
        "table_name", "column_position"
    )


@_register_command("profile", "table")
def _profile(spark: SparkSession, given: Namespace) -> DataFrame:
    """Profile every column of a warehouse table."""
    return profile_columns(spark, {given.table: spark.table(given.table)})


@_register_command("query", "name", "data_dir")
def _query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a predefined query over a data folder."""
    return find_queries()[given.name](spark, given.data_dir)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    parser = ArgumentParser(prog="cabstand", description=__doc__)
    parser.add_argument(
        "--output",
        help="write a resulting table to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="how many rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    args = parser.parse_args(argv)
    if args.command == "query" and args.name not in find_queries():
        parser.error(
            f"there is no query {args.name!r}; the command 'queries' lists them"
        )
    return args


def run(spark: SparkSession, given: Namespace) -> None:
    handler, _ = _COMMANDS[given.command]
    result = handler(spark, given)
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif given.output:
        result.write.parquet(given.output)
    else:
        result.show(given.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    if args.command == "queries":
        for name, query in find_queries().items():
            print(f"{name:28} {_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cabstand").setLevel(logging.INFO)
    # Use the Hive metastore instead of the in-memory catalog so that tables persist after the command exits.
    with build_session(
        f"cabstand {args.command}", {"spark.sql.catalogImplementation": "hive"}
    ) as spark:
        run(spark, args)

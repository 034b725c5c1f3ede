"""Check that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from importlib.resources import files

import duckdb
import pytest

from cabstand.audits.inference import infer_schema_ddl
from cabstand.definitions import load_sql_definition
from cabstand.queries import find_queries
from tests.comparing import assert_matches_sql

QUERIES = {
    f"{query.__module__.split('.')[1]}/{name}": query
    for name, query in find_queries().items()
}
QUERY_NAMES_WITH_SQL = [
    name for name in QUERIES if files("cabstand").joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_sql_definition(name), data_dir
    )


def test_inferred_ddl_creates_tables_with_sampled_types(spark, data_dir):
    result_df = infer_schema_ddl(spark, data_dir)

    assert_matches_sql(
        result_df.drop("ddl"),
        load_sql_definition("audits/sampled_column_types"),
        data_dir,
    )
    for row in result_df.collect():
        with duckdb.connect() as connection:
            [(types,)] = (
                connection.execute(row.ddl)
                .sql("SELECT column_types FROM (SHOW ALL TABLES)")
                .fetchall()
            )
        assert ",".join(types) == row.column_types.replace("STRING", "VARCHAR")

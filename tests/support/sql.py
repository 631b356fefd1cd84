"""Helpers to run the library's reference SQL in DuckDB and compare Spark results against it."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixelloom.queries.registry import all_queries

QUERIES = all_queries()


def _find_sql_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


SQL_STATEMENTS = {
    name: _find_sql_statement(name) for name in QUERIES if _find_sql_statement(name)
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    sort_keys = [
        field.name for field in naive_fields if not pa.types.is_floating(field.type)
    ]
    return table.cast(pa.schema(naive_fields)).sort_by(
        [(name, "ascending") for name in sort_keys]
    )


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = _normalize_for_comparison(result.toArrow())
    expected = _normalize_for_comparison(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-11, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_matches_sql(spark, data_dir: str, name: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, SQL_STATEMENTS[name])
    )

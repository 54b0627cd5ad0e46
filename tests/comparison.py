"""Helpers for comparing a plan's result with its reference SQL statement."""

import glob
import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.plans import sql
from sunledger.plans.snapshot import TABLES, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the tables of a snapshot."""
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = table_path(data_dir, name)
            files = glob.glob(f"{path}/*.parquet") if os.path.isdir(path) else [path]
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet({files})")
        return db.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            mismatched_rows = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError("{}: {} != {}".format(field.name, *mismatched_rows))


def assert_matches_sql(result: DataFrame, plan_name: str, data_dir: str) -> None:
    assert_same_rows(
        result.toArrow(), run_sql(sql.build_statement(plan_name), data_dir)
    )

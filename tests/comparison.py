"""Comparing a query's result with its plain SQL statement."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert expected.num_rows, "An empty result would prove nothing."
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """The rows are the same in any order; floats may differ by rounding."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    inexact = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, (float, list))
    }

    def order(row: dict) -> list:
        names = sorted(row, key=inexact.__contains__)
        return [(0,) if row[name] is None else (1, row[name]) for name in names]

    for found, wanted in zip(sorted(actual, key=order), sorted(expected, key=order)):
        assert found.keys() == wanted.keys()
        assert found == wanted or all(
            _values_match(found[name], wanted[name]) for name in found
        ), f"{found} != {wanted}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def plain(kind: pa.DataType) -> str:
        return f"[{plain(kind.value_type)}]" if pa.types.is_list(kind) else str(kind)

    return [(field.name, plain(field.type)) for field in table.schema]

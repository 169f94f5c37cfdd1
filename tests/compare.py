"""Helpers for comparing results with each other and with the reference SQL statements, ignoring row order."""

import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from coverbook.statements import build_statement


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns))


def row_multiset(result: DataFrame | pa.Table) -> Counter:
    return Counter(collect_rows(result))


def as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    return dict(collect_rows(df.select(key_column, value_column)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, from the root operator down to the scans."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_sql(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_statement(name: str, input_dir: str) -> pa.Table:
    return run_sql(build_statement(name), input_dir)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]

    def mask_floats(row: tuple) -> tuple:
        return tuple(
            value is None if is_float else value
            for value, is_float in zip(row, float_mask)
        )

    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    actual_counts = Counter(map(mask_floats, actual_rows))
    expected_counts = Counter(map(mask_floats, expected_rows))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}, {len(missing)} missing: {missing[:3]}"
    if any(float_mask):
        for left, right in zip(
            *(
                sorted(rows, key=lambda row: repr(mask_floats(row)))
                for rows in (actual_rows, expected_rows)
            )
        ):
            assert all(
                a == b or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(left, right)
            ), (left, right)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "time" if pa.types.is_timestamp(field.type) else str(field.type))
        for field in table.schema
    ]

"""Compare Spark results with DuckDB's, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bitsieve.queries.statements import expand_fragments


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Expand the library's shared fragments in ``sql``, run it and return the rows as tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in run_sql(expand_fragments(sql), data_dir).columns
            )
        )
    )


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, comparing floating-point values with a tolerance."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row, expected_value in zip(actual.to_pylist(), expected[name].to_pylist()):
            assert _values_match(
                row[name], expected_value
            ), f"{name} should be {expected_value} in {row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected

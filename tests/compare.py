"""Helpers for order-independent table comparison and running DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from jobquarry.plans.sql import render_sql
from jobquarry.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def unit_vectors(data_dir: str) -> dict[tuple, np.ndarray]:
    """Return the nonzero TF-IDF vectors, L2-normalized and keyed by posting."""
    postings = run_sql(render_sql("dense_vectors"), data_dir)[1]
    return {row[:4]: np.array(row[-1]) / np.linalg.norm(row[-1]) for row in postings}


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        rows(table) if isinstance(table, DataFrame) else _sort_rows(table)
        for table in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(
            map(_values_match, a, b)
        ), f"{a!r:.600} != {b!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1e-9)
    return a == b

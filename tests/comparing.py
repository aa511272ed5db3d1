"""Compare results from Spark, DuckDB and plain Python as multisets of rows."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# JSON columns, compared ignoring key order and whitespace.
_JSON_COLUMNS = {"extra", "extra_json", "rental_uris"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Return rows as dictionaries with timezone-aware timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def to_sorted_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples of the given columns (all columns by default)."""
    rows = to_records(result.select(*columns) if columns else result)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual, expected = to_records(actual), to_records(expected)
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    sorted_results = [
        sorted(map(_normalize_row, records), key=_sort_key)
        for records in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_row(row: dict) -> tuple:
    """Normalize JSON and NaN values, and put floats last so rounding errors don't affect row order."""
    values = [
        _normalize_json(value) if name in _JSON_COLUMNS else value
        for name, value in row.items()
    ]
    values = [
        "NaN" if isinstance(value, float) and math.isnan(value) else value
        for value in values
    ]
    return tuple(sorted(values, key=lambda value: isinstance(value, float)))


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sort_key(row: tuple) -> list:
    return [
        (type(value).__name__, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted

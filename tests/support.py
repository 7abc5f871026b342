"""Test helpers for building input data and comparing results."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterflow.operators.readings import normalize
from meterflow.sources.literals import dataframe_from_arrow
from meterflow.sources.schemas import INPUT_SCHEMAS

START = datetime(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_number: float) -> datetime:
    """Return the timestamp for a day number, where day 1 is 2024-01-01."""
    return START + timedelta(days=day_number - 1)


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input's schema. Missing values are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each given input table, creating other missing tables as empty."""
    for name in INPUT_SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(
                make_input_table(name, tables.get(name, [])), path / ".incoming"
            )
            (path / ".incoming").rename(path / f"{uuid4().hex}.parquet")
    return str(data_dir)


def reading(asset_id, read_ts, meter, source_code="Bd", **overrides) -> dict:
    """Build a raw meter reading. ``alt_id`` defaults to ``asset_id``."""
    values = {
        "asset_id": asset_id,
        "alt_id": asset_id,
        "read_ts": read_ts,
        "meter": meter,
    }
    return (
        values
        | {"unit": "H", "source_code": source_code, "loaded_at": START}
        | overrides
    )


def add_row_numbers(rows: list[dict], column: str = "ingest_seq") -> list[dict]:
    """Add a 1-based sequence number to each row, in input order."""
    return [row | {column: row_number} for row_number, row in enumerate(rows, start=1)]


def make_readings_df(spark, rows: list[dict]):
    """Build a DataFrame of normalized readings, with ``ingest_seq`` in input order."""
    return normalize(
        dataframe_from_arrow(
            spark, make_input_table("meter_readings", add_row_numbers(rows))
        )
    )


def make_daily_readings(asset_id: str, meters: list) -> list[dict]:
    """Build one reading per day, starting on day 1."""
    return [
        reading(asset_id, day(day_number), meter)
        for day_number, meter in enumerate(meters, start=1)
    ]


def records(df, *sort_columns: str) -> list[dict]:
    """Collect a DataFrame as a list of dicts sorted by ``sort_columns``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def group_by_key(rows: list[dict], key: str) -> dict[object, list[dict]]:
    """Group rows by ``key``, preserving their order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return dict(groups)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for actual_row, expected_row in zip(
        *(table.sort_by(sort_keys).to_pylist() for table in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


@contextmanager
def started_together(request, run: Callable) -> Iterator[dict[str, Future]]:
    """Call ``run`` concurrently with the parameters of each selected test in a module.

    Small Spark jobs spend most of their time in query planning, so running them concurrently
    is much faster. Yields futures keyed by test node ID.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            item.nodeid: pool.submit(run, **item.callspec.params)
            for item in request.session.items
            if item.module is request.module
            and request.fixturename in item.fixturenames
        }
        pool.shutdown(cancel_futures=True)

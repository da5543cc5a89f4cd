"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sondeline import schemas
from sondeline.sources.dataset import TABLES

START_TIME = datetime(2025, 5, 14, 2)


def at(seconds: float) -> datetime:
    """Return the naive UTC timestamp ``seconds`` after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null; timestamps are UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of stored readings, defaulting to sequential ids, sensor 1 and status ``normal``."""
    defaults = {"sensor_id": 1, "status": "normal"}
    return table(
        spark,
        schemas.STORED_READING,
        [{"id": i, **defaults, **row} for i, row in enumerate(rows, 1)],
    )


def make_payload(seconds: float, sensor_id: int | None = 1, **fields) -> bytes:
    """Build a JSON-encoded device payload."""
    payload = {
        "timestamp": at(seconds).isoformat(timespec="microseconds"),
        "sensor_id": sensor_id,
        **fields,
    }
    return json.dumps(payload).encode()


def messages(spark: SparkSession, *payloads: bytes | None, first: int = 0) -> DataFrame:
    """Create a DataFrame of messages in one topic partition, one second apart, starting at offset ``first``."""
    return table(
        spark,
        schemas.MESSAGE,
        [(0, i, at(i), payload) for i, payload in enumerate(payloads, first)],
    )


def make_topic_row(offset: int, value: bytes | None) -> dict:
    """Build a topic table row whose broker time is ``offset`` seconds after ``START_TIME``."""
    return dict(zip(schemas.MESSAGE.names, (0, offset, at(offset), value)))


def write_data_folder(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write each table as Parquet with timezone-naive timestamps; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        arrow_schema = to_arrow_schema(schema, timestamp_utc=False)
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), arrow_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in ascending order, nulls first, with timestamps converted to naive UTC."""
    result = result.select(list(columns)) if columns else result
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = (
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in arrow_table.columns
    )
    return sorted(
        zip(*column_values), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_naive_utc(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value + math.pi * 1e-7, 5))
    return (0, 0) if value is None else (1, value)


def _row_sort_key(row: tuple) -> list[tuple]:
    return [_sort_key(None if isinstance(value, float) else value) for value in row] + [
        *map(_sort_key, row)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

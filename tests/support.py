"""Helpers for building small test tables and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keycadence import schemas
from keycadence.queries.sql import statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
    schemas.NESTED_LESSON["histogram"]: pa.list_(
        pa.struct(dict.fromkeys(schemas.HISTOGRAM_ENTRY, pa.int64()))
    ),
}

NOW = datetime(2024, 10, 1)


def format_stamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def make_arrow_table(
    schema: schemas.Schema, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from mappings or tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in schema.items()})
    )


def make_df(spark: SparkSession, schema: schemas.Schema, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_export_files(
    spark: SparkSession, *files: tuple[int, list | str | None]
) -> DataFrame:
    """Build `export_files` from (user ID, lessons or text) pairs in upload order. IDs start at 0."""
    rows = []
    for export_id, (user_id, body) in enumerate(files):
        text = json.dumps(body) if isinstance(body, list) else body
        rows.append((export_id, user_id, NOW + timedelta(hours=export_id), text))
    return make_df(spark, schemas.EXPORT_FILES, rows)


def stop(*_, **__) -> None:
    """Simulate a job being killed during the step that this stub replaces."""
    raise InterruptedError("stopped by the test")


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def snapshot_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Map each file to its modification time, so tests can assert that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with zeros so that any job that reads them fails."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


def _sort_key(row: Iterable) -> list:
    return [
        (value is None, str(value) if isinstance(value, list) else value)
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and rounding error in doubles."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    column_types = [
        [(field.name, field.type.id) for field in table.schema] for table in tables
    ]
    assert column_types[0] == column_types[1]
    assert tables[0].num_rows == tables[1].num_rows
    fields_doubles_last = sorted(
        tables[0].schema, key=lambda field: field.type == pa.float64()
    )
    columns = [field.name for field in fields_doubles_last]
    sorted_rows = (
        sorted(zip(*(t[name].to_pylist() for name in columns)), key=_sort_key)
        for t in tables
    )
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, query_name: str, folder: str) -> None:
    assert_same_rows(actual, run_sql(folder, statement(query_name)))

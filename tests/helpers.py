"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from linkrank.plans.skew import BROADCAST_BYTES_KEY, HOT_KEY_ROWS_KEY
from linkrank.sources.tables import SCHEMAS, get_table_path

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session that forces small inputs through the code paths for large, skewed data.

    The session time zone has a half-hour offset to expose code that confuses local time with UTC.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_KEY, "4")
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


def parametrize_crawls(query: Callable, *crawls: str) -> pytest.MarkDecorator:
    """Parametrize a test to receive the ``result`` of ``query`` for each named crawl fixture."""
    return pytest.mark.parametrize(
        ("query", "crawl"), [(query, crawl) for crawl in crawls]
    )


def make_arrow_table(rows: Iterable[Sequence[Any]], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, padding missing trailing values with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_edges_df(
    spark: SparkSession, edges: Iterable[Sequence[str | None]]
) -> DataFrame:
    return make_df(spark, edges, "src STRING, dst STRING")


def write_tables(output_dir: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write all crawl tables as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            get_table_path(str(output_dir), name),
        )
    return str(output_dir)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(
            get_table_path(data_dir, table_name), columns=list(columns) or None
        )
    )


def write_text_files(output_dir: Path, *contents: str) -> str:
    """Write each string in ``contents`` to its own text file."""
    output_dir.mkdir(exist_ok=True)
    for i, content in enumerate(contents):
        (output_dir / f"input-{i}.txt").write_bytes(content.encode())
    return str(output_dir)


def read_part_files(directory: Path | str) -> str:
    """Return the contents of a directory's part files, concatenated in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(directory).glob("part-*"))
    )


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_id(data: DataFrame | pa.Table, *columns: str) -> dict[str, Any]:
    """Map each ``id`` to its column value, or a tuple for multiple columns. IDs must be unique."""
    rows = collect_rows(data.select(["id", *columns]))
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def fetch_duckdb_rows(data_dir: str, statement: str) -> list[tuple]:
    return collect_rows(run_duckdb_query(data_dir, statement))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a 1e-9 relative tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(collect_rows(t), key=_row_sort_key) for t in (actual, expected))
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9, abs=0) if isinstance(value, float) else value
            for value in expected_row
        )


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [(v is None, v) for v in row if not isinstance(v, float)]
    return non_float_keys, [v for v in row if isinstance(v, float)]

"""Helpers for building small tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.plans import sql

TABLE_SCHEMAS = {
    "txn_messages": schemas.MESSAGES,
    "txn_records": schemas.RECORDS,
    "saved_totals": schemas.SAVED_TOTALS,
    "saved_offsets": schemas.SAVED_OFFSETS,
    "sink_lines": schemas.SINK_LINES,
}

# Columns computed by floating-point division. All other values, including monetary amounts, must match exactly.
_APPROX_COLUMNS = {"share", "baseline_mean", "score"}


class Record(NamedTuple):
    record_id: int
    arrival_ms: int
    txn_id: str | None = None
    user_id: str | None = "ann"
    category: str | None = "books"
    amount: float = 1.0
    event_time: int = 0


class Message(NamedTuple):
    msg_id: int
    partition_id: int
    arrival_ms: int
    msg_key: str | None
    payload: str | None


def make_message(
    msg_id: int,
    arrival_ms: int,
    user: str | None = "ann",
    partition_id: int = 0,
    **overrides,
) -> Message:
    """Build a valid message whose event time equals its arrival time, then apply ``overrides`` to the payload."""
    payload = {
        "txnId": f"t{msg_id}",
        "userId": user,
        "category": "books",
        "amount": 1.0,
        "eventTime": arrival_ms,
    }
    return Message(
        msg_id, partition_id, arrival_ms, user, json.dumps(payload | overrides)
    )


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str = schemas.RECORDS,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def read_records(data_dir: str) -> list[Record]:
    """Read the records from ``data_dir`` in arrival order."""
    columns = ", ".join(Record._fields)
    rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM txn_records ORDER BY arrival_ms, record_id")
        .fetchall()
    )
    return [Record(*row) for row in rows]


def list_visible_files(directory: Path) -> list[Path]:
    """List files recursively in sorted order, skipping hidden files and directories (``_`` or ``.`` prefix)."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return sorted(
        f
        for f in files
        if not any(
            part.startswith(("_", ".")) for part in f.relative_to(directory).parts
        )
    )


def read_text_lines(directory: Path) -> list[str]:
    return [
        line
        for file in list_visible_files(directory)
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    reference = connect_duckdb(data_dir).sql(sql.build_query(query_name))
    assert result.columns == reference.columns

    def normalize_rows(rows: list) -> Counter:
        approx_mask = [column in _APPROX_COLUMNS for column in result.columns]
        return Counter(
            tuple(
                round(value, 9) if is_approx else value
                for value, is_approx in zip(row, approx_mask)
            )
            for row in rows
        )

    actual = normalize_rows(result.collect())
    expected = normalize_rows(reference.fetchall())
    assert not (
        actual - expected or expected - actual
    ), f"extra: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"

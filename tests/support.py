"""Test data builders and assertion helpers."""

import json
import math
import os
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.plans.stores import Stores
from skytally.records.ledger import get_current_entries
from skytally.sources.snapshot import SNAPSHOT_TABLES

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with null."""
    rows = list(rows)
    assert not {name for row in rows for name in row} - set(schema.names)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema.toNullable())


def numbered(
    rows: Iterable[Mapping[str, Any]], column: str, **defaults: Any
) -> list[dict[str, Any]]:
    """Return the rows with a 1-based row number in ``column`` and missing fields filled from ``defaults``."""
    return [
        {column: row_number, **defaults, **row}
        for row_number, row in enumerate(rows, start=1)
    ]


def make_fact_row(
    name: str | None, timestamp: datetime | str | None, **values: Any
) -> dict[str, Any]:
    """Build a fact row, deriving ``job_id`` from the location name and timestamp."""
    timestamp = at(timestamp) if isinstance(timestamp, str) else timestamp
    job_id = f"{timestamp or datetime(2024, 1, 1):%Y%m%d_%H}_{name}"
    return {
        "job_id": job_id,
        "location_name": name,
        "api_timestamp": timestamp,
        **values,
    }


def facts(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    return make_df(spark, schemas.OBSERVATIONS, numbered(rows, "load_seq"))


def make_ledger_rows(*transitions: tuple) -> list[dict[str, Any]]:
    """Build ledger entries from ``(job_id, job_state)`` or ``(job_id, job_state, staged_seq)`` tuples."""
    rows = (
        dict(zip(("job_id", "job_state", "staged_seq"), transition))
        for transition in transitions
    )
    return numbered(
        rows, "entry_id", run_id="earlier", logged_at=at("2024-01-17 10:00")
    )


def make_export_rows(
    name: str,
    records: Sequence[Mapping[str, Any] | str],
    day: int = 16,
    file_size: int = 1,
) -> list[dict]:
    """Build the ``export_rows`` for one file. String records are used as is, without JSON encoding."""
    return numbered(
        (
            {"record_json": record if isinstance(record, str) else json.dumps(record)}
            for record in records
        ),
        "row_no",
        file_path=f"exports/year=2024/month=01/day={day:02d}/{name}.parquet",
        file_size=file_size,
        modified_at=at("2024-01-17 00:00"),
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[Sequence]:
    """Sort by non-float values first, so that rounding errors cannot change the order."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def _is_approx_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, in any order and within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows DuckDB returns for ``query`` on the snapshot."""
    with duckdb.connect() as conn:
        for name in SNAPSHOT_TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(query)
        expected_types = [
            _DUCKDB_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_rows(df, expected.fetchall())


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group ``(member, label)`` pairs by label and return the member sets."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> set[frozenset]:
    """Find connected components with a simple but slow reference algorithm."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def job_states(stores: Stores) -> dict[str, str]:
    return dict(
        collect_rows(get_current_entries(stores.ledger.read()), "job_id", "job_state")
    )


def get_job_histories(stores: Stores) -> dict[str, list[str]]:
    """Return each job's states in ledger order."""
    histories = defaultdict(list)
    for _, job_id, state in sorted(
        collect_rows(stores.ledger.read(), "entry_id", "job_id", "job_state")
    ):
        histories[job_id].append(state)
    return histories


def list_parquet_files(path: str | Path) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))

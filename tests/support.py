"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tickerstar.model import (
    HANDOFF_FILES,
    PAGES,
    PENDING_FACTS,
    PENDING_MEMBERS,
    STAGING,
    STAR_TABLES,
)

INPUT_TABLES = (
    PAGES,
    STAGING,
    HANDOFF_FILES,
    *STAR_TABLES,
    PENDING_FACTS,
    PENDING_MEMBERS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(ddl, rows):
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    fields = [field.split() for field in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_input_tables(data_dir, rows_by_table):
    """Write all input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table.ddl, rows_by_table.get(table, []))
        pq.write_table(arrow_table, f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def connect_duckdb(data_dir):
    connection = duckdb.connect(config={"threads": 2})
    for table in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def to_sorted_tuples(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and small floating-point differences."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows."""
    actual_schema = _get_schema_signature(actual)
    expected_schema = _get_schema_signature(expected)
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


def count_shuffled_rows(spark, job):
    """Run `job()` and return the total number of shuffle records written across its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        s
        for job_id in tracker.getJobIdsForGroup(job_group)
        for s in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def _get_schema_signature(table):
    return [(f.name, str(getattr(f.type, "value_type", f.type))) for f in table.schema]


def _sort_key(row):
    exact_values = [value for value in row if not isinstance(value, float)]
    float_keys = [(1, value) if isinstance(value, float) else (0, 0) for value in row]
    return repr(exact_values), float_keys


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

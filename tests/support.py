"""Test helpers for writing small source tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.jobs import JOBS
from orderlens.sources.schemas import SOURCE_SCHEMAS, to_ddl

Result = DataFrame | pa.Table | list


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table, matching tuples by position and dicts by name. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_source(path: Path, source: str, rows: Iterable[tuple | dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(to_ddl(SOURCE_SCHEMAS[source]), rows), path)


def write_source_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write every source table to ``data_dir`` and return its path. Omitted tables are empty."""
    for source in SOURCE_SCHEMAS:
        write_source(data_dir / f"{source}.parquet", source, tables.get(source, []))
    return str(data_dir)


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or None if it has no exact SQL equivalent."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), f"{job_name.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


def expected(job_name: str, data_dir: str) -> pa.Table:
    """Run a job's reference query against the tables in ``data_dir``."""
    return query(get_reference_sql(job_name), data_dir)


def query(sql: str, data_dir: str) -> pa.Table:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: old_value
        for name, old_value in original_settings.items()
        if old_value != settings[name]
    }
    for name in to_restore:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, old_value in to_restore.items():
            if old_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, old_value)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written while computing ``df``."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of rows that tasks read from files while ``action`` runs."""
    sc = spark.sparkContext._jsc.sc()
    sc.addJobTag(tag := uuid.uuid4().hex)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    tracked_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    ]
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        path_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path_pattern}')"
        )
    return connection


def assert_same_rows(actual_result: Result, expected_result: Result) -> None:
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    if not isinstance(actual_result, list) and not isinstance(expected_result, list):
        assert actual_result.schema.names == expected_result.schema.names
    actual_rows = collect_sorted_rows(actual_result)
    expected_rows = collect_sorted_rows(expected_result)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _rows_approx_equal(a, b)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {mismatches[:2]}"
    assert not mismatches, f"{len(mismatches)} rows differ: {mismatches[:2]}"


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error can't reorder distinct rows."""
    non_float_key = [
        (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
    ]
    return (
        non_float_key,
        [v is None for v in row],
        [round(v, 6) for v in row if isinstance(v, float)],
    )


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )

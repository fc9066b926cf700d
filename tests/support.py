"""Helpers to write tables, run the reference SQL for jobs, and compare results."""

import importlib
import importlib.util
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from servicebay.jobs import Job
from servicebay.session import settings
from servicebay.sources.schema import (
    ARCHIVE_TABLES,
    BUSINESS_TABLES,
    REQUEST_TABLES,
    TABLES,
)
from servicebay.sources.store import Store

LANDED_TABLES = [
    table.name for table in (*BUSINESS_TABLES, *REQUEST_TABLES, *ARCHIVE_TABLES)
]


def write_tables(folder: Path, **rows: list[dict]) -> Path:
    """Write all source tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in LANDED_TABLES:
        table = pa.Table.from_pylist(
            rows.get(name, []), to_arrow_schema(TABLES[name].schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def read_tables(folder: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in LANDED_TABLES
    }


def run_sql(folder: Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in LANDED_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def get_reference_sql(job: Job) -> str | None:
    """Return the constant named after the job in its sibling `sql` module, if there is one."""
    module = job.__module__.rpartition(".")[0] + ".sql"
    if not importlib.util.find_spec(module):
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits."""

    def to_hashable(value):
        if isinstance(value, dict):
            return to_hashable(list(value.values()))
        if isinstance(value, list | tuple):
            return tuple(map(to_hashable, value))
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(
        map(
            to_hashable,
            collect_records(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
        )
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert (list(unexpected.items())[:5], list(missing.items())[:5]) == ([], [])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def format_schema(table: pa.Table) -> str:
    """Format column names and types, omitting nullability as SQL results don't declare it."""
    return from_arrow_schema(table.schema).simpleString()


def assert_matches_sql(df: DataFrame, folder: Path, query: str) -> int:
    """Assert that the schema and rows match the query result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert format_schema(actual) == format_schema(expected)
    assert_same_rows(actual, expected)
    return actual.num_rows


@contextmanager
def stopping_at(
    table: str, *, commit: int = 1, published: bool = False
) -> Iterator[None]:
    """Simulate a crash at the wrapped job's nth commit to a table, after the files are written.

    If `published` is set, the commit takes effect just before the job fails.
    """
    original_publish = Store._publish
    table_commits = []

    def publish_with_failure(store: Store, entries: dict) -> None:
        table_changed = entries.get(table) != store._entries.get(table)
        table_commits.extend([table] * table_changed)
        should_fail = table_changed and len(table_commits) == commit
        if published or not should_fail:
            original_publish(store, entries)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(Store, "_publish", publish_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def snapshot_tables(store: Store, *tables: str) -> dict[str, Counter]:
    """Return the current on-disk rows of the given tables, or of all tables by default."""
    store = Store(store.spark, store.folder.path)
    return {name: to_multiset(store.read(name)) for name in tables or store.names()}


def rows_scanned(df: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows scanned after data skipping."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).longMetric("numOutputRows").value() for i in range(scans.size())
    )


def bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes that an action reads from files.

    Vectored reads are disabled because they would bypass the file system's counter.
    """

    def get_total_bytes_read() -> int:
        counters = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return counters.get("file").getLong("bytesRead")

    with settings(spark, {"parquet.hadoop.vectored.io.enabled": False}):
        before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - before


def get_table_files(store: Store, table: str) -> set[str]:
    return set(Store(store.spark, store.folder.path).read(table).inputFiles())

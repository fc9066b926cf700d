"""Test that every job with a reference SQL query returns the same result as that query.

Job plans must not contain Cartesian products, nested loop joins or Python UDFs.
"""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from servicebay.jobs import all_jobs
from tests.support import assert_matches_sql, get_executed_plan, get_reference_sql

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}

# The Spark session fixture and dataset fixture for each test case.
CASES = {
    "sample": ("spark", "medium"),
    "odd": ("spark_at_scale", "odd"),
    "empty": ("spark", "empty"),
}


def assert_scalable(df: DataFrame) -> DataFrame:
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|Python|Pandas", get_executed_plan(df)
    )
    return df


def compare(spark, folder, name: str) -> int:
    return assert_matches_sql(
        assert_scalable(JOBS[name](spark, folder)),
        folder,
        get_reference_sql(JOBS[name]),
    )


@pytest.fixture(scope="module")
def checked_writes():
    """Apply the scalability check to every table and intermediate result that a job writes."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable(writer._df)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


@pytest.fixture(scope="module")
def comparisons(request, checked_writes):
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    futures: dict[tuple[str, str], Future] = {}
    for case, name in ((params["case"], params["name"]) for params in selected_params):
        spark, folder = map(request.getfixturevalue, CASES[case])
        futures[case, name] = pool.submit(compare, spark, folder, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(comparisons, case, name):
    row_count = comparisons[case, name].result()
    assert row_count > 0 or case != "sample"

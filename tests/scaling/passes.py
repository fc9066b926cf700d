"""Helpers to capture and inspect the physical plans that a job executes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter

from tests.support import get_executed_plan


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the plan of each table and intermediate result written within the context."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each hash exchange in the plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)

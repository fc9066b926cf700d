"""Test password encryption in intermediate tables. All passwords are synthetic test data."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from servicebay import Store
from servicebay.plans.writes.inserts import onboard_employees
from servicebay.plans.writes.profiles import (
    update_customer_profiles,
    update_employee_profiles,
)
from servicebay.plans.writes.replay import replay_write_requests
from servicebay.sources.scratch import (
    AppendOnlyTable,
    materialize,
    scratch_path,
    scratch_scope,
)
from tests import garage as g
from tests.support import assert_same_rows, collect_records

NEW_PASSWORD = "made-up-anew"


def intermediate_rows(spark) -> str:
    files = Path(urlparse(scratch_path(spark)).path).parent.rglob("*.parquet")
    return str([pq.read_table(file).to_pylist() for file in files])


def test_passwords_are_encrypted_on_disk_and_round_trip(spark):
    schema = (
        "id int, `old.password` string, person struct<name string, password string>"
    )
    rows = [
        (1, g.PASSWORD, ("Ash", "made-up-größe")),
        (2, "", ("Kim", None)),
        (3, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    with scratch_scope(spark):
        for reloaded_df in (materialize(df), AppendOnlyTable(spark).add(df)):
            assert reloaded_df.schema == df.schema
            assert_same_rows(reloaded_df, rows)
        scratch_contents = intermediate_rows(spark)
    assert "Ash" in scratch_contents and "made-up" not in scratch_contents


@pytest.mark.parametrize(
    ("job", "table", "id"),
    [
        (onboard_employees, "employees", "100000003"),
        (update_employee_profiles, "employees", "100000002"),
        (update_customer_profiles, "customers", "1001"),
        (replay_write_requests, "customers", "1001"),
    ],
)
def test_new_password_is_plaintext_only_in_store(spark, tmp_path, job, table, id):
    requests = g.make_requests(
        ("add_employee", g.employee("100000003", password=NEW_PASSWORD)),
        ("update_employee", g.employee("100000002", password=NEW_PASSWORD)),
        ("update_customer", g.customer("1001", password=NEW_PASSWORD)),
    )
    store = Store(spark, tmp_path / "store")
    with scratch_scope(spark):
        job(spark, g.write_sample_tables(tmp_path, write_requests=requests), store)
        scratch_contents = intermediate_rows(spark)
    assert "Test Row" in scratch_contents and "made-up" not in scratch_contents
    assert {row["id"]: row["password"] for row in collect_records(store.read(table))}[
        id
    ] == NEW_PASSWORD

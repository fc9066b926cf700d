"""Test that a load selects accepted rows without an anti join against the rejected rows."""

from unittest import mock

from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.writes.loading import _load_table
from servicebay.sources.store import Store
from servicebay.sources.tables import open_tables
from tests import garage as g
from tests.support import assert_same_rows, get_executed_plan


def test_selects_accepted_rows_without_anti_join(spark, tmp_path):
    visits = [
        g.visit("H0001"),
        *[g.visit("H0002")] * 2,
        g.visit("H0003", plate="ZZZ-0000"),
    ]
    db = open_tables(
        spark, g.write_sample_tables(tmp_path, service_history=[*visits, g.visit(None)])
    )
    store = Store(spark, tmp_path / "store")
    with mock.patch.object(store, "commit", wraps=store.commit) as commit_spy:
        _load_table(ValidationRules(db), store, "first", False, "service_history")
    assert "LeftAnti" not in get_executed_plan(commit_spy.call_args.args[0].rows)
    assert_same_rows(
        store.read("service_history").select("id"), [("H0001",), ("H0002",)]
    )

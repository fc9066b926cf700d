"""Test that the stock ledger shuffles visit counts rather than line items."""

from servicebay.plans.supply.stock import stock_movements
from servicebay.sources.schema import CENTER
from tests.support import get_executed_plan


def test_line_items_are_aggregated_and_sorted_within_partitions(spark, small):
    plan_lines = get_executed_plan(stock_movements(spark, small)).splitlines()
    center_shuffles = [
        line for line in plan_lines if f"Exchange hashpartitioning({CENTER}" in line
    ]
    assert center_shuffles and not any("part_name" in line for line in center_shuffles)

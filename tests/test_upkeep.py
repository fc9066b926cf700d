"""Test stock, account and catalog updates against hand-computed results. All personal data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from servicebay import Store, open_tables
from servicebay.plans.fleet.accounts import merge_duplicate_customers
from servicebay.plans.fleet.refresh import refresh_daily_visits
from servicebay.plans.writes.accounts import register_customers
from servicebay.plans.writes.exchange import export_normalized, import_flat_tables
from servicebay.plans.writes.inserts import book_services
from servicebay.plans.writes.models import delete_models
from servicebay.plans.writes.orders import mark_delayed_orders
from servicebay.plans.writes.period import STAGES, close_period
from servicebay.plans.writes.prices import apply_price_list
from servicebay.plans.writes.receipts import post_stock_receipts
from servicebay.sources.normalized import COLUMN_ALIASES, normalize
from servicebay.sources.schema import MODEL_DELETES
from tests import garage as g
from tests.support import assert_same_rows, to_multiset, stopping_at

MARCH, APRIL = date(2016, 3, 1), date(2016, 4, 1)
OPEN_ORDER = {"actual_delivery_date": None, "order_status": "Pending"}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


def make_receipt_requests(orders: list[dict]) -> list[tuple]:
    return [
        ("receive_order", {"id": row["id"], "actual_delivery_date": APRIL})
        for row in orders
    ]


def test_stock_receipts_update_source_and_destination_unless_invalid(
    spark, tmp_path, store
):
    orders = [
        g.order("O0001", **OPEN_ORDER),
        g.order("O0002", **OPEN_ORDER, source_id="S0002", quantity=21),
        g.order("O0003", **OPEN_ORDER, part_name="Filter", source_id="S0002"),
        g.order("O0004", **OPEN_ORDER, part_name="Battery", quantity=2**31 - 1),
        g.order("O0005", **OPEN_ORDER, part_name="Wiper"),
        g.order("O0006"),
    ]
    stock = [g.stock("S0001"), g.stock("S0002"), g.stock("S0001", "P0003")]
    stock += [
        g.stock("S0002", "P0002", current_quantity=quantity) for quantity in (8, 9)
    ]
    requests = g.make_requests(*make_receipt_requests(orders))
    source = g.write_sample_tables(
        tmp_path, part_orders=orders, stock_levels=stock, write_requests=requests
    )
    with stopping_at("stock_levels"):
        post_stock_receipts(spark, source, store)
    assert "stock_levels" not in store
    post_stock_receipts(spark, source, store)
    assert_same_rows(
        post_stock_receipts(spark, source, store).drop("maker"),
        [
            ("S0001", "P0001", 26, 46, "updated"),
            ("S0002", "P0001", -21, -1, "negative_quantity"),
            ("S0001", "P0002", 5, 5, "inserted"),
            ("S0002", "P0002", -5, None, "duplicate_key"),
            ("S0001", "P0003", 2**31 - 1, 2**31 + 19, "bad_value"),
        ],
    )
    upserted_rows = [
        stock[0] | {"current_quantity": 46},
        ("S0001", "P0002", "Maker", None, 5, None, None),
    ]
    assert_same_rows(store.read("stock_levels"), [*upserted_rows, *stock[1:]])
    quarantined_df = store.read("quarantine/deliveries").select("id", "rule")
    assert_same_rows(quarantined_df, [("O0005", "unknown_part")])


def test_rejected_registration_does_not_reserve_id_or_email(spark, tmp_path, store):
    def make_profile(id, email, **overrides):
        return g.customer(
            "2000", email_address=f"{email}@mail.example", **overrides
        ) | {"id": id}

    cases = [
        (make_profile("2001", "a", service_center_id="D0001"), "unknown_center", False),
        (make_profile("2001", "a"), "accepted", True),
        (make_profile("2001", "b", service_center_id="D0001"), "duplicate_key", False),
        (make_profile("2002", "b", password="short"), "accepted", False),
        (make_profile("2003", "b"), "duplicate_email", False),
        (make_profile("2003", "c1001"), "duplicate_email", False),
        (make_profile("2003", "c"), "accepted", True),
        (make_profile("2003", "c", phone_number="none"), "phone_format", False),
        (make_profile(None, "d"), "null_key", False),
    ]
    profiles = [case[0] for case in cases] + [g.customer("1001")]
    requests = g.make_requests(*(("update_customer", row) for row in profiles))
    outcomes_df = register_customers(
        spark, g.write_sample_tables(tmp_path, write_requests=requests * 2), store
    )
    assert_same_rows(
        outcomes_df, [(n, row["id"], *rest) for n, (row, *rest) in enumerate(cases, 1)]
    )
    assert_same_rows(
        store.read("customers").where("id > '2000'").select("id", "password"),
        [("2001", g.PASSWORD), ("2002", None), ("2003", g.PASSWORD)],
    )


def test_customer_merge_fills_nulls_and_remaps_foreign_keys(spark, tmp_path, store):
    customers = [
        g.customer(
            "1000", name=None, address="", phone_number="555 010 1002", password=None
        ),
        g.customer(
            "1003", email_address="C1002@mail.example", phone_number="5550101001"
        ),
    ]
    visits = [g.visit("H0001", customer_id=id) for id in ("1002", "1002", "9999", None)]
    source = g.write_sample_tables(
        tmp_path, customers=customers, service_history=visits
    )
    assert_same_rows(
        merge_duplicate_customers(spark, source, store),
        [
            (
                "1000",
                "Customer 1001",
                "",
                "c1000@mail.example",
                "555 010 1002",
                "S0001",
                4,
                2,
                2,
            )
        ],
    )
    assert_same_rows(store.read("customers").select("password"), [(None,)])
    customer_ids_df = store.read("service_history").select("customer_id")
    assert to_multiset(customer_ids_df) == {("1000",): 2, ("9999",): 1, (None,): 1}


def test_maker_and_model_deletes_cascade_in_request_order(spark, tmp_path, store):
    cases = [
        (("delete_maker", "Old", "stray"), ("blocked", 1, 0, 0, 0)),
        (("delete_model", "Old", "Model"), ("accepted", 0, 1, 0, 0)),
        (("delete_maker", "Old", None), ("accepted", 0, 0, 0, 2)),
        (("delete_maker", "Old", None), ("unknown_key", 0, 0, 0, 0)),
        (("delete_model", "Maker", "Retired"), ("accepted", 0, 1, 1, 0)),
        (("delete_model", "Maker", "Retired"), ("unknown_key", 0, 0, 0, 0)),
        (("delete_model", "Maker", "Model"), ("blocked", 2, 0, 0, 0)),
        (("delete_model", "Maker", "Other"), ("unknown_key", 0, 0, 0, 0)),
        (("delete_maker", "Maker", None), ("blocked", 4, 0, 0, 0)),
        (("delete_model", "Idle", "Model"), ("accepted", 0, 1, 0, 0)),
        (("rename", "Idle", None), ("unknown_kind", 0, 0, 0, 0)),
    ]
    requests = [(request_id, *request) for request_id, (request, _) in enumerate(cases)]
    plans = [g.plan(["Change oil"], model="Retired"), None, g.plan(["Change oil"])]
    source = g.write_sample_tables(
        tmp_path,
        basic_services=[g.task("Change oil", 60, 1.0, "P0001", 4, model="Retired")],
        retired_services=[
            g.task("Crank", 6, 1.0, None, 1, maker=name) for name in ("Old", "Idle")
        ],
        service_types=[{"derived_type": "B", "maintenance_plans": plans}],
        stock_levels=[g.stock("S0001"), *[g.stock("S0001", maker="Old")] * 2],
        model_deletes=[dict(zip(MODEL_DELETES.columns, row)) for row in requests] * 2,
    )
    expected = [(*request, *result) for request, (_, result) in zip(requests, cases)]
    assert_same_rows(delete_models(spark, source, store), expected)
    assert_same_rows(store.read("basic_services"), g.TABLES["basic_services"])
    remaining_plans_df = (
        store.read("service_types")
        .where("derived_type = 'B'")
        .select("maintenance_plans")
    )
    assert_same_rows(remaining_plans_df, [(plans[1:],)])
    assert_same_rows(store.read("stock_levels"), [g.stock("S0001")])
    assert_same_rows(store.read("makers"), [("Maker",), ("Idle",)])


def test_price_list_updates_catalog_and_reports_charged_and_waived_deltas(
    spark, tmp_path, store
):
    source = g.write_sample_tables(
        tmp_path,
        part_catalog=[g.part("P0004", "Bulb", 1), g.part("P0005", "Fuse", 1)],
        service_history=[*[g.visit("H0001")] * 2, g.visit("H0002", APRIL)],
        warranty_history=[g.warranty(MARCH, APRIL)],
    )
    expected = [
        ("P0001", 10, 12, "accepted", 16, 0),
        ("P0002", 25, 20, "accepted", -5, -5),
        ("P0003", 100, -1, "negative_price", 0, 0),
        ("P0004", 1, 2**31, "bad_value", 0, 0),
        ("P0005", 1, 2, "duplicate_key", 0, 0),
        ("P0005", 1, 3, "duplicate_key", 0, 0),
        ("P0009", None, 1, "unknown_id", 0, 0),
    ]
    prices_df = spark.createDataFrame(
        [row[:3:2] for row in expected], ["part_id", "listed_price"]
    )
    assert_same_rows(apply_price_list(spark, source, store, prices=prices_df), expected)
    assert_same_rows(
        store.read("part_catalog").select("price"), zip([12, 20, 100, 1, 1])
    )


def test_flat_table_import_keeps_one_rate_and_plan_per_key(spark, tmp_path, store):
    plans = [
        g.plan(["Wash", None], model=None),
        g.plan(["Wash"], model=None, mileage_threshold=9),
    ]
    service_types = [
        {"derived_type": "B", "maintenance_plans": [*plans, None], "repair_tasks": []}
    ]
    source = g.write_sample_tables(
        tmp_path, service_types=service_types, part_orders=[g.order("O0001")] * 2
    )
    alias_by_column = {column: alias for alias, column in COLUMN_ALIASES.items()}
    for name, df in normalize(open_tables(spark, source)).items():
        pq.write_table(
            df.withColumnsRenamed(alias_by_column).toArrow(),
            tmp_path / f"{name}.parquet",
        )

    column_stats = {
        row[:2]: row[2:]
        for row in to_multiset(import_flat_tables(spark, tmp_path, store))
    }
    assert column_stats["basic_services", "labor_rate"] == (3, 0, 1)
    assert column_stats["service_types", "maintenance_plans"] == (4, 2, 5)
    assert column_stats["sites", "address"] == (3, 1, 1)
    assert column_stats["notice_history", "id"] == (0, 0, 0)
    assert_same_rows(store.read("part_orders"), [g.order("O0001")] * 2)
    merged_plan = g.plan([None, "Wash", "Wash"], model=None, mileage_threshold=9)
    stored_df = store.read("service_types").where("derived_type = 'B'")
    assert_same_rows(stored_df, [("B", None, None, None, [], [merged_plan])])


def test_export_summary_includes_empty_tables(spark, tmp_path):
    summary = to_multiset(export_normalized(spark, g.write_sample_tables(tmp_path)))
    assert len(summary) == 28 and {("orders", 0, 0), ("labor_charges", 2, 1)} < set(
        summary
    )


def test_overdue_order_without_id_is_reported_as_null_key(spark, tmp_path):
    source = g.write_sample_tables(
        tmp_path, part_orders=[g.order(id, **OPEN_ORDER) for id in ("O0001", None)]
    )
    outcomes_df = mark_delayed_orders(spark, source, as_of=APRIL)
    assert_same_rows(outcomes_df, [("O0001", "accepted"), (None, "null_key")])


def test_daily_visits_include_bookings_committed_since_last_refresh(
    spark, tmp_path, store
):
    history = [g.visit("H0001")]
    source = g.write_sample_tables(tmp_path, service_history=history)
    refresh_daily_visits(spark, source, store)
    requests = [
        ("book_visit", g.visit(id, day))
        for id, day in [("H0002", MARCH), ("H0001", APRIL)]
    ]
    g.write_sample_tables(
        tmp_path, service_history=history, write_requests=g.make_requests(*requests)
    )
    book_services(spark, source, source)
    requests.append(("book_visit", g.visit("H0003", APRIL)))
    g.write_sample_tables(
        tmp_path, service_history=history, write_requests=g.make_requests(*requests)
    )

    expected = [
        ("S0001", MARCH, 1, 1, 2, "updated"),
        ("S0001", APRIL, 0, 1, 1, "inserted"),
    ]
    assert_same_rows(refresh_daily_visits(spark, source, store), expected)
    assert_same_rows(refresh_daily_visits(spark, source), expected)
    rerun_df = refresh_daily_visits(spark, source, store).select(
        "added_count", "visit_count"
    )
    assert_same_rows(rerun_df, [(0, 2), (0, 1)])


def test_close_period_is_idempotent_across_restarts(spark, tmp_path, store):
    order = g.order("O0001", **OPEN_ORDER)
    requests = [
        ("book_visit", g.visit("H0001", APRIL)),
        ("place_order", order),
        *make_receipt_requests([order]),
    ]
    stock = [g.stock(center, current_quantity=7) for center in ("S0001", "S0002")]
    source = g.write_sample_tables(
        tmp_path, stock_levels=stock, write_requests=g.make_requests(*requests)
    )
    for stage in STAGES:
        with stopping_at(stage.summary_table):
            close_period(spark, source, store)
    assert_same_rows(
        close_period(spark, source, store),
        [
            ("book_services", "S0001", 1),
            ("merge_part_orders", "S0001", 1),
            ("post_stock_receipts", "S0001", 1),
            ("issue_warranties", None, 1),
            ("refresh_latest_service", None, 1),
            ("late_delivery_notices", "S0001", 1),
            ("reorder_list", "S0002", 1),
        ],
    )
    assert_same_rows(
        store.read("stock_levels"), [g.stock("S0001", current_quantity=12), stock[1]]
    )
    for table in (
        "service_history",
        "warranty_history",
        "notifications",
        "reorder_proposals",
    ):
        assert store.read(table).count() == 1


def test_each_period_reports_only_its_own_requests(spark, tmp_path, store):
    def write_period_source(name: str, *requests: tuple, first_id: int = 1):
        return g.write_sample_tables(
            tmp_path / name,
            write_requests=g.make_requests(*requests, first_id=first_id),
        )

    def run_period_close(source) -> list[tuple]:
        ingestion_summary_df = close_period(spark, source, store).where(
            "stage RLIKE '^(book|merge|post)_'"
        )
        return sorted(map(tuple, ingestion_summary_df.collect()))

    early_order = g.order("O0001", **OPEN_ORDER)
    late_order = g.order("O0002", destination_id="S0002", **OPEN_ORDER)
    first_requests = [
        ("book_visit", g.visit("H0001")),
        ("place_order", early_order),
        ("place_order", late_order),
    ]
    first_requests += make_receipt_requests([early_order])
    assert run_period_close(write_period_source("first", *first_requests)) == [
        ("book_services", "S0001", 1),
        ("merge_part_orders", "S0001", 1),
        ("merge_part_orders", "S0002", 1),
        ("post_stock_receipts", "S0001", 1),
    ]

    # The first period's requests are redelivered in the second period's input.
    booking = ("book_visit", g.visit("H0002", APRIL, service_center_id="S0002"))
    second_source = write_period_source(
        "second", *first_requests, booking, *make_receipt_requests([late_order])
    )
    with stopping_at("period/post_stock_receipts"):
        run_period_close(second_source)
    stages = ("book_services", "merge_part_orders", "post_stock_receipts")
    assert run_period_close(second_source) == [(stage, "S0002", 1) for stage in stages]

    assert (
        run_period_close(
            write_period_source("third", ("add_notice", {"id": "N0009"}), first_id=100)
        )
        == []
    )
    stock_df = store.read("stock_levels").select("site_id", "current_quantity")
    assert_same_rows(stock_df, [("S0001", 5), ("S0002", 5)])

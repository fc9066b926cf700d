"""Tests that parallel replay produces the same final state as applying requests sequentially."""

import random

from servicebay import Store, Tables, open_tables
from servicebay.plans.writes.replay import replay_write_requests
from tests import garage as g
from tests.sequential import ReferenceDatabase
from tests.support import assert_same_rows, read_tables


def assert_matches_sequential_replay(spark, source, store_path) -> list[str]:
    expected = ReferenceDatabase(read_tables(source))
    store = Store(spark, store_path)
    assert_same_rows(replay_write_requests(spark, source, store), expected.outcomes)
    actual_tables = Tables.in_store(store, open_tables(spark, source))
    for table, rows in expected.tables.items():
        assert_same_rows(actual_tables[table], rows)
    return [outcome for *_, outcome in expected.outcomes]


def test_sample_requests(spark, small, tmp_path):
    assert_matches_sequential_replay(spark, small, tmp_path)


def test_edge_case_requests_on_large_table_code_paths(spark_at_scale, odd, tmp_path):
    assert_matches_sequential_replay(spark_at_scale, odd, tmp_path)


def test_each_request_sees_earlier_writes(spark, tmp_path):
    scenario = [
        ("book_visit", g.visit("H0001", mechanic_name="Kit"), "unknown_mechanic"),
        ("add_employee", g.employee("200000001", "Kit", "Manager"), "second_manager"),
        ("delete_employee", "100000001", "accepted"),
        ("add_employee", g.employee("100000001", "Kit", "Manager"), "accepted"),
        ("book_visit", g.visit("H0001", mechanic_name="Kit"), "accepted"),
        ("update_employee", g.employee("100000001", "Kitty"), "accepted"),
        ("book_visit", g.visit("H0002", mechanic_name="Kit"), "unknown_mechanic"),
        ("delete_vehicle", g.CAR, "still_referenced"),
        ("delete_vehicle", g.VAN, "accepted"),
        ("book_visit", g.visit("H0002", plate=g.VAN), "unknown_vehicle"),
        ("update_customer", g.customer("1002") | {"id": "1001"}, "duplicate_email"),
        ("delete_customer", "1002", "accepted"),
        ("update_customer", g.customer("1002") | {"id": "1001"}, "accepted"),
        ("receive_order", g.order("O0001"), "unknown_order"),
        ("place_order", g.order("O0001"), "accepted"),
        ("receive_order", g.order("O0001"), "accepted"),
        ("delete_spare", "P0001", "still_referenced"),
        ("delete_task", "Change oil", "accepted"),
        ("delete_spare", "P0001", "accepted"),
        ("place_order", g.order("O0002"), "unknown_part"),
    ]
    source = g.write_sample_tables(
        tmp_path, write_requests=g.make_requests(*(step[:2] for step in scenario))
    )
    outcomes = assert_matches_sequential_replay(spark, source, tmp_path / "store")
    assert outcomes == [outcome for *_, outcome in scenario]


def test_random_requests_with_high_row_contention(spark, tmp_path):
    choice = random.Random(3).choice
    employee_ids = [f"10000000{n}" for n in range(1, 7)]
    names = ["Ash", "Kit", "Lou"]
    customer_ids = [f"100{n}" for n in range(1, 8)]
    center_ids = ["S0001", "S0002"]
    plates = [f"CAR-100{n}" for n in range(7)]

    def generate_request() -> tuple[str, dict | str]:
        center_field = {"service_center_id": choice(center_ids)}
        employee = g.employee(
            choice(employee_ids),
            choice(names),
            choice(["Manager", "Mechanics"]),
            **center_field,
        )
        visit_fields = {
            "customer_id": choice(customer_ids),
            "mechanic_name": choice(names),
        } | center_field
        return choice(
            [
                ("add_employee", employee),
                ("update_employee", employee),
                ("delete_employee", choice(employee_ids)),
                (
                    "update_customer",
                    g.customer(f"100{choice(range(10))}")
                    | {"id": choice(customer_ids)},
                ),
                (
                    "book_visit",
                    g.visit(
                        f"H{choice(range(30)):04}", plate=choice(plates), **visit_fields
                    ),
                ),
                choice(
                    [
                        ("delete_vehicle", choice(plates)),
                        ("delete_customer", choice(customer_ids)),
                        ("delete_site", choice(center_ids)),
                    ]
                ),
            ]
        )

    source = g.write_sample_tables(
        tmp_path,
        customers=[g.customer(id) for id in customer_ids[2:]],
        vehicles=[g.vehicle(plate, choice(customer_ids)) for plate in plates],
        write_requests=g.make_requests(*(generate_request() for _ in range(200))),
    )
    assert (
        len(set(assert_matches_sequential_replay(spark, source, tmp_path / "store")))
        >= 7
    )

"""Replay write requests of all kinds in strict order without a sequential loop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from servicebay.functions.patterns import STAFF_DOMAIN
from servicebay.operators.changes import assign, latest_per_key
from servicebay.operators.joins import union_all
from servicebay.operators.serial import find_first_failures
from servicebay.parallel import run_in_parallel
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.writes.deletes import (
    PARENT_BY_DELETE_KIND,
    get_tables_after_deletes,
    extract_delete_requests,
)
from servicebay.plans.writes.facts import ConstraintFacts
from servicebay.plans.writes.inserts import build_insert_rows, nullify_invalid_passwords
from servicebay.plans.writes.journal import RequestJournal, extend, rewrite
from servicebay.plans.writes.orders import apply_receipts
from servicebay.sources.requests import PAYLOADS
from servicebay.sources.schema import TABLES
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Store, Write
from servicebay.sources.tables import Source, open_for_writing


def replay_write_requests(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    staff_domain: str = STAFF_DOMAIN
) -> DataFrame:
    """Apply all requests by ascending `request_id`, and return the outcome of each.

    The single-kind jobs validate a batch against the initial table state. Here, each request sees
    the effects of earlier ones: a booking may reference a newly hired mechanic, an email address
    can be reused once its owner has changed it, and a new visit blocks deleting its vehicle.
    Requests are accepted or rejected individually, regardless of their statement. All tables are
    updated in one commit.
    """
    db, store = open_for_writing(spark, source, store)
    journal = RequestJournal(store, "replay")
    requests = journal.unseen(db["write_requests"])
    if requests is not None:
        decoded = [
            extract_delete_requests(requests),
            *(build_insert_rows(requests, kind) for kind in PAYLOADS),
        ]
        deletes, *payload_dfs = run_in_parallel(spark, materialize, decoded)
        writes_by_kind = dict(zip(PAYLOADS, payload_dfs))
        rules = ValidationRules(db, staff_domain=staff_domain, arrival="request_id")
        facts = ConstraintFacts(rules, writes_by_kind, deletes)
        violations = find_first_failures(
            facts.conditions(), facts.effects(), facts.state()
        )
        net_writes = _build_net_writes(
            rules, store, writes_by_kind, deletes, violations
        )

        unknown_kind = when(
            ~col("kind").isin(*PAYLOADS, *PARENT_BY_DELETE_KIND), "unknown_kind"
        )
        validated = (
            requests.select("request_id", "kind", "row_id")
            .distinct()
            .join(violations, "request_id", "left")
            .withColumn("rule", coalesce("rule", unknown_kind))
        )
        store.commit(*net_writes, *journal.record(validated))
    return journal.outcomes.select("request_id", "kind", "row_id", "outcome")


def _build_net_writes(
    rules: ValidationRules,
    store: Store,
    writes_by_kind: dict[str, DataFrame],
    deletes: DataFrame,
    violations: DataFrame,
) -> list[Write]:
    """Build writes for the net effect of accepted requests. Visits and notices are append-only."""
    accepted = {
        kind: df.join(violations, "request_id", "left_anti")
        for kind, df in writes_by_kind.items()
    }
    deletes = deletes.join(violations, "request_id", "left_anti")

    def get_latest_per_id(requests: DataFrame) -> DataFrame:
        return latest_per_key(requests, ["id"], "request_id")

    # Only employee ids can be reused after a delete, which supersedes earlier requests for that id.
    employee_deletes = (
        deletes.where(col("kind") == "delete_employee")
        .groupBy(col("row_id").alias("id"))
        .agg(F.max("request_id").alias("dismissed"))
    )
    is_effective = isnull("dismissed") | (col("request_id") > col("dismissed"))
    employee_inserts, employee_updates = (
        get_latest_per_id(accepted[kind])
        .join(employee_deletes, "id", "left")
        .where(is_effective)
        for kind in ("add_employee", "update_employee")
    )
    employee_inserts = nullify_invalid_passwords(
        employee_inserts, rules.passwords("employees")
    )

    db = rules.db
    tables = get_tables_after_deletes(rules.db, deletes)
    db_after_deletes = db.replacing(**tables)
    employees = union_all(
        [
            db_after_deletes["employees"],
            employee_inserts.select(TABLES["employees"].columns),
        ]
    )
    orders = union_all([db["part_orders"], accepted["place_order"]])
    tables["employees"] = assign(employees, employee_updates, ["id"])
    tables["customers"] = assign(
        db_after_deletes["customers"],
        get_latest_per_id(accepted["update_customer"]),
        ["id"],
    )
    tables["part_orders"] = apply_receipts(
        orders, get_latest_per_id(accepted["receive_order"])
    )
    return [
        *map(rewrite, tables, tables.values()),
        *extend(db, store, "service_history", accepted["book_visit"]),
        *extend(db, store, "notifications", accepted["add_notice"]),
    ]

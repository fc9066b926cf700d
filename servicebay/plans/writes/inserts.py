"""Insert new visits, orders, employees and notices: append valid rows and quarantine the rest.

References are looked up in the store, or in the source for tables that aren't in the store yet.
Each job returns the outcome of every request of its kind recorded in the store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from servicebay.functions.logic import any_of, is_true
from servicebay.functions.patterns import STAFF_DOMAIN
from servicebay.operators.joins import look_up_salted, with_membership
from servicebay.operators.rules import Check, Rule, validate_rows
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.writes.journal import RequestJournal, extend, filter_valid_rows
from servicebay.sources.key_filters import read_pruned_by_keys
from servicebay.sources.requests import parse_requests
from servicebay.sources.schema import CENTER, PENDING
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Store, open_store
from servicebay.sources.tables import Source, Tables, open_for_writing, open_tables

TARGET_TABLES = {
    "add_employee": "employees",
    "book_visit": "service_history",
    "place_order": "part_orders",
    "add_notice": "notifications",
}

# Output columns for each request kind, following `request_id` and `id`.
REPORT_COLUMNS = {
    "add_employee": ("outcome", "credential_stored"),
    "book_visit": ("service_date", "starting_time", "outcome"),
    "place_order": (
        "order_placement_date",
        "expected_delivery_date",
        "quantity",
        "outcome",
    ),
    "add_notice": (CENTER, "starting_date", "outcome"),
}


def book_services(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Append the valid bookings to `service_history`, with no schedule conflict or stock check."""
    return _run_insert_job(spark, source, store, "book_visit")


def place_part_orders(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Append the valid orders to `part_orders`, as pending. Stock doesn't change."""
    return _run_insert_job(spark, source, store, "place_order")


def post_notices(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Append the valid notices to `notifications`."""
    return _run_insert_job(spark, source, store, "add_notice")


def onboard_employees(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    staff_domain: str = STAFF_DOMAIN
) -> DataFrame:
    """Append the valid hires to `employees`, with at most one manager and receptionist per center.

    An invalid password doesn't reject a hire; the account is created without credentials.
    """
    return _run_insert_job(
        spark, source, store, "add_employee", staff_domain=staff_domain
    )


def atomic_append(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Append each booking statement atomically, and return the outcome of each statement.

    The outcome is 'bad_row' if any of its requests fails validation within that statement alone,
    and 'conflict' if it shares an id with an earlier statement that has no invalid requests.
    """
    db, store = open_for_writing(spark, source, store)
    journal = RequestJournal(store, "booking_statements")
    requests = journal.unseen(parse_requests(db["write_requests"], "book_visit"))
    if requests is not None:
        rules = ValidationRules(db, arrival="request_id").service_history(
            within=["statement_id"]
        )
        validated = _apply_statement_atomicity(
            validate_rows(requests, [readable(), *rules])
        )
        store.commit(
            *extend(db, store, "service_history", filter_valid_rows(validated)),
            *journal.record(validated)
        )
    return journal.outcomes.groupBy("statement_id").agg(
        count("*").alias("row_count"),
        count_if("is_bad").alias("bad_rows"),
        F.min(when(col("is_bad"), col("request_id"))).alias("first_bad_request"),
        F.min("outcome").alias("outcome"),
    )


def process_insert_requests(
    db: Tables, store: Store, kind: str, write_requests: DataFrame, **policy: object
) -> None:
    """Validate unprocessed requests of `kind`, and commit the valid rows and outcomes together."""
    db = Tables.in_store(store, db)
    journal = RequestJournal(store, kind)
    requests = journal.unseen(build_insert_rows(write_requests, kind))
    if requests is None:
        return
    ruleset = ValidationRules(
        _filter_to_conflict_candidates(db, store, kind, requests),
        arrival="request_id",
        **policy
    )
    validated = validate_rows(requests, get_insert_rules(ruleset, kind))
    if kind == "add_employee":
        validated = nullify_invalid_passwords(
            validated, ruleset.passwords("employees")
        ).withColumn("credential_stored", isnull("rule") & isnotnull("password"))
    store.commit(
        *extend(db, store, TARGET_TABLES[kind], filter_valid_rows(validated)),
        *journal.record(validated)
    )


def get_request_outcomes(store: Store, kind: str) -> DataFrame:
    return RequestJournal(store, kind).outcomes.select(
        "request_id", "id", *REPORT_COLUMNS[kind]
    )


def build_insert_rows(write_requests: DataFrame, kind: str) -> DataFrame:
    """Parse the requests of `kind` into rows with all columns of the target table."""
    requests = parse_requests(write_requests, kind)
    if kind != "place_order":
        return requests
    return requests.withColumns(
        {"order_status": lit(PENDING), "actual_delivery_date": lit(None).cast("date")}
    )


def get_insert_rules(ruleset: ValidationRules, kind: str) -> list[Rule]:
    return [readable(), *ruleset.for_table(TARGET_TABLES[kind])]


def readable() -> Check:
    """Return the check that every user-entered value in a request can be parsed."""
    return Check(
        "bad_value", ["unreadable"], col("unreadable") != "", "cannot be converted"
    )


def nullify_invalid_passwords(accounts: DataFrame, rules: list[Check]) -> DataFrame:
    is_invalid = is_true(any_of(rule.condition for rule in rules))
    return accounts.withColumn("password", when(~is_invalid, col("password")))


def _filter_to_conflict_candidates(
    db: Tables, store: Store, kind: str, requests: DataFrame
) -> Tables:
    """Prune the target table by requested id, except for hires, which can also conflict on role."""
    target = TARGET_TABLES[kind]
    if target not in store or kind == "add_employee":
        return db
    return db.replacing(
        **{target: read_pruned_by_keys(store, target, requests.select("id"))}
    )


def _run_insert_job(
    spark: SparkSession, source: Source, store: Location, kind: str, **policy: object
) -> DataFrame:
    db = open_tables(spark, source)
    store = open_store(spark, store)
    process_insert_requests(db, store, kind, db["write_requests"], **policy)
    return get_request_outcomes(store, kind)


def _apply_statement_atomicity(validated: DataFrame) -> DataFrame:
    """Set each request's `rule` to its statement's result; `is_bad` flags the invalid requests."""
    validated = materialize(validated.withColumn("is_bad", isnotnull("rule")))
    invalid_statements = validated.where("is_bad").select("statement_id")
    validated = with_membership(
        validated, invalid_statements, "_spoiled", usually=False
    )

    requested_ids = validated.where(~col("_spoiled")).select("id", "statement_id")
    first_statement_by_id = requested_ids.groupBy("id").agg(
        F.min("statement_id").alias("first")
    )
    is_conflict = col("statement_id") > col("first")
    conflicts = look_up_salted(requested_ids, first_statement_by_id, "id").where(
        is_conflict
    )
    validated = with_membership(
        validated, conflicts.select("statement_id"), "_too_late", usually=False
    )

    statement_rule = when(col("_spoiled"), "bad_row").when(col("_too_late"), "conflict")
    row_message = concat("rule", lit(": "), "message")
    validated = validated.withColumns({"rule": statement_rule, "message": row_message})
    return materialize(validated.drop("_spoiled", "_too_late"))

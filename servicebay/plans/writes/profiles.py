"""Update employee and customer profiles: name, address, email, phone and password."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from servicebay.functions.logic import is_true
from servicebay.functions.patterns import STAFF_DOMAIN
from servicebay.operators.changes import latest_per_key
from servicebay.operators.joins import look_up_salted, shared, union_all
from servicebay.operators.ordered import running_max, total, with_preceding_aggregates
from servicebay.operators.rules import Check, Rule, validate_rows
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.writes.journal import (
    RequestJournal,
    filter_valid_rows,
    build_keyed_update,
)
from servicebay.sources.requests import PROFILE_COLUMNS, parse_requests
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Replace, open_store
from servicebay.sources.tables import Source, Tables, open_for_writing, open_tables

PROFILE_HISTORY = "customer_profile_history"


def update_employee_profiles(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    staff_domain: str = STAFF_DOMAIN
) -> DataFrame:
    """Apply the latest valid profile update for each employee and return all employees."""

    def validate_requests(db: Tables, requests: DataFrame) -> DataFrame:
        validation_rules = ValidationRules(db, staff_domain=staff_domain)
        rules = [
            *validation_rules.employee_profile(),
            *validation_rules.passwords("employees"),
        ]
        return _validate_updated_rows(requests, db["employees"], rules)

    return _apply_profile_updates(
        spark, source, store, "update_employee", "employees", validate_requests
    )


def update_customer_profiles(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Apply the latest valid profile update for each customer and return all customers.

    An email is rejected if another customer had it before the batch or requested it first.
    """
    return _apply_profile_updates(
        spark,
        source,
        store,
        "update_customer",
        "customers",
        _validate_customer_requests,
    )


def customer_profile_history(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Write an SCD Type 2 customer profile history, with each version's start and end request ids.

    Version 1 is the source row. A valid request creates a new version if it changes any field other
    than the password, which is never stored in the history.
    """
    db = open_tables(spark, source)
    store = open_store(spark, store)
    requests = parse_requests(db["write_requests"], "update_customer")
    updates = filter_valid_rows(_validate_customer_requests(db, requests)).select(
        "id", "request_id", *PROFILE_COLUMNS
    )
    originals = db["customers"].select("id", *PROFILE_COLUMNS)

    profile = struct(*PROFILE_COLUMNS)
    last_update = running_max(struct("request_id", profile.alias("profile")))
    updates = look_up_salted(
        updates, originals.select("id", profile.alias("original")), "id"
    )
    updates = with_preceding_aggregates(
        updates, ["id"], ["request_id"], previous=last_update
    )
    changes = updates.where(profile != coalesce("previous.profile", "original"))
    changes = materialize(changes.drop("previous", "original"))
    changes = with_preceding_aggregates(
        changes, ["id"], ["request_id"], earlier=total(lit(1))
    )
    changes = shared(changes.withColumn("version", (col("earlier") + 2).cast("int")))

    closed_versions = changes.select(
        "id",
        (col("version") - 1).alias("version"),
        col("request_id").alias("to_request_id"),
    )
    history = (
        union_all([originals.withColumn("version", lit(1)), changes])
        .join(closed_versions, ["id", "version"], "left")
        .select(
            col("id").alias("customer_id"),
            "version",
            *PROFILE_COLUMNS,
            col("request_id").alias("from_request_id"),
            "to_request_id",
            isnull("to_request_id").alias("is_current"),
        )
    )
    store.commit(Replace(PROFILE_HISTORY, history, ["customer_id", "version"]))
    return store.read(PROFILE_HISTORY)


def _apply_profile_updates(
    spark: SparkSession,
    source: Source,
    store: Location,
    kind: str,
    table: str,
    validate_requests: Callable[[Tables, DataFrame], DataFrame],
) -> DataFrame:
    db, store = open_for_writing(spark, source, store)
    journal = RequestJournal(store, kind)
    requests = journal.unseen(parse_requests(db["write_requests"], kind))
    if requests is not None:
        validated = validate_requests(db, requests)
        store.commit(
            build_keyed_update(db, store, table, journal.newest(validated)),
            *journal.record(validated),
        )
    applied = journal.accepted.select("id", "request_id", "password_changed")
    return (
        store.read(table)
        .join(latest_per_key(applied, ["id"], "request_id"), "id", "left")
        .select(
            "id",
            *PROFILE_COLUMNS,
            col("request_id").alias("applied_request_id"),
            is_true("password_changed").alias("password_changed"),
        )
    )


def _validate_updated_rows(
    requests: DataFrame, current_rows: DataFrame, rules: list[Rule]
) -> DataFrame:
    """Validate the row that would result from applying each request."""
    base_rows = current_rows.drop(*PROFILE_COLUMNS).withColumnRenamed(
        "password", "old_password"
    )
    updated_rows = look_up_salted(
        requests, base_rows.withColumn("exists", lit(True)), "id", "left"
    )
    id_exists_check = Check("unknown_id", ["id"], isnull("exists"), "no such person")
    password_changed = ~col("password").eqNullSafe(col("old_password"))
    return materialize(
        validate_rows(updated_rows, [id_exists_check, *rules]).select(
            *requests.columns,
            password_changed.alias("password_changed"),
            "rule",
            "message",
        )
    )


def _validate_customer_requests(db: Tables, requests: DataFrame) -> DataFrame:
    validation_rules = ValidationRules(db)
    rules = [
        *validation_rules.customer_profile(),
        *validation_rules.passwords("customers"),
    ]
    validated = _validate_updated_rows(requests, db["customers"], rules)

    # Existing emails count as claims with a null request id, so they sort before all requests. Only
    # the first customer to claim an email may request it, and only until another one claims it.
    claim = struct("request_id", "id")
    requested_emails = filter_valid_rows(validated).where(isnotnull("email_address"))
    existing_emails = look_up_salted(
        db["customers"],
        requested_emails.select("email_address").distinct(),
        "email_address",
        "left_semi",
    )
    claims = shared(
        union_all([requested_emails, existing_emails]).select(
            "email_address", claim.alias("claim")
        )
    )
    first_claims = claims.groupBy("email_address").agg(F.min("claim").alias("first"))
    conflicting_claim = when(col("claim.id") != col("first.id"), col("claim"))
    conflicts = (
        look_up_salted(claims, first_claims, "email_address")
        .groupBy("email_address", col("first.id").alias("first_id"))
        .agg(F.min(conflicting_claim).alias("first_rival"))
        .where(isnotnull("first_rival"))
    )
    is_duplicate_email = (col("id") != col("first_id")) | (claim > col("first_rival"))
    error_message = format_string("email_address (%s): already in use", "email_address")
    validation_columns = {
        "rule": coalesce("rule", when(is_duplicate_email, "duplicate_email")),
        "message": coalesce("message", when(is_duplicate_email, error_message)),
    }
    with_conflicts = look_up_salted(
        validated, materialize(conflicts), "email_address", "left"
    )
    return with_conflicts.withColumns(validation_columns).select(validated.columns)

"""Create customer accounts from sign-up requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from servicebay.operators.joins import with_membership
from servicebay.operators.rules import validate_rows
from servicebay.operators.serial import find_first_failures
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.writes.inserts import nullify_invalid_passwords
from servicebay.plans.writes.journal import RequestJournal, extend, filter_valid_rows
from servicebay.sources.requests import PROFILE_COLUMNS
from servicebay.sources.schema import CENTER
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location
from servicebay.sources.tables import Source, open_for_writing


def register_customers(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Create an account for each valid profile update whose id matches no existing customer.

    Sign-ups are processed in ascending `request_id` order, and only accepted ones reserve their id
    and email. An invalid password doesn't reject a sign-up; the account is created without
    credentials.
    """
    db, store = open_for_writing(spark, source, store)
    ruleset = ValidationRules(db)
    journal = RequestJournal(store, "sign_up")
    input_fields = [f"person.{name}" for name in (*PROFILE_COLUMNS, CENTER, "password")]
    profiles = db["write_requests"].where(col("kind") == "update_customer")
    profiles = profiles.select(
        "request_id", col("row_id").alias("id"), *input_fields
    ).distinct()
    flagged = with_membership(profiles, db["customers"].select("id"), "is_stored")
    signups = journal.unseen(
        flagged.where(~col("is_stored")).drop("is_stored", "password")
    )
    if signups is not None:
        validated = _reject_conflicting_signups(
            materialize(validate_rows(signups, ruleset.sign_up())), db["customers"]
        )
        # Join passwords last to keep them out of intermediate tables.
        validated = validated.join(
            profiles.select("request_id", "password"), "request_id"
        )
        validated = nullify_invalid_passwords(
            validated, ruleset.passwords("customers")
        ).withColumn("credential_stored", isnull("rule") & isnotnull("password"))
        store.commit(
            *extend(db, store, "customers", filter_valid_rows(validated)),
            *journal.record(validated),
        )
    return journal.outcomes.select("request_id", "id", "outcome", "credential_stored")


def _reject_conflicting_signups(
    validated: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reject sign-ups whose id or email belongs to a customer or an earlier accepted sign-up.

    Whether an id is available can depend on whether an earlier sign-up was rejected for its email,
    and so on, so requests are replayed in order. A duplicate id or email takes precedence over an
    unknown center, but not over any other violation.
    """
    id_fact, email_fact = (
        concat(lit(f"{name} "), name) for name in ("id", "email_address")
    )

    def build_condition(
        rank: Column | int, rule: Column | str, fact: Column | None
    ) -> Column:
        """Build a condition requiring `fact` to be absent. It always fails if `fact` is None."""
        values = {
            "rank": rank,
            "rule": rule,
            "wanted": fact is None,
            "fact": fact,
            "weight": 1,
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    violation_rank = when(col("rule") == "unknown_center", 3).otherwise(0)
    conditions = array(
        build_condition(1, "duplicate_key", id_fact),
        build_condition(2, "duplicate_email", email_fact),
        when(isnotnull("rule"), build_condition(violation_rank, col("rule"), None)),
    )
    slot = col("request_id").cast("string")
    facts = array_compact(array(id_fact, email_fact))
    failures = find_first_failures(
        validated.select("request_id", inline(array_compact(conditions))),
        validated.select("request_id", slot.alias("slot"), facts.alias("facts")),
        customers.select(lit(None).cast("string").alias("slot"), facts.alias("facts")),
    )
    message = when(col("rule").startswith("duplicate"), "already in use")
    resolved = validated.drop("rule").join(failures, "request_id", "left")
    return resolved.withColumn("message", coalesce(message, "message"))

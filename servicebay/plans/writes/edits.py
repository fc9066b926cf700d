"""Insert, update and delete rows from a DataFrame, with the same validation as write requests.

Updates and deletes rewrite only the files that contain an affected row. With `all_or_nothing`, an
invalid row fails the write itself with a `RuleViolation`, and nothing is published.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from servicebay.functions.logic import any_null
from servicebay.operators.changes import one_per_key
from servicebay.operators.rules import (
    Check,
    Reference,
    Rule,
    Unique,
    raise_on_fatal,
    validate_rows,
    raising_violations,
)
from servicebay.plans.quality.rulebook import ValidationRules
from servicebay.plans.quality.validation import find_invalid_plans
from servicebay.plans.writes.deletes import (
    PARENT_BY_DELETE_KIND,
    build_delete_writes,
    validate_deletes,
)
from servicebay.plans.writes.inserts import readable
from servicebay.plans.writes.journal import (
    extend,
    make_key_filter,
    lacking,
    filter_valid_rows,
    quarantine,
    build_keyed_update,
    build_patch,
    with_outcome,
)
from servicebay.sources.requests import conform_to_schema
from servicebay.sources.schema import TABLES
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Store, Write
from servicebay.sources.tables import Tables


def append_rows(
    db: Tables,
    store: Store,
    table: str,
    rows: DataFrame,
    *,
    all_or_nothing: bool = False,
    **policy: object,
) -> DataFrame:
    """Append the rows that pass the table's rules, and return each row with its `outcome`.

    Strings are converted to the schema's types, and omitted columns are null. Identical rows are
    deduplicated; among rows that share a key, the first in sort order is kept. Invalid rows are
    quarantined. `policy` is passed to `ValidationRules`.
    """
    db = Tables.in_store(store, db)
    columns = TABLES[table].columns
    ruleset = ValidationRules(db, arrival="_row", **policy)
    rows = (
        conform_to_schema(rows, TABLES[table])
        .distinct()
        .withColumn("_row", struct(*columns))
    )
    rules = [
        readable(),
        *_get_table_rules(ruleset, table, rows),
        *_build_password_checks(ruleset, table),
    ]
    validated = validate_rows(rows, rules).drop("_row", "unreadable")
    writes = extend(db, store, table, filter_valid_rows(validated))
    _commit(store, "append", table, validated, writes, all_or_nothing)
    return with_outcome(validated).drop("password")


def update_rows(
    db: Tables,
    store: Store,
    table: str,
    changes: DataFrame,
    *,
    all_or_nothing: bool = False,
    **policy: object,
) -> DataFrame:
    """Update the columns in `changes` by key, and return each updated row with its `outcome`.

    Each updated row is revalidated in full, and a null in `changes` overwrites the stored value.
    Unmatched keys are ignored. A key is rejected as 'null_key' if any part of it is null, and as
    'duplicate_key' if it has conflicting changes or conflicting stored rows.
    """
    db = Tables.in_store(store, db)
    table_def = TABLES[table]
    key = list(table_def.key)
    ruleset = ValidationRules(db, arrival="_old", **policy)

    updates = conform_to_schema(changes, table_def).select(
        *changes.columns, "unreadable"
    )
    updates = materialize(one_per_key(updates, key, "_new"))
    existing = make_key_filter(updates.select(key))(db[table])
    joined = updates.join(one_per_key(existing, key, "_old"), key, "left")
    merged = joined.where(isnotnull("_old") | any_null(key)).select(
        "_new.*",
        *(f"_old.{name}" for name in table_def.columns if name not in changes.columns),
        "_old",
        (col("_new_differs") | col("_old_differs")).alias("_ambiguous"),
    )
    rules = [
        readable(),
        Check("null_key", key, any_null(key), "incomplete key"),
        Check(
            "duplicate_key", key, col("_ambiguous"), "several different rows or changes"
        ),
        *map(_restrict_to_changed_values, _get_table_rules(ruleset, table, merged)),
        *(ruleset.passwords(table) if "password" in changes.columns else []),
    ]
    validated = validate_rows(merged, rules).select(
        *table_def.columns, "rule", "message"
    )
    writes = [build_keyed_update(db, store, table, filter_valid_rows(validated))]
    _commit(store, "update", table, validated, writes, all_or_nothing)
    return with_outcome(validated).drop("password")


def delete_rows(
    db: Tables,
    store: Store,
    table: str,
    keys: DataFrame,
    *,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Delete by a table's key columns, and return each key with its `outcome`.

    Deletes cascade to dependent rows, and rows referenced through a RESTRICT foreign key are kept.
    Tasks are matched by name only.
    """
    db = Tables.in_store(store, db)
    kind = {target.table: kind for kind, target in PARENT_BY_DELETE_KIND.items()}.get(
        table
    )
    if kind:
        (key,) = PARENT_BY_DELETE_KIND[kind].columns
        requests = keys.select(
            lit(kind).alias("kind"), col(key).alias("row_id")
        ).distinct()
        validated = validate_deletes(db, requests)
        writes = build_delete_writes(db, store, filter_valid_rows(validated))
        validated = validated.drop("kind").withColumnRenamed("row_id", key)
    else:
        key = list(TABLES[table].key)
        requested_keys = materialize(keys.select(key).distinct())
        existing_keys = make_key_filter(requested_keys)(db[table].select(key))
        exists_rule = Reference("unknown_id", key, existing_keys, "row", required=True)
        validated = materialize(validate_rows(requested_keys, [exists_rule]))
        writes = [
            build_patch(
                db,
                store,
                table,
                make_key_filter(filter_valid_rows(validated)),
                lacking(filter_valid_rows(validated)),
            )
        ]
    _commit(store, "delete", table, validated, writes, all_or_nothing)
    return with_outcome(validated)


def _get_table_rules(ruleset: ValidationRules, table: str, df: DataFrame) -> list[Rule]:
    """Return the validation rules for editing a table.

    An edit rejects a service type that has an invalid plan, whereas a load drops only the plan.
    """
    if table != "service_types":
        return ruleset.for_table(table)
    invalid_plans = find_invalid_plans(
        replace(ruleset, db=ruleset.db.replacing(service_types=df))
    )
    valid_types = df.join(invalid_plans, "derived_type", "left_anti").select(
        "derived_type"
    )
    plan_check = Check(
        "faulty_plan",
        valid_types.columns,
        lit(True),
        "has a faulty plan",
        exempt=valid_types,
    )
    return [*ruleset.for_table(table), plan_check]


def _restrict_to_changed_values(rule: Rule) -> Rule:
    """Limit a uniqueness rule to the rows whose value changed."""
    if not isinstance(rule, Unique):
        return rule
    old_values = struct(*(col("_old")[name].alias(name) for name in rule.columns))
    return replace(rule, among=(struct(*rule.columns) != old_values) & rule.among)


def _build_password_checks(ruleset: ValidationRules, table: str) -> list[Check]:
    """Build checks for new accounts that allow a missing password but reject a malformed one."""
    if "password" not in TABLES[table].columns:
        return []
    return [rule for rule in ruleset.passwords(table) if rule.name != "empty"]


def _commit(
    store: Store,
    action: str,
    table: str,
    validated: DataFrame,
    writes: list[Write],
    is_strict: bool,
) -> None:
    quarantine_write = quarantine(store, f"{action}_{table}", validated)
    if is_strict:
        rejected = validated.where(isnotnull("rule")).drop("password")
        quarantine_write = replace(
            quarantine_write, rows=raise_on_fatal(rejected, table)
        )
    with raising_violations():
        store.commit(*writes, quarantine_write)

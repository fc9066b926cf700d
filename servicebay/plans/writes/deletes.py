"""Process delete requests, enforcing RESTRICT and CASCADE foreign keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    format_string,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from servicebay.functions.logic import is_true, zero_if_null
from servicebay.operators.joins import (
    broadcast_if_small,
    look_up,
    look_up_salted,
    union_all,
)
from servicebay.parallel import run_in_parallel
from servicebay.plans.quality import references as to
from servicebay.plans.quality.references import (
    CASCADE,
    FOREIGN_KEYS,
    RESTRICT,
    ForeignKey,
)
from servicebay.plans.writes.journal import (
    RequestJournal,
    make_key_filter,
    lacking,
    filter_valid_rows,
    build_patch,
    rewrite,
)
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Store, Transform, Write
from servicebay.sources.tables import Source, Tables, open_for_writing, open_tables

PARENT_BY_DELETE_KIND = {
    "delete_vehicle": to.VEHICLE,
    "delete_customer": to.CUSTOMER,
    "delete_employee": to.EMPLOYEE,
    "delete_site": to.ANY_SITE,
    "delete_spare": to.PART,
    "delete_task": to.TASK,
    "delete_service_type": to.SERVICE_TYPE,
}

DELETE_TARGET_KEY = ["kind", "row_id"]


def delete_restrict(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deletes blocked by a RESTRICT foreign key, with blocking row counts per table.

    Each delete is validated against the current tables, so no delete unblocks another.
    """
    db = open_tables(spark, source)
    return _count_blocking_references(
        db, _find_existing_targets(db, extract_delete_requests(db["write_requests"]))
    )


def delete_cascade(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Apply the unblocked deletes and return the number of rows deleted from each table.

    The affected tables change in one commit, which also records the rejected requests. 'plan_tasks'
    counts the task list entries across all repair and maintenance plans.
    """
    db, store = open_for_writing(spark, source, store)
    journal = RequestJournal(store, "deletes")
    counts_before = _sizes(db, "rows_before")
    requests = journal.unseen(extract_delete_requests(db["write_requests"]))
    if requests is not None:
        validated = validate_deletes(db, requests)
        missing_tables = [
            table for table, _, _ in _list_delete_rules() if table not in store
        ]
        writes = {table: rewrite(table, db[table]) for table in missing_tables}
        writes |= {
            write.table: write
            for write in build_delete_writes(db, store, filter_valid_rows(validated))
        }
        store.commit(*writes.values(), *journal.record(validated))
    counts_after = _sizes(Tables.in_store(store), "rows_after")
    return (
        union_all([counts_before, counts_after])
        .groupBy("table_name")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            (F.sum("rows_before") - F.sum("rows_after")).alias("rows_deleted"),
            F.sum("rows_after").alias("rows_after"),
        )
    )


def extract_delete_requests(write_requests: DataFrame) -> DataFrame:
    deletes = write_requests.where(col("kind").isin(*PARENT_BY_DELETE_KIND))
    return deletes.select("request_id", *DELETE_TARGET_KEY).distinct()


def get_referencing_foreign_keys(kind: str, on_delete: str) -> list[ForeignKey]:
    """Return the foreign keys that reference the target of `kind` with this `on_delete` action."""
    target = PARENT_BY_DELETE_KIND[kind].table, PARENT_BY_DELETE_KIND[kind].columns
    return [
        fk
        for fk in FOREIGN_KEYS
        if (fk.parent.table, fk.parent.columns) == target and fk.on_delete == on_delete
    ]


def validate_deletes(db: Tables, requests: DataFrame) -> DataFrame:
    """Add `rule` and `message`, which are null if the row exists and nothing blocks its delete."""
    targets = materialize(_find_existing_targets(db, requests))
    blocker = format_string("%d in %s", "blocking_rows", "blocking_table")
    blockers_by_target = (
        union_all(
            [
                targets,
                _count_blocking_references(db, targets).withColumn("blocker", blocker),
            ]
        )
        .groupBy(DELETE_TARGET_KEY)
        .agg(array_join(sort_array(collect_list("blocker")), ", ").alias("blockers"))
    )
    is_unknown = isnull("blockers")
    is_blocked = col("blockers") != ""
    blocked_message = concat(lit("referring rows: "), "blockers")
    result_columns = {
        "rule": when(is_unknown, "unknown_id").when(is_blocked, "still_referenced"),
        "message": when(is_unknown, "no such row").when(is_blocked, blocked_message),
    }
    validated = look_up_salted(
        requests, blockers_by_target, DELETE_TARGET_KEY, "left"
    ).withColumns(result_columns)
    return materialize(validated.select(*requests.columns, *result_columns))


def get_tables_after_deletes(db: Tables, deletes: DataFrame) -> dict[str, DataFrame]:
    """Return the tables affected by `deletes`, with the deleted rows removed."""
    return {
        table: apply_deletes(db[table])
        for table, _, apply_deletes in _build_delete_transforms(deletes)
    }


def build_delete_writes(db: Tables, store: Store, deletes: DataFrame) -> list[Write]:
    """Build the writes for `deletes` and their cascades. Unaffected files are not rewritten."""
    return run_in_parallel(
        db.spark,
        lambda patch_args: build_patch(db, store, *patch_args),
        _build_delete_transforms(deletes),
    )


def _build_delete_transforms(
    deletes: DataFrame,
) -> list[tuple[str, Transform, Transform]]:
    """Return a (table, affected-row filter, delete transform) tuple for each affected table."""
    targets = materialize(deletes.select(DELETE_TARGET_KEY).distinct())
    (kinds,) = targets.agg(collect_set("kind")).first()

    def get_target_ids(kind: str, column: str) -> DataFrame:
        return targets.where(col("kind") == kind).select(col("row_id").alias(column))

    keys_by_table: dict[str, list[DataFrame]] = (
        {"service_types": []} if "delete_task" in kinds else {}
    )
    for table, kind, column in _list_delete_rules():
        if kind in kinds:
            keys_by_table.setdefault(table, []).append(get_target_ids(kind, column))

    def build_table_transforms(table: str) -> tuple[str, Transform, Transform]:
        removes_tasks = table == "service_types" and "delete_task" in kinds

        def filter_affected(df: DataFrame) -> DataFrame:
            return (
                df
                if removes_tasks
                else union_all(
                    make_key_filter(keys)(df) for keys in keys_by_table[table]
                )
            )

        def apply_deletes(df: DataFrame) -> DataFrame:
            df = reduce(DataFrame.transform, map(lacking, keys_by_table[table]), df)
            return (
                _remove_tasks_from_plans(df, get_target_ids("delete_task", "task"))
                if removes_tasks
                else df
            )

        return table, filter_affected, apply_deletes

    return list(map(build_table_transforms, keys_by_table))


def _list_delete_rules() -> list[tuple[str, str, str]]:
    """List (table, delete kind, column) rules. A row is deleted if its column matches a target."""
    return [
        (key.table, kind, key.columns[0])
        for kind, target in PARENT_BY_DELETE_KIND.items()
        for key in (target, *get_referencing_foreign_keys(kind, CASCADE))
    ]


def _find_existing_targets(db: Tables, requests: DataFrame) -> DataFrame:
    """Return the existing delete targets, one row per `parent` key they can be referenced by."""
    parent_keys = union_all(
        parent.values(db, "row_id").withColumns(
            {"kind": lit(kind), "parent": lit(parent.name)}
        )
        for kind, target in PARENT_BY_DELETE_KIND.items()
        for parent in {
            target,
            *(fk.parent for fk in get_referencing_foreign_keys(kind, RESTRICT)),
        }
    )
    requested_keys = broadcast_if_small(requests.select(DELETE_TARGET_KEY).distinct())
    return look_up(parent_keys, requested_keys, DELETE_TARGET_KEY).distinct()


def _count_blocking_references(db: Tables, targets: DataFrame) -> DataFrame:
    references_by_table: dict[str, list[Column]] = {}
    for kind in PARENT_BY_DELETE_KIND:
        for fk in get_referencing_foreign_keys(kind, RESTRICT):
            parent = lit(fk.parent.name)
            row_id = col(fk.columns[0])
            reference = struct(parent.alias("parent"), row_id.alias("row_id"))
            references_by_table.setdefault(fk.table, []).append(reference)
    # Deduplicate per row so that an order with the same source and destination site counts once.
    references = union_all(
        db[table].select(
            lit(table).alias("blocking_table"), inline(array_distinct(array(*outgoing)))
        )
        for table, outgoing in references_by_table.items()
    )
    return (
        look_up_salted(references, broadcast_if_small(targets), ["parent", "row_id"])
        .groupBy(*DELETE_TARGET_KEY, "blocking_table")
        .agg(count("*").alias("blocking_rows"))
    )


def _remove_tasks_from_plans(service_types: DataFrame, tasks: DataFrame) -> DataFrame:
    """Remove `tasks` from all plans. The task catalog bounds the size of the collected set."""

    def remove_deleted(task_list: Column) -> Column:
        return F.filter(
            task_list, lambda task: ~is_true(array_contains("_struck", task))
        )

    plans = transform(
        "maintenance_plans",
        lambda plan: plan.withField("tasks", remove_deleted(plan.tasks)),
    )
    return (
        service_types.withColumn("_struck", tasks.agg(collect_set("task")).scalar())
        .withColumns(
            {
                "repair_tasks": remove_deleted(col("repair_tasks")),
                "maintenance_plans": plans,
            }
        )
        .drop("_struck")
    )


def _sizes(db: Tables, count_column: str) -> DataFrame:
    def count_tasks(tasks: Column | str) -> Column:
        return zero_if_null(array_size(tasks))

    maintenance_count = aggregate(
        "maintenance_plans", lit(0), lambda acc, plan: acc + count_tasks(plan.tasks)
    )
    task_count = zero_if_null(
        F.sum(count_tasks("repair_tasks") + zero_if_null(maintenance_count))
    )
    counts = {
        table: db[table].agg(count("*").alias(count_column))
        for table, _, _ in _list_delete_rules()
    }
    counts["plan_tasks"] = db["service_types"].agg(task_count.alias(count_column))
    return union_all(
        df.withColumn("table_name", lit(table)) for table, df in counts.items()
    )

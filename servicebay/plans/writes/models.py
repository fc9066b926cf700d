"""Delete makers and models from the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    isnull,
    lit,
    when,
)

from servicebay.functions.logic import zero_if_null
from servicebay.operators.joins import broadcast_if_small, look_up_salted, union_all
from servicebay.operators.ordered import total, with_preceding_aggregates
from servicebay.plans.workshop.lines import maintenance_plans
from servicebay.plans.writes.journal import RequestJournal, filter_valid_rows, rewrite
from servicebay.sources.schema import MODEL_DELETES
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Replace, Write
from servicebay.sources.tables import Source, Tables, open_for_writing

MAKERS = "makers"
TASK_TABLES = ("basic_services", "retired_services")
MAKER, MODEL = ["maker"], ["maker", "model"]
DELETE_MAKER = "delete_maker"
DELETE_MODEL = "delete_model"
DELETE_COUNT_COLUMNS = ("tasks_deleted", "plans_deleted", "stock_deleted")


def delete_models(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Apply `model_deletes` in ascending `request_id` order and return each request's outcome.

    A model delete is blocked by referencing vehicles, and otherwise cascades to its tasks and
    maintenance plans. A maker delete is blocked by remaining models, parts and orders, and
    otherwise cascades to its stock. A maker still exists after its last model is deleted, so the
    remaining makers are stored in the `makers` table.
    """
    db, store = open_for_writing(spark, source, store)
    journal = RequestJournal(store, MODEL_DELETES.name)
    requests = journal.unseen(db[MODEL_DELETES.name].distinct())
    if requests is not None:
        kind = col("kind")
        model_requests = materialize(
            _validate_model_deletes(db, requests.where(kind == DELETE_MODEL))
        )
        maker_requests = _validate_maker_deletes(
            db, requests.where(kind == DELETE_MAKER), filter_valid_rows(model_requests)
        )
        maker_requests = materialize(maker_requests)
        unknown_requests = requests.where(~kind.isin(DELETE_MODEL, DELETE_MAKER))
        validated = union_all(
            [
                model_requests,
                maker_requests,
                unknown_requests.withColumn("rule", lit("unknown_kind")),
            ]
        )
        store.commit(
            *_build_delete_writes(
                db, filter_valid_rows(model_requests), filter_valid_rows(maker_requests)
            ),
            *journal.record(validated),
        )

    def zero_unless_outcome(outcome: str, column: str) -> Column:
        return zero_if_null(when(col("outcome") == outcome, col(column))).alias(column)

    return journal.outcomes.select(
        *MODEL_DELETES.columns,
        "outcome",
        zero_unless_outcome("blocked", "blocking_rows"),
        *(zero_unless_outcome("accepted", column) for column in DELETE_COUNT_COLUMNS),
    )


def _get_all_tasks(db: Tables) -> DataFrame:
    return union_all(db[table] for table in TASK_TABLES)


def _get_known_makers(db: Tables) -> DataFrame:
    maker_sources = (_get_all_tasks(db), db.get(MAKERS))
    return union_all(
        df.select(MAKER) for df in maker_sources if df is not None
    ).distinct()


def _validate_model_deletes(db: Tables, requests: DataFrame) -> DataFrame:
    requests_with_counts = _with_counts(
        requests,
        MODEL,
        blocking_rows=db["vehicles"],
        tasks_deleted=_get_all_tasks(db),
        plans_deleted=maintenance_plans(db),
    )
    return _validate_in_request_order(
        requests_with_counts, MODEL, existed=col("tasks_deleted") > 0
    )


def _validate_maker_deletes(
    db: Tables, requests: DataFrame, deleted_models: DataFrame
) -> DataFrame:
    dependents = (
        _get_all_tasks(db).select(MODEL).distinct(),
        db["part_catalog"],
        db["part_orders"],
    )
    requests_with_counts = _with_counts(
        requests,
        MAKER,
        blocking_rows=union_all(df.select(MAKER) for df in dependents),
        stock_deleted=db["stock_levels"],
        listed=_get_known_makers(db),
    )
    deletions = deleted_models.select("maker", "request_id", lit(1).alias("gone"))
    adjusted_requests = (
        with_preceding_aggregates(
            union_all([requests_with_counts, deletions]),
            MAKER,
            ["request_id"],
            fewer=total("gone"),
        )
        .where(isnull("gone"))
        .withColumn("blocking_rows", col("blocking_rows") - col("fewer"))
    )
    return _validate_in_request_order(
        adjusted_requests, MAKER, existed=col("listed") > 0
    ).drop("listed", "gone", "fewer")


def _with_counts(
    requests: DataFrame, key_columns: list[str], **named_dfs: DataFrame
) -> DataFrame:
    """Add one column per named DataFrame, counting its rows that match the request's key."""
    tagged_keys = union_all(
        df.select(*key_columns, lit(1).alias(name)) for name, df in named_dfs.items()
    )
    counts = tagged_keys.groupBy(key_columns).agg(
        *(count(name).alias(name) for name in named_dfs)
    )
    requests = look_up_salted(requests, broadcast_if_small(counts), key_columns, "left")
    return requests.fillna(0, list(named_dfs))


def _validate_in_request_order(
    requests: DataFrame, key_columns: list[str], existed: Column
) -> DataFrame:
    """Add `rule`, accepting each key's first unblocked request. Later ones get 'unknown_key'."""
    is_unblocked = col("blocking_rows") == 0
    with_prior_deletes = with_preceding_aggregates(
        requests, key_columns, ["request_id"], deleted=total(is_unblocked.cast("int"))
    )
    rule = when(~existed | (col("deleted") > 0), "unknown_key").when(
        ~is_unblocked, "blocked"
    )
    return with_prior_deletes.withColumn("rule", rule).drop("deleted")


def _build_delete_writes(
    db: Tables, deleted_models: DataFrame, deleted_makers: DataFrame
) -> list[Write]:
    def exclude_deleted(
        df: DataFrame, deleted: DataFrame, key_columns: list[str]
    ) -> DataFrame:
        return look_up_salted(
            df,
            broadcast_if_small(deleted.select(key_columns)),
            key_columns,
            "left_anti",
        )

    def should_keep_plan(plan: Column) -> Column:
        return ~array_contains("gone", array(plan["maker"], plan["model"]))

    # Only models in the catalog pass validation, which bounds the size of the collected set.
    deleted_model_keys = deleted_models.agg(collect_set(array(*MODEL))).scalar()
    service_types = db["service_types"].withColumn("gone", deleted_model_keys)
    service_types = service_types.withColumn(
        "maintenance_plans", F.filter("maintenance_plans", should_keep_plan)
    )
    return [
        *(
            rewrite(table, exclude_deleted(db[table], deleted_models, MODEL))
            for table in TASK_TABLES
        ),
        rewrite("service_types", service_types),
        rewrite(
            "stock_levels", exclude_deleted(db["stock_levels"], deleted_makers, MAKER)
        ),
        Replace(
            MAKERS, exclude_deleted(_get_known_makers(db), deleted_makers, MAKER), MAKER
        ),
    ]

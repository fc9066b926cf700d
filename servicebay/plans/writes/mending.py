"""Before loading, correct foreign keys that differ from their parent key only in formatting."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from servicebay.functions.text import normalize_text
from servicebay.operators.joins import broadcast_if_small, look_up_salted, union_all
from servicebay.parallel import run_in_parallel
from servicebay.plans.quality.references import (
    EMPLOYEE_NAME,
    FOREIGN_KEYS,
    ReferencedKey,
)
from servicebay.plans.writes.journal import rewrite
from servicebay.plans.writes.loading import BUSINESS_TABLE_NAMES
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Location, Replace, Write, open_store
from servicebay.sources.tables import Source, Tables, open_tables

CORRECTIONS = "reference_corrections"
MENDED = "mended"


def _links() -> dict[str, dict[str, ReferencedKey]]:
    """Map each table and column to its referenced key. Composite keys are matched per column."""
    references: dict[str, dict[str, ReferencedKey]] = defaultdict(dict)
    for foreign_key in FOREIGN_KEYS:
        for column, parent_column in zip(
            foreign_key.columns, foreign_key.parent.columns
        ):
            name = " ".join(
                [foreign_key.parent.table, parent_column, *foreign_key.parent.kinds]
            )
            references[foreign_key.table][column] = replace(
                foreign_key.parent, name=name, columns=(parent_column,)
            )
    references["service_history"]["mechanic_name"] = EMPLOYEE_NAME
    references["part_orders"]["part_name"] = ReferencedKey(
        "part name", "part_catalog", ("name",)
    )
    return {
        table: references[table]
        for table in BUSINESS_TABLE_NAMES
        if table in references
    }


LINKS = _links()


def mend_references(
    spark: SparkSession, source: Source, store: Location = None
) -> DataFrame:
    """Copy the business tables to the store with corrected references and return a correction log.

    A value is orphaned if it has no exact match in the parent table. Its outcome is 'mended' if
    exactly one parent value matches after normalizing case, surrounding spaces and Unicode form,
    'ambiguous' if several do, and 'unmatched' otherwise. The log has one row per table, column and
    orphaned value, with its row count. No rows are added or dropped, and the source is unchanged.
    """
    db = open_tables(spark, source)
    store = open_store(spark, store)
    correction_log = materialize(_find_corrections(db))
    corrections = correction_log.where(col("outcome") == MENDED)
    corrected_columns = (
        corrections.select("table_name", "column_name").distinct().collect()
    )

    def build_corrected_write(table: str) -> Write:
        df = db[table]
        for column in sorted(
            column for table_name, column in corrected_columns if table_name == table
        ):
            mapping = corrections.where(
                (col("table_name") == table) & (col("column_name") == column)
            )
            mapping = broadcast_if_small(
                mapping.select(col("old_value").alias(column), "new_value")
            )
            df = look_up_salted(df, mapping, column, "left", keys=db[table])
            df = df.withColumn(column, coalesce("new_value", column)).drop("new_value")
        return rewrite(table, df)

    log_write = Replace(
        CORRECTIONS, correction_log, ["table_name", "column_name", "old_value"]
    )
    store.commit(
        *run_in_parallel(spark, build_corrected_write, BUSINESS_TABLE_NAMES), log_write
    )
    return store.read(CORRECTIONS)


def _find_corrections(db: Tables) -> DataFrame:
    """Find orphaned references and match them to parent values by normalized text.

    Each table is read once, and only its distinct values are shuffled, compared or normalized.
    """

    def unpivot_references(table: str) -> DataFrame:
        reference_structs = [
            struct(
                lit(column).alias("column_name"),
                lit(parent.name).alias("parent"),
                col(column).alias("value"),
            )
            for column, parent in LINKS[table].items()
        ]
        return db[table].select(
            lit(table).alias("table_name"), inline(array(reference_structs))
        )

    def get_parent_values(parent: ReferencedKey) -> DataFrame:
        return parent.values(db, "value").withColumn("parent", lit(parent.name))

    def with_normalized_value(df: DataFrame) -> DataFrame:
        return df.withColumn("form", normalize_text(col("value")))

    parents = {
        parent.name: parent
        for references in LINKS.values()
        for parent in references.values()
    }
    parent_values = (
        union_all(map(get_parent_values, parents.values()))
        .where(isnotnull("value"))
        .distinct()
    )
    parent_values = materialize(with_normalized_value(parent_values))
    child_values = union_all(map(unpivot_references, LINKS)).where(isnotnull("value"))
    child_values = child_values.groupBy(child_values.columns).agg(
        count("*").alias("row_count")
    )
    # Use an outer join because Spark would push an anti join below the aggregation.
    orphans = with_normalized_value(
        child_values.join(parent_values, ["parent", "value"], "left").where(
            isnull("form")
        )
    )
    candidates = parent_values.groupBy("parent", "form").agg(
        count("*").alias("candidates"), F.min("value").alias("candidate")
    )
    match_count = col("candidates")
    outcome = (
        when(match_count == 1, MENDED)
        .when(match_count > 1, "ambiguous")
        .otherwise("unmatched")
    )
    return orphans.join(candidates, ["parent", "form"], "left").select(
        "table_name",
        "column_name",
        col("value").alias("old_value"),
        when(match_count == 1, col("candidate")).alias("new_value"),
        outcome.alias("outcome"),
        "row_count",
    )

"""Propagate employee name changes to visits, which reference their mechanic only by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, isnull, struct, when

from servicebay.functions.logic import is_true, zero_if_null
from servicebay.functions.patterns import STAFF_DOMAIN
from servicebay.operators.changes import assign
from servicebay.operators.joins import broadcast_if_small, look_up_salted
from servicebay.plans.writes.journal import make_key_filter, build_patch
from servicebay.plans.writes.profiles import update_employee_profiles
from servicebay.sources.schema import CENTER
from servicebay.sources.scratch import materialize
from servicebay.sources.store import Append, Location, Replace, Store, Write, open_store
from servicebay.sources.tables import Source, Tables, open_tables

# Tables holding each employee's name as used in the stored visits, the rename report of the latest
# run that processed employee changes, and all visits ever left unresolved under a former name.
KNOWN_NAMES = "renames/known_names"
RENAMES = "renames/latest"
UNRESOLVED = "renames/unresolved"


def propagate_staff_renames(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    staff_domain: str = STAFF_DOMAIN
) -> DataFrame:
    """Apply employee profile updates and propagate name changes to the matching visits.

    A visit matches an employee if exactly one had its mechanic name, either overall or at the
    visit's center. Otherwise it is left unchanged and recorded as unresolved. All renames are
    applied simultaneously, so name swaps don't chain. Renames made by other jobs on this store are
    included.

    Returns every employee with `old_name`, `name`, their renamed and unresolved visit counts, and
    the total visit count under their current name. Only files with a renamed visit are rewritten.
    """
    source_tables = open_tables(spark, source)
    store = open_store(spark, store)
    known_names = (
        store.read(KNOWN_NAMES) if KNOWN_NAMES in store else source_tables["employees"]
    )
    staff = Tables.in_store(store, source_tables)["employees"].select("id", "name")
    store.commit(Replace(KNOWN_NAMES, assign(staff, known_names, ["id"]), ["id"]))

    update_employee_profiles(spark, source_tables, store, staff_domain=staff_domain)
    db = Tables.in_store(store, source_tables)
    fingerprint = db.fingerprint(["employees"])
    if not store.is_stamped(RENAMES, fingerprint):
        store.commit(*_build_rename_writes(db, store), stamp=fingerprint)

    visit_counts = (
        store.read("service_history")
        .groupBy(col("mechanic_name").alias("name"))
        .count()
    )
    return look_up_salted(store.read(RENAMES), visit_counts, "name", "left").select(
        *store.read(RENAMES).columns, zero_if_null("count").alias("visit_count")
    )


def _build_rename_writes(db: Tables, store: Store) -> list[Write]:
    old_names = store.read(KNOWN_NAMES).withColumnRenamed("name", "mechanic_name")
    staff = db["employees"].select("id", "name", CENTER).join(old_names, "id")
    is_renamed = is_true(col("name") != col("mechanic_name"))
    staff = materialize(staff.withColumn("is_renamed", is_renamed))
    assignments = materialize(
        _resolve_mechanic_assignments(db["service_history"], staff)
    )
    to_rename = assignments.where("owner.is_renamed")
    unresolved = assignments.where(isnull("owner"))

    def join_assignments(
        selected_assignments: DataFrame, visits: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        lookup = broadcast_if_small(selected_assignments.select("posting", "owner"))
        return look_up_salted(
            _with_assignment_key(visits), lookup, "posting", how
        ).drop("posting")

    def apply_renames(visits: DataFrame) -> DataFrame:
        new_name = coalesce("owner.name", "mechanic_name")
        return join_assignments(to_rename, visits, "left").withColumn(
            "mechanic_name", new_name
        )

    renamed_counts = to_rename.groupBy("owner.id").agg(F.sum("count").alias("renamed"))
    unresolved_counts = unresolved.groupBy("mechanic_name").agg(
        F.sum("count").alias("unresolved")
    )
    staff_with_counts = look_up_salted(
        staff, unresolved_counts, "mechanic_name", "left"
    ).join(renamed_counts, "id", "left")
    report = staff_with_counts.select(
        "id",
        col("mechanic_name").alias("old_name"),
        "name",
        zero_if_null("renamed").alias("visits_renamed"),
        zero_if_null(when(col("is_renamed"), col("unresolved"))).alias(
            "visits_unresolved"
        ),
    )
    return [
        build_patch(
            db,
            store,
            "service_history",
            lambda visits: join_assignments(to_rename, visits),
            apply_renames,
        ),
        Replace(KNOWN_NAMES, staff.select("id", "name"), ["id"]),
        Replace(RENAMES, report, ["id"]),
        Append(UNRESOLVED, join_assignments(unresolved, db["service_history"])),
    ]


def _resolve_mechanic_assignments(visits: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the visit `count` and matched employee (`owner`, if any) per former name and center."""
    former_names = staff.where("is_renamed").select("mechanic_name").distinct()
    candidates = make_key_filter(former_names)(staff)
    unique_match = when(count("*") == 1, first(struct("id", "name", "is_renamed")))
    assignments = (
        make_key_filter(former_names)(visits).groupBy("mechanic_name", CENTER).count()
    )
    for scope, join_keys in {
        "anywhere": ["mechanic_name"],
        "here": ["mechanic_name", CENTER],
    }.items():
        assignments = assignments.join(
            candidates.groupBy(join_keys).agg(unique_match.alias(scope)),
            join_keys,
            "left",
        )
    owner = coalesce("anywhere", "here").alias("owner")
    return _with_assignment_key(assignments).select(
        "posting", "mechanic_name", "count", owner
    )


def _with_assignment_key(visits: DataFrame) -> DataFrame:
    """Add a struct of mechanic name and center as a join key that also matches null centers."""
    return visits.withColumn("posting", struct("mechanic_name", CENTER))

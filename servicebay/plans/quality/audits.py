"""Audits for data quality issues that load-time validation does not catch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from servicebay.functions.clock import seconds_of_day, hours_to_seconds
from servicebay.functions.logic import is_true, all_not_null
from servicebay.operators.joins import (
    broadcast_if_small,
    look_up,
    look_up_salted,
    with_membership,
)
from servicebay.plans.quality.references import SERVICE_TYPE
from servicebay.plans.workshop.lines import (
    RECIPE_FANOUT,
    compute_visit_hours,
    recipes,
    get_vehicle_models,
)
from servicebay.sources.schema import (
    CENTER,
    MANAGER,
    MECHANIC,
    PLATE,
    RECEPTIONIST,
    ROLES,
    WARRANTY_HISTORY,
)
from servicebay.sources.tables import Source, open_tables


def staffing_audit(
    spark: SparkSession, source: Source, *, min_mechanics: int = 5
) -> DataFrame:
    """Check that each center has exactly one manager, one receptionist and enough mechanics."""
    db = open_tables(spark, source)
    role = col("role")
    role_conditions = {
        "managers": role == MANAGER,
        "receptionists": role == RECEPTIONIST,
        "mechanics": role == MECHANIC,
        "other_staff": ~is_true(role.isin(*ROLES)),
    }
    counts = [
        count_if(condition).alias(name) for name, condition in role_conditions.items()
    ]
    has_required_roles = (col("managers") == 1) & (col("receptionists") == 1)
    return (
        db.site_ids("center", alias=CENTER)
        .join(db["employees"].groupBy(CENTER).agg(*counts), CENTER, "left")
        .fillna(0)
        .withColumn(
            "compliant", has_required_roles & (col("mechanics") >= min_mechanics)
        )
    )


def audit_visits_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per inconsistency between a visit and the employee or vehicle records."""
    db = open_tables(spark, source)
    mechanics = db["employees"].where(col("role") == MECHANIC)
    mechanics = mechanics.withColumnRenamed("name", "mechanic_name")
    # Merge same-name mechanics at a center, using the earliest hire date, or null if any is null.
    hire_date = when(count("starting_date") == count("*"), F.min("starting_date"))
    assignments = mechanics.groupBy("mechanic_name", CENTER).agg(
        hire_date.alias("hired"), lit(True).alias("works_there")
    )
    owners = db["vehicles"].select(
        PLATE, col("customer_id").alias("owner_id"), "purchase_date"
    )

    history = db["service_history"]
    visits = with_membership(history, mechanics.select("mechanic_name"), "is_mechanic")
    visits = look_up_salted(
        visits, assignments, ["mechanic_name", CENTER], "left", keys=history
    )
    visits = look_up_salted(visits, owners, PLATE, "left", keys=history)
    checks = {
        "not_a_mechanic": ~col("is_mechanic"),
        "other_center": col("is_mechanic") & isnotnull(CENTER) & isnull("works_there"),
        "before_hire": col("service_date") < col("hired"),
        "not_the_owner": col("customer_id") != col("owner_id"),
        "before_purchase": col("service_date") < col("purchase_date"),
    }
    finding = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        visits.select(*history.columns, finding.alias("finding"))
        .where(isnotnull("finding"))
        .distinct()
        .select("id", PLATE, "service_date", "finding")
    )


def audit_warranties_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Find warranties whose vehicle had no visit on the start date, or none that used the part."""
    db = open_tables(spark, source)
    join_keys = [PLATE, "service_date"]
    # Collect only known service types, so each set is bounded by the catalog size.
    visit_days = (
        with_membership(
            db["service_history"], SERVICE_TYPE.values(db, "service_type"), "is_known"
        )
        .groupBy(join_keys)
        .agg(
            collect_set(when(col("is_known"), col("service_type"))).alias("types_done")
        )
    )
    part_usage = (
        recipes(db)
        .groupBy("maker", "model", "part_id")
        .agg(collect_set("service_type").alias("types_using_part"))
    )
    registered = db["warranty_history"]
    warranties = look_up_salted(registered, visit_days, join_keys, "left")
    warranties = look_up_salted(
        warranties, get_vehicle_models(db), PLATE, "left", keys=registered
    )
    warranties = look_up(
        warranties,
        broadcast_if_small(part_usage, RECIPE_FANOUT),
        ["maker", "model", "part_id"],
        "left",
    )
    part_used = is_true(arrays_overlap("types_done", "types_using_part"))
    finding = when(isnull("types_done"), "no_visit").when(~part_used, "part_not_used")
    return (
        warranties.select(*WARRANTY_HISTORY.columns, finding.alias("finding"))
        .where(isnotnull("finding"))
        .distinct()
    )


def mechanic_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find days when a mechanic's visits overlap, with the pair count and peak concurrency.

    Overlapping pairs are counted without a self-join: a sweep line over the day's start and end
    events gives the number of active visits at each start. Visits with identical times are
    aggregated first, so events per day are bounded by the possible start times and catalog durations.
    """
    shift_key = [CENTER, "mechanic_name", "service_date"]
    db = open_tables(spark, source).where("service_history", all_not_null(shift_key))
    start = seconds_of_day(col("starting_time"))
    duration = hours_to_seconds(col("hours"))
    bookings = (
        compute_visit_hours(db, db.without_repeats("service_history"))
        .where(duration > 0)
        .groupBy(*shift_key, start.alias("start"), duration.alias("duration"))
        .agg(count("*").alias("visits"))
    )
    delta = col("step")
    active_count = col("running")
    deltas = create_map(
        "visits", "start", -col("visits"), col("start") + col("duration")
    )
    # End events sort before start events at the same time, so back-to-back visits don't overlap.
    window = Window.partitionBy(shift_key).orderBy("instant", "step")
    new_pairs = delta * (active_count - delta) + shiftright(delta * (delta - 1), 1)
    return (
        bookings.select(*shift_key, explode(deltas).alias("step", "instant"))
        .where(isnotnull("instant"))
        .withColumn(
            "running",
            F.sum(delta).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .where(delta > 0)
        .groupBy(shift_key)
        .agg(
            F.sum(delta).alias("visit_count"),
            F.sum(new_pairs).alias("clash_pairs"),
            F.max(active_count).alias("peak_visits"),
        )
        .where(col("clash_pairs") > 0)
    )

"""Data quality reports that list a table's invalid rows with the first rule each one violates.

See `rulebook` for the rule definitions and the meaning of `strict`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    sort_array,
)

from servicebay.functions.patterns import STAFF_DOMAIN
from servicebay.operators.joins import union_all
from servicebay.operators.rules import (
    Rule,
    audit_rows,
    validate_rows,
    find_suspect_rows,
)
from servicebay.parallel import run_in_parallel
from servicebay.plans.quality.references import TASK
from servicebay.plans.quality.rulebook import LATEST_YEAR, ValidationRules
from servicebay.sources.schema import BUSINESS_TABLES, PLATE, WARRANTY_HISTORY
from servicebay.sources.scratch import materialize
from servicebay.sources.tables import Source, open_tables

# Sentinel position for a service type's repair plan. Maintenance plans use their array index.
REPAIR_PLAN_POSITION = -1

# These tables stay small, so they are validated last, while the large ones are still being read.
_CATALOG_TABLES = ("basic_services", "part_catalog", "service_types")


def validate_sites(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return centers and distributors with a malformed ID or phone number, or with no details."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    return _find_violations(ruleset.db["sites"], ruleset.sites(), "id")


def validate_employees(
    spark: SparkSession,
    source: Source,
    *,
    staff_domain: str = STAFF_DOMAIN,
    strict: bool = False,
) -> DataFrame:
    """Return employees who fail a format, pay or foreign key rule, or fill an occupied role."""
    ruleset = ValidationRules(open_tables(spark, source), strict, staff_domain)
    return _find_violations(
        ruleset.db["employees"].drop("password"), ruleset.employees(), "id"
    )


def validate_customers(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return customers who fail a format or foreign key rule, or reuse a prior customer's email."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    return _find_violations(
        ruleset.db["customers"].drop("password"), ruleset.customers(), "id"
    )


def validate_passwords(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return employees and customers with a missing or malformed password, omitting its value."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    return union_all(
        validate_rows(ruleset.db[table], ruleset.passwords(table))
        .where(isnotnull("rule"))
        .select(lit(table).alias("table_name"), "id", "rule", "message")
        for table in ("employees", "customers")
    )


def validate_vehicles(
    spark: SparkSession,
    source: Source,
    *,
    latest_year: int = LATEST_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Return vehicles with an invalid license plate, year, mileage or foreign key."""
    ruleset = ValidationRules(
        open_tables(spark, source), strict, latest_year=latest_year
    )
    return _find_violations(ruleset.db["vehicles"], ruleset.vehicles(), PLATE)


def validate_part_catalog(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return parts with a malformed ID, a negative price or warranty term, or an unknown maker."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    return _find_violations(ruleset.db["part_catalog"], ruleset.part_catalog(), "id")


def validate_basic_services(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return tasks with an invalid labor charge, negative hours or quantity, or an unknown part."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    return _find_violations(
        ruleset.db["basic_services"], ruleset.basic_services(), "name", "maker", "model"
    )


def validate_service_types(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return invalid service types, repair plans and maintenance plans, labeled by `item`."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    invalid_types = validate_rows(
        ruleset.db["service_types"], ruleset.service_types()
    ).where(isnotnull("rule"))
    violations = union_all(
        [invalid_types.withColumn("item", lit("type")), find_invalid_plans(ruleset)]
    )
    return violations.select(
        "derived_type", "item", "maker", "model", "rule", "message"
    )


def validate_stock_levels(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return stock rows with out-of-range values, missing or duplicate keys, or invalid references."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    return _find_violations(
        ruleset.db["stock_levels"],
        ruleset.stock_levels(),
        "site_id",
        "part_id",
        "maker",
    )


def validate_service_history(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return visits with a malformed, missing or duplicate ID, or an unknown mechanic or reference."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    return _find_violations(
        ruleset.db["service_history"],
        ruleset.service_history(),
        "id",
        PLATE,
        "service_date",
    )


def validate_warranty_history(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return warranties with no matching vehicle or an invalid coverage period.

    Coverage must start on a service date and last for the part's warranty term.
    """
    ruleset = ValidationRules(open_tables(spark, source), strict)
    return _find_violations(
        ruleset.db["warranty_history"],
        ruleset.warranty_history(),
        *WARRANTY_HISTORY.columns,
    )


def validate_part_orders(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return orders with an invalid ID or quantity, or an unknown part, site or status."""
    ruleset = ValidationRules(open_tables(spark, source), strict)
    output_cols = ("id", "order_placement_date", "part_name")
    return _find_violations(
        ruleset.db["part_orders"], ruleset.part_orders(), *output_cols
    )


def rule_violations(
    spark: SparkSession,
    source: Source,
    *,
    strict: bool = False,
    staff_domain: str = STAFF_DOMAIN,
    latest_year: int = LATEST_YEAR,
) -> DataFrame:
    """Validate all tables and count the distinct rows that violate each rule.

    `first_fault_rows` counts only each row's first violation. It covers the violations reported
    by the `validate_*` jobs, plus the duplicate keys that a load rejects. Passwords and plans are
    reported as separate tables: `employee_passwords`, `customer_passwords`, `repair_plans` and
    `maintenance_plans`.
    """
    ruleset = ValidationRules(
        open_tables(spark, source), strict, staff_domain, latest_year
    )

    def check_table(name: str) -> DataFrame:
        audited = find_suspect_rows(
            ruleset.db[name].drop("password"), ruleset.for_table(name)
        )
        return audited.withColumn("table_name", lit(name))

    def check_passwords(user_type: str) -> DataFrame:
        audited = audit_rows(
            ruleset.db[f"{user_type}s"], ruleset.passwords(f"{user_type}s")
        )
        return audited.withColumn("table_name", lit(f"{user_type}_passwords"))

    def check_plans() -> DataFrame:
        return find_invalid_plans(ruleset).withColumn(
            "table_name", concat("item", lit("s"))
        )

    def count_violations(check: Callable[[], DataFrame]) -> DataFrame:
        """Run one check and eagerly materialize its violation counts.

        A single query plan for all checks would be re-optimized after every stage.
        """
        violations = check().selectExpr(
            "table_name", "rule AS first", "explode(broken_rules) AS rule"
        )
        return materialize(
            violations.groupBy("table_name", "rule").agg(
                violation_count, first_violation_count
            )
        )

    violation_count = count("*").alias("broken_rows")
    first_violation_count = count_if(col("rule") == col("first")).alias(
        "first_fault_rows"
    )
    large_tables = [
        table.name for table in BUSINESS_TABLES if table.name not in _CATALOG_TABLES
    ]
    checks = [
        *(
            partial(check_table, name)
            for name in (*large_tables[::-1], *_CATALOG_TABLES)
        ),
        check_plans,
    ]
    checks += [
        partial(check_passwords, user_type) for user_type in ("employee", "customer")
    ]
    return union_all(run_in_parallel(spark, count_violations, checks))


def find_invalid_plans(ruleset: ValidationRules) -> DataFrame:
    """Return invalid repair and maintenance plans, keyed by `derived_type` and `position`."""
    service_types = ruleset.db["service_types"]
    repair_plans = service_types.where(isnotnull("repair_tasks")).withColumns(
        {"position": lit(REPAIR_PLAN_POSITION), "tasks": col("repair_tasks")}
    )
    maintenance_plans = (
        service_types.select(
            "*", posexplode("maintenance_plans").alias("position", "plan")
        )
        .where(isnotnull("plan"))
        .select("derived_type", "base_type", "position", "plan.*")
    )

    def validate_plans(
        plan_type: str, plans: DataFrame, rules: list[Rule]
    ) -> DataFrame:
        key_cols = ["derived_type", "position"]
        unknown_tasks = (
            plans.select(*key_cols, explode("tasks").alias("task"))
            .join(TASK.values(ruleset.db, "task"), "task", "left_anti")
            .fillna({"task": "null"})
            .groupBy(key_cols)
            .agg(sort_array(collect_set("task")).alias("unknown_tasks"))
        )
        audited = audit_rows(plans.join(unknown_tasks, key_cols, "left"), rules)
        return audited.where(isnotnull("rule")).withColumn("item", lit(plan_type))

    return union_all(
        [
            validate_plans("repair_plan", repair_plans, ruleset.repair_plans()),
            validate_plans(
                "maintenance_plan", maintenance_plans, ruleset.maintenance_plans()
            ),
        ]
    )


def _find_violations(
    rows: DataFrame, rules: list[Rule], *output_cols: str
) -> DataFrame:
    return (
        find_suspect_rows(rows, rules)
        .where(isnotnull("rule"))
        .select(*output_cols, "rule", "message")
    )

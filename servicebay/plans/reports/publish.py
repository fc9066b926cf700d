"""Publish the fourteen standard retrievals and reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from servicebay.operators.joins import is_small, union_all
from servicebay.parallel import run_in_parallel
from servicebay.plans.billing.bills import BILLING_INPUTS
from servicebay.plans.billing.invoices import (
    INVOICE_CUTOFF,
    invoice,
    invoice_itemized,
    only_invoiced_visits,
)
from servicebay.plans.reports import owners, parts, vehicles, workload
from servicebay.plans.workshop.lines import REPAIR, joined_once
from servicebay.sources.schema import CENTER
from servicebay.sources.store import Location, Replace, open_store
from servicebay.sources.tables import Source, Tables, open_tables

REPORT_INPUTS = (*BILLING_INPUTS, "customers", "stock_levels", "sites")

# The reports, slowest first, and the options that each takes.
REPORTS = {
    invoice_itemized: ("as_of", "customer_id"),
    invoice: ("as_of", "customer_id"),
    owners.customers_missing_service: ("service_type",),
    owners.customers_unserviced: (),
    parts.most_used_parts: ("center_id",),
    parts.best_stock_source: ("part_name",),
    parts.inventory_levels: ("center_id",),
    vehicles.most_repaired_models: ("base_type",),
    vehicles.warrantied_repairs: ("end_date", "base_type"),
    vehicles.avg_mileage_by_service: (),
    vehicles.avg_mileage_by_center: (),
    workload.top_mechanics: (),
    workload.avg_weekly_hours: (),
    workload.avg_daily_visits: (),
}

Report = Callable[..., DataFrame]

# The reports that join the whole history to its vehicles, and the columns that they read of both.
_VEHICLE_JOIN_REPORTS = (
    parts.most_used_parts,
    vehicles.most_repaired_models,
    vehicles.avg_mileage_by_service,
    vehicles.avg_mileage_by_center,
    workload.top_mechanics,
    workload.avg_weekly_hours,
)
_VISIT_COLUMNS = ("service_type", "service_date", CENTER, "mechanic_name")
_VEHICLE_COLUMNS = ("maker", "model", "latest_service_type", "last_recorded_mileage")


def publish_reports(
    spark: SparkSession,
    source: Source,
    store: Location = None,
    *,
    service_type: str = "A",
    base_type: str = REPAIR,
    as_of: date = INVOICE_CUTOFF,
    end_date: date = vehicles.WARRANTY_REPORT_END,
    center_id: str | None = None,
    customer_id: str | None = None,
    part_name: str | None = None,
) -> DataFrame:
    """Publish each standard report as a table of its name, and return their sizes.

    The reports run side by side, and each replaces its predecessor only when complete. One that is
    already published from the same input and parameters is skipped, so a stopped run resumes.
    """
    db, store = open_tables(spark, source), open_store(spark, store)
    options = {
        "service_type": service_type,
        "base_type": base_type,
        "as_of": as_of,
        "end_date": end_date,
        "center_id": center_id,
        "customer_id": customer_id,
        "part_name": part_name,
    }
    inputs = db.fingerprint(REPORT_INPUTS)
    parameters = {
        report: {each: options[each] for each in REPORTS[report]} for report in REPORTS
    }
    stamps = {report: f"{inputs} {parameters[report]}" for report in REPORTS}
    due = {
        report
        for report in REPORTS
        if not store.is_stamped(report.__name__, stamps[report])
    }
    sources = _prepare_report_inputs(db, due, as_of, customer_id)

    def publish(report: Report) -> DataFrame:
        name = report.__name__
        if report in due:
            rows = report(spark, sources[report], **parameters[report])
            store.commit(Replace(name, rows), stamp=stamps[report])
        published = store.read(name)
        return published.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            lit(len(published.columns)).alias("column_count"),
        )

    return union_all(run_in_parallel(spark, publish, REPORTS))


def _prepare_report_inputs(
    db: Tables, due: set[Report], as_of: date, customer_id: str | None
) -> dict[Report, Tables]:
    """The tables for each report, with the large shuffles that several have in common done once."""
    common = {
        _VEHICLE_JOIN_REPORTS: partial(
            joined_once, db, _VISIT_COLUMNS, _VEHICLE_COLUMNS
        ),
        (invoice, invoice_itemized): partial(
            only_invoiced_visits, db, as_of, customer_id
        ),
    }
    groups = [
        group
        for group in common
        if len(due.intersection(group)) > 1 and not is_small(db["service_history"])
    ]
    sources = dict.fromkeys(due, db)
    for group, tables in zip(
        groups, run_in_parallel(db.spark, lambda each: common[each](), groups)
    ):
        sources |= dict.fromkeys(group, tables)
    return sources

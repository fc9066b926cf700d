"""Foreign key relationships between tables and their ON DELETE actions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from servicebay.sources.schema import CENTER, PLATE
from servicebay.sources.tables import Tables

CASCADE = "cascade"
RESTRICT = "restrict"


@dataclass(frozen=True)
class ReferencedKey:
    """Referenced columns of a parent table. For sites, `kinds` optionally restricts the rows."""

    name: str
    table: str
    columns: tuple[str, ...]
    kinds: tuple[str, ...] = ()

    @property
    def applies(self) -> Column:
        """Predicate matching the parent rows that can be referenced through this key."""
        return col("kind").isin(*self.kinds) if self.kinds else lit(True)

    def values(self, db: Tables, *column_names: str) -> DataFrame:
        """Return the parent key values, renamed to match the referencing columns."""
        return (
            db[self.table].where(self.applies).select(*self.columns).toDF(*column_names)
        )


ANY_SITE = ReferencedKey("site", "sites", ("id",))
STOCK_SITE = ReferencedKey(
    "center or distributor", "sites", ("id",), kinds=("center", "distributor")
)
SERVICE_CENTER = ReferencedKey("center", "sites", ("id",), kinds=("center",))
EMPLOYEE = ReferencedKey("employee", "employees", ("id",))
EMPLOYEE_NAME = ReferencedKey("employee name", "employees", ("name",))
CUSTOMER = ReferencedKey("customer", "customers", ("id",))
VEHICLE = ReferencedKey("vehicle", "vehicles", (PLATE,))
SERVICE_TYPE = ReferencedKey("service type", "service_types", ("derived_type",))
PART = ReferencedKey("part", "part_catalog", ("id",))
PART_NAME = ReferencedKey("part name", "part_catalog", ("maker", "name"))
TASK = ReferencedKey("task", "basic_services", ("name",))
MAKER = ReferencedKey("maker", "basic_services", ("maker",))
MODEL = ReferencedKey("model", "basic_services", ("maker", "model"))
ORDER = ReferencedKey("order", "part_orders", ("id",))


@dataclass(frozen=True)
class ForeignKey:
    table: str
    columns: tuple[str, ...]
    parent: ReferencedKey
    on_delete: str = RESTRICT


# Visits reference mechanics by name, and orders reference parts by name. These references are
# validated on write but are not foreign keys: they neither restrict nor cascade deletes.
FOREIGN_KEYS = (
    ForeignKey("employees", (CENTER,), SERVICE_CENTER),
    ForeignKey("customers", (CENTER,), SERVICE_CENTER),
    ForeignKey("part_catalog", ("maker",), MAKER),
    ForeignKey("basic_services", ("part_id",), PART),
    ForeignKey("vehicles", ("maker", "model"), MODEL),
    ForeignKey("vehicles", ("customer_id",), CUSTOMER),
    ForeignKey("vehicles", ("latest_service_type",), SERVICE_TYPE),
    ForeignKey("stock_levels", ("site_id",), ANY_SITE, CASCADE),
    ForeignKey("stock_levels", ("part_id",), PART, CASCADE),
    ForeignKey("stock_levels", ("maker",), MAKER, CASCADE),
    ForeignKey("service_history", (PLATE,), VEHICLE),
    ForeignKey("service_history", ("service_type",), SERVICE_TYPE),
    ForeignKey("service_history", ("customer_id",), CUSTOMER),
    ForeignKey("service_history", (CENTER,), SERVICE_CENTER),
    ForeignKey("warranty_history", (PLATE,), VEHICLE, CASCADE),
    ForeignKey("warranty_history", ("part_id",), PART, CASCADE),
    ForeignKey("part_orders", ("maker",), MAKER),
    ForeignKey("part_orders", ("source_id",), ANY_SITE),
    ForeignKey("part_orders", ("destination_id",), ANY_SITE),
    ForeignKey("notifications", (CENTER,), SERVICE_CENTER),
)

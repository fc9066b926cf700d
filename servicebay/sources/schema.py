"""Table definitions: columns, types, keys and the columns used to detect empty rows."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
DATE = DateType()

PLATE = "license_plate_number"
CENTER = "service_center_id"

# Allowed values for enum columns.
MANAGER, RECEPTIONIST, MECHANIC = ROLES = ("Manager", "Receptionist", "Mechanics")
PAYROLL_FREQUENCIES = ("monthly", "hourly")
COMPLETE, PENDING, DELAYED = ORDER_STATUSES = ("Complete", "Pending", "Delayed")


def fields(**types: DataType) -> StructType:
    """Build a struct of nullable fields, so that invalid rows can still be read for validation."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition. A row is considered empty if all of its `required` columns are null."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


SITES = Table(
    "sites",
    fields(id=TEXT, kind=TEXT, name=TEXT, address=TEXT, telephone_number=TEXT),
    key=("id",),
)

EMPLOYEES = Table(
    "employees",
    fields(
        id=TEXT,
        name=TEXT,
        address=TEXT,
        email_address=TEXT,
        phone_number=TEXT,
        service_center_id=TEXT,
        role=TEXT,
        starting_date=DATE,
        compensation=INT,
        payroll_frequency=TEXT,
        password=TEXT,
    ),
    key=("id",),
    required=(
        "name",
        "address",
        "email_address",
        "phone_number",
        "starting_date",
        "compensation",
    ),
)

CUSTOMERS = Table(
    "customers",
    fields(
        id=TEXT,
        name=TEXT,
        address=TEXT,
        email_address=TEXT,
        phone_number=TEXT,
        service_center_id=TEXT,
        password=TEXT,
    ),
    key=("id",),
    required=("name", "address", "email_address", "phone_number"),
)

PART_CATALOG = Table(
    "part_catalog",
    fields(id=TEXT, name=TEXT, maker=TEXT, price=INT, warranty=INT),
    key=("id",),
    required=("name", "price"),
)

BASIC_SERVICES = Table(
    "basic_services",
    fields(
        name=TEXT,
        maker=TEXT,
        model=TEXT,
        labor_charge_type=TEXT,
        labor_rate=INT,
        required_hours=DoubleType(),
        part_id=TEXT,
        quantity=INT,
    ),
    key=("name", "maker", "model"),
    required=("required_hours", "quantity"),
)

SERVICE_TYPES = Table(
    "service_types",
    fields(
        derived_type=TEXT,
        base_type=TEXT,
        cause=TEXT,
        diagnostic_fee=INT,
        repair_tasks=ArrayType(TEXT),
        maintenance_plans=ArrayType(
            fields(maker=TEXT, model=TEXT, mileage_threshold=INT, tasks=ArrayType(TEXT))
        ),
    ),
    key=("derived_type",),
)

VEHICLES = Table(
    "vehicles",
    fields(
        license_plate_number=TEXT,
        maker=TEXT,
        model=TEXT,
        manufacture_year=INT,
        customer_id=TEXT,
        purchase_date=DATE,
        last_recorded_mileage=INT,
        latest_service_type=TEXT,
        latest_service_date=DATE,
    ),
    key=(PLATE,),
    required=("manufacture_year", "purchase_date"),
)

STOCK_LEVELS = Table(
    "stock_levels",
    fields(
        site_id=TEXT,
        part_id=TEXT,
        maker=TEXT,
        delivery_window=INT,
        current_quantity=INT,
        minimum_inventory_threshold=INT,
        minimum_order_quantity=INT,
    ),
    key=("site_id", "part_id", "maker"),
)

SERVICE_HISTORY = Table(
    "service_history",
    fields(
        id=TEXT,
        license_plate_number=TEXT,
        service_type=TEXT,
        service_date=DATE,
        customer_id=TEXT,
        service_center_id=TEXT,
        starting_time=TEXT,
        mechanic_name=TEXT,
    ),
    key=("id",),
    required=("service_date", "starting_time", "mechanic_name"),
)

WARRANTY_HISTORY = Table(
    "warranty_history",
    fields(
        license_plate_number=TEXT, part_id=TEXT, service_date=DATE, expiration_date=DATE
    ),
    key=(PLATE, "part_id", "service_date"),
    required=("service_date", "expiration_date"),
)

PART_ORDERS = Table(
    "part_orders",
    fields(
        id=TEXT,
        order_placement_date=DATE,
        expected_delivery_date=DATE,
        actual_delivery_date=DATE,
        maker=TEXT,
        part_name=TEXT,
        quantity=INT,
        source_id=TEXT,
        destination_id=TEXT,
        order_status=TEXT,
    ),
    key=("id",),
    required=(
        "order_placement_date",
        "expected_delivery_date",
        "part_name",
        "quantity",
    ),
)

NOTIFICATIONS = Table(
    "notifications",
    fields(id=TEXT, starting_date=DATE, service_center_id=TEXT, order_message=TEXT),
    key=("id",),
    required=("starting_date", "order_message"),
)

WRITE_REQUESTS = Table(
    "write_requests",
    fields(
        request_id=LongType(),
        statement_id=LongType(),
        sent_at=TimestampNTZType(),
        kind=TEXT,
        row_id=TEXT,
        person=fields(
            name=TEXT,
            address=TEXT,
            email_address=TEXT,
            phone_number=TEXT,
            password=TEXT,
            service_center_id=TEXT,
            role=TEXT,
            starting_date=TEXT,
            compensation=TEXT,
            payroll_frequency=TEXT,
        ),
        visit=fields(
            license_plate_number=TEXT,
            service_type=TEXT,
            service_date=TEXT,
            customer_id=TEXT,
            service_center_id=TEXT,
            starting_time=TEXT,
            mechanic_name=TEXT,
        ),
        part_order=fields(
            order_placement_date=TEXT,
            expected_delivery_date=TEXT,
            actual_delivery_date=TEXT,
            maker=TEXT,
            part_name=TEXT,
            quantity=TEXT,
            source_id=TEXT,
            destination_id=TEXT,
        ),
        notice=fields(starting_date=TEXT, service_center_id=TEXT, order_message=TEXT),
    ),
    key=("request_id",),
)

MODEL_DELETES = Table(
    "model_deletes",
    fields(request_id=LongType(), kind=TEXT, maker=TEXT, model=TEXT),
    key=("request_id",),
)

# Archives: notices that were sent before the store was set up, and tasks of discontinued models.
NOTICE_HISTORY = replace(NOTIFICATIONS, name="notice_history")
RETIRED_SERVICES = replace(BASIC_SERVICES, name="retired_services")

# In load order: parent tables come before the tables that reference them.
BUSINESS_TABLES = (
    SITES,
    EMPLOYEES,
    CUSTOMERS,
    PART_CATALOG,
    BASIC_SERVICES,
    SERVICE_TYPES,
    VEHICLES,
    STOCK_LEVELS,
    SERVICE_HISTORY,
    WARRANTY_HISTORY,
    PART_ORDERS,
)

REQUEST_TABLES = (WRITE_REQUESTS, MODEL_DELETES)
ARCHIVE_TABLES = (NOTICE_HISTORY, RETIRED_SERVICES)
OPTIONAL_TABLES = {table.name: table for table in (NOTIFICATIONS, *ARCHIVE_TABLES)}
TABLES = {
    table.name: table for table in (*BUSINESS_TABLES, *REQUEST_TABLES)
} | OPTIONAL_TABLES

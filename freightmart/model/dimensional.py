"""Warehouse schema: four static lookups, six dimensions, two facts, a bridge and the reject log."""

from freightmart.model.table import Field, Table, foreign_key, text


def _nullable_foreign_key(name: str, parent: str) -> Field:
    return Field(name, "bigint", nullable=True, parent=parent)


def _date_key_field(name: str, nullable: bool = False) -> Field:
    return Field(name, "int", nullable=nullable, parent="dim_date")


DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("day_of_week", "smallint"),
        text("day_name"),
        Field("day_of_month", "smallint"),
        Field("day_of_year", "smallint"),
        Field("week_of_year", "smallint"),
        Field("month_num", "smallint"),
        text("month_name"),
        Field("quarter", "smallint"),
        Field("year", "smallint"),
        Field("is_weekend", "boolean"),
        Field("is_holiday", "boolean"),
    ),
)

DIM_STATUS = Table(
    "dim_status", (Field("status_key", "bigint"), text("domain"), text("status_name"))
)

DIM_VEHICLE_TYPE = Table(
    "dim_vehicle_type", (Field("vehicle_type_key", "bigint"), text("type_name"))
)

DIM_EMPLOYEE_ROLE = Table(
    "dim_employee_role", (Field("role_key", "bigint"), text("role_name"))
)

DIM_GEOGRAPHY = Table(
    "dim_geography",
    (Field("geography_key", "bigint"), text("city"), text("country")),
    unique=(("city", "country"),),
)

DIM_CLIENT = Table(
    "dim_client",
    (
        Field("client_key", "bigint"),
        Field("client_id", "bigint"),
        text("company_name"),
        text("contact_name", nullable=True),
        text("email"),
        text("phone", nullable=True),
        foreign_key("geography_key", "dim_geography"),
        Field("valid_from", "date"),
        Field("valid_to", "date", nullable=True),
        Field("is_current", "boolean"),
        Field("scd_version", "int"),
    ),
    unique=(("client_id", "scd_version"),),
)

DIM_WAREHOUSE = Table(
    "dim_warehouse",
    (
        Field("warehouse_key", "bigint"),
        text("name"),
        foreign_key("geography_key", "dim_geography"),
        Field("capacity_m3", "decimal(10,2)"),
    ),
)

DIM_VEHICLE = Table(
    "dim_vehicle",
    (
        Field("vehicle_key", "bigint"),
        text("plate_number"),
        text("model"),
        foreign_key("vehicle_type_key", "dim_vehicle_type"),
        Field("capacity_kg", "decimal(10,2)"),
        Field("capacity_m3", "decimal(10,2)"),
        Field("manufacture_year", "smallint"),
    ),
)

MAX_FULL_NAME_LENGTH = 200

DIM_EMPLOYEE = Table(
    "dim_employee",
    (
        Field("employee_key", "bigint"),
        text("full_name", MAX_FULL_NAME_LENGTH),
        foreign_key("role_key", "dim_employee_role"),
        Field("hired_date", "date"),
    ),
)

DIM_ROUTE = Table(
    "dim_route",
    (
        Field("route_key", "bigint"),
        text("name"),
        foreign_key("origin_geography_key", "dim_geography"),
        foreign_key("dest_geography_key", "dim_geography"),
        Field("distance_km", "decimal(10,2)", nullable=True),
        Field("estimated_hours", "decimal(6,2)", nullable=True),
    ),
)

FACT_SHIPMENTS = Table(
    "fact_shipments",
    (
        Field("shipment_fact_id", "bigint"),
        Field("shipment_id", "bigint"),
        foreign_key("client_key", "dim_client"),
        _nullable_foreign_key("vehicle_key", "dim_vehicle"),
        _nullable_foreign_key("route_key", "dim_route"),
        _nullable_foreign_key("origin_warehouse_key", "dim_warehouse"),
        _nullable_foreign_key("dest_warehouse_key", "dim_warehouse"),
        foreign_key("status_key", "dim_status"),
        _date_key_field("scheduled_date_key"),
        _date_key_field("delivered_date_key", nullable=True),
        Field("total_weight_kg", "decimal(10,2)", nullable=True),
        Field("total_volume_m3", "decimal(10,2)", nullable=True),
        Field("item_count", "int"),
        Field("declared_value_total", "decimal(14,2)", nullable=True),
        Field("distance_km", "decimal(10,2)", nullable=True),
        Field("days_in_transit", "int", nullable=True),
    ),
    unique=(("shipment_id",),),
    dated_by="scheduled_date_key",
)

FACT_INVOICES = Table(
    "fact_invoices",
    (
        Field("invoice_fact_id", "bigint"),
        Field("invoice_id", "bigint"),
        Field("shipment_id", "bigint"),
        foreign_key("client_key", "dim_client"),
        _date_key_field("issued_date_key"),
        _date_key_field("due_date_key"),
        _date_key_field("paid_date_key", nullable=True),
        foreign_key("status_key", "dim_status"),
        Field("amount", "decimal(12,2)"),
        Field("days_to_pay", "int", nullable=True),
        Field("days_overdue", "int"),
    ),
    unique=(("invoice_id",),),
    dated_by="issued_date_key",
)

BRIDGE_SHIPMENT_EMPLOYEES = Table(
    "bridge_shipment_employees",
    (
        foreign_key("shipment_fact_id", "fact_shipments"),
        foreign_key("employee_key", "dim_employee"),
        foreign_key("role_key", "dim_employee_role"),
        Field("event_count", "int"),
    ),
    key_width=2,
)

MIGRATION_ERRORS = Table(
    "migration_errors",
    (
        Field("error_id", "bigint"),
        text("run_id"),
        Field("migrated_at", "timestamp_ntz"),
        text("source_table"),
        text("source_id"),
        text("target_table"),
        text("error_code"),
        text("error_msg"),
        text("error_detail"),
    ),
)

# Seeded once and preserved across reloads.
LOOKUP_TABLES = {
    table.name: table
    for table in (DIM_DATE, DIM_STATUS, DIM_VEHICLE_TYPE, DIM_EMPLOYEE_ROLE)
}

# Loaded from the operational tables. Listed in dependency order, parents before children.
DERIVED_TABLES = {
    table.name: table
    for table in (
        DIM_GEOGRAPHY,
        DIM_CLIENT,
        DIM_WAREHOUSE,
        DIM_VEHICLE,
        DIM_EMPLOYEE,
        DIM_ROUTE,
        FACT_SHIPMENTS,
        FACT_INVOICES,
        BRIDGE_SHIPMENT_EMPLOYEES,
    )
}

WAREHOUSE_TABLES = LOOKUP_TABLES | DERIVED_TABLES


def with_dependencies(*names: str) -> set[str]:
    """Return the given warehouse table names and their transitive foreign key dependencies."""
    parents = {field.parent for name in names for field in WAREHOUSE_TABLES[name].links}
    return set(names) | (with_dependencies(*parents) if parents else set())


def qualified_name(name: str) -> str:
    """Return the schema-qualified table name used in summaries and the reject log."""
    return f"dwh.{name}"

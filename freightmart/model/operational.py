"""Schemas of the ten operational tables and the input feeds that modify them."""

from freightmart.model import business
from freightmart.model.table import (
    ComputedDefault,
    Field,
    OnDelete,
    Table,
    foreign_key,
    text,
)

_AUDIT_FIELDS = (
    Field("updated_at", "timestamp_ntz", nullable=True),
    Field("version", "int", default=1),
)

CLIENT_ACCOUNTS = Table(
    "client_accounts",
    (
        Field("client_id", "bigint"),
        text("company_name", 200),
        text("contact_name", 100, nullable=True),
        text("email", 150),
        text("phone", 20, nullable=True),
        text("address", nullable=True),
        text("city", 100, nullable=True),
        text("country", 100, default=business.HOME_COUNTRY),
        Field("created_at", "timestamp_ntz", default=ComputedDefault.CLOCK),
        *_AUDIT_FIELDS,
    ),
    unique=(("email",),),
)

WAREHOUSES = Table(
    "warehouses",
    (
        Field("warehouse_id", "bigint"),
        text("name", 150),
        text("address"),
        text("city", 100),
        text("country", 100, default=business.HOME_COUNTRY),
        Field("capacity_m3", "decimal(10,2)"),
        Field("is_active", "boolean", default=True),
        *_AUDIT_FIELDS,
    ),
)

EMPLOYEES = Table(
    "employees",
    (
        Field("employee_id", "bigint"),
        text("first_name", 100),
        text("last_name", 100),
        text("role", 50, allowed=business.EMPLOYEE_ROLES),
        text("email", 150),
        text("phone", 20, nullable=True),
        Field("hired_at", "date", default=ComputedDefault.CLOCK),
        Field("is_active", "boolean", default=True),
        *_AUDIT_FIELDS,
    ),
    unique=(("email",),),
)

VEHICLES = Table(
    "vehicles",
    (
        Field("vehicle_id", "bigint"),
        text("plate_number", 20),
        text("model", 100),
        text("type", 50, allowed=business.VEHICLE_TYPES),
        Field("capacity_kg", "decimal(10,2)"),
        Field("capacity_m3", "decimal(10,2)"),
        Field("year", "smallint"),
        Field("is_available", "boolean", default=True),
        foreign_key("assigned_driver", "employees", OnDelete.SET_NULL),
        *_AUDIT_FIELDS,
    ),
    unique=(("plate_number",),),
)

ROUTES = Table(
    "routes",
    (
        Field("route_id", "bigint"),
        text("name", 150),
        text("origin_city", 100),
        text("dest_city", 100),
        Field("distance_km", "decimal(10,2)", nullable=True),
        Field("estimated_hours", "decimal(6,2)", nullable=True),
        *_AUDIT_FIELDS,
    ),
)

SHIPMENTS = Table(
    "shipments",
    (
        Field("shipment_id", "bigint"),
        foreign_key("client_id", "client_accounts", OnDelete.RESTRICT),
        foreign_key("vehicle_id", "vehicles", OnDelete.SET_NULL),
        foreign_key("route_id", "routes", OnDelete.SET_NULL),
        foreign_key("origin_warehouse", "warehouses", OnDelete.SET_NULL),
        foreign_key("dest_warehouse", "warehouses", OnDelete.SET_NULL),
        text("status", 50, allowed=business.SHIPMENT_STATUSES, default="pending"),
        Field("total_weight_kg", "decimal(10,2)", nullable=True),
        Field("total_volume_m3", "decimal(10,2)", nullable=True),
        Field("scheduled_date", "date"),
        Field("delivered_at", "timestamp_ntz", nullable=True),
        text("notes", nullable=True),
        Field("created_at", "timestamp_ntz", default=ComputedDefault.CLOCK),
        *_AUDIT_FIELDS,
    ),
)

SHIPMENT_ITEMS = Table(
    "shipment_items",
    (
        Field("item_id", "bigint"),
        foreign_key("shipment_id", "shipments", OnDelete.CASCADE),
        text("description", 255),
        Field("quantity", "int", positive=True),
        Field("weight_kg", "decimal(10,3)"),
        Field("volume_m3", "decimal(10,3)", nullable=True),
        Field("is_fragile", "boolean", default=False),
        Field("is_hazardous", "boolean", default=False),
        Field("declared_value", "decimal(12,2)", nullable=True),
    ),
)

DELIVERY_EVENTS = Table(
    "delivery_events",
    (
        Field("event_id", "bigint"),
        foreign_key("shipment_id", "shipments", OnDelete.CASCADE),
        foreign_key("employee_id", "employees", OnDelete.SET_NULL),
        text("event_type", 80, allowed=business.EVENT_TYPES),
        text("location", 200, nullable=True),
        text("notes", nullable=True),
        Field("occurred_at", "timestamp_ntz", default=ComputedDefault.CLOCK),
    ),
    has_copies=True,
)

INVOICES = Table(
    "invoices",
    (
        Field("invoice_id", "bigint"),
        foreign_key("shipment_id", "shipments", OnDelete.RESTRICT),
        foreign_key("client_id", "client_accounts", OnDelete.RESTRICT),
        Field("amount", "decimal(12,2)"),
        text("currency", 3, default=business.HOME_CURRENCY),
        Field("issued_at", "date", default=ComputedDefault.CLOCK),
        Field("due_at", "date"),
        Field("paid_at", "date", nullable=True),
        text("status", 20, allowed=business.INVOICE_STATUSES, default="unpaid"),
        *_AUDIT_FIELDS,
    ),
)

WAREHOUSE_INVENTORY = Table(
    "warehouse_inventory",
    (
        Field("inventory_id", "bigint"),
        foreign_key("warehouse_id", "warehouses", OnDelete.CASCADE),
        foreign_key("item_id", "shipment_items", OnDelete.CASCADE),
        Field("stored_at", "timestamp_ntz", default=ComputedDefault.CLOCK),
        Field("removed_at", "timestamp_ntz", nullable=True),
        text("slot_label", 50, nullable=True),
        *_AUDIT_FIELDS,
    ),
    unique=(("warehouse_id", "item_id"),),
)

# Listed in load order, parents before children.
OPERATIONAL_TABLES = {
    table.name: table
    for table in (
        CLIENT_ACCOUNTS,
        WAREHOUSES,
        EMPLOYEES,
        VEHICLES,
        ROUTES,
        SHIPMENTS,
        SHIPMENT_ITEMS,
        DELIVERY_EVENTS,
        INVOICES,
        WAREHOUSE_INVENTORY,
    )
}

# Change requests. `change_kind` determines which of the nullable columns are populated.
CHANGE_FEED = Table(
    "change_feed",
    (
        Field("change_id", "bigint"),
        text("change_kind"),
        Field("changed_at", "timestamp_ntz"),
        Field("client_id", "bigint", nullable=True),
        Field("shipment_id", "bigint", nullable=True),
        Field("invoice_id", "bigint", nullable=True),
        Field("item_id", "bigint", nullable=True),
        Field("employee_id", "bigint", nullable=True),
        Field("vehicle_id", "bigint", nullable=True),
        Field("route_id", "bigint", nullable=True),
        Field("warehouse_id", "bigint", nullable=True),
        *(text(name, nullable=True) for name in business.CLIENT_DETAIL_COLUMNS),
        text("status", nullable=True),
        Field("delivered_at", "timestamp_ntz", nullable=True),
        Field("paid_at", "date", nullable=True),
        Field("base_version", "int", nullable=True),
    ),
    has_copies=True,
)

# Back-office edits. `EDIT_TARGETS` lists the columns set by each kind except client updates.
EDIT_FEED = Table(
    "edit_feed",
    (
        Field("change_id", "bigint"),
        text("change_kind"),
        Field("changed_at", "timestamp_ntz"),
        Field("client_id", "bigint", nullable=True),
        Field("warehouse_id", "bigint", nullable=True),
        Field("employee_id", "bigint", nullable=True),
        Field("vehicle_id", "bigint", nullable=True),
        Field("route_id", "bigint", nullable=True),
        Field("shipment_id", "bigint", nullable=True),
        Field("inventory_id", "bigint", nullable=True),
        Field("assigned_driver", "bigint", nullable=True),
        *(
            text(name, nullable=True)
            for name in (*business.CLIENT_DETAIL_COLUMNS, "role", "slot_label")
        ),
        Field("is_active", "boolean", nullable=True),
        Field("is_available", "boolean", nullable=True),
        Field("capacity_m3", "decimal(10,2)", nullable=True),
        Field("distance_km", "decimal(10,2)", nullable=True),
        Field("estimated_hours", "decimal(6,2)", nullable=True),
        Field("removed_at", "timestamp_ntz", nullable=True),
    ),
    has_copies=True,
)

EDIT_TARGETS = {
    "warehouse_update": (WAREHOUSES, ("capacity_m3", "is_active")),
    "employee_update": (EMPLOYEES, ("role", "is_active")),
    "vehicle_update": (VEHICLES, ("assigned_driver", "is_available")),
    "route_update": (ROUTES, ("distance_km", "estimated_hours")),
    "shipment_assign": (SHIPMENTS, ("vehicle_id", "route_id")),
    "inventory_update": (WAREHOUSE_INVENTORY, ("removed_at", "slot_label")),
}

# Staged CSV files, one row per record. Line 1 of each file is its header.
CSV_LINES = Table(
    "csv_lines",
    (
        Field("line_id", "bigint"),
        text("folder"),
        text("table_name"),
        Field("file_id", "bigint"),
        Field("line_no", "int"),
        text("line_text"),
    ),
)

# Raw CSV files not yet split into records, stored as text chunks with arbitrary boundaries.
CSV_FILES = Table(
    "csv_files",
    (
        Field("piece_id", "bigint"),
        text("folder"),
        text("table_name"),
        text("piece_text"),
    ),
)

SOURCE_TABLES = OPERATIONAL_TABLES | {
    table.name: table for table in (CHANGE_FEED, EDIT_FEED, CSV_LINES, CSV_FILES)
}

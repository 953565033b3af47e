"""Shipment and invoice fact tables, and the shipment-employee bridge table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.model.business import OPEN_INVOICE_STATUSES
from freightmart.operators.joins import add_exists_flag, join_skewed
from freightmart.operators.selection import deduplicate_feed
from freightmart.warehouse.lookups import EMPLOYEE_ROLE, INVOICE_STATUS, SHIPMENT_STATUS
from freightmart.warehouse.rejects import (
    NO_MATCH,
    NUMERIC_OVERFLOW,
    FOREIGN_KEY_VIOLATION,
    RULE_FAILED,
    MULTIPLE_MATCHES,
    Candidates,
    Check,
    RejectRules,
)
from freightmart.warehouse.star import StarSchema

_CLIENT_AND_STATUS_CHECKS = (
    Check("client_key IS NULL", NO_MATCH, "Client {client_id} is not in dim_client"),
    Check(
        "current_versions > 1",
        MULTIPLE_MATCHES,
        "Client {client_id} has several current versions",
    ),
    Check("status_key IS NULL", NO_MATCH, 'Status "{status}" is not in dim_status'),
)

SHIPMENT_RULES = RejectRules(
    source_table="public.shipments",
    source_id="{shipment_id}",
    detail=("shipment_id", "client_id", "status", "scheduled_date"),
    checks=(
        *_CLIENT_AND_STATUS_CHECKS,
        Check(
            "scheduled_date_key IS NULL",
            NO_MATCH,
            "{scheduled_date} is outside the calendar",
        ),
        Check(
            "item_value IS NOT NULL AND declared_value_total IS NULL",
            NUMERIC_OVERFLOW,
            "The declared value {item_value} does not fit decimal(14,2)",
        ),
        *(
            Check(
                f"{column} IS NOT NULL AND {column}_known IS NULL",
                FOREIGN_KEY_VIOLATION,
                f"{column} {{{column}}} is not in its dimension",
            )
            for column in (
                "vehicle_id",
                "route_id",
                "origin_warehouse",
                "dest_warehouse",
            )
        ),
    ),
)

INVOICE_RULES = RejectRules(
    source_table="public.invoices",
    source_id="{invoice_id}",
    detail=("invoice_id", "client_id", "status", "issued_at", "due_at"),
    checks=(
        *_CLIENT_AND_STATUS_CHECKS,
        Check(
            "issued_date_key IS NULL", NO_MATCH, "{issued_at} is outside the calendar"
        ),
        Check(
            "due_date_key IS NULL",
            RULE_FAILED,
            "due_at date {due_at} not found in dim_date",
        ),
    ),
)

BRIDGE_RULES = RejectRules(
    source_table="public.delivery_events",
    source_id="shipment_id={shipment_id}/employee_id={employee_id}",
    detail=("shipment_id", "employee_id", "role", "event_count"),
    checks=(
        Check(
            "shipment_fact_id IS NULL OR role_key IS NULL",
            RULE_FAILED,
            "fact_shipments row missing for shipment_id {shipment_id}; it likely failed migration",
        ),
        Check(
            "employee_known IS NULL",
            FOREIGN_KEY_VIOLATION,
            "Employee {employee_id} is not in dim_employee",
        ),
    ),
)


def compute_item_totals(items: DataFrame) -> DataFrame:
    """Count line items and sum `declared_value` (a line total, not a unit value) per shipment."""
    return items.groupBy("shipment_id").agg(
        F.count("*").alias("item_lines"), F.sum("declared_value").alias("item_value")
    )


def build_shipment_facts(
    shipments: DataFrame, item_totals: DataFrame, star: StarSchema
) -> Candidates:
    """Build one fact row per shipment, with its dimension keys and measures.

    `item_totals` is the output of `compute_item_totals`. A delivery date outside the calendar
    range gets a null date key, but `days_in_transit` is still computed.
    """
    routes = star["dim_route"].selectExpr(
        "route_key AS route_id", "distance_km", "true AS route_id_known"
    )
    vehicles = star["dim_vehicle"].selectExpr(
        "vehicle_key AS vehicle_id", "true AS vehicle_id_known"
    )

    df = shipments.join(item_totals, "shipment_id", "left")
    df = star.join_keys(df, star.current_clients(), "client_id")
    df = star.join_keys(df, vehicles, "vehicle_id")
    # Routes and warehouses do not grow with data volume, so they are joined last and are
    # broadcast as long as they stay under Spark's auto-broadcast threshold.
    df = df.join(routes, "route_id", "left")
    for join_key in ("origin_warehouse", "dest_warehouse"):
        warehouses = star["dim_warehouse"].selectExpr(
            f"warehouse_key AS {join_key}", f"true AS {join_key}_known"
        )
        df = df.join(warehouses, join_key, "left")
    keyed_df = df.withColumns(
        {
            "status_key": star.lookups.key_of(SHIPMENT_STATUS),
            "scheduled_date_key": star.lookups.date_key("scheduled_date"),
            "delivered_date_key": star.lookups.date_key("date(delivered_at)"),
        }
    )
    facts_df = keyed_df.selectExpr(
        "*",
        "vehicle_id AS vehicle_key",
        "route_id AS route_key",
        "origin_warehouse AS origin_warehouse_key",
        "dest_warehouse AS dest_warehouse_key",
        "int(zeroifnull(item_lines)) AS item_count",
        "try_cast(item_value AS decimal(14,2)) AS declared_value_total",
        "datediff(date(delivered_at), scheduled_date) AS days_in_transit",
    )
    return Candidates(facts_df, SHIPMENT_RULES)


def build_invoice_facts(
    invoices: DataFrame, star: StarSchema, as_of: date
) -> Candidates:
    """Build one fact row per invoice, whether or not its shipment is loaded.

    Amounts stay in their original currency.
    """
    is_open = F.col("status").isin(*OPEN_INVOICE_STATUSES)
    days_past_due = F.expr(f"greatest(datediff(DATE'{as_of}', due_at), 0)")
    df = star.join_keys(invoices, star.current_clients(), "client_id").withColumns(
        {
            "status_key": star.lookups.key_of(INVOICE_STATUS),
            "issued_date_key": star.lookups.date_key("issued_at"),
            "due_date_key": star.lookups.date_key("due_at"),
            "paid_date_key": star.lookups.date_key("paid_at"),
            "days_to_pay": F.datediff("paid_at", "issued_at"),
            "days_overdue": F.when(is_open, days_past_due).otherwise(0),
        }
    )
    return Candidates(df, INVOICE_RULES)


def build_bridge_rows(
    events: DataFrame, employees: DataFrame, star: StarSchema
) -> Candidates:
    """Build one bridge row per shipment and employee who logged events for it.

    Each row has the employee's current role. Events with no match in `employees` are dropped.
    """
    employee_events = events.filter("employee_id IS NOT NULL")
    event_counts = (
        deduplicate_feed(employee_events, "event_id", "shipment_id", "employee_id")
        .groupBy("shipment_id", "employee_id")
        .agg(F.expr("int(count(*)) AS event_count"))
    )
    role_key = star.lookups.key_of(EMPLOYEE_ROLE).alias("role_key")
    roles = employees.select("employee_id", "role", role_key)
    employee_keys = star["dim_employee"].select("employee_key")
    employee_lookup = add_exists_flag(
        roles, "employee_id", employee_keys, "employee_known"
    )
    shipment_keys = star["fact_shipments"].select("shipment_id", "shipment_fact_id")

    df = join_skewed(
        star.join_keys(event_counts, employee_lookup, "employee_id", "inner"),
        shipment_keys,
        "shipment_id",
    )
    return Candidates(df.selectExpr("*", "employee_id AS employee_key"), BRIDGE_RULES)


def get_bridge_pairs(star: StarSchema) -> DataFrame:
    """Return the `shipment_id` and `employee_id` of every row in the bridge table."""
    shipments = star["fact_shipments"].select("shipment_fact_id", "shipment_id")
    bridge = star["bridge_shipment_employees"].join(shipments, "shipment_fact_id")
    return bridge.selectExpr("shipment_id", "employee_key AS employee_id")

"""Test data for a fictional carrier, small enough to calculate expected reports by hand."""

from tests.support import records

TABLES = {
    "client_accounts": records(
        "city country",
        ("Almaty", "Kazakhstan"),
        (None, "Kazakhstan"),
        ("Astana", "Kazakhstan"),
        (None, "Uzbekistan"),
    ),
    "warehouses": records("city", ("Almaty",), ("Astana",)),
    "vehicles": records("type", ("truck",)),
    "employees": records("role", ("driver",), ("dispatcher",), ("manager",)),
    "routes": records(
        "origin_city dest_city distance_km",
        ("Almaty", "Astana", 1200),
        ("Astana", "Aktau", 2400),
    ),
    "shipments": records(
        "client_id route_id status total_weight_kg scheduled_date delivered_at",
        (1, 1, "delivered", 100, "2026-01-10", "2026-01-12 12:00"),
        (1, 1, "cancelled", 50, "2026-02-01", None),
        (2, None, "pending", None, "2026-05-20", None),
        (4, 1, "delivered", 10, "2026-03-05", "2026-03-04 18:00"),
        (2, 1, "returned", 20, "2019-12-31", None),
    ),
    "shipment_items": records(
        "shipment_id quantity declared_value", (1, 2, 1000), (1, 1, 500), (2, 5, None)
    ),
    "delivery_events": records(
        "shipment_id employee_id event_type occurred_at",
        (1, 1, "created", "2026-01-09 09:00"),
        (1, 1, "delivered", "2026-01-12 12:00"),
        (2, None, "cancelled", "2026-02-01 10:00"),
        (5, 2, "failed_attempt", "2020-01-02 10:00"),
    ),
    "invoices": records(
        "shipment_id client_id amount issued_at due_at paid_at status",
        (1, 1, 100, "2026-01-08", "2026-02-07", "2026-02-17", "paid"),
        (2, 1, 40, "2026-01-30", "2026-03-01", None, "overdue"),
        (3, 2, 25, "2026-05-20", "2026-06-19", None, "unpaid"),
        (3, 2, 5, "2030-12-15", "2031-01-14", None, "unpaid"),
    ),
}

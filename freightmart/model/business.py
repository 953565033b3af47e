"""The carrier's business constants and job defaults."""

from datetime import date, datetime, time

# Jobs take the reporting date as an argument so that reruns are reproducible.
# This default applies when the caller omits it; the CLI passes today's date instead.
DEFAULT_AS_OF = date(2026, 6, 1)
DEFAULT_CLOCK = datetime.combine(DEFAULT_AS_OF, time.min)

# Routes have no country column and are assumed to be in the home country. A client without a city
# is assigned the fallback city and keeps its own country.
HOME_COUNTRY = "Kazakhstan"
FALLBACK_CITY = "Almaty"
HOME_CURRENCY = "KZT"

# First and last day of the date dimension.
CALENDAR_RANGE = (date(2020, 1, 1), date(2030, 12, 31))

# Allowed values in the operational tables. Their order determines the warehouse's lookup keys.
VEHICLE_TYPES = ("truck", "van", "motorcycle", "trailer")
EMPLOYEE_ROLES = ("driver", "manager", "dispatcher", "warehouse_worker")
SHIPMENT_STATUSES = ("pending", "in_transit", "delivered", "cancelled", "returned")
INVOICE_STATUSES = ("unpaid", "paid", "overdue", "cancelled")
EVENT_TYPES = (
    "created",
    "picked_up",
    "arrived_warehouse",
    "departed_warehouse",
    "out_for_delivery",
    "delivered",
    "failed_attempt",
    "returned",
    "cancelled",
)

# Statuses of shipments whose cargo the carrier still holds, and of outstanding invoices.
OPEN_SHIPMENT_STATUSES = ("pending", "in_transit")
OPEN_INVOICE_STATUSES = ("unpaid", "overdue")

# The expected event sequence for each shipment status.
_IN_TRANSIT_EVENTS = (
    "created",
    "picked_up",
    "arrived_warehouse",
    "departed_warehouse",
    "out_for_delivery",
)
MILESTONES = {
    "pending": ("created",),
    "in_transit": _IN_TRANSIT_EVENTS,
    "delivered": (*_IN_TRANSIT_EVENTS, "delivered"),
    "cancelled": ("created", "cancelled"),
    "returned": (
        "created",
        "picked_up",
        "out_for_delivery",
        "failed_attempt",
        "returned",
    ),
}

# Client attributes tracked with SCD Type 2 history.
CLIENT_DETAIL_COLUMNS = (
    "company_name",
    "contact_name",
    "email",
    "phone",
    "city",
    "country",
)

# Sort columns that define the order in which changes are applied.
CHANGE_ORDER = ("changed_at", "change_id")

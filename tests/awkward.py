"""Generate small random tables dense in boundary values, ties, nulls and constraint violations.

All values, including the deliberately malformed CSV lines, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from freightmart.model import business
from freightmart.model.operational import (
    CHANGE_FEED,
    EDIT_FEED,
    EDIT_TARGETS,
    OPERATIONAL_TABLES,
)
from freightmart.model.table import Field, Table

_ROW_COUNTS = {
    "client_accounts": 30,
    "warehouses": 6,
    "employees": 25,
    "vehicles": 12,
    "routes": 25,
    "shipments": 200,
    "shipment_items": 500,
    "delivery_events": 900,
    "invoices": 300,
    "warehouse_inventory": 200,
}
_FIRST_ID = -2
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a",
    'q"q',
    '"',
    "x,y",
    "line\nbreak",
    "\n",
    "cr\r\nlf",
    "\\",
    "NULL",
    "ж🚚",
]
_VALUE_POOLS = {
    "city": [
        "Almaty",
        "almaty",
        "Astana",
        "",
        "Öskemen",
        "O\u0308skemen",
        "Aktau",
        "Taraz",
    ],
    "country": ["Kazakhstan", "Kazakhstan", "Kazakhstan", "Olmerra", "Tarvenia", ""],
    "email": [
        f"{pad}{mailbox}{n}@firm.example"
        for pad in ("", " ")
        for mailbox in "aA"
        for n in range(20)
    ],
    "phone": [
        "12-34",
        "",
        *(
            template.format(n)
            for template in ("+99 {}0000", "99{}-0000")
            for n in range(9)
        ),
    ],
    "currency": ["KZT", "KZT", "USD", "kzt"],
    "change_kind": [
        *("client_signup", "client_update", "shipment_update", "invoice_update") * 3,
        "delete",
    ],
    "status": [*business.SHIPMENT_STATUSES, *business.INVOICE_STATUSES * 3, "Paid"],
}
_EDGE_CASE_DATES = [
    date.fromisoformat(day)
    for day in (
        "2019-12-31 2020-01-01 2023-02-28 2023-12-31 2024-01-01 2024-02-29 2024-03-10 2024-03-24 "
        "2024-11-03 2024-12-31 2025-01-01 2025-07-01 2026-03-02 2026-03-03 2026-05-01 2026-05-02 "
        "2026-05-31 2026-06-01 2030-12-31 2031-01-01"
    ).split()
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(hours=2.5),
    timedelta(hours=2.5, microseconds=1),
    timedelta(days=1, microseconds=-1),
]
_MALFORMED_FIELDS = [
    *("", '""', " ", "x", 'a"b', '"a"b', '"open', "1,2"),
    *(" 7 ", "+007", "1.0", "1.", ".5", "1e3", "٣", "9" * 19, "-0.005", "99999999.995"),
    *("YES", " off ", "2023-02-30", "2024", "2024-1-1", "7\t"),
    *("2024-01-01 24:00:00", "2024-01-01T10:00:00", "2024-01-01 10:00:00.1234567"),
    *("ж" * 300, "7\n"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables, honoring only the NOT NULL and unique ID constraints."""
    rng = Random(seed)
    tables = {
        name: _rows(rng, table, _ROW_COUNTS[name])
        for name, table in OPERATIONAL_TABLES.items()
    }
    tables["change_feed"] = _rows(rng, CHANGE_FEED, 900)
    for item in tables["shipment_items"][:101]:
        item.update(shipment_id=5, declared_value="9999999999.99")
    for name in ("delivery_events", "change_feed"):
        tables[name] += rng.choices(tables[name], k=100)
    tables["csv_lines"] = [
        *_generate_csv_lines(rng, "branch_north", first_id=5000, damage=0),
        *_generate_csv_lines(rng, "a/b c%", first_id=5000, damage=0.002),
        *_generate_csv_lines(rng, "", first_id=20, damage=0.04),
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    edits = _rows(rng, EDIT_FEED, 700)
    for edit in edits:
        edit["change_kind"] = rng.choice(
            [*EDIT_TARGETS, "client_update", "client_update"]
        )
        edit["role"] = rng.choice([*business.EMPLOYEE_ROLES, edit["role"]])
    return tables | {"edit_feed": edits + rng.choices(edits, k=50)}


def _rows(rng: Random, table: Table, count: int) -> list[dict]:
    return [
        {field.name: _random_value(rng, field) for field in table.fields[1:]}
        | {table.id_column: row_id}
        for row_id in range(_FIRST_ID, _FIRST_ID + count)
    ]


def _random_value(rng: Random, field: Field):
    if field.nullable and rng.random() < 0.2:
        return None
    if field.parent:
        return (
            9999
            if rng.random() < 0.03
            else _FIRST_ID + rng.randrange(_ROW_COUNTS[field.parent])
        )
    if field.type == "bigint":
        return rng.randrange(_FIRST_ID, 40, 2)
    if field.allowed:
        return rng.choice(field.allowed) + (" " if rng.random() < 0.05 else "")
    if field.type == "string":
        long_texts = ["ж" * length for length in (field.max_length or 100, 101)]
        pool = _VALUE_POOLS.get(
            field.name.removeprefix("origin_").removeprefix("dest_")
        )
        return rng.choice(pool or _EDGE_CASE_TEXTS + long_texts * 2)
    if field.type == "boolean":
        return rng.random() < 0.5
    if field.type in ("int", "smallint"):
        return rng.randrange(-1, 5)
    if field.type == "date":
        return rng.choice(_EDGE_CASE_DATES)
    if field.type == "timestamp_ntz":
        return datetime.fromordinal(
            rng.choice(_EDGE_CASE_DATES).toordinal()
        ) + rng.choice(_TIME_OFFSETS)
    precision, scale = map(
        int, field.type.removeprefix("decimal(").removesuffix(")").split(",")
    )
    unscaled = rng.choice([0, 1, 5, -5, 25, 2400, 2401, 123456, 10**precision - 1])
    return Decimal(unscaled).scaleb(-scale)


def _generate_csv_lines(
    rng: Random, folder: str, first_id: int, damage: float
) -> list[dict]:
    """Generate 20 valid CSV rows per table, then corrupt each field with probability `damage`."""
    ids = range(first_id, first_id + 20)

    def generate_valid_field(field: Field, row_id: int) -> str:
        value = _random_value(rng, field)
        if field.parent or field.positive or field.name in ("email", "plate_number"):
            value = row_id
        elif field.allowed:
            value = value.strip()
        if isinstance(value, str):
            return '"{}"'.format(value[: field.max_length].replace('"', '""'))
        return "" if value is None else str(value)

    lines = [
        {"folder": folder, "table_name": "unheard_of", "line_no": 2, "line_text": "1,2"}
    ]
    for table in OPERATIONAL_TABLES.values():
        texts = [",".join(table.columns)]
        for row_id in ids:
            fields = [
                str(row_id),
                *(generate_valid_field(field, row_id) for field in table.fields[1:]),
            ]
            fields = [
                rng.choice(_MALFORMED_FIELDS) if rng.random() < damage else f
                for f in fields
            ]
            texts += [",".join(fields)] * (2 if rng.random() < damage else 1)
        lines += [
            {
                "folder": folder,
                "table_name": table.name,
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(texts, start=1)
        ]
    return lines

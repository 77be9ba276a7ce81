"""Input datasets for the tests.

The small shop is the fixed, fictional sample from FIXTURES.md, section 1, which also derives its expected marts.
The names, addresses and malformed lines in the edge-case shop are synthetic.
"""

import random
from datetime import datetime, timedelta

# A clean dataset small enough to compute every mart by hand.
SMALL_SHOP = {
    "raw_orders": [
        (1, 101, "2024-01-15", "delivered", "250.00"),
        (2, 102, "2024-01-16", "shipped", "89.99"),
        (3, 103, "2024-01-17", "pending", "430.50"),
        (4, 101, "2024-01-18", "delivered", "120.00"),
        (5, 104, "2024-01-19", "cancelled", "75.00"),
    ],
    "raw_order_items": [
        (1, 1, 201, 2, "75.00"),
        (2, 1, 202, 1, "100.00"),
        (3, 2, 203, 1, "89.99"),
        (4, 3, 201, 3, "75.00"),
        (5, 3, 204, 1, "205.50"),
        (6, 4, 202, 1, "120.00"),
        (7, 5, 205, 1, "75.00"),
    ],
    "raw_customers": [
        (101, "Alice", "Martin", "alice@example.com", "France", "2023-05-01 09:00"),
        (102, "Bob", "Dupont", "bob@example.com", "Belgique", "2023-05-01 09:00"),
        (103, "Claire", "Leroy", "claire@example.com", "France", "2023-05-01 09:00"),
        (104, "David", "Bernard", "david@example.com", "Suisse", "2023-05-01 09:00"),
    ],
    "raw_products": [
        (201, "T-shirt coton", "Vêtements", "75.00", 200),
        (202, "Jean slim", "Vêtements", "100.00", 150),
        (203, "Casquette", "Accessoires", "89.99", 80),
        (204, "Veste cuir", "Vêtements", "205.50", 40),
        (205, "Ceinture", "Accessoires", "75.00", 120),
    ],
}

EXTREME_IDS = [0, -7, 2**63 - 1, -(2**63) + 1]
STATUSES = ["delivered", "pending", "shipped", "cancelled"] * 5 + [
    " pending\u00a0",
    "\u3000cancelled ",
    "Cancelled",
    "shipped\t",
    "",
    "  ",
    "nan",
    'on "hold",\r\nback\\slash\r',
]
DATES = [
    f"2025-{month:02}-{day:02}"
    for month in (6, 8, 9, 10, 12)
    for day in (1, 2, 3, 28, 30)
] + [
    "2024-02-29",
    "2025-12-31T23:59:59",
    "2025-10-03 10:00",
    "2025-02-29",
    "0000-01-01",
    "10/03/2025",
    " 2025-10-03",
    "2025-1-5",
    "",
    "２０２５-10-03",
]
NAMES = [
    "Ana",
    " Ana\u2003",
    "Bo",
    "bo",
    "Émile",
    "Зоя",
    "",
    "NA",
    "None",
    'O"Neil, Jr',
    "a\nb",
    "\tCy",
    "#1",
    "😀",
]
EMAILS = [
    f"user{number}{'x' * (number % 7)}@shop.example" for number in range(0, 400, 7)
] + [
    "ana@shop.example",
    " ANA@shop.example\u00a0",
    "anna@shop.example",
    "an@shop.example",
    "naa@shop.example",
    "aná@shop.example",
    "an😀@shop.example",
    "ΟΔΟΣ@shop.example",
    "οδοσ@shop.example",
    "İl@shop.example",
    "",
    " ",
    "a",
    "b",
]
COUNTRIES = ["Valdorie", " Valdorie ", "VALDORIE", "Îles, Hautes", ""]
CATEGORIES = [
    "Cuisine",
    "Cuisine\u00a0",
    "cuisine",
    "Épicerie",
    "Zoo",
    "\uffee",
    "😀",
    "",
]
PRICES = [
    "10.00",
    "10.00",
    "10.00",
    "9.99",
    "50.00",
    "50.01",
    "2.00",
    "1.99",
    "0.00",
    "-3.50",
    "99999999.99",
]
QUANTITIES = [1, 1, 1, 2, 3, 0, -1, 100_000]

ORDER_HEADERS = [
    "order_id,customer_id,order_date,status,total_amount",
    '\ufeff" Order_ID ",CUSTOMER_ID\t,order_date,\u00a0status,"total_amount"',
    "total_amount,status,order_date,customer_id,order_id",
    'order_id,customer_id,order_date,status,total_amount,"Remark, long"',
    "order_id,customer_id,order_date,status,total_amount,,",
    "order_id,customer_id,order_date,status,Status ,zone",
    'order_id,customer_id,order_date,status,"total_amount',
    "order_id;customer_id;order_date;status;total_amount",
    "\ufeff",
    None,
]
ITEM_HEADERS = [
    "item_id,order_id,product_id,quantity,unit_price",
    "UNIT_PRICE,quantity,product_id,order_id,item_id,store",
    "item_id,order_id,product_id,quantity",
]
CELLS = ["7", "12", "-3", "2147483647"] * 12 + [
    "",
    "NA",
    '"NULL"',
    " NA",
    '""',
    " 8 ",
    "7.0",
    "7.00",
    "7.7",
    "1.005",
    "-1.005",
    "-0.004",
    "+5",
    ".5",
    "5.",
    "1e3",
    '"1,5"',
    "2147483648",
    "9223372036854775808",
    "99999999.994",
    "99999999.995",
    "0" * 50 + "1",
    "1." + "4" * 60,
    '"say ""hi"""',
    'a"b',
    '"open',
    '"a"b',
    ' "a"',
    "٣",
    '"' + 'long, ""quoted"" ' * 2000 + '"',
]


def generate_edge_case_shop(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables with nulls in every nullable column, duplicate rows and IDs, extreme IDs and key skew."""
    rng = random.Random(seed)

    def pick(values: list, skewed: bool = False):
        if rng.random() < 0.04:
            return None
        return values[0] if skewed and rng.random() < 0.33 else rng.choice(values)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 20
        rng.shuffle(rows)
        return rows

    customer_ids = [*range(1, 50), *EXTREME_IDS]
    product_ids = [*range(1, 16), *EXTREME_IDS]
    order_ids = [*range(1, 150), *EXTREME_IDS]
    item_ids = [*range(1, 4000), *EXTREME_IDS]
    # Timestamps that are skipped or repeated by DST transitions in New York.
    timestamps = [
        "2025-03-09 02:30:00.000001",
        "2025-11-02 01:30",
        "2025-11-02 05:30",
        "1969-12-31 23:59:59.999999",
    ]

    def make_order(skewed: bool = False) -> tuple:
        return (
            pick(order_ids, skewed),
            pick([*customer_ids, 999], True),
            pick(DATES),
            pick(STATUSES),
            pick(PRICES),
        )

    def make_item() -> tuple:
        ids = (
            pick(item_ids),
            pick([*order_ids, 999], True),
            pick([*product_ids, 999], True),
        )
        return *ids, pick(QUANTITIES), pick(PRICES)

    def make_customer(key: int) -> tuple:
        return (
            key,
            pick(NAMES),
            pick(NAMES),
            pick(EMAILS),
            pick(COUNTRIES),
            pick(timestamps),
        )

    def make_product(key: int) -> tuple:
        return (
            key,
            pick(NAMES),
            pick(CATEGORIES, True),
            pick(PRICES),
            pick([0, 5, 40, 500, -2]),
        )

    def make_extracts(make_row, keys: list[int], dates: list[str]) -> list[tuple]:
        states, rows = {key: make_row(key) for key in keys}, []
        for extract_date in dates:
            states = {
                key: make_row(key) if rng.random() < 0.15 else state
                for key, state in states.items()
            }
            rows += [
                (*state, extract_date)
                for state in states.values()
                if rng.random() < 0.8
            ]
        return rows

    def make_updates(make_row, count: int) -> list[tuple]:
        rows = []
        for update_id in range(count):
            changed_at = datetime(2026, 3, 6) + timedelta(
                hours=rng.choice([0, 1, 2, 49, 50, 51, 72, 73, 122, 200])
            )
            changed_at += rng.choice(
                [
                    timedelta(0),
                    timedelta(0),
                    timedelta(microseconds=1),
                    timedelta(minutes=30),
                ]
            )
            exported_at = changed_at + timedelta(
                hours=rng.choice([0, 0, 1, 1, 23.5, 24, 24.5, 90, -30])
            )
            rows.append(
                (update_id, *make_row(), pick([str(changed_at)]), str(exported_at))
            )
        return add_duplicates(rows)

    def make_csv_lines(name: str, header: str | None, n_rows: int) -> list[tuple]:
        lines = [
            ",".join(rng.choices(CELLS, k=rng.choice([5, 5, 5, 6, 6, 4, 0])))
            for _ in range(n_rows)
        ]
        return [
            (name, line_no, text)
            for line_no, text in enumerate([header, *lines], 1)
            if text is not None
        ]

    files = [(f"orders/{i}.csv", header, 60) for i, header in enumerate(ORDER_HEADERS)]
    files += [
        (f"order_items/{i}_{size}.csv", h, size)
        for i, h in enumerate(ITEM_HEADERS)
        for size in (0, 2, 3, 150)
    ]
    files += [
        ("orders_old/1.csv", ORDER_HEADERS[0], 3),
        ("orders", ORDER_HEADERS[0], 3),
    ]
    return {
        "raw_orders": add_duplicates([make_order() for _ in range(220)]),
        "raw_order_items": add_duplicates([make_item() for _ in range(2000)]),
        "raw_customers": [make_customer(key) for key in customer_ids],
        "raw_products": [make_product(key) for key in product_ids],
        "order_updates": make_updates(lambda: make_order(skewed=True), 300),
        "order_item_updates": make_updates(
            lambda: (
                pick(item_ids[:150]),
                *make_item()[1:],
                pick([False, False, True]),
            ),
            400,
        ),
        "customer_extracts": make_extracts(
            make_customer,
            [*customer_ids, 77, 78],
            [f"2025-{m:02}-01" for m in (1, 4, 7, 10)],
        ),
        "product_extracts": make_extracts(
            make_product,
            product_ids,
            ["2025-06-02", "2025-06-28", "2025-09-01", "2025-10-03"],
        ),
        "csv_lines": [line for spec in files for line in make_csv_lines(*spec)],
    }

"""Generate a small retail dataset in which most rows have a data quality issue.

All names, addresses and numbers are synthetic. Keys are skewed so that a third of the rows belong
to one customer and one product, and some timestamps fall in a daylight saving time gap.
"""

import datetime as dt
import math
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.frames import as_schema
from millrace.plans.tables import SCHEMAS
from tests.support.odd_files import generate_edge_case_files
from tests.support.odd_payloads import generate_edge_case_payloads

IDS = [1] * 12 + [*range(2, 22), -4, 0, 2**53 + 1, 2**53 + 2]
NAMES = [
    "ada o'neil",
    " Иван ПЕТРОВ\t",
    "jean-luc 3rd",
    "",
    'Bo "B", jr\r\nx',
    "\\",
    "N/A",
    " ",
]
EMAILS = [
    *[f"user{n}@shop{n % 7}.test" for n in range(14)],
    *[
        " User1@Shop1.test ",
        "почта@пример.test",
        "a+b@x.test",
        "a@b@c.test",
        "cut@",
        "none",
        "",
    ],
    "line@x.test\n",
]
PHONES = [
    "+79160000001",
    "8 (916) 000-00-01",
    "9160000002",
    "800",
    "n/a",
    "",
    "+7916000000٣",
    None,
]
CITIES = [
    "Moscow",
    "moscow",
    "Kazan",
    " rostov-on-don ",
    "Орёл",
    "\U0001d538",
    "Ａ",
    "",
    None,
]
CATEGORIES = [
    "Electronics",
    "электроника",
    "HOME",
    "home",
    "office",
    "all",
    " Home",
    "",
    None,
]
NUMBERS = [
    0.0,
    0.005,
    0.01,
    1.005,
    2.675,
    -2.675,
    100.0,
    100.01,
    499.99,
    500.0,
    1000.0,
    1e4,
    1e12,
]
DOUBLES = [*NUMBERS, *[n * 7.25 for n in range(20)], math.nan, None, None]
CENTS = [0, 1, -3, 1999, 10000, 10001, 25050, -4000, 10**8 - 1, 10**8, 10**8 + 1]
MONEY = [Decimal(cents) / 100 for cents in CENTS]
DAYS = [
    dt.date(2024, 9, 30),
    dt.date(2024, 10, 1),
    dt.date(2024, 12, 31),
    dt.date(2025, 1, 1),
] + [
    dt.date(2025, month, day)
    for month, day in [(3, 30), (3, 31), (6, 1), (6, 23), (6, 30), (7, 1)]
]
TIMES_OF_DAY = [
    dt.time(),
    dt.time(2, 30),
    dt.time(20),
    dt.time(20, 0, 0, 1),
    dt.time(23, 59, 59, 999999),
]
TIMES = [dt.datetime.combine(day, time) for day in DAYS for time in TIMES_OF_DAY]
BAD_DATES = ["2025-02-30", "2025-1-1", " 2025-01-01", "2025-01-01\n", "soon", "", None]
DATE_TEXTS = [*map(str, DAYS), *BAD_DATES]
NUMBER_TEXTS = ["3", "3.0", "3.5", " +12 ", "-7", "2.345", "2.355", "2.3450001"]
NUMBER_TEXTS += ["1e3", "5.", "two", ""]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write each source table as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        path = output_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(as_schema(schema)))
            pq.write_table(arrow_table, path / f"part-{part}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate random rows for every source table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, **column_values) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(count)
        ]

    def add_duplicates_and_row_ids(
        rows: list[dict], id_col: str = "line_no"
    ) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        row_ids = rng.sample(range(2**33, 2**33 + 5 * len(rows)), len(rows))
        return [{**row, id_col: row_id} for row, row_id in zip(rows, row_ids)]

    def simulate_redelivery(rows: list[dict], *key_cols: str) -> list[dict]:
        unique_rows = list(
            {tuple(row[name] for name in key_cols): row for row in rows}.values()
        )
        return unique_rows + rng.sample(unique_rows, len(unique_rows) // 5)

    ids = [*IDS, None]
    names = [*NAMES, None]
    emails = [*EMAILS, None]
    timestamps = [*TIMES, None, None]
    dates = [*DAYS, None]
    string_ids = [*[f"C{n}" for n in range(150)], " C1", "c1", "", None, None]
    crm_dates = [
        *DATE_TEXTS,
        "30/06/2025",
        "01.03.2024",
        "2024/02/29",
        "31/04/2025",
        "1.3.2024",
    ]
    crm_numbers = [*NUMBER_TEXTS, *map(str, range(20)), "99999999.995", "9" * 45, None]
    statuses = ["pending", "processing", "shipped", "delivered", "cancelled"]
    statuses += ["Shipped", " pending", ""]
    tags = [
        ["new", "sale"],
        ["sale", None, "new", "new"],
        ["negative"],
        ["NEW", "sale"],
    ]
    tags += [[None], [], None]
    devices = [{"browser": "", "device": "mobile", "country": city} for city in CITIES]
    customers = generate_rows(
        150,
        customer_id=[*ids, *range(100, 160)],
        email=emails,
        full_name=names,
        age=[0.0, 17.5, 18.0, 33.0, 40.0, 120.0, 120.5, -1.0, math.nan, None],
        city=CITIES,
        gender=[
            "M",
            "М",
            "м",
            "Male",
            "male",
            "m",
            "F",
            "Ж",
            "ж",
            "Female",
            " F",
            "",
            None,
        ],
        phone=PHONES,
        registration_date=dates,
    )
    orders = generate_rows(
        400,
        order_id=[*ids, *range(100, 300)],
        customer_id=[*ids, 999],
        product_id=[*ids, *range(900, 915)],
        quantity=[-1, 0, 1, 2, 3, 4, 10, 11, 100, 101, None],
        price=DOUBLES,
        amount=DOUBLES,
        status=[*statuses, "completed", " COMPLETED\t", None],
        order_date=DATE_TEXTS,
        delivery_date=DATE_TEXTS,
    )
    products = generate_rows(
        250,
        product_id=[*ids, *range(100, 140)],
        product_name=names,
        price=[*NUMBERS, *[math.nan, None] * 3],
        category=CATEGORIES,
        stock=[-3, 0, 9, 10, 500, None],
        supplier_id=["S1", "", None],
        catalog_date=DAYS,
    )
    sales = generate_rows(
        150,
        transaction_id=string_ids,
        customer_name=names,
        product_name=names,
        quantity=[-1, 0, 1, 5, None],
        price=DOUBLES,
        sale_date=dates,
        payment_method=["card", "", None],
        email=emails,
    )
    crm_customers = generate_rows(
        200,
        customer_id=string_ids,
        first_name=names,
        last_name=["Lee", " LEE", "Ли", "", None],
        email=[*emails, *[None] * 60],
        phone=PHONES,
        registration_date=crm_dates,
        last_purchase_date=crm_dates,
        total_purchases=crm_numbers,
        total_amount_spent=crm_numbers,
        age=crm_numbers,
        city=CITIES,
        country=CITIES,
        created_at=timestamps,
    )
    customer_snapshots = generate_rows(
        300,
        customer_id=[key for key in IDS if key != 21],
        first_name=NAMES[:2],
        last_name=NAMES[3:5],
        email=[EMAILS[1]] * 40 + EMAILS,
        phone=[None, ""] * 20 + PHONES,
        address=[None] * 20 + NAMES,
        city=["Moscow"] * 9 + CITIES,
        country=[None, ""] * 9 + [" россия", "RU"],
        customer_segment=["New", "VIP", "", None],
        is_active=[True, True, False, None],
        registration_date=timestamps,
        last_updated=TIMES,
    )
    order_snapshots = generate_rows(
        400,
        order_id=[*IDS, *range(100, 200)],
        customer_id=IDS,
        order_date=timestamps,
        total_amount=MONEY,
        status=[*statuses, "delivered"],
        payment_method=["card", "", None],
        shipping_address=names,
        created_at=timestamps,
        updated_at=TIMES,
        visible_at=TIMES,
    )
    for snapshot in order_snapshots:
        snapshot["created_at"] = snapshot["created_at"] and min(
            snapshot["created_at"], snapshot["visible_at"]
        )
    order_items = generate_rows(
        400,
        item_id=range(2**40, 2**40 + 2000),
        order_id=[*IDS, *range(120, 215)],
        product_id=[*IDS, 999],
        quantity=[-2, 0, 1, 3, 2**31 - 1],
        unit_price=MONEY,
        total_price=MONEY[:8] * 4 + MONEY,
    )
    events = generate_rows(
        600,
        event_id=["", *[f"e{n}" for n in range(2000)]],
        user_id=[*ids, 999],
        event_type=["page_view", "purchase", "add_to_cart", "Purchase", "", None],
        event_date=DATE_TEXTS,
        event_timestamp=timestamps,
        page=names,
        session_id=string_ids,
        amount=DOUBLES,
        status=["active", "active", "archived", None],
        metadata=[*devices, {"device": "Mobile"}, {}, None],
        created_at=timestamps,
    )
    reviews = generate_rows(
        200,
        feedback_id=["", *[f"f{n}" for n in range(900)]],
        customer_id=ids,
        order_id=[1, None],
        rating=[0.999, 1.0, 1.005, 2.0, 2.675, 4.0, 4.995, 5.0, 5.001, math.nan, None],
        comment_text=[
            "Came BROKEN",
            "СЛОМАНО \U0001f621",
            "unbroken",
            "good ",
            "GOOD ",
            "",
            None,
        ],
        feedback_date=timestamps,
        category=["delivery", "quality", "price", None],
        verified_purchase=[True, False, None],
        status=["new", "resolved", None],
        tags=tags,
    )
    return {
        "customers_raw": add_duplicates_and_row_ids(customers),
        "orders_raw": add_duplicates_and_row_ids(orders),
        "products_raw": add_duplicates_and_row_ids(products),
        "sales_raw": add_duplicates_and_row_ids(sales),
        "crm_customers": add_duplicates_and_row_ids(crm_customers, "row_no"),
        "shop_customers": simulate_redelivery(
            customer_snapshots, "customer_id", "last_updated"
        ),
        "shop_orders": simulate_redelivery(order_snapshots, "order_id", "updated_at"),
        "order_items": simulate_redelivery(order_items, "item_id"),
        "web_events": simulate_redelivery(events, "event_id"),
        "feedback_docs": simulate_redelivery(reviews, "feedback_id"),
        "landed_files": generate_edge_case_files(rng, EMAILS),
        "raw_payloads": add_duplicates_and_row_ids(
            generate_edge_case_payloads(rng, TIMES, EMAILS), "payload_id"
        ),
    }

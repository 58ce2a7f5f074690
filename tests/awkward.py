"""Generate small input tables full of edge cases. All data is synthetic.

Values are drawn from short lists, so ties, nulls, duplicates and orphaned foreign keys are common.
Each table is skewed, with one hot key holding about a third of its rows.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.salary.fields import SOURCE_KEYS
from tests.frames import make_arrow_table, make_date_dim_rows

_ARTICLES = [
    "BANETTE",
    "banette",
    " BANETTE",
    "ÉCLAIR",
    "ÉCLAIR",
    "",
    None,
    "\U0001f956",
    "Ａ",
]
_PRICES = [
    "0.00",
    "-0.50",
    "0.05",
    "1.00",
    "1.00",
    "1.10",
    "1.10",
    "1.25",
    "110.00",
    "9999999999.99",
    None,
]
_SALE_DAYS = [
    *[
        date(2021, 1, 3),
        date(2021, 8, 31),
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2022, 1, 31),
    ],
    *[
        date(2022, 2, 1),
        date(2022, 3, 13),
        date(2022, 8, 1),
        date(2022, 8, 31),
        date(2022, 9, 1),
    ],
    *[date(2022, 11, 6), date(2023, 1, 4), date(2023, 1, 31), date(2023, 2, 28)],
]
_SALE_TIMES = [
    time(0),
    time(1, 30),
    time(2, 30),
    time(8),
    time(8, 10),
    time(8, 20, 0, 1),
    time(23, 59, 59),
]
_DELAYS = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=30),
    timedelta(days=61, seconds=1),
]

_AMOUNTS = [
    *[
        "$160,000.00",
        "$100.00",
        "300",
        " $1,234.5 ",
        "-$1,200.5",
        "+7",
        "0",
        "0.01",
        "$,",
        "",
        None,
    ],
    *[
        "withheld",
        "$-",
        "1e5",
        "1.234",
        ".5",
        "5.",
        "12\n",
        "١٢",
        "1 000",
        "9" * 18,
        "9" * 19,
    ],
]
_YEARS = ["2018", "2019", "2020"] * 5 + [
    " 2020 ",
    "02019",
    "FY2019",
    "",
    None,
    "2,020",
    "-2020",
    "9" * 9,
    "9" * 10,
]
_NAMES = [
    "Ash",
    "ASH ",
    "Birch",
    "Ced  ar",
    "ced ar",
    "Élm",
    "Fir",
    "Oak",
    "Pine",
    "Yew",
    "",
    None,
]
_EMPLOYERS = [
    "Town",
    "town ",
    "Towns",
    "Tons",
    "Töns",
    "Ton\U0001f3e0",
    "Port",
    "x",
    "y",
    " ",
    None,
    "z" * 256,
]
_TITLES = [
    "Clerk",
    "Clerk",
    "clerk",
    "Nurse, Senior",
    "",
    None,
    "\U0001f3e0" * 255,
    "t" * 256,
]
_MALFORMED_BODIES = [
    *[
        None,
        "",
        " ",
        "<html>busy</html>",
        "null",
        "[]",
        '"text"',
        "{}",
        '{"result": null}',
        '{"result": 3}',
    ],
    '{"help": "h", "result": {"records": {}, "total": 5}}',
    '{"result": {"records": [{"_id": 1}',
    '{"result": {"records": []}} trailing',
    '{"result": {"records": []}},{}',
    "{'result': {'records': []}}",
    '{"Result": {"records": []}}',
]


def write_tables(output_dir: Path, num_rows: int, seed: int = 0) -> str:
    """Write all input tables, the largest with about ``num_rows`` rows. If it is 0, all tables are empty."""
    rng = random.Random(seed)
    tables = {
        "bakery_sales": _add_duplicates(
            rng, [_generate_sales_line(rng) for _ in range(num_rows)]
        ),
        "salary_records": _add_duplicates(
            rng, [_generate_disclosure(rng, n) for n in range(num_rows)]
        ),
        "salary_pages": [_generate_fetch(rng, n) for n in range(num_rows // 4)],
        **_generate_star_tables(rng, num_rows),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows if num_rows else []),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _choose_skewed(rng: random.Random, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows[:20], k=len(rows) // 8)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_price(rng: random.Random) -> Decimal | None:
    raw_price = rng.choice(_PRICES)
    return raw_price and Decimal(raw_price)


def _generate_sales_line(rng: random.Random) -> dict:
    ticket = _choose_skewed(rng, 7, [*range(-2, 30), 2**62])
    day = _choose_skewed(rng, _SALE_DAYS[ticket % len(_SALE_DAYS)], _SALE_DAYS)
    sale_datetime = datetime.combine(day, rng.choice(_SALE_TIMES))
    return {
        "ticket_number": ticket,
        "article": _choose_skewed(rng, "TRADITIONAL BAGUETTE", _ARTICLES),
        "quantity": rng.choice([1, 1, 1, 2, 2, 3, 0, -1, -2, None]),
        "unit_price": _generate_price(rng),
        "sale_date": rng.choice([day] * 8 + [day + timedelta(1), None]),
        "sale_datetime": rng.choice([sale_datetime] * 9 + [None]),
        "loaded_at": sale_datetime + rng.choice(_DELAYS),
    }


def _generate_star_tables(rng: random.Random, num_rows: int) -> dict[str, list[dict]]:
    # The date dimension has a two-week gap, and fact dates extend past both of its ends and the cutoff.
    date_rows = make_date_dim_rows(date(2022, 12, 1), date(2023, 7, 20))
    date_rows = [
        row for row in date_rows if row["year_week"] not in ("2023-W09", "2023-W10")
    ]
    order_numbers = range(max(num_rows // 3, 1))

    def generate_fact_row(fact_type: str) -> dict:
        day = date(2022, 11, 25) + timedelta(3 * rng.randrange(82))
        return {
            "fk_customer": _choose_skewed(rng, 1, [*range(28), None]),
            f"{fact_type}_date": rng.choice(
                [day] * 6 + [day - timedelta(1), day + timedelta(21), None]
            ),
            f"fk_{fact_type}_date": rng.choice([day.toordinal()] * 15 + [None]),
            "loaded_at": datetime.combine(day, time(0)) + rng.choice(_DELAYS),
        }

    orders = [
        generate_fact_row("order")
        | {
            "order_number": rng.choice(order_numbers),
            "fk_product": rng.choice([*range(9), None]),
        }
        | {
            name: _generate_price(rng)
            for name in ("unit_price", "discount", "price_paid")
        }
        for _ in range(num_rows // 2)
    ]
    conversions = [
        generate_fact_row("conversion")
        | {
            "conversion_id": (n - 5) * 300_007,
            "conversion_type": rng.choice(["activation", "reactivation", None]),
            "conversion_channel": rng.choice(["email", "Email ", "search", None]),
            "order_number": rng.choice([*order_numbers, *[None, -1] * 8]),
        }
        for n in range(num_rows // 5)
    ]
    customers = [
        {
            "sk_customer": n,
            "customer_id": n % 20 - 3,
            "first_name": rng.choice(_NAMES),
            "last_name": "Lane",
        }
        for n in range(25)
    ]
    return {
        "fact_orders": _add_duplicates(rng, orders),
        "fact_conversions": conversions,
        "dim_customer": customers,
        "dim_product": [
            {"sk_product": n, "product_name": rng.choice(["Box", "box", None])}
            for n in range(8)
        ],
        "dim_date": date_rows,
    }


def _generate_disclosure(rng: random.Random, record_id: int) -> dict:
    typical_salaries = [f"${100_000 + 250 * step:,}.01" for step in range(12)]
    return {
        "record_id": record_id,
        "sector": rng.choice(["Schools", "Schools", "schools", "", None]),
        "last_name": rng.choice(_NAMES),
        "first_name": rng.choice(_NAMES[:4]),
        "salary": _choose_skewed(rng, rng.choice(_AMOUNTS), typical_salaries),
        "benefits": _choose_skewed(rng, rng.choice(_AMOUNTS), _AMOUNTS[:8]),
        "employer": _choose_skewed(rng, "Town", _EMPLOYERS),
        "job_title": rng.choice(_TITLES),
        "pay_year": rng.choice(_YEARS),
    }


def _generate_records_element(rng: random.Random, record_id: int):
    record = {
        SOURCE_KEYS[name]: value
        for name, value in _generate_disclosure(rng, record_id).items()
    }
    edge_cases = [
        {
            **record,
            "_id": rng.choice(
                [str(record_id), f" {record_id} ", "", None, -4, 2.5, 10**12]
            ),
        },
        {**record, "Year": 2020, "Salary": 120_000, "Notes": None},
        {key.title(): value for key, value in record.items()},
        {"_id": record_id},
        rng.choice([None, 7, "text", [], {}]),
    ]
    return _choose_skewed(rng, rng.choice(edge_cases), [record])


def _generate_fetch(rng: random.Random, fetch_id: int) -> dict:
    offset = 4 * rng.randrange(6)
    limit = rng.choice([4, 4, 4, 8])
    records = [
        _generate_records_element(rng, offset + n + 1)
        for n in range(rng.choice([limit, limit, 2, 0]))
    ]
    payload = {
        "help": "help",
        "result": {"records": records, "total": rng.choice([22, 22, 40, None, "50"])},
    }
    body = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return {
        "fetch_id": fetch_id,
        "resource_id": _choose_skewed(rng, "big", ["a", "b", "A", ""]),
        "page_offset": offset,
        "page_limit": limit,
        "fetched_at": datetime(2023, 3, 12, rng.randrange(4), 30),
        "http_status": rng.choice([200] * 6 + [503, None]),
        "body": _choose_skewed(
            rng, _MALFORMED_BODIES[fetch_id % len(_MALFORMED_BODIES)], [body]
        ),
    }

"""Edge-case rows that are rare in real feeds. All rows, including the corrupt ones, are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

from pyarrow import parquet

from tests.builders import (
    detail,
    file_lines,
    header,
    target,
    uk_order,
    usa_change,
    usa_order,
    write_table,
)
from tillhouse.sources import feeds

# The last two values sort in opposite order by code point and by UTF-16 code unit.
_TEXTS = [
    "",
    " ",
    'say "hi", twice',
    "two\nlines",
    "end\r",
    r"\N",
    "back\\",
    "caf�",
    "～",
    "\U0001f3fa",
]
_NUMBERS = [
    "1e3",
    " 7 ",
    "-2.5",
    ".5",
    "+3",
    "1,2,3",
    "0",
    "",
    "NaN",
    "0x10",
    "1 000",
    "٣",
    "99999999999999.99996",
]
_FORMATTED_NUMBERS = [
    "$1,009.50",
    "(3.10)",
    "20%",
    "-6 PCS ",
    "Two",
    "£",
    "()",
    "1e2%",
    "pcs",
]

_INDIA_ORDERS = [
    {},
    header("IN-twice"),
    header("IN-twice"),
    header("IN-twice", " 29-2-2024 ", city=None),
    header("IN-undated", None),
    header("IN-empty"),
    header("IN-hot", customer_name="Bulk"),
    header("IN-abroad"),
    *(
        header(f"IN-text{i}", customer_name=text, state=text)
        for i, text in enumerate(_TEXTS)
    ),
]
_INDIA_ORDER_DETAILS = [
    {},
    detail("IN-twice", "1,234.50"),
    detail("IN-twice", "1,234.50"),
    detail("IN-undated", None, profit=None),
    detail("IN-late"),
    *(
        detail(order_id)
        for order_id in (
            " in-TWICE ",
            "in-undated",
            "IN-0",
            "IN-" + "9" * 18,
            "IN-" + "9" * 19,
        )
    ),
    detail("IN-abroad", "-2.5"),
    *(detail(f"IN-text{i}", category=text) for i, text in enumerate(_TEXTS)),
    *(detail("IN-hot", str(i % 50)) for i in range(650)),
]
_INDIA_SALES_TARGETS = [
    {},
    target(" may-23 ", "1,000.5"),
    target("Jan-70"),
    target("DEC-69", None),
]
_USA_ORDERS = [
    {},
    usa_order(None),
    usa_order(900001),
    usa_order(900001, "60"),
    usa_order(900002, order_id="W-900001"),
    usa_order(900003, order_date=None, ship_date=date(2023, 1, 1), country=None),
    usa_order(900004, order_date=date(2021, 1, 31), country="Lone", category="Lone"),
    # Produces the same fact row as a line of the India order IN-abroad.
    usa_order(
        900005,
        "-3",
        **header("IN-abroad", date(2023, 5, 3)),
        country="INDIA",
        category="Garden",
    )
    | {"product_id": None, "quantity": "1", "profit": "10"},
    *(
        usa_order(900010 + i, text, discount=text, customer_id="K")
        for i, text in enumerate(_NUMBERS)
    ),
    *(
        usa_order(900050 + i, text, quantity=text, profit=text)
        for i, text in enumerate(_FORMATTED_NUMBERS)
    ),
    *(
        usa_order(900030 + i, product_id=text, product_name=text, region=text)
        for i, text in enumerate(_TEXTS)
    ),
]
_UK_ORDERS = [
    {},
    uk_order(None, None, country=None),
    # Local times that fall in a daylight saving gap in some time zones.
    uk_order("501", "3/10/2024 2:30"),
    uk_order("502", " 03/31/2024 01:30 "),
    uk_order("503", "3/31/2024 2:00"),
    uk_order("504", "3/31/2024 2:31"),
    uk_order("C505", "3/31/2024 2:31", quantity="-70"),
    *(
        uk_order("506", quantity=text, unit_price="1", stock_code="S2")
        for text in _NUMBERS[:-1]
    ),
    *(uk_order("507", unit_price=text, stock_code="S3") for text in _NUMBERS),
    *(
        uk_order("508", quantity=text, unit_price=text)
        for text in [*_FORMATTED_NUMBERS, "255"]
    ),
    *(
        uk_order(
            text, stock_code=text, description=text, customer_id=text, country=text
        )
        for text in _TEXTS
    ),
    *[uk_order("hot", "6/1/2023 12:00", stock_code="HOT", customer_id="HOT")] * 1750,
]
_INDIA_ORDERS_CSV = [
    *file_lines(
        "late_2025-05-02.csv",
        "IN-late,1-1-2022,Asha,North,Alpur\r",
        ",,,,",
        "IN-twice,3-5-2023,,North,Alpur",
    ),
    *file_lines("bad_date.csv", "IN-9,1-1-2022,,,", 'IN-9,"",,,'),
    *file_lines("only_header.csv"),
]
_INDIA_DETAILS_CSV = [
    *file_lines(
        "bad_number.csv", "IN-empty,5,1,1,Garden,", 'IN-empty,5,1,"1,200",Garden,'
    ),
    *file_lines("sent_before.csv", 'IN-twice,"1,234.50",10,1,Garden,'),
    *file_lines("empty_line.csv", "IN-empty,6,1,1,Garden,", ""),
]
_UK_RECORDS = [
    '600,S1,"JUG, ""LARGE""",1,4/1/2025 9:00,2,\\N,""',
    '601,S1,6" POT,x,,2,,Atlantis\r',
    '602,S1,"JUG" ,1,4/1/2025 9:00,2,,EIRE',
    '603,S1,"JUG,1,4/1/2025 9:00,2,,EIRE',
    "604,S1,J�G,1,4/1/2025 9:00,2,,EIRE",
    "605,S1,JUG,1,2/30/2025 9:00,2,,EIRE",
    "606,S1",
    "",
]
_UK_ORDERS_CSV = [
    *file_lines("uk/a_2025-04-02.csv", *_UK_RECORDS),
    *file_lines("uk/b_2025-06-02.csv", *reversed(_UK_RECORDS)),
    *file_lines("uk/c.csv", *_UK_RECORDS, ""),
]
_USA_ORDER_CHANGES = [
    usa_change(800001, 900001, sales="70", order_date=date(2023, 6, 1)),
    usa_change(800002, 900004, is_deleted=True),
    usa_change(800003, 999999, is_deleted=True),
    usa_change(800005, 900003, hour=1, is_deleted=True),
    usa_change(800004, 900003, hour=2, order_date=None, profit=None, country="Nowhere"),
    *(
        usa_change(810000 + i, 900002, i % 7, i % 5 == 0, sales=str(i // 9))
        for i in range(60)
    ),
]
_EXCHANGE_RATES = [
    {"rate_date": date(2022, 1, 1), "currency": "GBP"},
    {"rate_date": date(2022, 1, 1), "currency": "gbp", "usd_per_unit": Decimal(9)},
]

EDGE_CASE_ROWS = {
    feeds.INDIA_ORDERS: _INDIA_ORDERS,
    feeds.INDIA_ORDER_DETAILS: _INDIA_ORDER_DETAILS,
    feeds.INDIA_SALES_TARGETS: _INDIA_SALES_TARGETS,
    feeds.USA_ORDERS: _USA_ORDERS,
    feeds.UK_ORDERS: _UK_ORDERS,
    feeds.INDIA_ORDERS_CSV: _INDIA_ORDERS_CSV,
    feeds.INDIA_DETAILS_CSV: _INDIA_DETAILS_CSV,
    feeds.UK_ORDERS_CSV: _UK_ORDERS_CSV,
    feeds.USA_ORDER_CHANGES: _USA_ORDER_CHANGES * 2,
    feeds.EXCHANGE_RATES: _EXCHANGE_RATES,
}


def write_with_edge_cases(sample_dir: Path, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir``, prepending half of the edge-case rows and appending the rest."""
    for table, rows in EDGE_CASE_ROWS.items():
        file_name = f"{table.name}.parquet"
        write_table(
            output_dir / file_name,
            table,
            [
                *rows[::2],
                *parquet.read_table(sample_dir / file_name).to_pylist(),
                *rows[1::2],
            ],
        )
    return str(output_dir)

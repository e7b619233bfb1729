"""Generate a small shop dataset that covers edge cases.

All data is synthetic, including the malformed CSV lines. Values are sampled from short lists, so
ties, duplicates and collisions are common, and each key column is heavily skewed towards one
value.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom import schema
from orderloom.schema import ORDER_COLUMNS

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "Lamp",
    "lamp",
    "Lamp ",
    "",
    " ",
    "NA",
    "null",
    'Kite, 12" wide',
    '"',
    "back\\slash\\",
    "a|b",
    "#1",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "tab\t",
    "café",
    "café",
    "ｚ",
    "😀",
]
DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 7),
    date(2024, 1, 8),
    date(2024, 1, 28),
    date(2024, 1, 29),
    date(2024, 2, 29),
    date(2024, 3, 31),
    date(2024, 4, 1),
    date(2025, 1, 15),
    date(2025, 2, 1),
    date(2027, 1, 1),
    date(2027, 1, 2),
    date(2027, 4, 1),
]
COLUMN_VALUES = {
    "order_id": [
        "A1",
        "a1",
        " A1",
        "",
        " ",
        "é1",
        "É1",
        *[f"B{n}" for n in range(250)],
    ],
    "date": DAYS,
    "customer_id": ["C0", "c0", "", *[f"C{n}" for n in range(1, 60)]],
    "customer_segment": ["Retail", "retail", " Retail", "Trade", "TRADE", ""],
    "product_id": ["P0", "p0", "", *[f"P{n}" for n in range(1, 25)]],
    "product_name": NAMES,
    "category": ["Home", "home", "Toys", "", "Été", "été", "Home\t"],
    "sub_category": ["Light", "light", "", "A & B", "😀", "ｚ"],
    "region": ["North", "NORTH ", "NA", "", "İç"],
    "city": ["Aston", "aston", "Brill", ""],
    "units": [1, 1, 2, 3, 7, 600, 0, -2],
    "unit_price": [
        Decimal(price)
        for price in (
            "10.05",
            "50",
            "10",
            "2",
            "50.25",
            "0.0001",
            "0",
            "-99",
            "1234.5",
            "2.01",
        )
    ],
    "discount": [
        Decimal(rate)
        for rate in (
            "0",
            "0.5",
            "0.05",
            "0.049999",
            "0.075",
            "0.333333",
            "1",
            "1.5",
            "-0.05",
        )
    ],
    "shipping_cost": [
        Decimal(cost) for cost in ("0", "0.004", "0.005", "10", "-40", "765.5")
    ],
    "returned": ["No", "No", "Yes", "Yes", "Yes", "yes", "Yes ", "Y", ""],
}
FIELD_TEXTS = [
    "NA",
    "n/a",
    "<NA>",
    "None",
    " NA",
    " ",
    "2025-02-30",
    "2025-2-3",
    "14/03/2025",
    " 2024-02-29 ",
    "2024-01-01T00:00",
    "0000-01-01",
    "2.5",
    " 2",
    "+3",
    "-0",
    "007",
    "1e3",
    ".05",
    "5.",
    ".",
    "-",
    "10%",
    "₹780",
    "२",
    "\t2",
    "0.00005",
    "-0.0000005",
    "9.9999995",
    "99999999999",
    "9" * 50,
    "inf",
]
# Daylight saving time starts in New York on this date, skipping from 02:00 to 03:00.
FEED_START = datetime(2026, 3, 8, 1, 0)
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 30, 60, 90, 121, 200, 720 * 60)
]


def _sample_value(rng, values):
    """Return null 6% of the time, the first value 33% of the time, and otherwise a random value."""
    draw = rng.random()
    return None if draw < 0.06 else values[0] if draw < 0.39 else rng.choice(values)


def _generate_order(rng):
    return {
        column: _sample_value(rng, values) for column, values in COLUMN_VALUES.items()
    }


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows


def _orders(rng):
    extremes = [
        {
            "units": 10**15,
            "unit_price": Decimal("0.0001"),
            "discount": Decimal("0.333333"),
        },
        {
            "units": 10**17,
            "unit_price": Decimal("9999999999.9999"),
            "discount": Decimal(1),
        },
        {
            "units": 10**7,
            "unit_price": Decimal("9999999999.9999"),
            "discount": Decimal(0),
        },
    ]
    rows = [_generate_order(rng) for _ in range(700)]
    return _with_duplicates(rng, rows) + [
        _generate_order(rng) | {"category": "Bulk"} | e for e in extremes
    ]


def _generate_timestamp(rng):
    seconds = timedelta(seconds=rng.choice([0, 0, 0, 1]))
    days = timedelta(days=rng.choice([-40, 0, 0, 1, 20]))
    return FEED_START + days + rng.choice(TIME_OFFSETS) + seconds


def _generate_changes(rng):
    rows = []
    for change_id in rng.sample(range(1000), 400):
        changed_at = _generate_timestamp(rng)
        change_type = rng.choice(
            ["insert", "insert", "insert", "update", "delete", "DELETE", "Insert"]
        )
        order = _generate_order(rng) if change_type != "delete" else {}
        rows.append(
            order
            | {
                "change_id": change_id,
                "change_type": change_type,
                "changed_at": changed_at,
                "received_at": changed_at
                + rng.choice(TIME_OFFSETS)
                + timedelta(0, 0, rng.randint(0, 1)),
                "order_id": _sample_value(rng, COLUMN_VALUES["order_id"][:120])
                or f"N{rng.randrange(9)}",
            }
        )
    return _with_duplicates(rng, rows)


def _generate_returns_log(rng):
    return [
        {
            "entry_id": entry_id,
            "order_id": _sample_value(
                rng, ["a1 ", "b7", "N1", "ZZ", *COLUMN_VALUES["order_id"][:60]]
            ),
            "logged_at": _sample_value(
                rng,
                [
                    _generate_timestamp(rng),
                    _generate_timestamp(rng),
                    datetime(2024, 1, 7, 23, 59),
                ],
            ),
            "reason": _sample_value(
                rng, ["damaged", " DAMAGED", "wrong size", "", " ", "ÉCRASÉ"]
            ),
            "units_returned": _sample_value(rng, [1, 2, 9]),
        }
        for entry_id in range(150)
    ]


def _generate_catalog(rng):
    category_columns = ("category", "sub_category")
    return [
        {"product_id": product_id, "product_name": rng.choice(NAMES[:3])}
        | {
            column: _sample_value(rng, COLUMN_VALUES[column])
            for column in category_columns
        }
        for product_id in ["", "UNSOLD", *[f"P{n}" for n in range(15)]]
    ]


def _format_csv_line(rng, values):
    def format_field(value):
        text = "" if value is None else str(value).replace("\n", " ")
        should_quote = rng.random() < 0.1 or any(char in text for char in '",')
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    return ",".join(map(format_field, values))


def _generate_data_line(rng, header, order):
    values = [
        rng.choice(FIELD_TEXTS) if rng.random() < 0.04 else order.get(c, "x")
        for c in header
    ]
    line = _format_csv_line(rng, values)
    malformed_lines = [
        "",
        " ",
        ",",
        line + ",",
        line + '"',
        '"a"b,' + line,
        _format_csv_line(rng, values[:4]),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.1 else line


def _generate_export_lines(rng):
    columns = list(ORDER_COLUMNS)
    headers = [
        columns,
        columns[::-1],
        ["note", "", *rng.sample(columns, 15), "note", "Date", "revenue"],
        columns[:-1],
        [*columns, "city"],
        [" order_id", *columns[1:]],
    ]
    base_orders = [
        _generate_order(rng) | {"order_id": f"E{n % 70}"} for n in range(80)
    ] + [_generate_order(rng)] * 3
    rows, file_id = [], 0
    for export_date in (date(2025, 10, 31), date(2025, 11, 30), date(2025, 12, 31)):
        files = [
            {1: ",".join(columns)},
            {1: '"order_id', 2: "x"},
            {1: "", 2: "x"},
            {3: "x"},
        ]
        for i, header in enumerate(headers):
            orders = [order for order in base_orders[i % 3 :: 3] if rng.random() < 0.9]
            line_numbers = sorted(rng.sample(range(2, 40), len(orders)))
            files.append(
                {
                    1: rng.choice(["", "\N{BYTE ORDER MARK}"])
                    + _format_csv_line(rng, header)
                }
            )
            files[-1] |= {
                n: _generate_data_line(rng, header, order)
                for n, order in zip(line_numbers, orders)
            }
        for lines in files:
            file_id += 1
            rows += [
                {
                    "export_date": export_date,
                    "file_id": file_id,
                    "line_no": n,
                    "line_text": text,
                }
                for n, text in lines.items()
            ]
    rng.shuffle(rows)
    return rows


def _generate_warehouse(rng):
    numbers = [
        2.0,
        2.9,
        -2.9,
        0.05,
        1.00005,
        0.0000005,
        1e10,
        1e30,
        float("nan"),
        float("inf"),
    ]

    def make_table(key_col, num_rows, **columns):
        sampled = {
            name: [_sample_value(rng, list(v)) for _ in range(num_rows)]
            for name, v in columns.items()
        }
        return pa.table({key_col: [n % 12 for n in range(num_rows)], **sampled})

    return {
        "region": make_table("r_regionkey", 3, r_name=NAMES),
        "nation": make_table("n_nationkey", 5, n_name=NAMES, n_regionkey=range(4)),
        "customer": make_table(
            "c_custkey", 8, c_mktsegment=NAMES, c_nationkey=range(6)
        ),
        "orders": make_table(
            "o_orderkey", 10, o_custkey=range(9), o_orderdate=[FEED_START]
        ),
        "part": make_table(
            "p_partkey",
            12,
            p_name=NAMES,
            p_type=NAMES,
            p_brand=NAMES,
            p_retailprice=numbers,
        ),
        "lineitem": make_table(
            "l_orderkey",
            300,
            l_partkey=range(14),
            l_quantity=numbers,
            l_discount=numbers,
            l_tax=numbers,
            l_returnflag=["R", "r", "N"],
        ),
    }


def write_edge_case_shop(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    shop_data = {
        "shop_orders": (_orders(rng), schema.ORDER_SCHEMA),
        "order_changes": (_generate_changes(rng), schema.CHANGE_SCHEMA),
        "returns_log": (_generate_returns_log(rng), schema.RETURNS_LOG_SCHEMA),
        "product_catalog": (_generate_catalog(rng), schema.CATALOG_SCHEMA),
        "order_exports": (_generate_export_lines(rng), schema.EXPORT_LINE_SCHEMA),
    }
    tables = _generate_warehouse(rng)
    for name, (rows, table_schema) in shop_data.items():
        tables[name] = pa.Table.from_pylist(rows, to_arrow_schema(table_schema))
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_empty_shop(folder: Path, like: Path) -> str:
    for path in like.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)

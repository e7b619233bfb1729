"""Test queries on small synthetic datasets against hand-calculated expected results.

By default, each order is one Lamp (Home) priced at 100 with shipping of 10, dated 15 January 2024.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom import schema
from orderloom.directory import get_all_queries
from tests.support import CSV_HEADER, change, make_csv_line, make_order, collect_rows

SCHEMAS = {
    "shop_orders": schema.ORDER_SCHEMA,
    "order_changes": schema.CHANGE_SCHEMA,
    "returns_log": schema.RETURNS_LOG_SCHEMA,
    "product_catalog": schema.CATALOG_SCHEMA,
    "order_exports": schema.EXPORT_LINE_SCHEMA,
}
EXAMPLES = {}


def example(query, expected, shop_orders=(), **tables):
    EXAMPLES[query] = {"shop_orders": shop_orders, **tables}, expected


def on(order_date, **overrides):
    return make_order(date=order_date and date.fromisoformat(order_date), **overrides)


def entries(*rows):
    """Build returns log entries from (order ID, timestamp, units, reason) tuples, numbered from 1."""
    return [
        {
            "entry_id": entry_id,
            "order_id": order_id,
            "logged_at": logged_at and datetime.fromisoformat(logged_at),
        }
        | dict(zip(["units_returned", "reason"], optional_values))
        for entry_id, (order_id, logged_at, *optional_values) in enumerate(rows, 1)
    ]


def make_monthly_exports(*files):
    """Build export line records for one single-file export per month."""
    return [
        {
            "file_id": n,
            "export_date": date(2025, n, 28),
            "line_no": line_no,
            "line_text": text,
        }
        for n, lines in enumerate(files, 1)
        for line_no, text in enumerate([CSV_HEADER, *lines], 1)
    ]


example(
    "kpi_cube",
    [
        f"{level},{month},{region},{category},{segment},{metrics}"
        for month in ("2024-01", "NULL")
        for category in ("Home", "NULL")
        for segment in ("Retail", "NULL")
        for by_region, region, metrics in [
            (False, "NULL", "1,2,250.00,220.00,16.67,33.33"),
            (True, "North", "1,2,150.00,130.00,25.00,0.00"),
            (True, "NULL", "1,1,100.00,90.00,0.00,100.00"),
        ]
        for level in [
            ",".join(
                ["month"] * (month != "NULL")
                + ["region"] * by_region
                + ["category"] * (category != "NULL")
                + ["customer_segment"] * (segment != "NULL")
            )
            or "all"
        ]
    ],
    [
        make_order(),
        make_order(region=None, returned="Yes"),
        make_order(order_id=None, customer_id="C2", discount=Decimal("0.5")),
    ],
)
example(
    "category_drilldown",
    [
        "1,Home,NULL,NULL,500.00,100.00,1",
        "2,Home,Light,NULL,500.00,100.00,1",
        "3,Home,Light,Bulb,200.00,40.00,1",
        "3,Home,Light,Lamp,200.00,40.00,1",
        "3,Home,Light,NULL,100.00,20.00,3",
        "1,NULL,NULL,NULL,0.00,0.00,2",
        "2,NULL,Light,NULL,0.00,NULL,1",
        "3,NULL,Light,Lamp,0.00,NULL,1",
        "3,NULL,Light,Bulb,NULL,NULL,NULL",
    ],
    [
        make_order(),
        make_order(),
        make_order(product_name="Bulb", units=2),
        make_order(product_name=None),
    ]
    + [
        make_order(category=None, units=0),
        make_order(category=None, product_name="Bulb", units=None),
    ],
)
example(
    "monthly_growth",
    [
        "Home,2023-01,300.00,300.00,NULL,NULL",
        "Home,2023-02,100.00,400.00,-66.67,NULL",
        "Home,2023-03,0.00,400.00,-100.00,NULL",
        *[f"Home,2023-{month:02d},0.00,400.00,NULL,NULL" for month in range(4, 13)],
        "Home,2024-01,400.00,400.00,NULL,33.33",
    ],
    [
        on("2023-01-31", units=3),
        on("2023-02-01"),
        make_order(units=4),
        on("2025-01-01", category=None),
    ],
)
example(
    "daily_city_trend",
    [
        "North,Aston,2024-01-01,100.00,100.00,100.00,100.00",
        "North,Aston,2024-01-07,200.00,300.00,300.00,50.00",
        "North,Aston,2024-01-08,NULL,200.00,300.00,33.33",
        "North,Aston,2024-01-28,400.00,400.00,700.00,25.00",
        "North,Aston,2024-01-29,800.00,1200.00,1400.00,0.00",
        "North,NULL,2024-01-15,NULL,NULL,NULL,0.00",
    ],
    [
        on("2024-01-01", returned="Yes"),
        on("2024-01-07", units=2),
        on("2024-01-08", units=None),
    ]
    + [
        on("2024-01-28", units=4),
        on("2024-01-29", units=8),
        make_order(city=None, units=None),
    ],
)
example(
    "revenue_waterfall",
    [
        "2024-01,North,210.00,50.00,30.00,150.00,-20.00,1",
        "NULL,NULL,1.01,0.51,10.00,0.00,-9.50,1",
    ],
    [
        make_order(units=2, discount=Decimal("0.25"), returned="Yes"),
        make_order(unit_price=Decimal(10), returned="yes"),
        make_order(units=0),
        make_order(shipping_cost=None),
        on(None, region=None, unit_price=Decimal("1.005"), discount=Decimal("0.5")),
    ],
)
example(
    "discount_performance",
    [
        "Home,5,1,1.50,280.00,50.00",
        "Home,10,1,NULL,NULL,0.00",
        "Home,100,1,1.00,0.00,0.00",
        "Home,NULL,3,1.00,100.00,0.00",
    ],
    [
        make_order(discount=Decimal("0.05"), returned="Yes"),
        make_order(discount=Decimal("0.075"), units=2, order_id=None),
        make_order(discount=Decimal("0.1"), units=None),
        *[make_order(discount=d and Decimal(d)) for d in ("1", "1.01", "-0.01", None)],
    ],
)
example(
    "regional_top_products",
    [
        "North,2024-01,1,NULL,Home,90.00,NULL",
        *[
            f"North,2024-01,{n},{name},Home,90.00,NULL"
            for n, name in enumerate("ABCDEFGHI", 2)
        ],
        "North,2024-02,1,K,Home,90.00,12",
        "North,2024-02,2,A,Home,NULL,2",
        "North,2024-04,1,K,Home,90.00,NULL",
    ],
    [make_order(product_name=name) for name in [*"KJIHGFEDCBA", None]]
    + [on(day, product_name="K") for day in ("2024-02-01", "2024-04-01", None)]
    + [on("2024-02-01", product_name="A", units=None), make_order(region=None)],
)
example(
    "product_revenue_concentration",
    [
        "Big,Home,1,8000.00,80.00,A",
        "Mid,Home,2,1400.00,94.00,B",
        "NULL,Home,3,300.00,97.00,B",
        "Small,Home,4,300.00,100.00,C",
    ],
    [
        make_order(product_name=name, units=units)
        for name, units in {
            "Big": 80,
            "Mid": 14,
            "Small": 3,
            None: 3,
            "Nil": 0,
            "Loss": -5,
        }.items()
    ],
)
example(
    "customer_value",
    ["C1,2024-01-01,2024-03-01,3,400.00,360.00,25.00,Corporate"]
    + ["C2,NULL,NULL,1,NULL,NULL,0.00,NULL"],
    [
        on("2024-01-01", customer_segment="Agency", returned="Yes"),
        make_order(order_id=None),
        make_order(customer_segment="Corporate"),
        on("2024-03-01", customer_segment=None),
        on(None, customer_id="C2", units=None),
        make_order(customer_id=None),
    ],
)
example(
    "customer_rfm_scores",
    ["C1,0,2,300.00,2,4,2", "C2,0,1,300.00,2,1,2", "C3,10,1,0.00,1,1,1"],
    [
        on("2024-01-01"),
        make_order(),
        make_order(),
        make_order(customer_id="C2", units=3),
    ]
    + [
        on("2024-01-05", customer_id="C3", units=None),
        on("2025-01-01", customer_id=None),
    ],
)
example(
    "cohort_retention",
    [
        "2023-12,0,3,100.00,300.00",
        "2023-12,1,1,33.33,200.00",
        "2023-12,13,1,33.33,NULL",
    ],
    [on("2023-12-31", customer_id=customer) for customer in ("C1", "C2", "C3", None)]
    + [
        on("2024-01-01"),
        make_order(),
        on("2025-01-01", customer_id="C2", units=None),
        on(None),
    ],
)
example(
    "segment_moves",
    ["2024-06,Retail,Agency,2"],
    [
        make_order(),
        make_order(),
        make_order(customer_segment="Agency"),
        on("2024-03-01", customer_segment=None),
    ]
    + [on("2024-06-01"), on("2024-06-02", customer_segment="Agency")]
    + [on("2024-07-01", customer_segment="Agency"), make_order(customer_id="C2")]
    + [
        on("2024-06-30", customer_id=c, customer_segment="Agency") for c in ("C2", "C3")
    ],
)
example(
    "return_reasons",
    ["Garden,broken,5,7,1", "Garden,NULL,1,NULL,NULL"],
    [make_order(), on("2024-01-20", order_id="o1 ", category="Garden")],
    returns_log=entries(
        ("O1", "2024-01-14", 1, "Broken"),
        (" o1", "2024-01-15 23:59", 2, " BROKEN "),
        ("O1", "2024-01-16", 3, "broken"),
        ("O1", "2024-01-20", None, "broken"),
        ("O1", "2024-01-25", 1, "broken"),
        ("O1", None, None, " "),
        ("unknown", "2024-01-16", 1, "broken"),
    ),
)
example(
    "return_maturity",
    ["2024-01,4,25.00,50.00,NULL"],
    [make_order(order_id=order_id) for order_id in ("A", "a", "B", "C", "D", None)],
    returns_log=entries(
        ("A", "2024-01-02"),
        ("A", "2024-01-22 23:59"),
        ("B", "2024-01-23"),
        ("C", "2024-01-14"),
        ("D", "2024-01-30"),
    ),
)
example(
    "return_band_changes",
    [
        "Lamp,Home,2024-02,4,20.00,medium,10.00,low",
        "Lamp,Home,2024-03,2,50.00,high,20.00,medium",
    ],
    [make_order(returned="Yes"), *[make_order()] * 9]
    + [on("2024-02-01", order_id=None, returned="Yes"), *[on("2024-02-01")] * 4]
    + [on("2024-03-01", returned="Yes"), on("2024-03-01"), on("2024-04-01")]
    + [on("2024-05-01")] * 2,
)
example(
    "reorder_after_return",
    [
        "2024-01,True,1,1,100.00,90.00",
        "2024-01,False,1,0,0.00,NULL",
        "2024-03,False,1,0,0.00,NULL",
    ],
    [on("2024-01-01"), on("2024-01-01", returned="Yes"), on("2024-03-31")]
    + [on("2024-01-01", customer_id="C2"), on("2024-04-01", customer_id="C2")]
    + [on("2024-06-29", customer_id="C3")],
)
example(
    "smoothed_product_demand",
    ["P1,3,0,9.1", "P2,1,5,5.0"],
    [
        make_order(units=4),
        make_order(units=6),
        on("2024-02-01", units=20),
        on("2024-09-01", units=0),
    ]
    + [on("2024-03-01", product_id="P2", units=5), on("2024-12-01", product_id=None)],
)
example(
    "discount_response",
    [
        "Home,Retail,3,1.5,1.0,0.25",
        "Flat,Retail,2,1.0,0.0,NULL",
        "NULL,Retail,2,NULL,NULL,NULL",
    ],
    [
        make_order(discount=Decimal(d), units=u)
        for d, u in [(0, 1), ("0.5", 3), (1, 2), (2, 9), (1, 0)]
    ]
    + [
        make_order(category="Flat"),
        make_order(category="Flat", discount=Decimal("0.1")),
    ]
    + [make_order(category=None), make_order(category=None, units=2)],
)
example(
    "smoothed_return_rates",
    [
        "Lamp,Apart,3,3,1,87.5",
        "NULL,Apart,3,0,1,12.5",
        "Lamp,Alike,8,4,1024,50.0",
        "Lamp,NULL,1,0,1,0.0",
    ],
    [
        make_order(category="Apart", returned="Yes"),
        make_order(category="Apart", product_name=None),
    ]
    * 3
    + [make_order(category="Alike", returned="Yes"), make_order(category="Alike")] * 4
    + [make_order(category=None)],
)
example(
    "catalog_conformance",
    ["P1,listed,4,2,1", "P2,listed,2,0,1", "P3,unsold,0,NULL,NULL"]
    + ["P4,unlisted,1,NULL,NULL", "NULL,unlisted,1,NULL,NULL"],
    [make_order(product_name=name) for name in ("Lamp", "lamp", None)]
    + [
        make_order(category="Toys", sub_category=None),
        make_order(product_id="P2", category=None),
    ]
    + [make_order(product_id=product_id) for product_id in ("P2", "P4", None)],
    product_catalog=[
        make_order(),
        make_order(product_id="P2", category=None),
        make_order(product_id="P3"),
    ],
)
example(
    "column_profile",
    [
        "order_id,1,2,,O1,,1",
        "date,0,2,2023-02-01,2024-01-15,2024-01-15,2",
        "customer_id,0,1,C1,C1,C1,3",
        "customer_segment,0,1,Retail,Retail,Retail,3",
        "product_id,0,1,P1,P1,P1,3",
        "product_name,0,3,Lamp,apron,Lamp,1",
        "category,0,1,Home,Home,Home,3",
        "sub_category,0,1,Light,Light,Light,3",
        "region,0,1,North,North,North,3",
        "city,3,0,NULL,NULL,NULL,0",
        "units,0,3,-2,10,-2,1",
        "unit_price,0,1,100.0000,100.0000,100.0000,3",
        "discount,0,2,0.000000,0.050000,0.000000,2",
        "shipping_cost,0,1,10.0000,10.0000,10.0000,3",
        "returned,0,1,No,No,No,3",
    ],
    [
        on("2023-02-01", city=None, units=9, discount=Decimal("0.05")),
        make_order(city=None, units=10, order_id="", product_name="Zither"),
        make_order(city=None, units=-2, order_id=None, product_name="apron"),
    ],
)
example(
    "returns_log_reconciliation",
    ["O1,matched,2,3,2024-02-01 00:00:00", "B,not_logged,0,NULL,NULL"]
    + ["C,not_flagged,1,NULL,NULL", "D,unknown_order,1,1,2024-02-03 00:00:00"],
    [
        make_order(returned="Yes"),
        make_order(),
        make_order(order_id="C", returned="yes"),
    ],
    order_changes=[change(1, "update", "2026-01-01", order_id="b ", returned="Yes")]
    * 2,
    returns_log=entries(
        ("O1", "2024-02-02", 1),
        (" o1", "2024-02-01", 2),
        ("C", None),
        ("D", "2024-02-03", 1),
        (" ", "2024-02-03", 1),
    ),
)
THREE_EXPORTS = make_monthly_exports(
    [make_csv_line(order_id="ancient")],
    [make_csv_line(order_id=name) for name in ("same", "gone", "edited", "split")],
    [
        make_csv_line(order_id='"same"', unit_price="100.0"),
        make_csv_line(order_id="new", date="NA"),
    ]
    + [
        make_csv_line(order_id="edited", date="2024-02-01", returned="Yes"),
        make_csv_line(order_id=""),
    ]
    + [make_csv_line(order_id="split", units=units) for units in (1, 1, 2)],
)
example(
    "feed_delays",
    ["2026-01-01,4,2,1,60,60", "2026-01-02,1,0,86400,86400,86400"],
    order_changes=[
        change(
            n,
            "insert",
            "2026-01-01",
            received_at=datetime.fromisoformat(f"2026-01-{timestamp_suffix}"),
        )
        for n, timestamp_suffix in [
            (1, "01"),
            (3, "01 00:00:05"),
            (4, "01 00:01"),
            (5, "02"),
        ]
        + [(2, "01 00:00:01.999")] * 3
    ],
)
example(
    "approx_order_value_quantiles",
    ["Home,2024-01,3,200.00,300.00,300.00"]
    + ["NULL,2024-01,1,1234569999998765.43,1234569999998765.43,1234569999998765.43"],
    [make_order(units=units) for units in (1, 2, 3, None)]
    + [make_order(category=None, units=123_457, unit_price=Decimal("9999999999.99"))],
)
example(
    "refund_ledger",
    [
        "2,O1,2024-01,2024-01,1,33.33",
        "1,O1,2024-01,2024-02,1,33.34",
        "3,O1,2024-01,2024-02,1,33.33",
        "4,O1,2024-01,2024-03,0,0.00",
        "7,HALF,NULL,2024-02,1,0.01",
    ],
    [
        make_order(units=3, unit_price=Decimal("33.3333")),
        on("2023-05-05", order_id=" o1", units=7),
        on(None, order_id="half", units=2, unit_price=Decimal("0.005")),
        make_order(order_id="cancelled"),
    ],
    order_changes=[change(1, "delete", "2026-01-01", order_id="cancelled")],
    returns_log=entries(
        ("o1 ", "2024-02-01", 1),
        ("O1", "2024-01-01", 1),
        ("O1", "2024-02-01", 2**63 - 1),
        ("O1", "2024-03-01", 1),
        ("O1", None, 1),
        ("O1", "2023-01-01", 0),
        ("half", "2024-02-01", 1),
        ("cancelled", "2024-02-01", 1),
    ),
)
example(
    "orders_gap_fill",
    [
        f"O1,{dimensions},1,100.0000,0.000000,10.0000,No,{filled_columns}"
        for dimensions, filled_columns in [
            ("2024-01-15,C1,Retail,P1,Lamp,Home,Light,North,Aston", ""),
            ("2024-01-15,C1,Agency,P1,Lamp,Home,Light,East,Aston", ""),
            ("2024-01-14,C1,NULL,P1,Lantern,Garden,Light,NULL,NULL", "product_name"),
            (
                "2024-01-16,C1,Agency,P1,Lamp,Home,Light,East,Aston",
                "customer_segment,category,region",
            ),
            ("NULL,C1,NULL,NULL,Lamp,Home,NULL,West,Bray", ""),
        ]
    ],
    [
        make_order(),
        make_order(customer_segment="Agency", region="East"),
        on("2024-01-14", customer_segment=None, product_name=None, category="Garden")
        | {"region": None, "city": None},
        on("2024-01-16", customer_segment=None, category=None, region=None),
        on(None, customer_segment=None, product_id=None, sub_category=None)
        | {"region": "West", "city": "Bray"},
    ],
    product_catalog=[make_order(product_name="Lantern", category=None)],
)


def shown(value):
    return (
        "NULL"
        if value is None
        else str(round(value, 6) if type(value) is float else value)
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return a future per selected example. Queries run concurrently as each leaves most cores idle."""

    def run_example(query, folder):
        for name, rows in EXAMPLES[query][0].items():
            arrow_schema = name in SCHEMAS and to_arrow_schema(SCHEMAS[name])
            table = (
                pa.Table.from_pylist(rows, arrow_schema)
                if arrow_schema
                else pa.table(rows)
            )
            pq.write_table(table, folder / f"{name}.parquet")
        result_df = get_all_queries()[query](spark, str(folder))
        return [",".join(map(shown, row)) for row in collect_rows(result_df)]

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_queries
        }


@pytest.mark.parametrize("query", EXAMPLES)
def test_worked_example(results, query):
    assert sorted(results[query].result()) == sorted(EXAMPLES[query][1])

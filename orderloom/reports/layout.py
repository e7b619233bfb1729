"""Schemas, keys, sort orders and column layouts of the seven standard results."""

from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.schema import PRODUCT_KEYS

Layout = Literal["full", "compact"]

_COUNT = "bigint"
_MONEY = "decimal(28,2)"
_RATE = "decimal(5,2)"
_RATIO = "decimal(18,2)"


@dataclass(frozen=True)
class ResultSpec:
    """The schema and sort order of one result.

    Attributes:
        keys: the string columns that identify a row.
        figures: the metric columns and their data types, in output order.
        ranked_by: the metric to sort by, descending. The keys break ties, or define the sort
            order if this is None.
        compact: metric renames for the compact layout; a value of None drops the column.
    """

    keys: tuple[str, ...]
    figures: dict[str, str]
    ranked_by: str | None = None
    compact: dict[str, str | None] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema of the full layout, as a DDL string."""
        column_types = dict.fromkeys(self.keys, "string") | self.figures
        return ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort ``df`` by ``ranked_by`` descending, if set, and then by the keys."""
        rank_order = [F.desc(self.ranked_by)] if self.ranked_by else []
        return df.orderBy(*rank_order, *self.keys) if self.keys else df

    def in_layout(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Select the columns of the full layout, or of the compact layout used for CSV exports."""
        if layout not in ("full", "compact"):
            raise ValueError(f"Unknown layout {layout!r}; choose 'full' or 'compact'.")
        overrides = self.compact if layout == "compact" else {}
        aliases = {metric: overrides.get(metric, metric) for metric in self.figures}
        return df.select(
            *self.keys, *[F.col(c).alias(name) for c, name in aliases.items() if name]
        )


RESULT_SPECS = {
    "kpis": ResultSpec(
        keys=(),
        figures={
            "total_orders": _COUNT,
            "unique_customers": _COUNT,
            "total_revenue": _MONEY,
            "total_net_revenue": _MONEY,
            "avg_discount_pct": _RATIO,
            "return_rate_pct": _RATE,
        },
    ),
    "monthly": ResultSpec(
        keys=("month",),
        figures={
            "orders": _COUNT,
            "revenue": _MONEY,
            "net_revenue": _MONEY,
            "return_rate_pct": _RATE,
        },
    ),
    "by_category": ResultSpec(
        keys=("category", "sub_category"),
        figures={
            "orders": _COUNT,
            "units_sold": _COUNT,
            "revenue": _MONEY,
            "revenue_share_pct": _RATIO,
        },
        ranked_by="revenue",
        compact={"revenue_share_pct": None},
    ),
    "by_region": ResultSpec(
        keys=("region", "city"),
        figures={
            "orders": _COUNT,
            "revenue": _MONEY,
            "net_revenue": _MONEY,
            "return_rate_pct": _RATE,
        },
        ranked_by="revenue",
        compact={"net_revenue": None},
    ),
    "by_segment": ResultSpec(
        keys=("customer_segment",),
        figures={
            "customers": _COUNT,
            "orders": _COUNT,
            "revenue": _MONEY,
            "revenue_per_customer": _MONEY,
        },
        ranked_by="revenue",
        compact={"revenue_per_customer": "rev_per_customer"},
    ),
    "returns": ResultSpec(
        keys=PRODUCT_KEYS,
        figures={
            "total_orders": _COUNT,
            "total_returns": _COUNT,
            "return_rate_pct": _RATE,
            "returned_revenue": _MONEY,
        },
        ranked_by="return_rate_pct",
        compact={"returned_revenue": None},
    ),
    "top_products": ResultSpec(
        keys=PRODUCT_KEYS,
        figures={"units_sold": _COUNT, "gross_revenue": _MONEY, "net_revenue": _MONEY},
        ranked_by="net_revenue",
    ),
}

"""Order reporting, data quality and customer analytics for online shops, on PySpark.

The top-level API covers the standard reports. Everything else is in the subpackages.
"""

from orderloom.operators.enrich import enrich
from orderloom.plans.refresh import Refresh, refresh
from orderloom.reports.results import (
    by_category,
    by_region,
    by_segment,
    kpis,
    monthly,
    returns,
    run_all,
    top_products,
)
from orderloom.reports.views import publish_views
from orderloom.session import build_session
from orderloom.sinks.csv_files import export_results
from orderloom.sinks.tables import save_orders
from orderloom.sources.conform import conform_orders, read_orders_csv
from orderloom.sources.csv_load import load_orders

__version__ = "0.1.0"

__all__ = [
    "Refresh",
    "build_session",
    "by_category",
    "by_region",
    "by_segment",
    "conform_orders",
    "enrich",
    "export_results",
    "kpis",
    "load_orders",
    "monthly",
    "publish_views",
    "read_orders_csv",
    "refresh",
    "returns",
    "run_all",
    "save_orders",
    "top_products",
]

"""Refresh queries over the archived exports in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from orderloom.functions.money import TOTAL_AMOUNT_TYPE
from orderloom.plans.refresh import Refresh, refresh
from orderloom.plans.reload import reload_exports
from orderloom.reports.layout import RESULT_SPECS
from orderloom.reports.views import revenue_by_columns
from orderloom.scratch import output_path, scratch_path
from orderloom.sinks.csv_files import read_csv
from orderloom.sources import shop

# The column summed as a control total to reconcile each exported result with the others.
CONTROL_COLUMNS = {
    "kpis": "total_revenue",
    "monthly": "revenue",
    "by_category": "revenue",
    "by_region": "revenue",
    "by_segment": "revenue",
    "returns": "total_returns",
    "top_products": "net_revenue",
}

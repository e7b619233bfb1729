"""Data quality checks for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.quality import catalog, gaps, keys, profile, spelling, values
from orderloom.quality.export_diff import diff_months, diff_orders
from orderloom.quality.returns_sheet import audit_entries, reconcile_returns
from orderloom.schema import ORDER_COLUMNS
from orderloom.scratch import output_path
from orderloom.sinks.tables import replace_table
from orderloom.sources import shop


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs that occur more than once.

    Reports count every row, so duplicates inflate their totals.
    """
    return keys.find_duplicate_order_ids(shop.orders(spark, data_dir))


def orders_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with primary key enforcement and return each distinct row with its outcome.

    Identical rows are deduplicated. Conflicting rows for an ID are quarantined for manual review.
    """
    output_dir = output_path(spark, "keyed")
    orders = shop.orders(spark, data_dir)
    stored, conflicts = keys.load_keyed(
        orders, f"{output_dir}/orders", f"{output_dir}/conflicts"
    )
    return (
        stored.withColumn("outcome", F.lit("stored"))
        .union(conflicts.withColumn("outcome", F.lit("conflict")))
        .select(*ORDER_COLUMNS, "outcome", "copies")
    )


def order_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split orders into valid and quarantine tables and return the quarantined rows.

    Reports do not validate their input, so this catches values like a negative price or 500% discount.
    """
    output_dir = output_path(spark, "checked")
    orders = shop.orders(spark, data_dir)
    _, quarantine = values.split_by_validity(
        orders, f"{output_dir}/valid", f"{output_dir}/quarantine"
    )
    return quarantine


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders priced far from the product median, e.g. due to a misplaced decimal point.

    These prices pass the range checks, but a single outlier can exceed a day's actual revenue.
    """
    return values.find_price_outliers(shop.orders(spark, data_dir))


def doubtful_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly revenue from invalid, mispriced and duplicate rows.

    This shows whether the issues found by the other checks have a material impact.
    """
    return values.summarize_suspect_revenue(shop.enriched_orders(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality, range and skew of every order column.

    Useful as a first check on a new table to spot all-null columns or hot keys.
    """
    return profile.column_profile(shop.orders(spark, data_dir))


def label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders with standardized labels and return the spelling map.

    Whitespace or case differences would otherwise split a region or category into several groups.
    """
    orders = shop.orders(spark, data_dir)
    spelling_map = spelling.build_spelling_map(orders)
    replace_table(
        spelling.standardize_spellings(orders, spelling_map),
        output_path(spark, "respelled_orders"),
    )
    return spelling_map


def catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unlisted products, unsold products and mismatches between orders and the catalog.

    Reports group by the order's product name and category, so mismatches misattribute revenue.
    """
    return catalog.catalog_conformance(
        shop.orders(spark, data_dir), shop.catalog(spark, data_dir)
    )


def orders_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product, region and segment labels, then write and return the orders table.

    Charts exclude null groups, so they would otherwise omit the revenue from these rows.
    """
    imputed_orders = gaps.fill_gaps(
        shop.orders(spark, data_dir), shop.catalog(spark, data_dir)
    )
    return replace_table(imputed_orders, output_path(spark, "repaired_orders"))


def returns_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the returns log with the return flags on orders.

    Discrepancies must be explained before the flags can replace the log.
    """
    return reconcile_returns(
        shop.orders(spark, data_dir),
        shop.changes(spark, data_dir),
        shop.returns_log(spark, data_dir),
    )


def returns_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the returns log entries that need manual correction, with their failed checks."""
    return audit_entries(
        shop.orders(spark, data_dir),
        shop.changes(spark, data_dir),
        shop.returns_log(spark, data_dir),
    )

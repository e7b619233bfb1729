"""Reconcile and validate the manually maintained returns log against orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.returns import is_returned
from orderloom.functions.text import upper_key
from orderloom.scratch import materialize


def reconcile_returns(
    orders: DataFrame, changes: DataFrame, returns_log: DataFrame
) -> DataFrame:
    """Return the reconciliation status of every order ever flagged or logged as returned.

    The status is ``matched``, ``not_logged``, ``not_flagged`` or ``unknown_order``. The three
    tables are unioned and aggregated once, avoiding a join and any fan-out from duplicate keys.
    """
    return_flags = (
        orders.select("order_id", "returned")
        .union(changes.select("order_id", "returned"))
        .select("order_id", is_returned().alias("flag"))
    )
    entries = returns_log.select("order_id", "entry_id", "units_returned", "logged_at")
    per_order = (
        return_flags.unionByName(entries, allowMissingColumns=True)
        .withColumn("order_id", upper_key("order_id"))
        .filter(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(
            F.max("flag").alias("flag"),
            F.count("entry_id").alias("entries"),
            F.try_sum("units_returned").alias("units_returned"),
            F.min("logged_at").alias("first_logged_at"),
        )
    )
    is_flagged = F.col("flag") == 1
    is_logged = F.col("entries") > 0
    status = (
        F.when(~is_logged, "not_logged")
        .when(is_flagged, "matched")
        .when(F.col("flag").isNull(), "unknown_order")
        .otherwise("not_flagged")
    )
    return per_order.filter(is_flagged | is_logged).select(
        "order_id",
        status.alias("status"),
        "entries",
        "units_returned",
        "first_logged_at",
    )


def audit_entries(
    orders: DataFrame, changes: DataFrame, returns_log: DataFrame
) -> DataFrame:
    """Return invalid log entries, with their failed checks listed in ``flaws``.

    To avoid false positives, checks use each order's earliest date and maximum units across versions.
    """
    order_key = F.nullif(upper_key("order_id"), F.lit("")).alias("order_key")
    entries = returns_log.select(
        "entry_id", "order_id", "logged_at", "units_returned", order_key
    )
    version_columns = [order_key, "date", "units", F.lit(True).alias("is_known")]
    logged_orders = materialize(
        orders.select(*version_columns)
        .union(changes.select(*version_columns))
        .unionByName(entries, allowMissingColumns=True)
        .groupBy("order_key")
        .agg(
            F.max("is_known").alias("is_known"),
            F.min("date").alias("ordered_on"),
            F.max("units").alias("units"),
            F.min("entry_id").alias("first_entry_id"),
        )
        .dropna(subset="first_entry_id")
    )
    has_id = F.col("order_key").isNotNull()
    units_returned = F.col("units_returned")
    failure_conditions = {
        "incomplete": ~has_id | F.col("logged_at").isNull() | units_returned.isNull(),
        "unknown_order": has_id & F.col("is_known").isNull(),
        "before_order": F.col("logged_at").cast("date") < F.col("ordered_on"),
        "too_many_units": units_returned > F.col("units"),
        "logged_again": F.col("entry_id") > F.col("first_entry_id"),
    }
    failed_checks = F.concat_ws(
        ",",
        *[F.when(condition, name) for name, condition in failure_conditions.items()]
    )
    return (
        entries.join(logged_orders, "order_key", "left")
        .select(
            "entry_id",
            "order_id",
            "logged_at",
            units_returned,
            failed_checks.alias("flaws"),
        )
        .filter(F.col("flaws") != "")
    )

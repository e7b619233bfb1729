"""Materialized monthly trend, updated incrementally from batches of changes."""

from pyspark.sql import DataFrame

from orderloom.changes.ledger import (
    OrderLedger,
    compute_initial_deltas,
    revenue_columns,
)
from orderloom.operators import totals
from orderloom.reports.layout import RESULT_SPECS
from orderloom.scratch import scratch_scope
from orderloom.sinks.batches import OPENING_BATCH, RunningTotals

_RESULT_SPEC = RESULT_SPECS["monthly"]

# Store each month's metrics alongside the sums and counts they are derived from.
_STORED_SCHEMA = (
    f"{_RESULT_SPEC.schema}, n_rows bigint, total_returns bigint, revenue_sum decimal(28,2), "
    "revenue_rows bigint, net_revenue_sum decimal(28,2), net_revenue_rows bigint"
)


class MonthlyTrend:
    """Maintains the monthly trend of ``initial_orders`` and subsequent changes in ``folder``.

    The initial orders are aggregated once, when the folder is first used. Each later batch
    updates only the months in which it adds or retracts orders.
    """

    def __init__(self, initial_orders: DataFrame, folder: str):
        self._spark = spark = initial_orders.sparkSession
        self._ledger = OrderLedger(spark, f"{folder}/ledger", initial_orders)
        self._months = RunningTotals(
            spark, f"{folder}/months", _STORED_SCHEMA, _RESULT_SPEC.keys
        )
        if not self._months.holds(OPENING_BATCH):
            with scratch_scope(spark):
                self._add(OPENING_BATCH, compute_initial_deltas(initial_orders))

    def _add(self, batch_id: int, deltas: DataFrame) -> None:
        self._months.add(
            batch_id,
            deltas,
            {**revenue_columns(), "return_rate_pct": totals.return_rate()},
        )

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Apply the next batch idempotently. Batch ids must be non-negative and increasing."""
        if not self._months.holds(batch_id):
            with scratch_scope(self._spark):
                self._add(batch_id, self._ledger.apply(batch_id, changes))

    def read(self) -> DataFrame:
        """Return the current trend in the standard monthly report layout."""
        return _RESULT_SPEC.in_order(
            _RESULT_SPEC.in_layout(self._months.read(), "full")
        )

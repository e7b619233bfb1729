"""Row numbers, running totals and exact quantiles within groups of any size.

A standard window processes a whole group in one task. Here the rows are range-partitioned into
slices of similar size, each slice is windowed independently, and the results are combined using
per-slice aggregates.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import join_null_safe
from orderloom.scratch import materialize

Ordering = Sequence[Column | str]

_SLICE = "_slice"


def sliced_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    *,
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
    upcoming: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window columns to ``df``, given as mappings of output column name to input expression.

    Args:
        running: cumulative sums from the group's first row through the current row.
        overall: sums over the whole group.
        upcoming: lead (next-row) values within the group, for inputs that ascend with ``order_by``.

    Inputs must not be null.
    """
    sliced = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    slice_keys = [_SLICE, *group_by]
    slice_window = Window.partitionBy(*slice_keys)
    ordered_slice_window = slice_window.orderBy(*order_by)
    group_window = Window.partitionBy(*group_by)
    cross_slice_window = group_window.orderBy(_SLICE)

    slice_aggs, carry_exprs, output_exprs = [], {}, {}
    for name, value in (running or {}).items():
        running_sum = F.sum(value).over(
            ordered_slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        slice_aggs.append(F.sum(value).alias(name))
        carry_exprs[name] = F.sum(name).over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        output_exprs[name] = running_sum + F.zeroifnull(name)
    for name, value in (overall or {}).items():
        slice_aggs.append(F.sum(value).alias(name))
        carry_exprs[name] = F.sum(name).over(group_window)
        output_exprs[name] = F.coalesce(name, F.sum(value).over(slice_window))
    for name, value in (upcoming or {}).items():
        slice_aggs.append(F.min(value).alias(name))
        carry_exprs[name] = F.lead(name).over(cross_slice_window)
        output_exprs[name] = F.coalesce(F.lead(value).over(ordered_slice_window), name)

    # A group has at most one aggregate row per slice, and only a slice's first and last group can
    # span slices. So these windows and the broadcast are bounded by the number of partitions.
    carry_df = (
        sliced.groupBy(*slice_keys)
        .agg(*slice_aggs)
        .withColumns({**carry_exprs, "_pieces": F.count("*").over(group_window)})
        .filter(F.col("_pieces") > 1)
        .drop("_pieces")
    )
    num_slices = max(len(sliced.inputFiles()), 1)
    if num_slices == 1:
        carry_df = carry_df.limit(0)
    repartitioned = sliced.repartitionById(num_slices, _SLICE)
    joined = join_null_safe(repartitioned, F.broadcast(carry_df), slice_keys, "left")
    return joined.withColumns(output_exprs).drop(_SLICE)


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return sliced_window(df, group_by, order_by, running={output_col: F.lit(1)})


def with_rank(
    df: DataFrame, group_by: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``score_col``; ties share a rank, nulls are unranked.

    ``df`` is read twice. Ties are aggregated before sorting, so this scales to many tied rows.
    """
    score_counts = (
        df.filter(F.col(score_col).isNotNull()).groupBy(*group_by, score_col).count()
    )
    ranks = sliced_window(
        score_counts,
        group_by,
        [F.desc(score_col)],
        running={output_col: F.col("count")},
    ).select(
        *group_by, score_col, (F.col(output_col) - F.col("count") + 1).alias(output_col)
    )
    return join_null_safe(df, ranks, [*group_by, score_col], "left")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return each group's top ``n`` rows, numbered. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def lower_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return the exact value at rank ``ceil(q * n)`` among each group's ``n`` non-null values."""
    count = F.col("count")
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    cumulative = sliced_window(
        histogram,
        group_by,
        [value_col],
        running={"_reached": count},
        overall={"_size": count},
    )

    def build_quantile_expr(q: Fraction) -> Column:
        reaches_quantile = (
            F.col("_reached") * q.denominator >= F.col("_size") * q.numerator
        )
        return F.min(F.when(reaches_quantile, F.col(value_col)))

    return cumulative.groupBy(*group_by).agg(
        *[build_quantile_expr(q).alias(name) for name, q in quantiles.items()]
    )


def lower_median(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median, using the lower of the two middle values for even counts."""
    return lower_quantiles(df, group_by, value_col, {output_col: Fraction(1, 2)})

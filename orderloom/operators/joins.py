"""Join helpers for null-safe keys, broadcast sizing, data skew and predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize
from orderloom.session import shuffle_partitions, tasks_for

MAX_BROADCAST_BYTES = 64 * 1024**2
MAX_PUSHDOWN_KEYS = 256
MAX_HOT_KEYS = 10_000
_BYTES_PER_HASH_ENTRY = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_repartitioned(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner sort-merge join across all shuffle partitions.

    Use this when the inputs or the result are much larger than their source files. Spark sizes an
    exploded DataFrame by its source and a task by its input, so it might otherwise broadcast the
    exploded side or coalesce the whole join into one task.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    left, right = (df.repartition(num_partitions, *keys) for df in (left, right))
    return left.join(right.hint("merge"), list(keys))


def _estimate_broadcast_bytes(df: DataFrame) -> Column:
    row_bytes = F.octet_length(F.concat_ws("", *df.columns)) + _BYTES_PER_HASH_ENTRY
    return F.zeroifnull(F.sum(row_bytes))


def fits_broadcast(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> bool:
    """Check whether a materialized DataFrame with any column types is small enough to broadcast."""
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    return (
        string_df.agg(_estimate_broadcast_bytes(string_df)).first()[0]
        <= max_broadcast_bytes
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Perform a skew-resistant left join to a materialized ``lookup`` with one row per key.

    A small lookup table is broadcast. For a large one, only the hot keys are broadcast: those with
    more than ``1 / MAX_HOT_KEYS`` of the rows in ``df``. Rows with a hot or null key need no match
    from the shuffle join, so they are salted with their input partition ID to stay distributed.
    """
    if fits_broadcast(lookup, max_broadcast_bytes):
        return df.join(lookup.hint("broadcast"), key, "left")
    key_counts = df.groupBy(key).agg(F.count("*").alias("_rows"))
    hot_keys = materialize(
        key_counts.filter(F.col("_rows") > df.count() / MAX_HOT_KEYS)
    )
    aliases = {name: f"_busy_{name}" for name in lookup.columns if name != key}
    hot_lookup = lookup.join(
        hot_keys.hint("broadcast"), key, "semi"
    ).withColumnsRenamed(aliases)
    is_hot_or_null = F.col("_rows").isNotNull() | F.col(key).isNull()
    # Spark would optimize a plain literal into a filter and drop the salt from the join keys.
    default_salt = F.explode(F.lit([-1]))
    num_partitions = tasks_for(df, lookup)
    join_keys = [key, "_lane"]
    salted_lookup = lookup.withColumn("_lane", default_salt).repartition(
        num_partitions, *join_keys
    )
    return (
        df.join(hot_keys.hint("broadcast"), key, "left")
        .withColumn(
            "_lane", F.when(is_hot_or_null, F.spark_partition_id()).otherwise(-1)
        )
        .repartition(num_partitions, *join_keys)
        .join(salted_lookup.hint("merge"), join_keys, "left")
        .join(hot_lookup.hint("broadcast"), key, "left")
        .withColumns({name: F.coalesce(alias, name) for name, alias in aliases.items()})
        .drop("_rows", "_lane", *aliases.values())
    )


def join_for_reuse(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join to a materialized ``lookup``, shuffling ``df`` at most once across all reads.

    If the lookup table's estimated size is small enough, it is broadcast and each consumer rescans
    ``df``. Otherwise the join result is materialized.
    """
    if lookup.agg(_estimate_broadcast_bytes(lookup)).first()[0] <= max_broadcast_bytes:
        return df.join(lookup.hint("broadcast"), key, "left")
    return materialize(df.join(lookup, key, "left"))


def _build_pushdown_filter(column: Column, sorted_keys: Sequence) -> Column:
    """Express ``isin`` as a binary tree of comparisons that Parquet checks against page min/max."""
    if len(sorted_keys) == 1:
        return column == sorted_keys[0]
    lower = sorted_keys[: len(sorted_keys) // 2]
    upper = sorted_keys[len(sorted_keys) // 2 :]
    lower_filter = _build_pushdown_filter(column, lower)
    upper_filter = _build_pushdown_filter(column, upper)
    return (column < upper[0]) & lower_filter | (column >= upper[0]) & upper_filter


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    is_sorted: bool = False,
) -> DataFrame:
    """Return the rows of a large ``df`` that match one of the distinct rows of ``keys``.

    If their estimated size is small enough, the keys are broadcast to avoid shuffling ``df``. The
    range of the first key column is pushed down to the scan. If the files of ``df`` are sorted by
    that column, up to ``MAX_PUSHDOWN_KEYS`` keys are pushed down individually. Each then costs
    about one page read per file, however far apart the keys are.
    """
    leading_key = F.col(keys.columns[0])
    min_key, max_key, non_null_count, null_count, estimated_bytes = keys.agg(
        F.min(leading_key),
        F.max(leading_key),
        F.count(leading_key),
        F.count_if(leading_key.isNull()),
        _estimate_broadcast_bytes(keys),
    ).first()
    predicate = leading_key.between(min_key, max_key)
    if is_sorted and min_key != max_key and non_null_count <= MAX_PUSHDOWN_KEYS:
        predicate = _build_pushdown_filter(
            leading_key, keys.agg(F.sort_array(F.collect_set(leading_key))).first()[0]
        )
    candidates = df.filter(
        predicate | leading_key.isNull() if null_count else predicate
    )
    strategy = "broadcast" if estimated_bytes <= max_broadcast_bytes else "merge"
    return join_null_safe(candidates, keys.hint(strategy), keys.columns, "left_semi")

"""Temperature mixing: sample each source of a corpus in proportion to a power of its size.

A source with share ``p`` of the tokens gets a weight proportional to ``p ** exponent``. Exponent 1
keeps the natural distribution and 0 makes it uniform. Bisection finds the most uniform mixture that
stays within a target entropy and an epoch limit.

Each weight is converted to a token budget. A source's documents are hashed into blocks, each epoch
visits the blocks in a new seeded permutation, and sampling is cut off when the budget is exhausted.
That cutoff is enough to decide whether a document is sampled, so the plan has one row per source,
and text is not shuffled as long as Spark considers the plan small enough to broadcast.
"""

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.columns import text_or_empty, word_count
from orderloom.llm.frames import join_as_struct, unique_column_name
from orderloom.operators.joins import join_null_safe
from orderloom.operators.ordering import sliced_window
from orderloom.scratch import materialize

# One aggregation over the sources evaluates every midpoint the next six bisection steps can visit.
_BISECTIONS_PER_PASS = 6
_PASSES = 4
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a source mixture. If neither limit is set, sources are weighted uniformly.

    Attributes:
        entropy: the target entropy, as a fraction of the entropy of uniform weights. A corpus
            that already exceeds it keeps its natural weights.
        max_epochs: the maximum number of passes over any source. Takes precedence over ``entropy``.
        corpus_share: the mixture size as a multiple of the corpus token count.
        total_tokens: the mixture size in tokens. Overrides ``corpus_share``.
        block_size: the mean number of documents in a block.
        seed: the seed for the permutations.
    """

    entropy: float | None = None
    max_epochs: float | None = None
    corpus_share: float = 1.0
    total_tokens: int | None = None
    block_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if self.entropy is not None and not 0 <= self.entropy <= 1:
            raise ValueError("entropy is a share between 0 and 1.")
        if self.corpus_share < 0 or (self.total_tokens or 0) < 0 or self.block_size < 1:
            raise ValueError(
                "The size of a mix cannot be negative, nor its blocks empty."
            )

    def budget(self, corpus_tokens: int) -> float:
        """Return the number of tokens to sample from a corpus of the given size."""
        target_tokens = self.total_tokens
        target_tokens = (
            self.corpus_share * corpus_tokens
            if target_tokens is None
            else target_tokens
        )
        if (
            self.max_epochs is not None
            and target_tokens > self.max_epochs * corpus_tokens > 0
        ):
            raise ValueError(
                f"{target_tokens:.0f} tokens need more than {self.max_epochs} epochs."
            )
        return target_tokens


def _evaluate_exponents(
    sources: DataFrame, corpus_tokens: int, exponents: list[float]
) -> dict[float, tuple]:
    """Map each exponent to the normalizing constant and entropy of the resulting weights."""
    share = F.col("tokens") / F.lit(corpus_tokens)
    raw_weight = F.pow(share, "exponent")
    sums = (
        sources.withColumn("exponent", F.explode(F.lit(exponents)))
        .groupBy("exponent")
        .agg(F.sum(raw_weight), F.sum(raw_weight * F.log(share)))
    )
    return {
        exponent: (norm, log(norm) - exponent * weighted_log_sum / norm)
        for exponent, norm, weighted_log_sum in sums.collect()
    }


def _bisect_exponent(
    sources: DataFrame, config: MixtureConfig
) -> tuple[float, Column, float]:
    """Return the smallest exponent within both limits, its weight expression and the token budget.

    Entropy and the smallest source's epoch count both decrease as the exponent increases.
    """
    sources = sources.filter(F.col("tokens") > 0)
    num_sources, corpus_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    if not num_sources:
        return 1.0, F.lit(0.0), 0.0
    budget = config.budget(corpus_tokens)

    def is_within_limits(exponent: float, norm: float, entropy: float) -> bool:
        epochs = (min_tokens / corpus_tokens) ** exponent / norm * budget / min_tokens
        return (
            config.entropy is None
            or entropy <= config.entropy * log(num_sources) + _TOLERANCE
        ) and (config.max_epochs is None or epochs <= config.max_epochs + _TOLERANCE)

    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        exponent_stats = _evaluate_exponents(
            sources,
            corpus_tokens,
            [low + (high - low) * i / steps for i in range(steps + 1)],
        )
        if is_within_limits(low, *exponent_stats[low]):
            high = low
        if low == high or not is_within_limits(high, *exponent_stats[high]):
            break
        for _ in range(_BISECTIONS_PER_PASS):
            mid = (low + high) / 2
            low, high = (
                (low, mid)
                if is_within_limits(mid, *exponent_stats[mid])
                else (mid, high)
            )

    weight = (
        F.pow(F.col("tokens") / F.lit(corpus_tokens), high) / exponent_stats[high][0]
    )
    return high, F.when(F.col("tokens") > 0, weight).otherwise(0.0), budget


def _epoch_sort_key(
    doc_key: Column, source: Column, num_blocks: Column, epoch: Column, seed: int
) -> Column:
    """Build a document's sort key for an epoch: block order, then order within the block."""
    return F.struct(
        F.xxhash64(F.lit(seed), source, epoch, F.pmod(doc_key, num_blocks)).alias(
            "block"
        ),
        F.xxhash64(F.lit(seed), epoch, doc_key).alias("document"),
    )


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return the block and document at which each source's final, partial epoch ends."""
    tokens = F.col("tokens")
    cumulative_tokens = F.col("reached")
    remaining_budget = F.col("rest")
    sort_key = _epoch_sort_key(
        F.col("key"), F.col("source"), F.col("blocks"), F.col("full_epochs"), seed
    )
    keyed_docs = join_null_safe(doc_sizes, quotas.drop("tokens"), ["source"]).select(
        "source",
        remaining_budget,
        tokens,
        sort_key["block"].alias("last_block"),
        sort_key["document"].alias("at"),
    )
    block_sizes = keyed_docs.groupBy("source", "last_block", "rest").agg(
        F.sum(tokens).alias("tokens")
    )
    cutoff_blocks = materialize(
        sliced_window(
            block_sizes, ["source"], ["last_block"], running={"reached": tokens}
        )
        .filter(
            (cumulative_tokens - tokens < remaining_budget)
            & (remaining_budget <= cumulative_tokens)
        )
        .select(
            "source",
            "last_block",
            (remaining_budget - cumulative_tokens + tokens).alias("room"),
        )
    )
    # This window covers only one block per source, regardless of source size.
    block_window = Window.partitionBy("source", "last_block").orderBy("at")
    return (
        join_null_safe(keyed_docs, cutoff_blocks, ["source", "last_block"])
        .groupBy("source", "last_block", "room", "at")
        .agg(F.sum(tokens).alias("tokens"))
        .withColumn(
            "mostly_fits",
            F.sum(tokens).over(block_window) - tokens / 2 <= F.col("room"),
        )
        .groupBy("source", "last_block")
        .agg(F.max(F.when(F.col("mostly_fits"), F.col("at"))).alias("last_document"))
    )


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokens_col: str | None = None,
) -> DataFrame:
    """Return one row per source with ``tokens``, ``exponent``, ``weight``, ``budget`` and cutoff.

    Tokens are counted as words unless ``tokens_col`` is given; its null and negative counts are 0.
    """
    token_count = (
        F.col(tokens_col).cast("long")
        if tokens_col
        else word_count(text_or_empty(text_col))
    )
    doc_sizes = materialize(
        docs.select(
            F.col(source_col).alias("source"),
            F.xxhash64(id_col, text_or_empty(text_col)).alias("key"),
            F.greatest(token_count, F.lit(0)).alias("tokens"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("tokens").alias("tokens"),
            F.ceil(F.count("*") / config.block_size).alias("blocks"),
        )
    )
    exponent, weight, budget = _bisect_exponent(sources, config)
    quotas = sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    ).withColumns(
        {
            "full_epochs": F.expr("budget div greatest(tokens, 1)"),
            "rest": F.expr("budget % greatest(tokens, 1)"),
        }
    )
    cutoffs = _find_epoch_cutoffs(doc_sizes, quotas, config.seed)
    return materialize(join_null_safe(quotas, cutoffs, ["source"], "left").drop("rest"))


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokens_col: str | None = None,
) -> DataFrame:
    """Resample ``docs`` by source weight, returning one row for each time a document is sampled.

    Adds a zero-based ``epoch``, the source's ``weight``, ``block_order`` and ``document_order``.
    Sorting by the last two interleaves the blocks of all sources and epochs for training.

    Each source's token total is within half a document of its budget, and the sample counts of its
    documents differ by at most one. The result does not depend on partitioning.

    A null source is treated as a separate source. Null or empty text has no tokens and is sampled
    with its block; a source with no tokens is skipped. Text is never truncated. Ids may be null or
    duplicated: rows with the same id, text and source are all counted and are sampled together.
    Empty input produces an empty result. A budget exceeding ``max_epochs`` raises ``ValueError``.
    """
    column_kwargs = {"id_col": id_col, "text_col": text_col, "source_col": source_col}
    source_plans = plan_mixture(docs, config, tokens_col=tokens_col, **column_kwargs)
    joined, plan_col = join_as_struct(
        docs, source_plans, {"source": F.col(source_col)}, "inner"
    )
    key_col = unique_column_name(joined, "key")
    epoch_col = unique_column_name(joined, "pass")
    plan, epoch = F.col(plan_col), F.col(epoch_col)
    sort_key = _epoch_sort_key(
        F.col(key_col), plan["source"], plan["blocks"], epoch, config.seed
    )
    is_sampled = (
        (epoch < plan["full_epochs"])
        | (sort_key["block"] < plan["last_block"])
        | (
            (sort_key["block"] == plan["last_block"])
            & (sort_key["document"] <= plan["last_document"])
        )
    )
    output_columns = {
        "epoch": epoch,
        "weight": plan["weight"],
        "block_order": sort_key["block"],
        "document_order": sort_key["document"],
    }
    return (
        joined.withColumn(key_col, F.xxhash64(id_col, text_or_empty(text_col)))
        .withColumn(
            epoch_col, F.explode(F.sequence(F.lit(0).cast("long"), plan["full_epochs"]))
        )
        .filter(is_sampled)
        .withColumns(output_columns)
        .drop(plan_col, key_col, epoch_col)
    )

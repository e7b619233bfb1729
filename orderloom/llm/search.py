"""Exact top-k search by inner product, with MaxScore pruning.

Vectors are sparse, with integer terms and weights. The corpus is partitioned into shards and the
queries into blocks, both of bounded size. Each task builds an inverted index for one shard and runs
one query block against it. A window function merges the per-shard results. Nothing is broadcast or
collected.

Each query term has an upper bound on its score contribution. Terms whose bounds sum to less than
the current k-th best score are non-essential, because they alone cannot put a row in the top k.
Only the essential terms' postings are traversed. Non-essential lists are probed for the remaining
candidates, which are pruned after every probe (Turtle and Flood, 1995).
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ordering import top_per_group
from orderloom.scratch import materialize

_HITS_SCHEMA = "query_id long, id long, score long"
_INITIAL_TERM_COUNT = 4
_MAX_SAFE_SCORE = 2.0**62
# At or below this many lookups, one batched probe is cheaper than pruning between terms.
_PROBE_THRESHOLD = 512


def quantize(vector: Column, scale: int) -> Column:
    """Convert a dense vector to sparse form: dimensions as terms, ``floor(scale * x)`` as weights.

    The result is null if the vector is null or has a null or non-finite component.
    """
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    terms = F.transform(
        values,
        lambda x, i: F.struct(i.alias("term"), F.floor(x * scale).alias("weight")),
    )
    return F.when(all_finite, F.filter(terms, lambda entry: entry["weight"] != 0))


def _unpack_vectors(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, the term count per row, and the flattened terms and weights."""
    vectors = rows["vector"].combine_chunks()
    terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    return rows["id"].to_numpy(), vectors.value_lengths().to_numpy(), terms, weights


class Shard:
    """An inverted index over one corpus shard. Row indices follow id order."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids, lengths, terms, weights = _unpack_vectors(rows.sort_by("id"))
        n_rows = len(self.ids)
        self.terms, list_ids = np.unique(terms, return_inverse=True)
        # Sorted composite (list, row) keys let a single binary search look up any posting.
        keys = list_ids * n_rows + np.repeat(np.arange(n_rows), lengths)
        self.keys, posting_indices = np.unique(keys, return_inverse=True)
        self.weights = np.zeros(len(self.keys), np.int64)
        np.add.at(self.weights, posting_indices, weights)
        self.rows = self.keys % n_rows
        self.starts = np.searchsorted(
            self.keys, np.arange(len(self.terms) + 1) * n_rows
        )
        self.lowest = np.minimum.reduceat(self.weights, self.starts[:-1])
        self.highest = np.maximum.reduceat(self.weights, self.starts[:-1])
        self.postings_traversed = 0

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return list ids and query weights by descending upper bound, plus bound suffix sums."""
        list_ids = np.searchsorted(self.terms, terms)
        is_indexed = list_ids < np.searchsorted(self.terms, terms, side="right")
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        extremes = np.stack([self.lowest[list_ids], self.highest[list_ids]])
        if (
            np.abs(extremes * weights.astype(float)).max(axis=0).sum()
            >= _MAX_SAFE_SCORE
        ):
            raise OverflowError("The weights are too large for 64-bit scores.")
        bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(-bounds)
        return (
            list_ids[order],
            weights[order],
            np.append(np.cumsum(bounds[order][::-1])[::-1], 0),
        )

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add entire posting lists, scaled by the query weights, to ``scores`` in place."""
        for start, end, weight in zip(
            self.starts[list_ids], self.starts[list_ids + 1], weights
        ):
            np.add.at(scores, self.rows[start:end], self.weights[start:end] * weight)
            self.postings_traversed += end - start

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of the given posting lists to each of ``rows``."""
        probe_keys = list_ids[:, None] * len(self.ids) + rows
        positions = np.searchsorted(self.keys, probe_keys).clip(max=len(self.keys) - 1)
        return weights @ np.where(
            self.keys[positions] == probe_keys, self.weights[positions], 0
        )

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows for a query, by descending score."""
        list_ids, weights, suffix_bounds = self._by_falling_bound(terms, weights)
        scores = np.zeros(len(self.ids), np.int64)
        k = min(k, len(scores))
        threshold = np.iinfo(np.int64).min
        cursor = 0

        # Fully scoring the current top k raises the threshold, which reduces the number of
        # essential terms during traversal.
        while cursor < (
            n_essential := np.count_nonzero(suffix_bounds[:-1] >= threshold)
        ):
            batch = slice(
                cursor, min(n_essential, max(_INITIAL_TERM_COUNT, 4 * cursor))
            )
            self._traverse(list_ids[batch], weights[batch], scores)
            cursor = batch.stop
            top_k = np.argpartition(scores, -k)[-k:]
            full_scores = scores[top_k] + self._probe(
                list_ids[cursor:], weights[cursor:], top_k
            )
            threshold = max(threshold, full_scores.min())

        rows = np.arange(len(scores))
        while True:
            candidates = np.flatnonzero(scores + suffix_bounds[cursor] >= threshold)
            rows = rows[candidates]
            scores = scores[candidates]
            if cursor == len(list_ids):
                break
            batch = slice(
                cursor,
                min(len(list_ids), cursor + max(1, _PROBE_THRESHOLD // len(rows))),
            )
            scores += self._probe(list_ids[batch], weights[batch], rows)
            cursor = batch.stop
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_indices]], scores[top_indices]


def _search_block(corpus: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if corpus.num_rows and queries.num_rows:
        shard = Shard(corpus)
        query_ids, lengths, terms, weights = _unpack_vectors(queries)
        for query_id, length, end in zip(query_ids, lengths, np.cumsum(lengths)):
            ids, scores = shard.top(
                terms[end - length : end], weights[end - length : end], k
            )
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), names=["query_id", "id", "score"])


def _partition_by_postings(
    rows: DataFrame, id_col: str, vector_col: str, size: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid rows by id and hash them into partitions of about ``size`` postings.

    Return the rows with a ``part`` column, and the number of partitions.
    """
    vector = F.col(vector_col).cast("array<struct<term: long, weight: long>>")
    non_null = F.filter(
        F.max("vector"), lambda e: e["term"].isNotNull() & e["weight"].isNotNull()
    )
    valid = materialize(
        rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        .groupBy("id")
        .agg(non_null.alias("vector"))
    ).dropna()
    n_postings = valid.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    n_parts = ceil(n_postings / size)
    return (
        valid.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int")),
        n_parts,
    )


def search_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_col: str = "id",
    vector_col: str = "vector",
    exclude_own: bool = False,
    shard_postings: int = 1_000_000,
    block_postings: int = 100_000,
) -> DataFrame:
    """Return the top ``k`` rows per query: ``query_id``, ``rank`` (from 1), ``id`` and ``score``.

    Both inputs need an integer id and an array of (term, weight) structs, as produced by
    ``quantize``. Weights may be negative. ``exclude_own`` drops hits with the query's own id.

    Ties are broken by ascending id. Every row is a candidate: one that is empty or shares no term
    with the query scores 0, and a corpus of fewer than ``k`` rows is returned in full. Vectors may
    have any length; weights of duplicate terms are summed, and entries with a null are ignored.
    Rows with a null id or vector are dropped. Rows are deduplicated by id, keeping the maximum
    vector. If either input is empty, so is the result. Scores that could exceed 2**62 fail the job
    rather than silently overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    corpus, n_shards = _partition_by_postings(
        corpus, id_col, vector_col, shard_postings
    )
    queries, n_blocks = _partition_by_postings(
        queries, id_col, vector_col, block_postings
    )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def group_by_shard_and_block(rows: DataFrame, shard: Column, block: Column):
        keyed = rows.select(shard.alias("shard"), block.alias("block"), "id", "vector")
        return keyed.groupBy("shard", "block")

    shard_k = k + 1 if exclude_own else k
    hits = (
        group_by_shard_and_block(corpus, F.col("part"), explode_range(n_blocks))
        .cogroup(
            group_by_shard_and_block(queries, explode_range(n_shards), F.col("part"))
        )
        .applyInArrow(
            lambda shard, block: _search_block(shard, block, shard_k), _HITS_SCHEMA
        )
    )
    if exclude_own:
        hits = hits.filter(F.col("id") != F.col("query_id"))
    merged = top_per_group(hits, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return merged.select("query_id", "rank", "id", "score")

"""An exact Jaccard self-join on word shingles, prefix-filtered under multiple global orderings.

Under any global ordering, two similar sets must share a shingle in their prefixes. Candidate pairs
come from the buckets of an inverted index on the first ordering's prefixes. A pair is verified only
if its prefixes also overlap under every other ordering (Rong et al., 2013). Two cheaper filters,
on positions and parity bitmaps, run during candidate generation. No filter has false negatives.

Large groups are not expanded into pairs. Documents with identical sets collapse into one node. To
find connected components, each bucket's members are first compared only with its hub, which
connects a group of near duplicates in linear time. Only cross-component pairs remain to be checked.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import to_list_array, values_in
from orderloom.llm.columns import text_or_empty
from orderloom.llm.frames import (
    join_as_struct,
    broadcast_if_small,
    document_key,
    alias_columns,
    materialize_and_cleanup,
)
from orderloom.llm.shingles import ShingleOrderings, rank_cells, shingle_set
from orderloom.operators.components import connected_components
from orderloom.operators.joins import join_null_safe
from orderloom.scratch import materialize

_PARITY_BITS = 10
_PARITY_WORDS = 2**_PARITY_BITS // 64
_DOCUMENT_KEY_COLUMNS = ["id", "text_key"]
_PROFILE_SCHEMA = "size long, set_key binary, parity array<long>, prefix array<long>, others array<array<int>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents match.

    Attributes:
        width: the number of words per shingle.
        threshold: the minimum Jaccard similarity, compared exactly to six decimals.
        orders: the number of global orderings under which prefixes must overlap.
    """

    width: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or self.orders < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Give a width from 1, orders from 2 and a threshold in (0, 1]."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class SimilarPairs(NamedTuple):
    """The full join result, excluding pairs of documents with identical shingle sets.

    Attributes:
        pairs: ``left_id``, ``right_id``, ``n_shared`` and ``n_union`` for matching representatives.
        members: each row's ``id``, ``n_shingles`` and ``representative_id``, and ``n_links``, the
            number of other rows it matches.
    """

    pairs: DataFrame
    members: DataFrame


def _build_profiles(
    texts: pa.Array, orderings: ShingleOrderings, config: SimilarityConfig
) -> pa.Array:
    """Compute each text's filter features. Prefixes after the first keep 32 bits per shingle."""
    numerator, denominator = config.ratio
    sizes = []
    set_keys = []
    parities = []
    first_prefixes = []
    other_prefixes = []
    for text in values_in(texts):
        shingles = shingle_set(text, config.width)
        bit_indices = (shingles >> np.uint64(64 - _PARITY_BITS)).view(np.int64)
        parity_bits = (
            np.bincount(bit_indices, minlength=2**_PARITY_BITS).astype(np.uint8) & 1
        )
        first, *rest = orderings.prefixes(
            shingles, len(shingles) * (denominator - numerator) // denominator + 1
        )
        sizes.append(len(shingles))
        set_keys.append(
            xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
        )
        parities.append(np.packbits(parity_bits).view(np.int64))
        first_prefixes.append(first)
        other_prefixes += rest
    offsets = np.arange(len(sizes) + 1, dtype=np.int32) * (config.orders - 1)
    fields = {
        "size": pa.array(sizes, pa.int64()),
        "set_key": pa.array(set_keys, pa.binary()),
        "parity": to_list_array(parities, np.int64),
        "prefix": to_list_array(first_prefixes, np.int64),
        "others": pa.ListArray.from_arrays(
            offsets, to_list_array(other_prefixes, np.int32)
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), names=list(fields))


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[f"{prefix}_{name}" for name in df.columns])


def _join_endpoints(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of ``nodes`` to both endpoints of each pair, as ``a_*`` and ``b_*``."""
    return pairs.join(_prefix_columns(nodes, "a"), "a_node").join(
        _prefix_columns(nodes, "b"), "b_node"
    )


def _distinct_unordered_pairs(
    df: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    endpoints = F.least(left_col, right_col).alias("a_node"), F.greatest(
        left_col, right_col
    ).alias("b_node")
    return df.filter(F.col(left_col) != F.col(right_col)).select(*endpoints).distinct()


def _relabel(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, if it has one."""
    root_lookup = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("new_root")
    )
    joined = df.join(root_lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("new_root", node_col)).drop(
        "new_root"
    )


class _JaccardJoin:
    """Intermediate tables, candidate generation and verification for one similarity join."""

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
    ) -> None:
        self.similarity = config
        self.above, self.below = config.ratio
        self.texts = docs.select(
            *alias_columns(document_key(id_col, text_col)),
            text_or_empty(text_col).cast("binary").alias("text"),
        )
        self.profiles = self._profiles()
        self.copies = self._copies()
        self.postings = self._postings()

    def _profiles(self) -> DataFrame:
        config = self.similarity
        sc = self.texts.sparkSession.sparkContext
        ranks = sc.broadcast(rank_cells(self.texts, config.width, config.orders))

        @F.arrow_udf(_PROFILE_SCHEMA)
        def profile_udf(texts: pa.Array) -> pa.Array:
            return _build_profiles(texts, ShingleOrderings(ranks.value), config)

        profiles = materialize(
            self.texts.withColumn("profile", profile_udf("text")).select(
                F.monotonically_increasing_id().alias("node"),
                *_DOCUMENT_KEY_COLUMNS,
                "profile.*",
            )
        )
        ranks.unpersist()
        return profiles

    def _copies(self) -> DataFrame:
        """Map each duplicate ``node`` to its ``root``, the smallest node with the same set."""
        set_keys = self.profiles.select("node", "set_key").dropna()
        duplicate_groups = materialize(
            set_keys.groupBy("set_key")
            .agg(F.min("node").alias("root"), F.count("*").alias("rows"))
            .filter(F.col("rows") > 1)
        )
        duplicates = set_keys.join(duplicate_groups, "set_key").filter(
            F.col("node") != F.col("root")
        )
        return broadcast_if_small(materialize(duplicates.select("node", "root")))

    def _postings(self) -> DataFrame:
        """Build an inverted index of the first ordering's prefix shingles that could yield a match.

        A posting's ``reach`` is its positional filter bound: the size of the largest set it can
        match if this is their first shared shingle. The smaller set of a pair needs
        ``reach >= size``, so only such postings create a bucket. The one with the largest
        ``reach - size`` is the bucket's ``hub``.
        """
        size, reach = F.col("size"), F.col("reach")
        max_match_size_sql = (
            f"(size - place) * {self.above + self.below} div {self.above} - size"
        )
        postings = (
            self.profiles.join(self.copies, "node", "left_anti")
            .select("node", "size", F.posexplode("prefix").alias("place", "shingle"))
            .select(
                "shingle", "node", "size", F.expr(max_match_size_sql).alias("reach")
            )
        )
        buckets = (
            postings.filter(reach >= size)
            .groupBy("shingle")
            .agg(
                F.max_by("node", reach - size).alias("hub"),
                F.min(size).alias("least_size"),
                F.max(reach).alias("most_reach"),
                (F.count("*") > 1).alias("crowded"),
            )
        )
        # Give the aggregate its own shuffle; otherwise skewed join partitions cannot be split.
        return materialize(
            postings.join(materialize(buckets).hint("shuffle_hash"), "shingle")
            .filter((reach >= F.col("least_size")) & (size <= F.col("most_reach")))
            .filter(F.col("crowded") | (F.col("node") != F.col("hub")))
            .drop("least_size", "most_reach")
        )

    def _may_be_close(self) -> Column:
        """Filter pairs by size and parity differences, both lower bounds on differing shingles."""
        a_size, b_size = F.col("a_size"), F.col("b_size")
        a_parity = F.col("a_parity")
        b_parity = F.col("b_parity")
        xor_words = (a_parity[i].bitwiseXOR(b_parity[i]) for i in range(_PARITY_WORDS))
        min_distance = F.greatest(
            F.abs(a_size - b_size), reduce(add, map(F.bit_count, xor_words))
        )
        return min_distance * (self.above + self.below) <= (a_size + b_size) * (
            self.below - self.above
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each bucket's members with its hub, giving at most one candidate per posting."""
        pairs = _distinct_unordered_pairs(self.postings, "node", "hub")
        pair_profiles = _join_endpoints(
            pairs, self.profiles.select("node", "size", "parity")
        )
        return pair_profiles.filter(self._may_be_close()).select(*pairs.columns)

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return each bucket's non-hub candidate pairs that span two components of ``roots``.

        Only members outside a bucket's largest component probe for matches.
        """
        members = self.postings.filter(
            F.col("crowded") & (F.col("node") != F.col("hub"))
        )
        members = members.select(
            "shingle", "node", "size", "reach", F.col("node").alias("label")
        )
        members = _relabel(members, "label", roots)
        multi_component_buckets = materialize(
            members.groupBy("shingle", "label")
            .count()
            .groupBy("shingle")
            .agg(
                F.max_by("label", "count").alias("largest"),
                F.count("*").alias("labels"),
            )
            .filter(F.col("labels") > 1)
        )
        members = materialize(
            members.join(multi_component_buckets, "shingle")
            .withColumn("outside", F.col("label") != F.col("largest"))
            .drop("largest", "labels")
            .join(self.profiles.select("node", "parity"), "node")
        )
        condition = [
            F.col("a_shingle") == F.col("b_shingle"),
            ~F.col("b_outside") | (F.col("a_label") < F.col("b_label")),
            F.col("a_size") <= F.col("b_reach"),
            F.col("b_size") <= F.col("a_reach"),
            self._may_be_close(),
        ]
        pairs = _prefix_columns(members.filter("outside"), "a").join(
            _prefix_columns(members, "b").hint("merge"), condition
        )
        return _distinct_unordered_pairs(pairs, "a_node", "b_node")

    def _profiles_in(self, pairs: DataFrame) -> DataFrame:
        nodes = pairs.select(
            F.explode(F.array(*pairs.columns)).alias("node")
        ).distinct()
        return self.profiles.join(
            broadcast_if_small(materialize(nodes)), "node", "left_semi"
        )

    def _sets_in(self, pairs: DataFrame) -> DataFrame:
        """Recompute shingle sets for the nodes in ``pairs``; no other set is ever materialized."""
        width = self.similarity.width

        @F.arrow_udf("array<long>")
        def shingles_udf(texts: pa.Array) -> pa.Array:
            return to_list_array(
                [shingle_set(text, width) for text in values_in(texts)], np.int64
            )

        node_keys = broadcast_if_small(
            materialize(self._profiles_in(pairs).select("node", *_DOCUMENT_KEY_COLUMNS))
        )
        texts = join_null_safe(
            self.texts, node_keys, _DOCUMENT_KEY_COLUMNS
        ).dropDuplicates(["node"])
        return materialize(texts.select("node", shingles_udf("text").alias("set")))

    def meeting_in_all_orders(self, pairs: DataFrame) -> DataFrame:
        """Keep the first ordering's candidates whose prefixes overlap under all other orderings."""
        pairs = materialize(pairs)
        overlaps = (
            F.arrays_overlap(F.col("a_others")[ordering], F.col("b_others")[ordering])
            for ordering in range(self.similarity.orders - 1)
        )
        pair_profiles = _join_endpoints(
            pairs, self._profiles_in(pairs).select("node", "others")
        )
        return materialize(
            pair_profiles.filter(reduce(and_, overlaps)).select(*pairs.columns)
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with ``n_shared`` and ``n_union``."""
        candidates = self.meeting_in_all_orders(pairs)
        n_shared = F.col("n_shared")
        n_union = F.col("n_union")
        overlap_counts = materialize(
            _join_endpoints(candidates, self._sets_in(candidates))
            .withColumn(
                "n_shared", F.size(F.array_intersect("a_set", "b_set")).cast("long")
            )
            .withColumn("n_union", F.size("a_set") - n_shared + F.size("b_set"))
            .select("a_node", "b_node", n_shared, n_union)
        )
        return overlap_counts.filter(n_shared * self.below >= n_union * self.above)

    def members(self) -> DataFrame:
        """Return each row with the ``label`` of its shingle set."""
        labeled = self.profiles.select(
            *_DOCUMENT_KEY_COLUMNS, "size", F.col("node").alias("label")
        )
        return _relabel(labeled, "label", self.copies)

    def components(self) -> DataFrame:
        """Return each row with its connected component's representative document, ``first``."""
        endpoint_cols = ["a_node", "b_node"]
        hub_components = connected_components(
            self.links(self.pairs_with_hubs()).select(*endpoint_cols)
        )
        hub_components = broadcast_if_small(hub_components)
        members = _relabel(self.members(), "label", hub_components)
        remaining_pairs = materialize(self.pairs_across(hub_components))
        if not remaining_pairs.isEmpty():
            cross_edges = self.links(remaining_pairs)
            for endpoint_col in endpoint_cols:
                cross_edges = _relabel(cross_edges, endpoint_col, hub_components)
            members = _relabel(
                members,
                "label",
                connected_components(cross_edges.select(*endpoint_cols)),
            )
        members = materialize(members)
        return members.join(_select_representatives(members), "label")


def _select_representatives(members: DataFrame) -> DataFrame:
    """Count the ``rows`` per ``label`` and select the ``first`` by id, nulls last."""
    representative = F.min(
        F.struct(F.col("id").isNull().alias("unnamed"), *_DOCUMENT_KEY_COLUMNS)
    )
    groups = members.groupBy("label").agg(
        representative.alias("first"), F.count("*").alias("rows")
    )
    return materialize(groups)


def _compute_components(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    return materialize_and_cleanup(
        docs.sparkSession,
        lambda: _JaccardJoin(docs, config, id_col, text_col).components(),
    )


def similarity_components(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``id``, ``n_shingles`` and ``component_id`` (its component's smallest id).

    Shingles are compared by 64-bit hash, so for two 1,000-word texts a collision affects a count
    with probability about 1e-13. The threshold is inclusive.

    A text shorter than the shingle width is a single shingle. A null, empty or blank text has no
    shingles and matches nothing. Texts are never truncated. Every row is a separate document, even
    if its id is null or duplicated, and ``component_id`` is null only if all ids in the component
    are null. Empty input returns an empty result.
    """
    return _compute_components(docs, config, id_col, text_col).select(
        "id", F.col("size").alias("n_shingles"), F.col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`similarity_components`.

    Ties on id are broken by text hash. Rows with the same id and text are deduplicated to one row,
    even if the text has no words.
    """
    is_representative = F.struct(*_DOCUMENT_KEY_COLUMNS) == F.col("first").dropFields(
        "unnamed"
    )
    duplicate_keys = materialize(
        _compute_components(docs, config, id_col, text_col)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.bool_and(is_representative).alias("stays"), F.count("*").alias("rows"))
        .filter(~F.col("stays") | (F.col("rows") > 1))
    )
    join_keys = document_key(id_col, text_col)
    unique_docs, _ = join_as_struct(
        docs, broadcast_if_small(duplicate_keys), join_keys, "left_anti"
    )
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    tied_docs, key_col = join_as_struct(
        docs, broadcast_if_small(duplicate_keys.filter("stays")), join_keys, "inner"
    )
    return unique_docs.union(tied_docs.dropDuplicates([key_col]).drop(key_col))


def similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, each represented by its smallest id.

    Edge cases are handled as in :func:`similarity_components`. Prefer that function if only groups
    are needed: n distinct near duplicates produce O(n^2) pairs, and each one is verified here.
    """
    join = _JaccardJoin(docs, config, id_col, text_col)
    edges = join.links(
        join.pairs_with_hubs().union(join.pairs_across(join.copies)).distinct()
    )
    members = materialize(join.members())
    representatives = _select_representatives(members).select(
        F.col("label").alias("node"), "first.id", "rows"
    )
    enriched_edges = materialize(_join_endpoints(edges, representatives))
    neighbour_counts = materialize(
        enriched_edges.select(
            F.col("a_node").alias("label"), F.col("b_rows").alias("others")
        )
        .union(enriched_edges.select("b_node", "a_rows"))
        .groupBy("label")
        .agg(F.sum("others").alias("others"))
    )
    pairs = enriched_edges.select(
        F.least("a_id", "b_id").alias("left_id"),
        F.array_sort(F.array("a_id", "b_id"))[1].alias("right_id"),
        "n_shared",
        "n_union",
    )
    enriched_members = members.join(
        representatives.toDF("label", "representative_id", "rows"), "label"
    )
    return SimilarPairs(
        pairs,
        enriched_members.join(neighbour_counts, "label", "left").select(
            "id",
            F.col("size").alias("n_shingles"),
            "representative_id",
            (F.col("rows") - 1 + F.zeroifnull("others")).alias("n_links"),
        ),
    )

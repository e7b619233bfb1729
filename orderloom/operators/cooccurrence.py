"""Exact item co-occurrence within groups, without enumerating all pairs of a large group.

Counting uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): each item generates candidate
pairs from all of its groups except the largest, which is checked with lookups instead. This avoids
a pair explosion in very large groups. The remaining work of a large group is split into tiles that
are distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_repartitioned
from orderloom.scratch import materialize

# Tile side length: each join key pairs about this many items of a group with this many partners.
TILE_ITEMS = 256

# Maximum group size for which PageRank creates direct edges between the members.
DIRECT_LINK_ITEMS = 16

_ITERATIONS_PER_CHECKPOINT = 5


class Cooccurrence:
    """Co-occurrence of distinct ``item_col`` values per group; no column may contain nulls."""

    def __init__(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        item_col: str,
        tile_items: int = TILE_ITEMS,
    ):
        self._tile_items = tile_items
        self._pair_tables: dict[int, DataFrame] = {}
        memberships = rows.select(*group_by, F.col(item_col).alias("name")).distinct()
        self._memberships = materialize(memberships)
        # Most groups have a single item and produce no pairs. Drop them and assign IDs to the rest.
        self._shared_groups = materialize(
            self._memberships.groupBy(*group_by)
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
            .withColumn("group", F.monotonically_increasing_id())
        )
        (self._largest_size,) = self._shared_groups.agg(
            F.zeroifnull(F.max("size"))
        ).first()
        # Counting pairs of integer IDs takes about half as long as counting pairs of strings.
        item_ids = materialize(
            self._memberships.groupBy("name")
            .agg(F.count("*").alias("groups"))
            .withColumn("item", F.monotonically_increasing_id())
        )
        self._members = materialize(
            self._memberships.join(self._shared_groups, list(group_by))
            .join(item_ids, "name")
            .select("item", "group", "size")
        )
        self._items = materialize(
            self._members.groupBy("item")
            .agg(
                F.sum(F.col("size") - 1).alias("strength"),
                F.max(F.struct("size", "group")).alias("largest"),
            )
            .join(item_ids, "item")
        )

    def _named(self, df: DataFrame) -> DataFrame:
        """Replace surrogate item IDs with the original item values."""
        with_names = df.join(self._items.select("item", "name"), "item")
        return with_names.withColumn("item", F.col("name")).drop("name")

    def count_groups(self) -> int:
        """Return the number of groups, including single-item groups."""
        single_item_groups = self._memberships.count() - self._members.count()
        return single_item_groups + self._shared_groups.count()

    def _outside_largest(self) -> DataFrame:
        """Return each item's memberships, excluding its largest group."""
        with_largest = self._members.join(self._items, "item")
        filtered = with_largest.filter(F.col("group") != F.col("largest.group"))
        return filtered.select("item", "group", "size")

    def _meetings(self, items: DataFrame, partners: DataFrame) -> DataFrame:
        """Pair each of ``items`` with every ``partner`` in the same group, excluding self-pairs."""
        partners = partners.withColumnRenamed("item", "partner")
        fits_tile = F.col("size") <= self._tile_items
        pairs = items.filter(fits_tile).join(partners.filter(fits_tile), "group")
        pairs = pairs.select("item", "partner")
        if self._largest_size > self._tile_items:
            pairs = pairs.union(
                self._tiled(items.filter(~fits_tile), partners.filter(~fits_tile))
            )
        return pairs.filter(F.col("item") != F.col("partner"))

    def _tiled(self, items: DataFrame, partners: DataFrame) -> DataFrame:
        """Hash each group's items into grid rows and its partners into columns; join per tile."""

        def count_buckets(side: str) -> Column:
            return F.ceil(F.count(side) / self._tile_items)

        grids = materialize(
            items.unionByName(partners, allowMissingColumns=True)
            .groupBy("group")
            .agg(
                count_buckets("item").alias("rows"),
                count_buckets("partner").alias("columns"),
            )
            .filter(F.least("rows", "columns") > 0)
        )

        def assign_bucket(count_col: str, hash_col: str) -> Column:
            return F.pmod(F.xxhash64(hash_col), F.col(count_col))

        def explode_buckets(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        tiled_items = items.join(grids, "group").select(
            "item",
            "group",
            assign_bucket("rows", "item").alias("row"),
            explode_buckets("columns").alias("column"),
        )
        tiled_partners = partners.join(grids, "group").select(
            "partner",
            "group",
            explode_buckets("rows").alias("row"),
            assign_bucket("columns", "partner").alias("column"),
        )
        pairs = join_repartitioned(
            tiled_items, tiled_partners, ["group", "row", "column"]
        )
        return pairs.select("item", "partner")

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs (``item`` < ``partner``) that co-occur in at least two groups.

        ``shared`` counts those groups; ``item_groups`` and ``partner_groups`` are per-item totals.
        """
        # If a pair shares two groups, the smaller one cannot be either item's largest group. The
        # pair is therefore still a candidate after each item's largest group is excluded.
        probes = materialize(self._outside_largest())
        candidates = (
            self._meetings(probes, probes)
            .filter(F.col("item") < F.col("partner"))
            .groupBy("item", "partner")
            .count()
        )
        for side in ("item", "partner"):
            stats = self._items.select("item", F.struct("name", "groups"), "largest")
            candidates = candidates.join(
                stats.toDF(side, f"{side}_facts", f"{side}_largest"), side
            )

        # Only the smaller of the two excluded groups can be shared. One item is known to be a
        # member of it, so look up the other.
        excluded_group = F.least("item_largest", "partner_largest")
        lookup_item = F.when(
            excluded_group == F.col("item_largest"), F.col("partner")
        ).otherwise(F.col("item"))
        memberships = self._members.select("item", "group", F.lit(1)).toDF(
            "guest", "group", "hit"
        )
        first, second = (
            func("item_facts", "partner_facts") for func in (F.least, F.greatest)
        )
        return (
            candidates.withColumns(
                {"guest": lookup_item, "group": excluded_group["group"]}
            )
            .join(memberships, ["guest", "group"], "left")
            .withColumn("shared", F.col("count") + F.zeroifnull("hit"))
            .filter(F.col("shared") >= 2)
            .select(
                first["name"],
                second["name"],
                "shared",
                first["groups"],
                second["groups"],
            )
            .toDF("item", "partner", "shared", "item_groups", "partner_groups")
        )

    def _pairs_of_small_groups(self, direct_link_items: int) -> DataFrame:
        """Return the pairs in groups that fit one tile, expanding identical groups only once."""
        items = F.col("items")
        return (
            self._members.filter(F.col("size") <= self._tile_items)
            .groupBy("group")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .groupBy(items)
            .agg(F.count_if(F.size(items) <= direct_link_items).alias("count"))
            .select("*", F.posexplode(items).alias("place", "item"))
            .withColumn(
                "partner", F.explode(F.slice(items, F.col("place") + 2, F.size(items)))
            )
            .select("item", "partner", "count")
        )

    def _homes(self) -> DataFrame:
        """Return each item's largest ``group`` and its ``size``, if it exceeds the tile size."""
        return self._items.select("item", "largest.*").filter(
            F.col("size") > self._tile_items
        )

    def _pairs_of_large_groups(self) -> DataFrame:
        """Return pairs in groups above the tile size, unless the group is both items' largest."""
        members = self._members.filter(F.col("size") > self._tile_items)
        primary_members = self._homes().select(*members.columns)
        secondary_members = materialize(
            members.join(primary_members, ["item", "group"], "left_anti")
        )
        item, partner = F.col("item"), F.col("partner")
        secondary_pairs, mixed_pairs = (
            self._tiled(
                secondary_members, partners.withColumnRenamed("item", "partner")
            )
            for partners in (secondary_members, primary_members)
        )
        pairs = secondary_pairs.filter(item < partner).union(mixed_pairs)
        return pairs.select(F.least(item, partner), F.greatest(item, partner), F.lit(0))

    def _links(self, direct_link_items: int) -> DataFrame:
        """Return the enumerated pairs as edges in both directions.

        ``count`` is the number of shared groups with at most ``direct_link_items`` members. Each
        unordered pair is materialized once and reused for neighbour counts and PageRank.
        """
        if direct_link_items not in self._pair_tables:
            pairs = self._pairs_of_small_groups(direct_link_items)
            if self._largest_size > self._tile_items:
                pairs = pairs.union(self._pairs_of_large_groups())
            pair_counts = pairs.groupBy("item", "partner").agg(
                F.sum("count").alias("count")
            )
            self._pair_tables[direct_link_items] = materialize(pair_counts)
        reverse_edge = F.struct(
            F.col("partner").alias("item"), F.col("item").alias("partner")
        )
        edges = F.inline(F.array(F.struct("item", "partner"), reverse_edge))
        return self._pair_tables[direct_link_items].select(edges, "count")

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` of each ``item`` that shares at least one group."""
        largest_groups = self._homes()
        edges = self._links(min(DIRECT_LINK_ITEMS, self._tile_items))
        if self._largest_size > self._tile_items:
            partners = self._members.withColumnRenamed("item", "partner")
            edges = edges.join(largest_groups, "item", "left")
            edges = edges.join(partners, ["partner", "group"], "left_anti")
        largest_group_counts = largest_groups.select(
            "item", (F.col("size") - 1).alias("neighbours")
        )
        counts = largest_group_counts.union(edges.select("item", F.lit(1)))
        return self._named(
            counts.groupBy("item").agg(F.sum("neighbours").alias("neighbours"))
        )

    def pagerank(
        self,
        iterations: int,
        damping: float,
        direct_link_items: int = DIRECT_LINK_ITEMS,
    ) -> DataFrame:
        """Compute the PageRank ``score`` of each ``item`` that has a neighbour.

        Edges are weighted by the number of shared groups. Small groups become direct edges. For a
        larger group, contributions are summed per group and each member receives the total minus
        its own contribution, which gives the same result at linear cost.
        """
        direct_link_items = min(direct_link_items, self._tile_items)
        large_group_members = self._members.filter(F.col("size") > direct_link_items)
        direct_edges = self._links(direct_link_items).filter(F.col("count") > 0)
        group_edges = large_group_members.select(
            "item", "group", F.lit(1).alias("count")
        )
        negative_self_loops = large_group_members.select(
            "item", F.col("item").alias("partner"), F.lit(-1).alias("count")
        )
        edges = materialize(
            direct_edges.union(negative_self_loops)
            .unionByName(group_edges, allowMissingColumns=True)
            .join(self._items, "item")
            .select(
                "item",
                "partner",
                "group",
                (F.col("count") / F.col("strength")).alias("share"),
            )
        )
        has_large_groups = self._largest_size > direct_link_items
        uniform_score = 1 / max(self._items.count(), 1)

        def propagate_scores(scores: DataFrame) -> DataFrame:
            contributions = edges.join(scores, "item").select(
                "partner", "group", (F.col("score") * F.col("share")).alias("flow")
            )
            if has_large_groups:
                contributions = (
                    contributions.groupBy("partner", "group")
                    .agg(F.sum("flow").alias("flow"))
                    .join(large_group_members, "group", "left")
                    .withColumn("partner", F.coalesce("partner", "item"))
                )
            score = (1 - damping) * uniform_score + damping * F.sum("flow")
            return contributions.groupBy(F.col("partner").alias("item")).agg(
                score.alias("score")
            )

        scores = self._items.select("item", F.lit(uniform_score).alias("score"))
        for iteration in range(1, iterations + 1):
            scores = propagate_scores(scores)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
        return self._named(scores)

"""Connected components by hooking and pointer jumping.

Each node hooks onto its smallest neighbour, if that neighbour is smaller than itself. The resulting
trees are flattened by pointer jumping and then contracted to their roots. Both loops shrink their
work geometrically, so each takes a logarithmic number of iterations on a chain of any length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return materialize(oriented.filter(F.col("node") != F.col("root")).distinct())


def _follow_pointers(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Advance ``column`` one hop along ``pointers``, flagging updated rows in ``moved``."""
    next_hop = pointers.select(
        F.col("node").alias(column), F.col("root").alias("target")
    )
    updated = df.join(next_hop, column, "left").withColumns(
        {column: F.coalesce("target", column), "moved": F.col("target").isNotNull()}
    )
    return updated.select("node", "root", "moved")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Point every node in a forest directly at the root of its tree."""
    while True:
        pointers = materialize(_follow_pointers(pointers, "root", pointers))
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` is a two-column undirected edge list. Roots have no row of their own in the result.
    """
    edges = _canonicalize_edges(edges)
    roots = edges.limit(0)
    while not edges.isEmpty():
        parents = _compress_paths(
            materialize(edges.groupBy("node").agg(F.min("root").alias("root")))
        )
        roots = materialize(
            _follow_pointers(roots, "root", parents).drop("moved").union(parents)
        )
        edges = _canonicalize_edges(
            _follow_pointers(
                _follow_pointers(edges, "node", parents), "root", parents
            ).drop("moved")
        )
    return roots

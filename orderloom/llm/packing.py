"""Best-fit packing of documents into training sequences, under conflict constraints.

Only documents longer than a sequence are cut. Pieces are placed longest first, each into the
tightest bin that may take it. Open bins are ordered by the room left in them, and carry one bitmap
of their sources and one of their duplicate clusters. The search starts at the first bin with enough
room and goes on through its successors until the bitmaps allow the piece.

Packing is sequential, so pieces are dealt by hash into shards of bounded size, which are packed
independently. The hash spreads a dominant source or cluster evenly, and only lengths are shuffled.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import text_or_empty, word_count
from orderloom.llm.frames import document_key, alias_columns
from orderloom.scratch import materialize
from orderloom.session import shuffle_partitions

_BIN_BITS = 32
_COPIES_PER_ROW = 100_000
_COPIES_PER_TASK = 1_000


@dataclass(frozen=True)
class PackingRules:
    """What may share a sequence. Two pieces of one duplicate cluster never do.

    Attributes:
        capacity: the tokens in a sequence.
        max_sources: how many different sources a sequence may hold; None for any number.
        source_conflicts: pairs of sources to keep apart. A source paired with itself appears at
            most once in a sequence.
        shard_pieces: the mean number of pieces that are packed together.
    """

    capacity: int = 2048
    max_sources: int | None = None
    source_conflicts: tuple[tuple[Hashable, Hashable], ...] = ()
    shard_pieces: int = 8192

    def __post_init__(self) -> None:
        limits = (self.capacity, self.shard_pieces, self.max_sources)
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError(
                "capacity, max_sources and shard_pieces must be at least 1."
            )


class _Bin(NamedTuple):
    room: int
    number: int
    sources: int
    clusters: int


def best_fit(
    lengths: Sequence[int], sources: Sequence, clusters: Sequence, rules: PackingRules
) -> Iterator[tuple[int | None, int | None]]:
    """The bin and the offset in it of each piece in turn. Of equally tight bins the oldest wins."""
    source_bits = {source: 1 << i for i, source in enumerate(dict.fromkeys(sources))}
    shared = [
        key for key, count in Counter(clusters).items() if count > 1 and key is not None
    ]
    cluster_bits = {cluster: 1 << i for i, cluster in enumerate(shared)}
    rivals_of: Counter = Counter()
    for one, other in rules.source_conflicts:
        rivals_of[one] |= source_bits.get(other, 0)
        rivals_of[other] |= source_bits.get(one, 0)
    max_sources = rules.max_sources or len(source_bits)

    open_bins: list[_Bin] = []
    opened = 0
    for length, source, cluster in zip(lengths, sources, clusters):
        if not length:
            yield None, None
            continue
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(cluster, 0)
        rivals = rivals_of[source]
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            chosen = open_bins[index]
            if chosen.clusters & cluster_bit or chosen.sources & rivals:
                continue
            if (chosen.sources | source_bit).bit_count() <= max_sources:
                del open_bins[index]
                break
        else:
            chosen = _Bin(rules.capacity, opened, 0, 0)
            opened += 1
        yield chosen.number, rules.capacity - chosen.room
        if room := chosen.room - length:
            bitmaps = chosen.sources | source_bit, chosen.clusters | cluster_bit
            insort(open_bins, _Bin(room, chosen.number, *bitmaps))


def _pack_shard(shard: int, pieces: pa.Table, rules: PackingRules) -> pa.Table:
    pieces = pieces.sort_by([("n_tokens", "descending"), ("lot", "ascending")])
    columns = (pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
    numbers, offsets = zip(*best_fit(*columns, rules))
    bin_ids = [
        None if number is None else shard << _BIN_BITS | number for number in numbers
    ]
    return (
        pieces.drop_columns(["shard", "lot"])
        .append_column("bin_id", pa.array(bin_ids, pa.int64()))
        .append_column("bin_offset", pa.array(offsets, pa.int64()))
    )


def _explode_range(end: Column, step: int = 1) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), end - 1, F.lit(step).cast("long"))
    )


def _split_and_pack(items: DataFrame, rules: PackingRules) -> DataFrame:
    """Cut and pack items that have ``source``, ``cluster`` and ``length``, among other columns."""
    length = F.col("length")
    copies = F.col("copies")
    offset = F.col("doc_offset")
    counted = materialize(
        items.groupBy(*items.columns).agg(F.count("*").alias("copies"))
    )
    piece_count = F.greatest(F.ceil(length / rules.capacity), F.lit(1))
    total, most_copies = counted.agg(F.sum(piece_count * copies), F.max(copies)).first()
    shards = ceil((total or 1) / rules.shard_pieces)

    # Equal rows are numbered by expanding their count, in many tasks if the count is large.
    stretches = counted.withColumn("first", _explode_range(copies, _COPIES_PER_ROW))
    if (most_copies or 0) > _COPIES_PER_ROW:
        tasks = shuffle_partitions(items.sparkSession)
        stretches = stretches.repartition(tasks, *stretches.columns)
    in_stretch = F.least(copies - F.col("first"), F.lit(_COPIES_PER_ROW))
    pieces = (
        stretches.withColumn("copy", _explode_range(in_stretch))
        .withColumn("copy", F.col("first") + F.col("copy"))
        .withColumn("piece", _explode_range(piece_count))
        .withColumn("doc_offset", F.col("piece") * rules.capacity)
        .withColumn("n_tokens", F.least(length - offset, F.lit(rules.capacity)))
        .drop("length", "copies", "first")
    )
    unplaced = F.lit(None).cast("long")
    schema = pieces.withColumns({"bin_id": unplaced, "bin_offset": unplaced}).schema
    return (
        pieces.withColumn("lot", F.xxhash64(*pieces.columns))
        .withColumn("shard", F.pmod("lot", F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda key, table: _pack_shard(key[0].as_py(), table, rules), schema
        )
    )


def _items(
    docs: DataFrame,
    length: Column,
    id_col: str,
    text_col: str,
    source_col: str,
    cluster_col: str | None,
) -> DataFrame:
    key = document_key(id_col, text_col)
    return docs.select(
        *alias_columns(key),
        F.col(source_col).alias("source"),
        (F.col(cluster_col) if cluster_col else key["text_key"]).alias("cluster"),
        F.greatest(length.cast("long"), F.lit(0)).alias("length"),
    )


def pack_documents(
    docs: DataFrame,
    rules: PackingRules,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
    tokens_col: str | None = None,
) -> DataFrame:
    """Where every piece of every document goes.

    Returns ``id``, ``source``, ``cluster``, ``copy``, ``piece``, ``doc_offset`` and ``n_tokens`` of
    each piece, with its ``bin_id`` and ``bin_offset``. Every token is placed exactly once, and the
    result does not depend on partitioning.

    Tokens are words, unless ``tokens_col`` holds a count; there, null and negative counts are 0.
    Equal texts form a cluster, unless ``cluster_col`` holds one, such as a near-duplicate group.

    A null or empty text is one piece of no tokens with a null bin. A long text fills whole bins and
    its rest is packed. A null source is a source of its own, and a null cluster conflicts with
    nothing. Ids may be null or repeat: equal rows are all packed, as ``copy`` 0, 1 and so on.
    Pieces of equal length are taken in the order of a hash. An empty table gives an empty result.
    """
    length = F.col(tokens_col) if tokens_col else word_count(text_or_empty(text_col))
    items = _items(docs, length, id_col, text_col, source_col, cluster_col)
    return _split_and_pack(items, rules).drop("text_key")


def pack_sequences(
    docs: DataFrame,
    rules: PackingRules,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
) -> DataFrame:
    """The sequences that :func:`pack_documents` lays out by words, filled with their texts.

    Returns ``bin_id``, ``n_tokens`` and the parallel arrays ``doc_ids``, ``sources``, ``pieces``
    and ``texts``. A document's pieces add up to its text. One without words is in no sequence.
    """
    text = text_or_empty(text_col)
    items = _items(docs, word_count(text), id_col, text_col, source_col, cluster_col)
    placements = materialize(
        _split_and_pack(items, rules).filter(F.col("bin_id").isNotNull())
    )

    one_piece = F.lit(rf"(?:\s*+\S++){{1,{rules.capacity}}}+\s*+")
    surely_fits = F.octet_length(text) <= 2 * rules.capacity
    cut = F.when(surely_fits, F.array(text)).otherwise(
        F.regexp_extract_all(text, one_piece, 0)
    )
    key = document_key(id_col, text_col)
    piece = F.struct(*key, "piece")
    placements = placements.withColumn("key", piece)
    # Keys that differ even in nullability are cast by the join, which shuffles the texts again.
    texts = docs.select(
        *alias_columns(key), F.posexplode_outer(cut).alias("piece", "text")
    ).select(piece.cast(placements.schema["key"].dataType).alias("key"), "text")
    if (
        placements.groupBy("key")
        .count()
        .filter(F.col("count") > _COPIES_PER_TASK)
        .isEmpty()
    ):
        texts = texts.repartition("key").dropDuplicates(["key"])
    else:
        # Masses of equal rows are thinned where they are read. Storing lets the join be split.
        texts = materialize(texts.dropDuplicates(["key"]))
    parts = F.sort_array(
        F.collect_list(F.struct("bin_offset", "id", "source", "piece", "text"))
    )
    fields = {"doc_ids": "id", "sources": "source", "pieces": "piece", "texts": "text"}
    return (
        placements.join(texts.hint("merge"), "key")
        .repartition("bin_id")
        .groupBy("bin_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), parts.alias("parts"))
        .select(
            "bin_id",
            "n_tokens",
            *alias_columns({k: F.col("parts")[v] for k, v in fields.items()}),
        )
    )

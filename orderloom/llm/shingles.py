"""Word shingling and global rarest-first shingle orderings for prefix filtering.

A prefix filter is exact under any ordering shared by all documents, and selective when rare
shingles come first. Each ordering uses its own hash function to map shingles to a fixed number of
buckets (cells), and ranks the buckets by document frequency across the corpus. As a result, common
shingles sort last in every ordering, rare ones are permuted differently in each, and the size of
the executors' lookup tables is independent of corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from orderloom.llm.batches import iter_rows, values_in

CELL_BITS = 20

_LOW_BITS = np.uint64(64 - CELL_BITS)
_LOW_MASK = np.uint64(2 ** (64 - CELL_BITS) - 1)
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_STRIPE = 4096
_STRIPE_SCHEMA = "stripe long, counts binary"


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a UTF-8 text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:n_shingles].copy()
    for offset in range(1, min(width, len(words))):
        shingles *= _WORD_STEP
        shingles += hashes[offset : offset + n_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def _multipliers(count: int) -> np.ndarray:
    """Return one odd multiplier per ordering; multiplying by it permutes the 64-bit hashes."""
    return np.array(
        [[xxhash.xxh64_intdigest(b"", seed) | 1] for seed in range(count)], np.uint64
    )


class ShingleOrderings:
    """Total orderings of shingles, each defined by the ranks of its hash buckets."""

    def __init__(self, ranks: np.ndarray) -> None:
        self._multipliers = _multipliers(len(ranks))
        self._first_cells = np.arange(len(ranks))[:, None] << CELL_BITS
        self._ranks = ranks.ravel()

    def prefixes(self, shingles: np.ndarray, length: int) -> np.ndarray:
        """Return the first ``length`` sort keys per ordering. Each key identifies one shingle."""
        permuted = shingles * self._multipliers
        ranks = self._ranks.take(
            (permuted >> _LOW_BITS).view(np.int64) + self._first_cells
        )
        keys = ranks.astype(np.uint64) << _LOW_BITS | permuted & _LOW_MASK
        keys.sort(axis=1)
        return keys[:, :length].copy()


def _pack_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize each stripe of counts using the smallest integer type that fits."""
    packed = [c.astype(np.min_scalar_type(c.max())).tobytes() for c in stripes.values()]
    return pa.record_batch(
        {
            "stripe": pa.array(list(stripes), pa.int64()),
            "counts": pa.array(packed, pa.binary()),
        }
    )


def _unpack_stripe_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{len(packed) // _CELLS_PER_STRIPE}")


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(_CELLS_PER_STRIPE, np.uint64))
    for stripe_id, packed in iter_rows(batches):
        totals[stripe_id] += _unpack_stripe_counts(packed)
    yield _pack_stripes(totals)


def rank_cells(texts: DataFrame, width: int, n_orderings: int) -> np.ndarray:
    """Rank each ordering's hash buckets by document frequency in the binary ``text`` column."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_orderings << CELL_BITS, np.uint32)
        multipliers = _multipliers(n_orderings)
        offsets = np.arange(n_orderings)[:, None] << CELL_BITS
        for batch in batches:
            for text in values_in(batch["text"]):
                buckets = shingle_set(text, width) * multipliers >> _LOW_BITS
                counts[(buckets.view(np.int64) + offsets).ravel()] += 1
        stripes = enumerate(counts.reshape(-1, _CELLS_PER_STRIPE))
        yield _pack_stripes(
            {stripe_id: stripe for stripe_id, stripe in stripes if stripe.any()}
        )

    stripes = (
        texts.select("text")
        .mapInArrow(count_buckets, _STRIPE_SCHEMA)
        .repartition("stripe")
        .mapInArrow(_sum_stripes, _STRIPE_SCHEMA)
    )
    counts = np.zeros(n_orderings << CELL_BITS, np.uint64).reshape(
        -1, _CELLS_PER_STRIPE
    )
    for stripe_id, packed in stripes.collect():
        counts[stripe_id] = _unpack_stripe_counts(packed)
    rarest_first = np.argsort(counts.reshape(n_orderings, -1), axis=1, kind="stable")
    ranks = np.empty(rarest_first.shape, np.uint32)
    np.put_along_axis(
        ranks, rarest_first, np.arange(2**CELL_BITS, dtype=np.uint32), axis=1
    )
    return ranks

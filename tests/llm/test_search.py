"""Compare MaxScore search with a brute-force reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.search import Shard, search_top_k
from tests.llm.support import with_clashing_columns
from tests.support import make_df, collect_rows

VECTOR_SCHEMA = "id long, vector array<struct<term: long, weight: long>>"
SPARSE_VECTOR_TYPE = pa.list_(pa.struct({"term": pa.int64(), "weight": pa.int64()}))
SPARSE_VECTORS = st.lists(
    st.tuples(st.integers(-3, 12), st.integers(-4, 4)), max_size=14
)


def top_k_by_brute_force(rows, query, k):
    scores = [
        (sum(w * v for t, w in query for u, v in row if t == u), n) for n, row in rows
    ]
    return [
        (n, score) for score, n in sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
    ]


def make_shard(rows):
    ids, vectors = zip(*rows)
    return Shard(pa.table({"id": ids, "vector": pa.array(vectors, SPARSE_VECTOR_TYPE)}))


def search_shard(shard, query, k):
    terms, weights = np.array(query, np.int64).reshape(-1, 2).T
    return list(zip(*shard.top(terms, weights, k)))


@settings(max_examples=400)
@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=40), SPARSE_VECTORS, st.integers(1, 6)
)
def test_shard_returns_exact_top_k(vectors, query, k):
    rows = [(-n, vector) for n, vector in enumerate(vectors)]
    assert search_shard(make_shard(rows), query, k) == top_k_by_brute_force(
        rows, query, k
    )


def test_frequent_low_weight_terms_are_probed_but_not_traversed():
    rng = random.Random(1)
    common = range(100, 120)
    rows = [
        (n, [(n % 100, 500), *[(t, rng.randint(1, 3)) for t in common]])
        for n in range(3000)
    ]
    query = [(term, 1) for term in (1, 2, 3, 4, *common)]
    shard = make_shard(rows)
    assert search_shard(shard, query, 5) == top_k_by_brute_force(rows, query, 5)
    assert shard.postings_traversed == 4 * 30


def test_score_overflow_raises():
    with pytest.raises(OverflowError):
        search_shard(make_shard([(1, [(0, 2**40)])]), [(0, 2**40)], 1)


def test_top_k_is_exact_across_shards_and_query_blocks(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (n, [(t, rng.randint(-3, 3)) for t in rng.sample(range(12), 5)])
        for n in range(200)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 300)]
    corpus = make_df(spark, rows, VECTOR_SCHEMA)
    sizes = {"shard_postings": 300, "block_postings": 50}
    hits_df = search_top_k(
        corpus, corpus.filter("id % 10 = 0"), 4, exclude_own=True, **sizes
    )
    assert sorted(collect_rows(hits_df)) == [
        (query_id, rank, *hit)
        for query_id, query in rows[::10]
        for rank, hit in enumerate(
            top_k_by_brute_force([row for row in rows if row[0] != query_id], query, 4),
            1,
        )
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, [(0, 2)]),
        (1, [(0, 2)]),
        (1, [(0, 1)]),
        (2, None),
        (None, [(0, 9)]),
        (3, []),
    ]
    rows += [
        (4, [(0, None), None, (None, 5), (0, -1)]),
        (5, [(t, 1) for t in range(50_000)]),
    ]
    corpus = with_clashing_columns(make_df(spark, rows, VECTOR_SCHEMA))
    hits_df = search_top_k(corpus, corpus.filter("id is null or id < 3"), 9)
    assert sorted(collect_rows(hits_df)) == [
        (1, 1, 1, 4),
        (1, 2, 5, 2),
        (1, 3, 3, 0),
        (1, 4, 4, -2),
    ]

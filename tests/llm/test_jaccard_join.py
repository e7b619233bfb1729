"""Tests for the Jaccard join: correctness against brute force, and candidate pruning."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from orderloom.llm.jaccard_join import (
    SimilarityConfig,
    _JaccardJoin,
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from orderloom.llm.shingles import shingle_set
from orderloom.operators.components import connected_components
from tests.llm.support import documents, generate_words, with_clashing_columns
from tests.support import make_df, collect_rows


def links_by_brute_force(rows, similarity):
    width, shingles = similarity.width, {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
        }
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingles.items(), 2)
    )
    return [
        pair
        for pair in pairs
        if Fraction(*pair[2:]) >= Fraction(str(similarity.threshold))
    ]


def components_by_brute_force(ids, edges):
    groups = {doc_id: {doc_id} for doc_id in ids}
    for a, b, *_ in edges:
        groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def generate_near_duplicates(count, vocab_size, seed):
    """Generate texts by mutating earlier ones, giving chains of pairs near the similarity threshold."""
    rng = random.Random(seed)
    words = generate_words(vocab_size, seed)
    texts = [rng.choices(words, k=rng.randint(3, 70)) for _ in range(12)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(text))
            text[start : start + rng.randint(0, 2)] = rng.choices(
                words, k=rng.randint(1, 2)
            )
        texts.append(text)
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_shingles_ignore_only_ascii_case_and_whitespace():
    assert len(shingle_set(b"a b a b a b", 2)) == 2
    assert [len(shingle_set(t, 4)) for t in (b"", b" \t\n", b"a", b"a b c d e")] == [
        0,
        0,
        1,
        2,
    ]
    assert (
        shingle_set(b" A\x0b\r\nb ", 4)
        == shingle_set(b"a b", 4)
        != shingle_set(b"b a", 4)
    )
    assert shingle_set("É".encode(), 4) != shingle_set("é".encode(), 4)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1, 0.8, 2), SimilarityConfig(3, 0.6, 4)]
)
def test_components_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(400, 40, seed=similarity.width)
    expected = components_by_brute_force(
        dict(rows), links_by_brute_force(rows, similarity)
    )
    components_df = similarity_components(documents(spark, rows), similarity)
    assert dict(collect_rows(components_df.select("id", "component_id"))) == expected
    assert 12 < len(set(expected.values())) < 300


def test_pairs_and_degrees_match_brute_force(spark, as_if_large):
    rows = generate_near_duplicates(300, 25, seed=7)
    similarity = SimilarityConfig(2, 0.75)
    edges = links_by_brute_force(rows, similarity)
    representatives = components_by_brute_force(
        dict(rows), [edge for edge in edges if edge[2] == edge[3]]
    )
    pairs_df, members_df = similar_pairs(documents(spark, rows), similarity)
    representative_edges = [
        edge for edge in edges if all(representatives[n] == n for n in edge[:2])
    ]
    assert sorted(collect_rows(pairs_df)) == representative_edges
    degrees = Counter(n for edge in edges for n in edge[:2])
    assert sorted(collect_rows(members_df.drop("n_shingles"))) == [
        (n, representatives[n], degrees[n]) for n in representatives
    ]
    assert any(4 * intersection == 3 * union for *_, intersection, union in edges)


def test_additional_orderings_prune_prefix_filter_candidates(spark):
    rng = random.Random(4)
    words = generate_words(400, "pool")
    rows = [(n, " ".join(rng.sample(words, 30))) for n in range(200)]
    join = _JaccardJoin(
        documents(spark, rows), SimilarityConfig(1, 0.8, 4), "doc_id", "text"
    )
    prefixes = collect_rows(join.profiles.select("node", "prefix"))
    candidates = [
        (a, b) for (a, p), (b, q) in combinations(prefixes, 2) if set(p) & set(q)
    ]
    num_remaining = join.meeting_in_all_orders(
        make_df(spark, candidates, "a_node long, b_node long")
    ).count()
    assert 0 < num_remaining < len(candidates)


def test_candidate_count_is_linear_for_large_clusters_and_shared_passages(spark):
    base = generate_words(150, "base")
    passage = generate_words(60, "passage")
    texts = [base] * 300 + [[*base, f"visitor{n}"] for n in range(400)]
    texts += [passage + generate_words(40, n) for n in range(300)]
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    join = _JaccardJoin(docs, SimilarityConfig(), "doc_id", "text")
    hub_pairs_df = join.pairs_with_hubs()
    assert 400 <= hub_pairs_df.count() <= 800
    assert join.pairs_across(connected_components(hub_pairs_df)).isEmpty()


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_body = generate_words(100_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "a b"),
        (5, "A b"),
        (None, "c"),
        (3, "d"),
        (3, "d"),
    ]
    rows += [(3, "e"), (7, " ".join(long_body)), (6, " ".join(long_body[:-5000]))]
    rows += [(8, " ".join(long_body[:50_000]))]
    docs = with_clashing_columns(documents(spark, rows))
    assert Counter(collect_rows(similarity_components(docs))) == Counter(
        [(1, 0, 1), (2, 0, 2), (2, 0, 2), (None, 1, 5), (5, 1, 5), (None, 1, None)]
        + [(3, 1, 3)] * 3
        + [(7, 99_996, 6), (6, 94_996, 6), (8, 49_996, 8)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 5, None, 3, 3, 6, 8]
    )

"""Tests for best-fit bin packing with conflict constraints."""

import re
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import packing
from orderloom.llm.packing import PackingRules, best_fit, pack_documents, pack_sequences
from tests.llm.support import documents, read_stored_rows, with_clashing_columns
from tests.support import executed_plan, collect_rows

PIECES = st.lists(
    st.tuples(
        st.integers(1, 10), st.sampled_from("abcd"), st.sampled_from([None, 1, 2, 3])
    ),
    min_size=1,
    max_size=40,
)


def best_fit_by_brute_force(pieces, rules):
    def is_valid_bin(bin_pieces):
        sources = [source for _, source, _ in bin_pieces]
        clusters = [cluster for *_, cluster in bin_pieces if cluster is not None]
        return (
            sum(length for length, *_ in bin_pieces) <= rules.capacity
            and len(set(clusters)) == len(clusters)
            and len(set(sources)) <= (rules.max_sources or len(sources))
            and not any(
                Counter(pair) <= Counter(sources) for pair in rules.source_conflicts
            )
        )

    bins = []
    for piece in pieces:
        candidates = [
            bin_id
            for bin_id, bin_pieces in enumerate(bins)
            if is_valid_bin([*bin_pieces, piece])
        ]
        bin_loads = {
            bin_id: sum(length for length, *_ in bins[bin_id]) for bin_id in candidates
        }
        best_bin = max(bin_loads, key=bin_loads.get, default=len(bins))
        bins[best_bin : best_bin + 1] = [
            [*(bins[best_bin] if bin_loads else []), piece]
        ]
        yield best_bin, bin_loads.get(best_bin, 0)


@settings(max_examples=300)
@given(
    PIECES,
    st.sampled_from([None, 1, 2]),
    st.sampled_from([(), (("a", "b"), ("c", "c"))]),
)
def test_best_fit_matches_brute_force(pieces, max_sources, conflicts):
    rules = PackingRules(10, max_sources, conflicts)
    assert list(best_fit(*zip(*pieces), rules)) == list(
        best_fit_by_brute_force(pieces, rules)
    )


def test_best_fit_skips_conflicting_bins():
    pieces = [(8, "a", "x"), (7, "b", None), (6, "a", None), (2, "a", "x")]
    assert list(best_fit(*zip(*pieces), PackingRules(10, max_sources=1)))[-1] == (2, 6)


def test_packing_is_complete_dense_and_independent_of_partitioning(spark, medium_shop):
    docs = spark.read.parquet(f"{medium_shop}/documents.parquet")
    rules = PackingRules(capacity=1024, max_sources=3, shard_pieces=400)
    pieces = pack_documents(docs, rules).collect()
    tokens_by_doc, bins = Counter(), defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.bin_offset):
        assert piece.bin_offset == sum(
            previous.n_tokens for previous in bins[piece.bin_id]
        )
        bins[piece.bin_id].append(piece)
        tokens_by_doc[piece.id] += piece.n_tokens
    texts = dict(read_stored_rows(medium_shop, "documents", "doc_id", "text"))
    assert tokens_by_doc == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    for bin_pieces in bins.values():
        assert sum(piece.n_tokens for piece in bin_pieces) <= 1024
        assert len({piece.source for piece in bin_pieces}) <= 3
        assert len({texts[piece.id] for piece in bin_pieces}) == len(bin_pieces)
    assert tokens_by_doc.total() / (1024 * len(bins)) > 0.97
    assert sorted(pack_documents(docs.repartition(5), rules).collect()) == sorted(
        pieces
    )


def test_heavily_duplicated_rows_are_numbered_and_distributed_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "_COPIES_PER_ROW", 70)
    pieces_df = pack_documents(
        documents(spark, [(1, "a")] * 300), PackingRules(shard_pieces=50)
    )
    copy_indices, bin_ids = zip(*collect_rows(pieces_df.select("copy", "bin_id")))
    assert sorted(copy_indices) == list(range(300))
    assert len(set(bin_ids)) == 300
    assert max(Counter(bin_id >> 32 for bin_id in bin_ids).values()) < 100


def test_uses_custom_token_count_and_cluster_columns(spark):
    rows = [
        (2, "a", None),
        (2, "a", None),
        (3, "b", "x"),
        (1, "c", "x"),
        (None, "d"),
        (-1, "e"),
    ]
    options = {"tokens_col": "doc_id", "cluster_col": "lang"}
    pieces_df = pack_documents(documents(spark, rows), PackingRules(8), **options)
    assert Counter(
        collect_rows(pieces_df.select("id", "n_tokens", "bin_id"))
    ) == Counter(
        [(3, 3, 0), (2, 2, 0), (2, 2, 0), (1, 1, 1), (None, 0, None), (-1, 0, None)]
    )


def test_sequences_preserve_text_of_edge_case_rows(spark, as_if_large):
    long_text = " \n" + "".join(f"w{n}\t " for n in range(10_000))
    rows = [
        (1, None),
        (2, " "),
        (None, "a b", "en", None),
        (3, "c"),
        (3, "c"),
        (3, "d"),
        (4, long_text),
    ]
    sequences_df = pack_sequences(
        with_clashing_columns(documents(spark, rows)), PackingRules(4096)
    )
    assert sorted(collect_rows(sequences_df.select("n_tokens"))) == [
        (1,),
        (1812,),
        (4096,),
        (4096,),
    ]
    pieces = collect_rows(
        sequences_df.select(F.inline(F.arrays_zip("doc_ids", "pieces", "texts")))
    )
    assert (
        "".join(text for _, _, text in sorted(p for p in pieces if p[0] == 4))
        == long_text
    )
    short_piece_counts = Counter(piece for piece in pieces if piece[0] != 4)
    assert short_piece_counts == {(None, 0, "a b"): 1, (3, 0, "c"): 2, (3, 0, "d"): 1}


def test_pack_sequences_shuffles_text_twice(spark, as_if_large):
    docs = spark.range(50).selectExpr(
        "id AS doc_id", "'word ' || id AS text", "'a' AS source"
    )
    plan = executed_plan(pack_sequences(docs, PackingRules(capacity=8)))
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        "bin_id",
        "key",
        "key",
    ]


def test_heavily_duplicated_rows_are_packed_into_separate_sequences(spark):
    docs = spark.range(1500).selectExpr(
        "7L AS doc_id", "'same words' AS text", "'a' AS source"
    )
    sequences_df = pack_sequences(docs, PackingRules(capacity=8)).select(
        "doc_ids", "texts"
    )
    assert [tuple(row) for row in sequences_df.collect()] == [
        ([7], ["same words"])
    ] * 1500

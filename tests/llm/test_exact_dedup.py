"""Tests for exact deduplication and its extendible hash index."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orderloom.llm import exact_dedup
from orderloom.llm.exact_dedup import Directory, HashIndex, mark_exact_duplicates
from tests.llm.support import documents, with_clashing_columns
from tests.support import get_file_mtimes, collect_rows

DEDUP_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def hash_of_length(text):
    return F.xxhash64(F.length(text))


def deduplicate_by_brute_force(rows):
    groups = {text: [n for n, other in rows if other == text] for _, text in rows}
    return sorted(
        (n, max(groups[t]), len(groups[t]), n == max(groups[t])) for n, t in rows
    )


def test_directory_doubles_only_when_split_exceeds_global_depth():
    directory = Directory()
    assert directory.relieve([1], np.array([1, 1, 1, 1, 1, 1, 6, 6]), capacity=6) == [
        0b1_0,
        0b1_10,
        0b1_110,
        0b1_111,
    ]
    assert directory.slots.tolist() == [2, 2, 2, 2, 6, 6, 14, 15]
    directory.split(0b1_0)
    assert (directory.depth, directory.slots.tolist()) == (
        3,
        [4, 4, 5, 5, 6, 6, 14, 15],
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path, as_if_large):
    rng = random.Random(3)
    rows = [
        (n, "hot text" if n % 3 == 0 else f"text {rng.randrange(150)}")
        for n in range(400)
    ]
    index = HashIndex(spark, str(tmp_path), bucket_bytes=200, hasher=hash_of_length)
    marked_df = mark_exact_duplicates(documents(spark, rows).repartition(5), index)
    assert sorted(
        collect_rows(marked_df.select(DEDUP_COLUMNS))
    ) == deduplicate_by_brute_force(rows)
    assert index.entries().agg(F.max("link")).first()[0] > 20


def test_incremental_inserts_grow_index_and_rewrite_only_affected_buckets(
    spark, tmp_path
):
    def insert(rows):
        index = HashIndex(spark, str(tmp_path), bucket_bytes=300)
        index.insert(documents(spark, rows))
        return index

    first_batch = [(n, f"text {n}") for n in range(60)]
    second_batch = [(99, "text 7")]
    third_batch = [(n, f"text {n - 70}") for n in range(100, 400)]
    initial_depth = insert(first_batch).directory.depth
    initial_mtimes = get_file_mtimes(tmp_path)
    insert(second_batch)
    assert len(get_file_mtimes(tmp_path)) == len(initial_mtimes) + 1
    assert initial_mtimes.items() < get_file_mtimes(tmp_path).items()

    index = insert(third_batch)
    all_rows = first_batch + second_batch + third_batch
    assert index.directory.depth > initial_depth > 0
    marked_df = index.mark(documents(spark, all_rows))
    assert sorted(
        collect_rows(marked_df.select(DEDUP_COLUMNS))
    ) == deduplicate_by_brute_force(all_rows)


def test_map_side_combine_emits_hot_key_once(monkeypatch):
    monkeypatch.setattr(exact_dedup, "_HELD_BYTES", 4)
    batches = [
        pa.record_batch(
            {
                "key": [1, 1, 2],
                "text": [b"hot", b"hot", b"%d" % n],
                "keep_id": [n, 0, 0],
            }
        ).append_column("group_size", [1, 1, 1])
        for n in range(50)
    ]
    combined_rows = collect_rows(
        pa.Table.from_batches(exact_dedup._combine_duplicates(iter(batches)))
    )
    assert [row for row in combined_rows if row[0] == 1] == [(1, b"hot", 49, 100)]
    assert len(combined_rows) == 51


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "long " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a"),
        (None, "b"),
        (4, "A"),
        (4, "A"),
        (4, "a "),
    ]
    rows += [(5, long_text), (6, long_text), (7, long_text + ".")]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "kept", F.lit("old")
    )
    marked_df = mark_exact_duplicates(docs)
    assert marked_df.columns == [*docs.columns, "keep_id", "group_size"]
    assert Counter(collect_rows(marked_df.select(DEDUP_COLUMNS))) == Counter(
        [(1, 2, 2, False), (2, 2, 2, True), (None, 3, 2, False), (3, 3, 2, True)]
        + [(None, None, 1, True), (4, 4, 2, True), (4, 4, 2, True), (4, 4, 1, True)]
        + [(5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True)]
    )

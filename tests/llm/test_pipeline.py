"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from orderloom.scratch import materialize
from tests.llm.support import DOCUMENT_SCHEMA, documents, with_clashing_columns
from tests.support import make_df

FOOTER = "abba cabbed bead faced decaf ebbed dace bade cafe"
FOREIGN, MISLABELLED, ORIGINAL, NEAR_COPY, REPEATED, LONG, ONLY_FOOTER, LAST = range(
    500, 508
)
FOOTER_PAGE_IDS = (200, 201, 202, LAST)


def generate_text(alphabet, num_words, seed):
    """Generate text in a synthetic language that uses only the given alphabet."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


@pytest.fixture(scope="module")
def outputs(spark):
    rows = [(n, generate_text("abcdef", 80, n), "en", "crawl") for n in range(90)]
    rows += [
        (n, generate_text("uvwxyz", 80, n), "de", "books") for n in range(100, 120)
    ]
    rows += [
        (n, f"{generate_text('abcdef', 80, n)}\n{FOOTER}", "en", "crawl")
        for n in FOOTER_PAGE_IDS
    ]
    rows += [
        (FOREIGN, generate_text("αβγδεζ", 80, 0), None, "crawl"),
        (MISLABELLED, generate_text("uvwxyz", 80, "wrong"), "en", "books"),
        (ORIGINAL, generate_text("abcdef", 200, "copied"), "en", "crawl"),
        (NEAR_COPY, generate_text("abcdef", 205, "copied"), "en", "crawl"),
        *[(REPEATED, generate_text("abcdef", 80, "twice"), "en", "crawl")] * 2,
        (LONG, generate_text("abcdef", 5000, "long"), "en", "crawl"),
        (None, generate_text("uvwxyz", 1500, "nameless"), None, None),
        (ONLY_FOOTER, f"{FOOTER}\n ", "en", "crawl"),
        (300, None, "en", "crawl"),
        (301, "", "en", "crawl"),
    ]
    docs = documents(spark, rows)
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(
            stage(spark, with_clashing_columns(docs), "unused")
        )
    assert all(
        result.dtypes == results["input"].dtypes
        for result in list(results.values())[:-1]
    )
    return {name: result.collect() for name, result in results.items()}


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_language_id_drops_only_unidentified_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["language_id"]) == {
        FOREIGN: 1,
        300: 1,
        301: 1,
    }
    labels = {row.doc_id: row.lang for row in outputs["language_id"]}
    assert (labels[MISLABELLED], labels[None]) == ("de", "de")


def test_line_dedup_keeps_duplicate_line_in_one_document(outputs):
    assert ids(outputs["language_id"]) - ids(outputs["line_dedup"]) == {ONLY_FOOTER: 1}
    assert [row.doc_id for row in outputs["line_dedup"] if FOOTER in row.text] == [LAST]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])


def test_jaccard_join_keeps_one_document_per_cluster(outputs):
    assert ids(outputs["line_dedup"]) - ids(outputs["jaccard_join"]) == {
        NEAR_COPY: 1,
        REPEATED: 1,
    }


def test_source_mixing_downsamples_large_source_and_upsamples_small_source(outputs):
    before = Counter(row.source for row in outputs["jaccard_join"])
    after = Counter(row.source for row in outputs["source_mixing"])
    assert after["crawl"] < before["crawl"]
    assert before["books"] < after["books"] <= 2 * before["books"]
    assert set(outputs["source_mixing"]) <= set(outputs["jaccard_join"])


def test_packing_preserves_all_words_and_separates_duplicates(outputs):
    sequences = outputs["best_fit_packing"]
    word_counts = Counter(
        word for row in sequences for text in row.texts for word in text.split()
    )
    assert word_counts == Counter(
        word for row in outputs["source_mixing"] for word in row.text.split()
    )
    assert all(len(set(row.doc_ids)) == len(row.doc_ids) for row in sequences)
    assert all(
        row.n_tokens == len(" ".join(row.texts).split()) <= 2048 for row in sequences
    )


@pytest.mark.parametrize(("position", "rows_out"), list(enumerate([3, 3, 2, 0, 0])))
def test_each_stage_handles_null_and_empty_values(spark, position, rows_out):
    docs = make_df(
        spark, [(None,) * 5, (None,) * 5, (1, "", None, None, None)], DOCUMENT_SCHEMA
    )
    _, stage = corpus_pipeline.STAGES[position]
    assert stage(spark, docs, "unused").count() == rows_out


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sequences_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sequences_df.columns == [
        "bin_id",
        "n_tokens",
        "doc_ids",
        "sources",
        "pieces",
        "texts",
    ]
    assert sequences_df.isEmpty()

"""Tests for language identification: held-out accuracy and each signal in isolation."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import markup, queries
from orderloom.llm.language_id import identify_languages, filter_by_language_confidence
from orderloom.llm.trigram_model import train_trigram_model
from tests.llm.support import documents, read_stored_rows, with_clashing_columns
from tests.support import make_df, collect_rows

# The two synthetic languages are symmetric, so their shared word is equally likely in both.
ENGLISH = "abc bcd cab xyz " * 40
GERMAN = "klm lmn mkl xyz " * 40
EITHER = "xyz xyz"
PAGE_SCHEMA = "doc_id string, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    return train_trigram_model(
        documents(spark, [(1, ENGLISH, "en-GB"), (2, GERMAN, "DE")])
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    pages = [("", GERMAN, "a.site.com", "de")] * 40 + [
        ("", ENGLISH, "en.site.com", "en")
    ] * 15
    pages += [("", ENGLISH, f"host{n}.com", "en") for n in range(200)]
    pages += [("", GERMAN, f"host{n}.berlin", None) for n in range(30)]
    pages += [
        ("no evidence", EITHER, None, None),
        ("declared", EITHER, None, "de-AT"),
        ("country suffix", EITHER, "new.de", None),
        ("learned suffix", EITHER, "new.berlin", None),
        ("host", EITHER, "A.site.com", None),
        ("domain", EITHER, "new.site.com", None),
        ("host against domain", EITHER, "en.site.com", None),
        ("text against all", ENGLISH, "a.site.com", "de"),
        ("foreign", "съешь же ещё этих мягких булок " * 5, "a.site.com", "de"),
    ]
    pages_df = make_df(spark, pages, PAGE_SCHEMA)
    predictions_df = identify_languages(
        pages_df, model, host_col="host", declared_col="declared"
    )
    return {row.id: row for row in predictions_df.collect()}


@pytest.mark.parametrize(
    "case", ["declared", "country suffix", "learned suffix", "host", "domain"]
)
def test_each_signal_resolves_ambiguous_text(verdicts, case):
    assert (verdicts["no evidence"].language, verdicts[case].language) == ("en", "de")


def test_more_specific_signals_have_higher_weight(verdicts):
    assert verdicts["host"].confidence > verdicts["domain"].confidence
    assert verdicts["host against domain"].language == "en"
    assert verdicts["text against all"][1:4] == ("en", 1.0, True)


def test_host_prior_uses_hierarchical_smoothing(verdicts):
    """Check hand-computed votes for ``de``, ``en`` and ``und``; ambiguous pages count as two half votes."""
    prior = np.full(3, 1 / 3)
    for votes in ([32, 2, 0], [0, 200, 0], [1, 16, 0], [40, 1, 1]):
        prior = (np.array(votes) + 10 * prior) / (sum(votes) + 10)
    assert verdicts["host"].confidence == pytest.approx(
        prior[0] / prior[:2].sum(), abs=1e-4
    )


def test_rejects_unknown_languages_and_low_confidence_predictions(verdicts):
    assert (verdicts["foreign"].language, verdicts["foreign"].accepted) == (
        "und",
        False,
    )
    assert not verdicts["domain"].accepted


def test_held_out_accuracy(spark, medium_shop):
    docs = spark.read.parquet(f"{medium_shop}/documents.parquet")
    is_held_out = F.xxhash64("text") % 2 == 0
    trained_model = train_trigram_model(
        docs.filter(~is_held_out), examples_per_language=40
    )
    predictions = identify_languages(docs.filter(is_held_out), trained_model).collect()
    labels = dict(read_stored_rows(medium_shop, "documents", "doc_id", "lang"))
    assert sum(
        row.accepted and row.language == labels[row.id] for row in predictions
    ) > 0.99 * len(predictions)


def test_page_predictions_match_declared_language(spark, corpus):
    predictions = (
        queries.languages(spark, corpus).filter("page_id is not null").collect()
    )
    pages = dict(read_stored_rows(corpus, "pages", "page_id", "html"))
    assert len(predictions) == len(pages)
    assert sum(
        f'lang="{row.language}"' in pages[row.page_id] for row in predictions
    ) > 0.95 * len(pages)


def test_training_respects_examples_per_language_limit(spark):
    letters = random.Random(8).sample("abcdefghijklmnopqrstuvwxyz", 26)
    docs = documents(spark, [(None, letter) for letter in letters])
    trained_model = train_trigram_model(docs, examples_per_language=5)
    assert np.count_nonzero(trained_model.log_odds[0] > 0) == 5


def test_extracts_visible_text_declared_language_and_host(spark):
    page = "<HTML class=x LANG='fr-CA'><script>a=\"</p>\"</script>"
    page += "<!-- <b> -->1 < 2&nbsp;oui<style>x"
    meta = '<meta content="es" http-equiv="Content-Language">'
    rows = [
        (page, "HTTPS://user@W.Example.org.:80/a"),
        (meta, "no address"),
        (None, None),
    ]
    html = F.col("html")
    extracted_df = make_df(spark, rows, "html string, url string").select(
        F.trim(markup.extract_visible_text(html)),
        markup.extract_declared_language(html),
        markup.extract_host(F.col("url")),
    )
    assert collect_rows(extracted_df) == [
        ("1 < 2 oui", "fr-CA", "w.example.org"),
        ("", "es", None),
        (None,) * 3,
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model, as_if_large):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, GERMAN, None, None),
        (4, GERMAN),
        (4, GERMAN),
    ]
    rows += [(4, ENGLISH), (5, ENGLISH * 200 + GERMAN * 1000)]
    docs = with_clashing_columns(documents(spark, rows))
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(collect_rows(filtered_df.select("doc_id", "lang"))) == Counter(
        [(None, "de"), (4, "de"), (4, "de"), (4, "en"), (5, "de")]
    )


def test_model_without_training_examples_rejects_all_documents(spark):
    docs = documents(spark, [(1, ENGLISH, None), (2, "", "en"), (3, GERMAN, "und")])
    predictions_df = identify_languages(docs, train_trigram_model(docs))
    assert set(collect_rows(predictions_df.select("language", "accepted"))) == {
        ("und", False)
    }

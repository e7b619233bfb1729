"""Language identification by Bayesian fusion of text and page metadata.

The posterior of a language is proportional to the product of

- the likelihood of the text under a trigram model,
- the likelihood of the page's declared language given this true language, and
- a prior for the page's host.

The last two are learned from the corpus itself: each row contributes its text-only posterior as a
soft vote, and votes are summed by declared language, host, domain and suffix. The prior uses
hierarchical smoothing. A suffix backs off to the corpus and its country's language, a domain to its
suffix and a host to its domain, so sparse hosts borrow strength from related ones. Each level
excludes the votes of the level below, so no vote counts twice and no row affects its own prior.

The text likelihood dominates for long texts. Metadata resolves short and ambiguous ones.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import let, text_or_empty
from orderloom.llm.frames import join_as_struct, document_key, alias_columns
from orderloom.llm.trigram_model import UNDETERMINED, TrigramModel, language_code
from orderloom.scratch import materialize

# Country-code TLDs, grouped by the majority language of their sites.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Assumed accuracy of a declared language or country suffix, before updating on the corpus.
_DECLARATION_TRUST = 0.9
_SUFFIX_TRUST = 0.7
# Votes are fixed-point integers, so their sums do not depend on row order.
_VOTE_SCALE = 2**16
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _posterior(log_scores: Column) -> Column:
    def shifted_exp(scores: Column) -> Column:
        return let(
            F.array_max(scores),
            lambda max_score: F.transform(scores, lambda s: F.exp(s - max_score)),
        )

    def normalize(weights: Column) -> Column:
        return let(
            _array_sum(weights), lambda total: F.transform(weights, lambda w: w / total)
        )

    return let(let(log_scores, shifted_exp), normalize)


def _update_prior(
    prior: Column, votes: Column, excluded_votes: Column, strength: float
) -> Column:
    """Update ``prior``, weighted as ``strength`` rows, with ``votes`` minus ``excluded_votes``."""

    def smooth(counts: Column) -> Column:
        return let(
            _array_sum(counts) + strength,
            lambda total: F.zip_with(
                counts, prior, lambda n, p: (n + strength * p) / total
            ),
        )

    return let(
        F.zip_with(
            votes, excluded_votes, lambda n, excluded: (n - excluded) / _VOTE_SCALE
        ),
        smooth,
    )


def _vote_sums(num_classes: int) -> Column:
    return F.array(*[F.sum(F.col("votes")[i]) for i in range(num_classes)])


def _aggregate_host_votes(evidence: DataFrame, num_classes: int) -> DataFrame:
    """Return each ``host`` with its ``suffix`` and its host, domain and suffix vote totals."""
    host = F.col("host")
    domain = F.coalesce(
        F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 1), F.lit("")), host
    )
    hosts = materialize(
        evidence.filter(host.isNotNull())
        .groupBy("host")
        .agg(_vote_sums(num_classes).alias("votes"))
        .withColumns(
            {"domain": domain, "suffix": F.regexp_extract(host, r"\.([^.]+)$", 1)}
        )
    )
    joined = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        sums = hosts.groupBy(level).agg(_vote_sums(num_classes).alias(f"{level}_votes"))
        joined = joined.join(materialize(sums), level)
    return materialize(joined.drop("domain"))


def _aggregate_corpus_votes(
    evidence: DataFrame, num_classes: int, strength: float
) -> tuple[Column, Column]:
    """Return the corpus vote totals and the matrix of log P(declared language | true language)."""
    votes = np.zeros((num_classes + 1, num_classes), np.int64)
    for declared, sums in (
        evidence.groupBy("declared").agg(_vote_sums(num_classes)).collect()
    ):
        votes[num_classes if declared is None else declared] = sums
    confusion_prior = (
        _DECLARATION_TRUST * np.eye(num_classes)
        + (1 - _DECLARATION_TRUST) / num_classes
    )
    counts = votes[:num_classes] / _VOTE_SCALE + strength * confusion_prior
    log_probs = np.log(counts / counts.sum(axis=0))
    return F.lit(votes.sum(axis=0)), F.array(*map(F.lit, log_probs))


def _host_prior(
    languages: Sequence[str],
    corpus_votes: Column,
    country_suffixes: Mapping[str, Sequence[str]],
    strength: float,
) -> Column:
    """Compute a row's prior, smoothed from corpus to host. Null hosts get the corpus prior."""
    row_votes = F.col("votes")
    level_votes = [
        F.coalesce(f"{level}_votes", row_votes)
        for level in ("suffix", "domain", "host")
    ]
    prior = _update_prior(
        F.lit([1 / len(languages)] * len(languages)),
        corpus_votes,
        level_votes[0],
        strength,
    )

    suffix_matches = [
        F.col("suffix").isin(*country_suffixes.get(code, ())) for code in languages
    ]
    country_prior = F.zip_with(
        prior,
        F.array(*suffix_matches),
        lambda prob, is_match: (1 - _SUFFIX_TRUST) * prob
        + _SUFFIX_TRUST * is_match.cast("double"),
    )
    prior = F.when(
        F.array_contains(F.array(*suffix_matches), True), country_prior
    ).otherwise(prior)
    for votes, child_votes in zip(level_votes, [*level_votes[1:], row_votes]):
        prior = _update_prior(prior, votes, child_votes, strength)
    return prior


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    *,
    min_confidence: float = 0.7,
    prior_strength: float = 10.0,
    country_suffixes: Mapping[str, Sequence[str]] = COUNTRY_SUFFIXES,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str | None = None,
    declared_col: str | None = None,
) -> DataFrame:
    """Return each row's ``id``, ``language``, ``confidence``, ``accepted`` and ``text_language``.

    ``confidence`` is the posterior of ``language``, and ``text_language`` is the text-only
    prediction. A row is accepted if its language is not ``und`` and meets ``min_confidence``. At
    each level of the host hierarchy, the parent level is weighted as ``prior_strength`` rows.
    ``host_col`` may hold any source identifier, and ``declared_col`` holds language tags.

    A null or empty text, or one without letters, is ``und`` with confidence 0 and casts no vote.
    A text unlike all of the model's languages is also ``und``. Texts are never truncated. A null
    host or declared language is ignored. Ties are broken by the model's language order. Ids may be
    null or duplicated; every row votes and gets a result. Empty input returns an empty result.
    """
    if prior_strength <= 0:
        raise ValueError("prior_strength must be positive.")
    text = text_or_empty(text_col)
    num_classes = len(model.languages)
    codes = F.lit(list(model.languages))
    host, tag = (
        F.lit(None) if name is None else F.col(name)
        for name in (host_col, declared_col)
    )
    position = F.array_position(codes, language_code(tag.cast("string")))
    weight = F.col("has_letters").cast("int") * _VOTE_SCALE
    votes = F.transform(
        _posterior(F.col("fit")), lambda prob: F.floor(prob * weight + 0.5)
    )
    evidence = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.lower(host.cast("string")).alias("host"),
            F.pmod(position - 1, F.lit(num_classes)).cast("int").alias("declared"),
            text.rlike(r"\p{L}").alias("has_letters"),
            model.log_likelihoods(docs.sparkSession, text).alias("fit"),
        ).withColumn("votes", votes)
    )
    corpus_votes, log_confusion = _aggregate_corpus_votes(
        evidence, num_classes, prior_strength
    )
    prior = _host_prior(model.languages, corpus_votes, country_suffixes, prior_strength)
    declared_log_probs = F.coalesce(
        F.get(log_confusion, "declared"), F.lit([0.0] * num_classes)
    )
    metadata_scores = F.zip_with(
        prior, declared_log_probs, lambda prob, log_prob: F.log(prob) + log_prob
    )

    def predict_language(scores_col: str) -> Column:
        best = F.element_at(
            codes, F.array_position(scores_col, F.array_max(scores_col)).cast("int")
        )
        return F.when(F.col("has_letters"), best).otherwise(UNDETERMINED)

    language = predict_language("posterior")
    confidence = F.when(F.col("has_letters"), F.array_max("posterior")).otherwise(0.0)
    return (
        evidence.join(_aggregate_host_votes(evidence, num_classes), "host", "left")
        .withColumn(
            "posterior",
            _posterior(F.zip_with("fit", metadata_scores, lambda a, b: a + b)),
        )
        .select(
            "id",
            language.alias("language"),
            confidence.alias("confidence"),
            ((language != UNDETERMINED) & (confidence >= min_confidence)).alias(
                "accepted"
            ),
            predict_language("fit").alias("text_language"),
        )
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: TrigramModel,
    *,
    min_confidence: float = 0.7,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    label_col: str = "lang",
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`identify_languages` accepts, with corrected labels.

    The existing label is not used as evidence. Only predictions that reject or relabel a row are
    joined back, which avoids shuffling the texts of a mostly clean corpus.
    """
    join_keys = document_key(id_col, text_col) | {
        "host": F.col(host_col),
        "label": F.col(label_col),
    }
    keyed_docs = docs.select(
        F.struct(*alias_columns(join_keys)).alias("key"), F.col(text_col).alias("text")
    )
    predictions = materialize(
        identify_languages(
            keyed_docs,
            model,
            min_confidence=min_confidence,
            id_col="key",
            host_col="key.host",
        )
    )
    unchanged = F.col("accepted") & F.col("language").eqNullSafe(F.col("id.label"))
    changes = (
        predictions.filter(~unchanged).select("id.*", "language", "accepted").distinct()
    )
    joined, change_col = join_as_struct(docs, materialize(changes), join_keys)
    change = F.col(change_col)
    return (
        joined.filter(change.isNull() | change["accepted"])
        .withColumn(label_col, F.coalesce(change["language"], label_col))
        .drop(change_col)
    )

"""Detect credentials in text using regex rules and randomness tests.

Regex rules find secrets with a recognizable format. Any other long token is tested against its
inferred encoding, and is reported if it is indistinguishable from a random string.

Test power grows with token length, and the mix of non-secret tokens varies by encoding. Tokens are
therefore grouped into families by encoding and length bucket, and each family gets its own cutoff
from a p-value histogram of its distinct tokens in the corpus. The texts are read once, only token
hashes are shuffled, and the histogram has a fixed size.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.llm.columns import text_or_empty
from orderloom.llm.randomness import infer_encoding, randomness_p_value
from orderloom.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A regex valid in Python and RE2 whose ``group`` must be at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Match assignments to credential-like names, cloud access keys and long hex strings.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

MIN_TOKEN_LENGTH = 20

# Descending histogram bin edges. A p-value is binned at the last level that is >= the p-value.
LEVELS = 2.0 ** (-np.arange(256) / 8)

_TOKEN_PATTERN = f"[0-9A-Za-z+/_-]{{{MIN_TOKEN_LENGTH},}}"
_TOKEN_PART_PATTERN = f"[0-9A-Za-z]{{{MIN_TOKEN_LENGTH},}}"
_TRIAL_TYPE = pa.struct(
    {
        "family": pa.string(),
        "level": pa.int32(),
        "p_value": pa.float64(),
        "token_hash": pa.binary(),
    }
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "trial": _TRIAL_TYPE,
            "trial_of_whole": _TRIAL_TYPE,
        }
    )
)


def _matches(text: str, rule: Rule) -> Iterator[tuple]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if len(match[rule.group]) >= rule.min_length:
            yield rule.kind, *match.span(), None, None


def _score_token(token: str) -> tuple[str, tuple] | tuple[None, None]:
    """Return a token's span kind and its test result: (family, level, p-value, hash)."""
    if not (encoding := infer_encoding(token)):
        return None, None
    name, alphabet = encoding
    p_value = randomness_p_value(token, alphabet)
    family = f"{name}/{int(2 * log2(len(token)))}"
    level = int(np.count_nonzero(LEVELS[1:] >= p_value))
    return f"random_{name}", (
        family,
        level,
        p_value,
        xxhash.xxh3_128_digest(token.encode()),
    )


def _iter_scored_tokens(text: str) -> Iterator[tuple]:
    """Score each long token and its long parts, since a key may be prefixed or inside a path."""
    for token in re.finditer(_TOKEN_PATTERN, text):
        kind, token_result = _score_token(token[0])
        if token_result:
            yield kind, *token.span(), token_result, None
        if not token[0].isalnum():
            for part in re.compile(_TOKEN_PART_PATTERN).finditer(text, *token.span()):
                kind, part_result = _score_token(part[0])
                if part_result:
                    yield kind, *part.span(), part_result, token_result


def _find_candidates(texts: pa.Array, rules: Sequence[Rule]) -> pa.Array:
    """Return each text's matches and scored tokens sorted by start, prefiltering with Arrow."""
    results: list[list[tuple]] = [[] for _ in range(len(texts))]

    def iter_matching_texts(pattern: str) -> Iterator[tuple[int, str]]:
        rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()
        return ((row, texts[row].as_py()) for row in rows)

    for rule in rules:
        for row, text in iter_matching_texts(rule.pattern):
            results[row] += _matches(text, rule)
    for row, text in iter_matching_texts(_TOKEN_PATTERN):
        results[row] += _iter_scored_tokens(text)
    return pa.array(
        [sorted(spans, key=lambda s: s[1]) for spans in results], _CANDIDATES_TYPE
    )


def count_reported_levels(
    counts: np.ndarray, miss_rate: float, false_discovery_rate: float
) -> int:
    """Return how many ``LEVELS`` to report for a family, given its distinct token count per level.

    The Benjamini-Hochberg procedure first rejects tokens as non-random, so that at most about
    ``miss_rate`` of the rejected tokens are keys. The rest can still be mostly short identifiers.
    Keys have uniform p-values, so twice the count of tokens with p > 1/2 estimates the key count
    (Storey, 2002); an upper confidence bound avoids penalizing small families. The cutoff is then
    raised until tokens in excess of this estimate are at most ``false_discovery_rate`` of those
    reported.
    """
    tail_counts = np.cumsum(counts[::-1])[::-1]
    rejected_levels = np.flatnonzero(LEVELS * counts.sum() <= miss_rate * tail_counts)
    max_levels = rejected_levels[0] if len(rejected_levels) else len(LEVELS) - 1

    n_above_half = counts[LEVELS > 0.5].sum()
    estimated_keys = 2 * (n_above_half + 2 * sqrt(n_above_half) + 3) * (1 - LEVELS[1:])
    within_fdr = estimated_keys >= (1 - false_discovery_rate) * np.cumsum(counts)[:-1]
    return int(np.flatnonzero(within_fdr[:max_levels]).max(initial=-1)) + 1


def _compute_family_cutoffs(
    candidates: DataFrame, miss_rate: float, false_discovery_rate: float
) -> Column:
    """Build a map column from each family to its number of reported levels.

    Tokens are deduplicated first. Repeated occurrences are not independent trials, and would
    inflate a single level and look like false discoveries.
    """
    results = candidates.select(F.inline("spans.trial")).where(
        F.col("family").isNotNull()
    )
    tokens = results.select("family", "level", "token_hash").distinct()
    histograms = defaultdict(lambda: np.zeros(len(LEVELS), np.int64))
    for family, level, count in tokens.groupBy("family", "level").count().collect():
        histograms[family][level] = count
    cutoffs = [
        count_reported_levels(c, miss_rate, false_discovery_rate)
        for c in histograms.values()
    ]
    return F.map_from_arrays(
        F.lit(list(histograms)).cast("array<string>"), F.lit(cutoffs).cast("array<int>")
    )


def scan_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    miss_rate: float = 0.01,
    false_discovery_rate: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``id`` and secret ``spans`` (``kind``, ``start``, ``end``, ``p_value``).

    Offsets are zero-based code points, and ``end`` is exclusive. A rule's spans are its full,
    leftmost, non-overlapping matches; they are always reported and have no p-value. The randomness
    tests add ``random_<encoding>`` spans, subject to the error rates described in
    :func:`count_reported_levels`. Spans of different kinds may overlap. Spans are sorted by start;
    on ties, rule matches come first, in rule order.

    A null or empty text has no spans, and texts are never truncated. Ids may be null or duplicated;
    each input row produces one output row. Each distinct token counts once toward the cutoffs and
    is classified the same way wherever it occurs. An empty input gives an empty result.
    """

    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        return _find_candidates(texts, rules)

    text = F.make_valid_utf8(text_or_empty(text_col))
    candidates = materialize(
        docs.select(F.col(id_col).alias("id"), scan_udf(text).alias("spans"))
    )
    cutoffs = _compute_family_cutoffs(candidates, miss_rate, false_discovery_rate)

    def is_random(result: Column) -> Column:
        return result.isNotNull() & (result["level"] < cutoffs[result["family"]])

    def is_reported(span: Column) -> Column:
        return span["trial"].isNull() | (
            is_random(span["trial"]) & ~is_random(span["trial_of_whole"])
        )

    def to_output(span: Column) -> Column:
        with_p_value = span.withField("p_value", span["trial"]["p_value"])
        return with_p_value.dropFields("trial", "trial_of_whole")

    return candidates.withColumn(
        "spans", F.transform(F.filter("spans", is_reported), to_output)
    )

"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from orderloom.llm import queries, randomness
from orderloom.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from orderloom.llm.secret_scan import LEVELS, count_reported_levels, scan_secrets
from tests.llm.support import documents, read_stored_rows, with_clashing_columns
from tests.support import collect_rows

BASE62 = dict(ENCODINGS)["base62"]
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
PLAIN_RULES = [
    (
        "assign",
        f"""(?i)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def matches_by_brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PLAIN_RULES
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_keys(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def scan_spans(spark, texts):
    rows = sorted(scan_secrets(documents(spark, list(enumerate(texts)))).collect())
    return [[span[:3] for span in row.spans] for row in rows]


def test_chi_squared_tail_matches_tabulated_values():
    for statistic, dof in [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]:
        assert randomness.chi_squared_tail(statistic, dof) == pytest.approx(
            0.05, abs=1e-4
        )


def test_infer_encoding_selects_smallest_matching_alphabet():
    tokens = "0123 0a1f 0A1F 2AZ7 0az9 0aZ9 a+Z/ a-Z_ a+Z_ Word WORD".split()
    assert [(infer_encoding(token) or [None])[0] for token in tokens] == [
        "decimal",
        "hex",
        "hex",
        "base32",
        "base36",
        "base62",
        "base64",
        "base64",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("length", [20, 40, 300])
@pytest.mark.parametrize("alphabet", dict(ENCODINGS).values())
def test_random_tokens_rarely_fail_randomness_tests(alphabet, length):
    keys = generate_keys(alphabet, length, 1500)
    p_values = np.array([randomness_p_value(key, alphabet) for key in keys])
    assert (p_values < 0.01).mean() < 0.02
    assert 0.44 < (p_values > 0.5).mean() < 0.65


def test_each_randomness_test_detects_its_target_pattern():
    rng = np.random.default_rng(0)
    assert randomness.uniformity_test(rng.integers(4, 12, 80), 16) < 1e-6
    alternating = rng.integers(0, 8, 80) + np.arange(80) % 2 * 8
    assert randomness.runs_test(alternating, 16) < 1e-6
    assert randomness.uniformity_test(alternating, 16) > 1e-6
    counter = np.arange(80) % 16
    assert randomness.serial_correlation_test(counter, 16) < 1e-6
    assert randomness.uniformity_test(counter, 16) == 1


def test_threshold_increases_to_limit_false_discovery_rate():
    def histogram(p_values):
        return np.bincount(
            (LEVELS[1:] >= p_values[:, None]).sum(axis=1), minlength=len(LEVELS)
        )

    rng = np.random.default_rng(1)
    key_counts = histogram(rng.random(2000))
    name_counts = histogram(rng.beta(0.3, 30, 50_000))
    assert key_counts[: count_reported_levels(key_counts, 0.01, 0.1)].sum() == 2000
    n_levels = count_reported_levels(key_counts + name_counts, 0.01, 0.1)
    assert (
        name_counts[:n_levels].sum() / (key_counts + name_counts)[:n_levels].sum() < 0.2
    )
    assert key_counts[:n_levels].sum() > 1700


def test_rules_match_reference_regexes(spark):
    rng = random.Random(6)
    parts = [
        "Token",
        "api_key",
        "secret",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "=",
        ":",
        " ",
        '"',
    ]
    parts += ["é😀", "\n", "AKIA", "ABC123", "0123456789abcdef", "short"]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)] + [
        "token=secret = abcdefghij"
    ]
    actual = [
        [s for s in spans if "random" not in s[0]] for spans in scan_spans(spark, texts)
    ]
    assert actual == [matches_by_brute_force(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_randomness_tests_detect_unlabeled_keys_and_ignore_identifiers(spark):
    rng = random.Random(7)
    keys = generate_keys(BASE62, 40, 200)
    words = "Get Set Buffer Manager Request Handler Factory Stream Config Utf8 Node Index".split()
    non_secrets = ["".join(rng.sample(words, 7)) for _ in range(600)]
    non_secrets += [
        "x" * 39 + "1",
        "0123456789" * 4,
        "Donaudampfschifffahrtsgesellschaft",
    ]
    spans = scan_spans(spark, [f"see {key}." for key in keys] + non_secrets)
    assert spans[:200].count([("random_base62", 4, 44)]) >= 190
    assert sum(map(bool, spans[200:])) <= 0.1 * sum(map(bool, spans))


@pytest.mark.parametrize("n_others", [0, 1000])
def test_duplicate_keys_do_not_affect_detection(spark, n_others):
    keys = generate_keys(BASE62, 40, 1100)
    repeated_key = next(
        key for key in keys[1000:] if 0.3 < randomness_p_value(key, BASE62) < 0.45
    )
    texts = [repeated_key, *keys[:n_others]]
    baseline = scan_spans(spark, texts)
    assert baseline[0] == [("random_base62", 0, 40)]

    duplicates = [f"{repeated_key} on page {n}" for n in range(3000)]
    *actual, repeated_spans = scan_spans(
        spark, [*texts, *duplicates, f"{repeated_key}\n" * 500]
    )
    assert sum(map(bool, actual)) == sum(map(bool, baseline)) + len(duplicates)
    assert actual == baseline + [baseline[0]] * len(duplicates)
    assert repeated_spans == [
        ("random_base62", 41 * n, 41 * n + 40) for n in range(500)
    ]


def test_distinct_tokens_with_equal_p_values_are_counted_separately(spark):
    keys = generate_keys(BASE62, 40, 100)
    key = next(key for key in keys if 0.3 < randomness_p_value(key, BASE62) < 0.45)
    p_value = randomness_p_value(key, BASE62)
    variants = {key[:n] + symbol + key[n + 1 :] for n in range(40) for symbol in BASE62}
    ties = sorted(
        token for token in variants if randomness_p_value(token, BASE62) == p_value
    )
    assert len(ties) > 10
    assert not any(scan_spans(spark, ties))


def test_detects_key_after_prefix(spark):
    prefix, (key,) = "settings/production/signing_", generate_keys(
        "0123456789ABCDEF", 48, 1
    )
    assert scan_spans(spark, [prefix + key]) == [
        [("random_hex", len(prefix), len(prefix) + 48)]
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    secret = "passwd: made-up-1"
    rows = [(1, None), (2, ""), (None, secret), (3, secret), (3, secret)]
    rows += [(4, "é " * 500_000 + secret)]
    actual = (
        scan_secrets(with_clashing_columns(documents(spark, rows)))
        .orderBy("id")
        .collect()
    )
    spans = [("assign", 0, 17, None)]
    offset_spans = [("assign", 1_000_000, 1_000_017, None)]
    assert actual == [
        (None, spans),
        (1, []),
        (2, []),
        (3, spans),
        (3, spans),
        (4, offset_spans),
    ]


def test_query_counts_and_hashes_matches_without_flagging_clean_documents(
    spark, medium_shop
):
    results = {
        row[0]: row[1:]
        for row in collect_rows(queries.secret_spans(spark, medium_shop))
    }
    for doc_id, text in read_stored_rows(medium_shop, "documents", "doc_id", "text"):
        matches = matches_by_brute_force(text)
        expected_spans = [":".join(map(str, span)) for span in matches]
        *counts, digest, spans = results.pop(doc_id)
        assert counts == [
            sum(span[0] == rule[0] for span in matches) for rule in PLAIN_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        assert bool(spans) == bool(matches)
    assert not results

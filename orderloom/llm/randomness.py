"""Three statistical tests of whether a token is uniformly random over its encoding's alphabet.

Each test takes the token's symbols as integers below ``radix`` and returns a p-value. Random keys
have roughly uniform p-values; words, identifiers, counters and placeholders have small ones.
"""

import re
from math import erfc, exp, lgamma, log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Common key encodings and their alphabets, ordered by ascending alphabet size.
ENCODINGS = (
    ("decimal", digits),
    ("hex", digits + "abcdef"),
    ("hex", digits + "ABCDEF"),
    ("base32", "234567" + ascii_uppercase),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", _BASE62),
    ("base64", "+/" + _BASE62),
    ("base64", "-_" + _BASE62),
)

_MIN_EXPECTED_PER_CELL = 5
_PLAIN_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def infer_encoding(token: str) -> tuple[str, str] | None:
    """Return the smallest matching encoding as (name, alphabet); plain words never match."""
    if _PLAIN_WORD.fullmatch(token):
        return None
    return next(
        (encoding for encoding in ENCODINGS if not token.strip(encoding[1])), None
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the probability that a chi-squared variable exceeds ``statistic``."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    shapes = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        exp(shape * log(half_stat) - half_stat - lgamma(shape + 1)) for shape in shapes
    )
    return min(1.0, series + (erfc(sqrt(half_stat)) if dof % 2 else 0.0))


def _two_sided_p_value(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def _goodness_of_fit_p_value(symbols: np.ndarray, symbol_to_bin: np.ndarray) -> float:
    """Return the chi-squared goodness-of-fit p-value for the binned symbol counts."""
    expected = np.bincount(symbol_to_bin) * (len(symbols) / len(symbol_to_bin))
    observed = np.bincount(symbol_to_bin[symbols], minlength=len(expected))
    return chi_squared_tail(
        float(((observed - expected) ** 2 / expected).sum()), len(expected) - 1
    )


def uniformity_test(symbols: np.ndarray, radix: int) -> float:
    """Run a chi-squared test on symbol frequencies, binning adjacent symbols for short tokens."""
    n_bins = max(2, min(radix, len(symbols) // _MIN_EXPECTED_PER_CELL))
    return _goodness_of_fit_p_value(symbols, np.arange(radix) * n_bins // radix)


def _character_classes(alphabet: str) -> np.ndarray:
    """Map each symbol to a zero-based class index: non-letter, uppercase or lowercase."""
    return np.unique(
        [c.isalpha() + c.islower() for c in alphabet], return_inverse=True
    )[1]


def runs_test(symbols: np.ndarray, radix: int) -> float:
    """Test for too few or too many runs in the lower and upper halves of the alphabet."""
    is_high = symbols >= radix // 2
    n_pairs = len(symbols) - 1
    deviation = abs(np.count_nonzero(is_high[1:] != is_high[:-1]) - n_pairs / 2)
    return _two_sided_p_value(max(0.0, deviation - 0.5) / sqrt(n_pairs / 4))


def serial_correlation_test(symbols: np.ndarray, radix: int) -> float:
    """Test the symbols for lag-1 autocorrelation."""
    centred = symbols - (radix - 1) / 2
    variance = (radix**2 - 1) / 12
    return _two_sided_p_value(
        float(centred[1:] @ centred[:-1]) / variance / sqrt(len(symbols) - 1)
    )


def randomness_p_value(token: str, alphabet: str) -> float:
    """Combine the tests' p-values with the Simes method, which allows for positive dependence.

    Uniformity is also tested by character class, which detects even short identifiers.
    """
    index_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = np.frombuffer(token.encode().translate(index_table), np.uint8).astype(
        np.int64
    )
    tests = (uniformity_test, runs_test, serial_correlation_test)
    p_values = [test(symbols, len(alphabet)) for test in tests]
    if (classes := _character_classes(alphabet)).any():
        p_values.append(_goodness_of_fit_p_value(symbols, classes))
    return min(p * len(p_values) / rank for rank, p in enumerate(sorted(p_values), 1))

"""The beta-binomial log-likelihood as a column expression; Spark has no log-gamma function."""

from math import prod

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shifting the argument by this much makes Stirling's series accurate to about 1e-11.
_SHIFT = 8


def _stirling_tail(z: Column) -> Column:
    return 1 / (12 * z) - z**-3 / 360 + z**-5 / 1260 - z**-7 / 1680


def _log_gamma_ratio(count: Column, shape: Column) -> Column:
    """Compute lgamma(count + shape) - lgamma(count + 1) without cancellation error at large counts."""
    upper = count + shape + _SHIFT
    lower = count + 1 + _SHIFT
    delta = shape - 1
    leading_term = (lower - 0.5) * F.log1p(delta / lower) + delta * (F.log(upper) - 1)
    shift_correction = F.log(
        prod((count + i + shape) / (count + i + 1) for i in range(_SHIFT))
    )
    return (
        leading_term + _stirling_tail(upper) - _stirling_tail(lower) - shift_correction
    )


def beta_binomial_log_pmf(
    successes: Column, trials: Column, alpha: Column, beta: Column
) -> Column:
    """Return the log-probability of ``successes`` in ``trials``, for ``alpha``, ``beta`` > 0."""

    def term(count: Column, shape: Column) -> Column:
        return _log_gamma_ratio(count, shape) - _log_gamma_ratio(F.lit(0), shape)

    return (
        term(successes, alpha)
        + term(trials - successes, beta)
        - term(trials, alpha + beta)
    )

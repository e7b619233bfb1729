"""Property-based tests of column expressions against Python reference implementations."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from math import floor, lgamma

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions import labels, money, periods, ratios, text
from orderloom.functions.likelihood import beta_binomial_log_pmf
from tests.support import row_batches, make_df, collect_rows, collect_row_strings


def decimals(precision, scale):
    """Generate decimals over the type's full range, plus small multiples of 5 for rounding ties."""
    full_range = st.integers(1 - 10**precision, 10**precision - 1)
    tie_candidates = st.integers(-999, 999).map(
        lambda n: n * 5 * 10 ** max(scale - 3, 0)
    )
    return (full_range | tie_candidates).map(lambda n: Decimal(f"{n}e-{scale}"))


def round_half_up(value, precision=18):
    """Round a fraction to two decimal places, ties away from zero. Return None on overflow."""
    hundredths = floor(abs(value) * 100 + Fraction(1, 2))
    if hundredths >= 10**precision:
        return None
    return Decimal(f"{hundredths if value >= 0 else -hundredths}e-2")


UNITS = st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)


@given(row_batches(UNITS, decimals(14, 4), decimals(7, 6), decimals(14, 4)))
@example([(2**63 - 1, Decimal("9999999999.9999"), Decimal(1), Decimal("0.005"))])
@example([(10**18, Decimal("1000.0001"), Decimal("0.999999"), Decimal(0))])
@example([(1, Decimal("4999.9999"), Decimal("0.999999"), Decimal("0.01"))])
def test_row_amounts_are_rounded_once(spark, rows):
    schema = (
        "units long, unit_price dec(14,4), discount dec(7,6), shipping_cost dec(14,4)"
    )
    amounts_df = make_df(spark, rows, schema).select(
        money.revenue(), money.net_revenue()
    )

    def compute_expected(units, price, discount, shipping):
        gross = units * Fraction(price) * (1 - Fraction(discount))
        return round_half_up(gross), round_half_up(gross - Fraction(shipping))

    assert collect_rows(amounts_df) == [compute_expected(*row) for row in rows]


@given(row_batches(decimals(28, 2), decimals(28, 2)))
@example([(Decimal("499999.96"), Decimal(10**10)), (Decimal(1), Decimal(0))])
def test_percentages_of_amounts_are_rounded_once(spark, rows):
    percentages_df = make_df(spark, rows, "part dec(28,2), whole dec(28,2)").select(
        ratios.percentage(F.col("part"), F.col("whole"))
    )
    expected = [
        round_half_up(100 * Fraction(a) / Fraction(b)) if b else None for a, b in rows
    ]
    assert [percentage for (percentage,) in collect_rows(percentages_df)] == expected


@given(row_batches(st.integers(0, 10**14), st.integers(1, 10**14)))
@example([(1, 19_999), (1, 20_000), (10**9 - 1, 19_999 * 10**9 + 1)])
def test_rates_of_counts_are_rounded_once(spark, rows):
    rates_df = make_df(spark, rows, "hits long, misses long").select(
        ratios.rate(F.col("hits"), F.col("hits") + F.col("misses"))
    )
    assert collect_rows(rates_df) == [
        (round_half_up(Fraction(100 * a, a + b)),) for a, b in rows
    ]


@given(row_batches(decimals(24, 2), decimals(5, 2)))
@example([(Decimal("37524.50"), Decimal(25)), (Decimal("-1235.50"), Decimal("6.40"))])
def test_labels_match_python_formatting(spark, rows):
    formatted_df = make_df(spark, rows, "amount dec(28,2), share dec(18,2)").select(
        labels.rupees("amount"), labels.percent("share")
    )
    assert collect_rows(formatted_df) == [
        (f"₹{amount:,.0f}", f"{float(share)}%") for amount, share in rows
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_and_division_by_zero_return_null_regardless_of_ansi_mode(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    schema = "units long, unit_price dec(14,4), discount dec(7,6)"
    overflow_df = make_df(spark, [(2**62, Decimal(10**9), Decimal(0))], schema)
    division_by_zero = ratios.rate(F.col("units"), F.lit(0))
    assert collect_rows(overflow_df.select(money.revenue(), division_by_zero)) == [
        (None, None)
    ]


def test_beta_binomial_likelihood(spark):
    def log_beta(a, b):
        return lgamma(a) + lgamma(b) - lgamma(a + b)

    def compute_expected(k, n, a, b):
        log_binomial_coeff = lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
        return log_binomial_coeff + log_beta(k + a, n - k + b) - log_beta(a, b)

    counts = [(0, 1), (1, 1), (3, 10), (900, 100_000)]
    rows = [
        (*count, *shape)
        for count in counts
        for shape in [(0.001, 0.999), (100.0, 924.0)]
    ]
    log_pmf_df = make_df(spark, rows, "k long, n long, a double, b double").select(
        beta_binomial_log_pmf(*map(F.col, "knab"))
    )
    assert [log_pmf for (log_pmf,) in collect_rows(log_pmf_df)] == pytest.approx(
        [compute_expected(*row) for row in rows]
    )


def test_period_functions_ignore_dst_gap(spark):
    timestamps_df = make_df(spark, [(datetime(2026, 3, 8, 2, 30),)], "at timestamp_ntz")
    ts_col = F.col("at")
    assert collect_row_strings(
        timestamps_df.select(
            periods.hour_start(ts_col), periods.epoch_seconds(ts_col) % 86_400
        )
    ) == ["2026-03-08 02:00:00,9000.000000"]


def test_key_normalization_only_trims_spaces_and_changes_ascii_case(spark):
    words_df = make_df(spark, [("  Été à\tAb\t ",)], "word string")
    keys_df = words_df.select(text.lower_key("word"), text.upper_key("word"))
    assert collect_rows(keys_df) == [("Été à\tab\t", "ÉTé à\tAB\t")]

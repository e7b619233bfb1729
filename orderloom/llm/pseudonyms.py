"""Format-preserving pseudonymization of PII in text, such as identifiers, dates and addresses.

Each validated value is replaced using a keyed permutation of its format. A card number becomes
another valid card number and a date another valid date. The mapping is deterministic across
documents and runs, and distinct values never collide. No lookup table is needed, so the whole job
is a single scan using built-in expressions, without a shuffle.

Anyone with the key can restore the original values. The key appears as a literal in the query plan,
so treat query plans and event logs as secrets too.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import interleave, let
from orderloom.llm.feistel import permute
from orderloom.llm.frames import unique_column_name
from orderloom.llm.personal_formats import PII_FORMATS, PiiFormat

# Every format requires one of these characters, and this check is much cheaper than a full match.
_PII_PREFILTER_PATTERN = "[0-9@]"
_PSEUDONYMS_TYPE = "array<struct<kind: string, value: string>>"


def _replace_value(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a candidate's ``kind`` and new ``value``, or null and its old value if invalid."""

    def match_format(index: int, fmt: PiiFormat) -> Column:
        return F.when(
            value.rlike(rf"\A(?:{fmt.pattern})\z"), F.when(fmt.is_valid(value), index)
        )

    def replace(format_index: Column) -> Column:
        def select_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *[
                    F.when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                ]
            )

        kind = select_by_format(lambda fmt: F.lit(fmt.kind))
        permuted = permute(
            select_by_format(lambda fmt: fmt.places(value)), key, kind, inverse=inverse
        )
        formatted = let(
            permuted,
            lambda new_digits: select_by_format(
                lambda fmt: fmt.write(value, new_digits)
            ),
        )
        new_value = F.when(format_index.isNotNull(), formatted).otherwise(value)
        return F.struct(kind.alias("kind"), new_value.alias("value"))

    return let(
        F.coalesce(
            *[match_format(*indexed_format) for indexed_format in enumerate(formats)]
        ),
        replace,
    )


def _replace_all(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Replace all valid matches and return a struct of the new ``text`` and its ``pseudonyms``."""
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)

    def build_result(new_text: Column, pseudonyms: Column) -> Column:
        return F.struct(
            new_text.alias("text"),
            pseudonyms.cast(_PSEUDONYMS_TYPE).alias("pseudonyms"),
        )

    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda value: _replace_value(value, key, formats, inverse),
    )
    result = let(
        replacements,
        lambda values: build_result(
            interleave(F.split(text, pattern), values["value"]),
            F.filter(values, lambda value: value["kind"].isNotNull()),
        ),
    )
    return F.when(text.rlike(_PII_PREFILTER_PATTERN), result).otherwise(
        build_result(text, F.array())
    )


def pseudonymize(
    docs: DataFrame,
    key: str,
    *,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Replace PII in each document's text and list the replacements in order in ``pseudonyms``.

    Supports email addresses (local part only), IBANs, payment cards, other 16-digit account
    numbers, social security numbers, phone numbers, IPv4 addresses and dates from 1900 to 2099.
    Pass a subset of ``PII_FORMATS`` to replace fewer kinds. Candidates that fail validation, such
    as 30 February, are unchanged. Text length is preserved. ``inverse`` restores the originals.

    Rows are processed independently, so ids, duplicates and ties have no effect. Null or empty text
    is returned unchanged with no pseudonyms. Text is never truncated, and empty input produces an
    empty result.
    """
    if not key or not formats:
        raise ValueError("Pseudonyms need a key and at least one format.")
    result_col = unique_column_name(docs, "replaced")
    return (
        docs.withColumn(
            result_col,
            _replace_all(F.col(text_col).cast("string"), key, formats, inverse),
        )
        .withColumns(
            {
                text_col: F.col(result_col)["text"],
                "pseudonyms": F.col(result_col)["pseudonyms"],
            }
        )
        .drop(result_col)
    )

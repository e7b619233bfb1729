"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters; equivalent to ``\s`` in Spark's regular expressions.
WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII strings."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def interleave(parts: Column, separators: Column) -> Column:
    """Concatenate ``parts[0] separators[0] parts[1] ...``, the inverse of a regex split."""
    joined = F.zip_with(parts, separators, lambda part, sep: F.concat_ws("", part, sep))
    return F.array_join(joined, "")

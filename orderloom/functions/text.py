"""Normalize manually entered text into match keys.

Only leading and trailing spaces and ASCII case are normalized, to avoid false matches between
words in other scripts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def lower_key(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters."""
    return lower_ascii(F.trim(text))


def upper_key(text: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)

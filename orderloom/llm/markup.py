"""Column expressions for extracting text and metadata from HTML pages and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unclosed comments and scripts run to the end, as in a browser, which also keeps matching linear.
_HIDDEN_CONTENT_PATTERN = r"<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY_PATTERN = r"<[a-z/!?][^<>]*+>|&#?\w{1,32};"
_ROOT_LANGUAGE_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""
_META_LANGUAGE_PATTERN = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """Replace HTML tags, entities, comments, scripts and styles with spaces."""
    return F.regexp_replace(
        html, f"(?is){_HIDDEN_CONTENT_PATTERN}|{_TAG_OR_ENTITY_PATTERN}", " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the root element's language tag, falling back to a meta element and then to null."""
    return F.coalesce(
        _extract_or_null(html, _ROOT_LANGUAGE_PATTERN),
        _extract_or_null(html, _META_LANGUAGE_PATTERN),
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return _extract_or_null(F.lower(url), _HOST_PATTERN)

"""Keyword matching.

Keywords match as substrings, including inside words, and are case-insensitive for ASCII only. The
wildcard ``%`` matches any number of characters and ``_`` matches exactly one, including line breaks.
Backslashes are treated literally, and an empty keyword matches any text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetbell.functions.columns import ColumnOrName, bind_once
from fleetbell.functions.text import ascii_lower, trim_whitespace


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether ``text`` matches any keyword in a static list, in one pass with a single compiled regex."""
    if isinstance(keywords, str) or not keywords:
        raise ValueError("keywords must be a list with at least one entry")
    return F.rlike(
        text,
        F.concat_ws("|", *(_keyword_to_regex(F.lit(keyword)) for keyword in keywords)),
    )


def normalize_keywords(keywords: Sequence[str]) -> list[str]:
    """Lowercase (ASCII only) and deduplicate keywords, producing the form used in reports."""
    return list(
        dict.fromkeys(keyword.encode().lower().decode() for keyword in keywords)
    )


def find_keywords(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the normalized keywords from a static list that match ``text``."""
    matches = (
        F.when(contains_any(text, [keyword]), keyword)
        for keyword in normalize_keywords(keywords)
    )
    return F.array_compact(F.array(*matches))


def contains_keyword(lower_text: ColumnOrName, lower_keyword: ColumnOrName) -> Column:
    """Check whether the text matches a per-row keyword. Both must already be normalized with ``ascii_lower``.

    Only keywords that still contain a wildcard after trimming outer ``%`` incur the cost of compiling a regex.
    """
    trimmed = F.btrim(lower_keyword, F.lit("%"))
    has_wildcard = F.contains(trimmed, F.lit("%")) | F.contains(trimmed, F.lit("_"))
    return F.when(
        has_wildcard, F.rlike(lower_text, _keyword_to_regex(trimmed))
    ).otherwise(F.contains(lower_text, trimmed))


def find_row_keywords(text: ColumnOrName, keywords: ColumnOrName) -> Column:
    """Filter a row's keywords, as returned by :func:`normalize_keyword_array`, to those that match its text."""
    return bind_once(
        ascii_lower(text),
        lambda lower_text: F.filter(
            keywords, lambda keyword: contains_keyword(lower_text, keyword)
        ),
    )


def normalize_keyword_array(keywords: ColumnOrName) -> Column:
    """Lowercase and deduplicate a keyword array, dropping nulls. Whitespace is not trimmed."""
    return F.array_distinct(F.transform(F.array_compact(keywords), ascii_lower))


def split_keywords(csv: str) -> list[str]:
    """Split a comma-separated search string into trimmed keywords."""
    return [keyword.strip(" \t\r\n") for keyword in csv.split(",")]


def build_keyword_patterns(csv: ColumnOrName) -> Column:
    """Split a comma-separated search column into distinct, trimmed, lowercase ``%keyword%`` patterns."""
    percent = F.lit("%")
    keywords = F.split(ascii_lower(csv), ",")
    return F.array_distinct(
        F.transform(
            keywords,
            lambda keyword: F.concat(percent, trim_whitespace(keyword), percent),
        )
    )


def _keyword_to_regex(keyword: Column) -> Column:
    """Convert a keyword to a regular expression.

    ``LIKE`` backtracks over every position of the segments between ``%`` wildcards, so user input such
    as 'a%b%c%d%z' can stall a task on a long text. Matching the leftmost occurrence of each segment
    in an atomic group prevents this and accepts the same texts in a single pass.
    """
    escaped = F.regexp_replace(keyword, r"[\p{Punct}&&[^%_]]", r"\\$0")
    base_pattern = F.replace(escaped, F.lit("_"), F.lit("."))
    atomic_pattern = F.concat(
        F.lit(r"\A(?>.*?"),
        F.replace(base_pattern, F.lit("%"), F.lit(")(?>.*?")),
        F.lit(")"),
    )
    pattern = F.when(F.contains(keyword, F.lit("%")), atomic_pattern).otherwise(
        base_pattern
    )
    return F.concat(F.lit("(?is)"), pattern)

"""String expressions. A character is always a Unicode code point."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    transform,
    translate,
    when,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def storage_key(title: Column | str) -> Column:
    """Build a title's key: replace spaces with ``_``, then keep only letters, numbers and ``_``."""
    return regexp_replace(translate(title, " ", "_"), r"[^\p{L}\p{N}_]", "")


def has_text(col_name: str) -> Column:
    """Return whether the column is non-null and non-empty. The result is never null."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def parse_strict_int(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 32-bit integer, or null if invalid.

    A plain cast would also accept surrounding whitespace and a plus sign.
    """
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes U+0020."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def character_ngrams(text: Column | str, size: int) -> Column:
    """Return all character n-grams of length ``size``, in order of occurrence."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)


def wildcard_to_regex(pattern: Column) -> Column:
    """Convert a wildcard pattern with ``%``, ``_`` and backslash escapes to a regex.

    Unlike ``LIKE``, a backslash may precede any character. Text between two ``%`` becomes an
    atomic group, so a keyword with many wildcards cannot cause catastrophic backtracking.
    """
    tokens = regexp_extract_all(pattern, lit(r"(?s)\\.|."), 0)
    regex_parts = transform(
        tokens,
        lambda token: when(token == "%", ")(?>.*?")
        .when(token == "_", ".")
        .otherwise(concat(lit(r"\Q"), right(token, lit(1)), lit(r"\E"))),
    )
    return concat(lit(r"(?s)\A(?>"), array_join(regex_parts, ""), lit(r"\z)"))


def wildcard_literals(pattern: Column) -> Column:
    """Extract the literal substrings of a wildcard pattern. Every match contains all of them."""
    literals = regexp_extract_all(pattern, lit(r"(?s)(?:\\.|[^%_\\])++"), 0)
    return transform(
        literals, lambda literal: regexp_replace(literal, r"(?s)\\(.)", "$1")
    )

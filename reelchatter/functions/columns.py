"""Helpers for building column expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    from_json,
    lit,
    try_divide,
)


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown. Use at most once per ``select``.

    Catalyst pushes a filter below a projection by inlining the projected expression everywhere
    the filter references it, which would parse the same page a dozen times. Filters on generator
    output are not pushed down, so the value is wrapped in a generator.
    """
    return explode(array(value))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal in a single call, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def isin_literals(col_name: str, values: Iterable[str | int]) -> Column:
    """Build an ``isin`` predicate in a single call. Strings are hex-encoded to avoid escaping."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value:d}"
        for value in values
    ]
    return expr(f"`{col_name}` IN ({', '.join(literals)})") if literals else lit(False)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))

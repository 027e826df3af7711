"""Expressions that several corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)


def text_or_empty() -> Column:
    """The ``text`` column, with null as the empty text."""
    return coalesce(col("text").cast("string"), lit(""))


def text_key() -> Column:
    """``text_key``: 128 bits of the text's SHA-256, which stand in for the text in shuffles."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32)).alias("text_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """All columns as the one struct ``row``, so that no working column can clash with them."""
    return struct("*").alias("row")


def unpack_row_with_text(boxed: DataFrame, text: Column) -> DataFrame:
    """The rows that ``boxed_row`` packed, with ``text`` as their text wherever it is not null.

    Where the text is replaced, a column ``n_chars`` is brought up to date too.
    """
    fields = boxed.schema["row"].dataType
    changed = col("row").withField("text", col("new_text"))
    if "n_chars" in fields.names:
        length = F.length("new_text").cast(fields["n_chars"].dataType)
        changed = changed.withField("n_chars", length)
    row = when(col("new_text").isNull(), col("row")).otherwise(changed)
    return boxed.select("row", text.alias("new_text")).select(inline(array(row)))

"""Parse rows from a MySQL-style text dump in parallel, without a database.

Dumps escape line breaks inside string literals, so a semicolon at the end of a line always ends a
statement. Spark can split even one huge file on that delimiter and parse each statement separately.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from reelchatter.functions.columns import pushdown_barrier
from reelchatter.operators.joins import lookup_join
from reelchatter.parallel import repartition_if_small

# All quantifiers are possessive, so a statement of any length is matched without backtracking.
_IDENTIFIER_PATTERN = r"`((?:[^`]++|``)*+)`"
_VALUE_PATTERN = r"(?s:'(?:[^'\\]++|\\.)*+'|-?[0-9][0-9.eE+-]*+|NULL)"
_ROW_PATTERN = rf"\({_VALUE_PATTERN}(?:, ?{_VALUE_PATTERN})*+\)"
_INSERT_PATTERN = rf"\AINSERT INTO {_IDENTIFIER_PATTERN} VALUES\s*+({_ROW_PATTERN}(?:,\s*+{_ROW_PATTERN})*+);?\s*+\z"
_CREATE_TABLE_PATTERN = (
    rf"\ACREATE TABLE (?:IF NOT EXISTS )?{_IDENTIFIER_PATTERN}\s*+\("
)
_COLUMN_PATTERN = rf"[(,]\s*+{_IDENTIFIER_PATTERN}\s++\w"
_LEADING_COMMENTS_PATTERN = r"\A\ufeff?+(?:\s++|--[^\n]*+)*+"
_IGNORED_STATEMENT_PATTERN = (
    r"\A(?:\z|/\*|(?:DROP|LOCK|UNLOCK|SET|USE|BEGIN|START|COMMIT|CREATE DATABASE)\b)"
)

# Maps the character after a backslash to the control character it represents.
ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``statement`` under ``path`` that may create a table or insert rows."""
    first_line = spark.read.text(path, lineSep="\n").first()
    delimiter = ";\r\n" if first_line and first_line.value.endswith("\r") else ";\n"
    statement = pushdown_barrier(
        regexp_replace("value", _LEADING_COMMENTS_PATTERN, "")
    ).alias("statement")
    statements = repartition_if_small(spark.read.text(path, lineSep=delimiter)).select(
        statement
    )
    return statements.where(~col("statement").rlike(_IGNORED_STATEMENT_PATTERN))


def parse_table_definitions(statements: DataFrame) -> DataFrame:
    """Return each ``table`` and its lowercase ``columns`` (null if its definitions conflict)."""
    columns = regexp_extract_all(lower("statement"), lit(_COLUMN_PATTERN), 1)
    return (
        statements.where(col("statement").rlike(_CREATE_TABLE_PATTERN))
        .groupBy(regexp_extract("statement", _CREATE_TABLE_PATTERN, 1).alias("table"))
        .agg(when(F.min(columns) == F.max(columns), F.min(columns)).alias("columns"))
    )


def parse_inserted_rows(
    statements: DataFrame, table_definitions: DataFrame
) -> DataFrame:
    """Return the ``table``, ``columns``, ``literals`` and raw ``text`` of each inserted row.

    An unparseable statement yields one row with the whole statement as ``text`` and no literals.
    ``table_definitions`` is the output of ``parse_table_definitions``, already written to storage.
    """
    rows = regexp_extract_all(
        regexp_extract("statement", _INSERT_PATTERN, 2), lit(_ROW_PATTERN), 0
    )
    table = regexp_extract(
        "statement", rf"\AINSERT INTO {_IDENTIFIER_PATTERN}", 1
    ).alias("table")
    exploded_rows = (
        statements.where(~col("statement").rlike(_CREATE_TABLE_PATTERN))
        .select("statement", table, pushdown_barrier(rows).alias("rows"))
        .withColumn("unreadable", when(size("rows") == 0, col("statement")))
        .select("table", "unreadable", explode_outer("rows").alias("row"))
    )
    return lookup_join(
        exploded_rows, table_definitions, ["table"], ["row"], "left"
    ).select(
        "table",
        "columns",
        coalesce("row", "unreadable").alias("text"),
        pushdown_barrier(regexp_extract_all("row", lit(_VALUE_PATTERN), 0)).alias(
            "literals"
        ),
    )


def get_raw_literal(column_name: str) -> Column:
    """Return a column's raw SQL literal from a ``parse_inserted_rows`` row, or null if absent."""
    return get("literals", array_position("columns", column_name).cast("int") - 1)


def cast_to_schema(schema: str) -> Column:
    """Cast a ``parse_inserted_rows`` row to a struct of strings and integers.

    Values that cannot be cast become null.
    """
    values = []
    for field in StructType.fromDDL(schema):
        literal = get_raw_literal(field.name)
        is_string = isinstance(field.dataType, StringType)
        value = _unquote(literal) if is_string else literal.try_cast(field.dataType)
        values.append(value.alias(field.name))
    return struct(*values)


def _unquote(literal: Column) -> Column:
    """Unquote and unescape a SQL string literal.

    Splits on escaped backslashes first so they are not mistaken for the start of another escape.
    """

    def unescape(part: Column) -> Column:
        for escape_char, control_char in ESCAPES.items():
            part = replace(part, lit(f"\\{escape_char}"), lit(control_char))
        return replace(part, lit("\\"), lit(""))

    unquoted = substring(literal, 2, length(literal) - 2)
    unescaped = array_join(transform(split(unquoted, r"\\\\"), unescape), "\\")
    return when(
        literal.startswith("'"),
        when(unquoted.contains("\\"), unescaped).otherwise(unquoted),
    )

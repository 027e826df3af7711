"""Bootstrap a store from the SQL dump of a database that has one comment table per title."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    size,
    when,
)
from pyspark.sql.types import StructType

from reelchatter import schemas
from reelchatter.operators.joins import broadcast_if_small
from reelchatter.operators.ordering import number_rows
from reelchatter.parallel import run_concurrently
from reelchatter.scratch import discarding_steps, materialize
from reelchatter.sources import catalog_store, comment_store, sql_dump
from reelchatter.sources.dataset import Dataset

REJECTED_STATEMENTS = "rejected_statements"
DUMP_ORIGINS = "dump_origins"


def restore_dump(
    spark: SparkSession, dump_path: str, catalog_table: str, store_path: str
) -> Dataset:
    """Restore a dump into a new store in one commit. Non-catalog table names are storage keys.

    Comment ids are preserved unless there are duplicates, in which case all are reassigned, by
    title and in their original order. ``DUMP_ORIGINS`` records each comment's ``source_id`` and
    ``raw_content`` for reconciliation against the dump. Invalid statements and rows go to
    ``REJECTED_STATEMENTS`` with a reject reason. Raises ``ValueError`` if the dump has no catalog.
    """
    store = Dataset(spark, store_path)
    statements = sql_dump.read_statements(spark, dump_path)
    with discarding_steps(spark), store.commit() as commit:
        table_defs = materialize(sql_dump.parse_table_definitions(statements))
        is_title = col("table") == catalog_table
        if table_defs.where(is_title).isEmpty():
            raise ValueError(f"{dump_path} creates no table {catalog_table}")
        rows = materialize(
            _validate_rows(
                sql_dump.parse_inserted_rows(statements, table_defs), is_title
            )
        )
        valid = rows.where(isnull("reject_reason"))
        comments = _reassign_ids(
            valid.where(~is_title).select(col("table").alias("title_key"), "comment.*")
        )
        rejected = rows.dropna(subset="reject_reason").select(
            "table", "text", "reject_reason"
        )
        lineage = comments.select("id", "source_id", _raw_content())
        run_concurrently(
            spark,
            lambda: comment_store.import_comments(commit, comments),
            lambda: catalog_store.import_catalog(
                commit, valid.where(is_title).select("title.*")
            ),
            lambda: commit.append(DUMP_ORIGINS, lineage),
            lambda: commit.append(REJECTED_STATEMENTS, rejected),
        )
    return store


def read_with_raw_content(store: Dataset) -> DataFrame:
    """Read the comments of a newly restored store with their ``raw_content`` from the dump.

    Only literals containing a backslash need a join; the rest are rebuilt by quoting the content.
    """
    lineage = store.read(DUMP_ORIGINS).select(
        "id", _escaped_literal(col("raw_content"))
    )
    escaped = materialize(lineage.dropna())
    comments = comment_store.read_comments(store)
    joined = comments.join(broadcast_if_small(escaped), "id", "left")
    return joined.select(*schemas.COMMENT_COLUMNS, _raw_content())


def _escaped_literal(literal: Column) -> Column:
    return when(literal.contains("\\"), literal).alias("escaped")


def _raw_content() -> Column:
    return coalesce("escaped", concat(lit("'"), "content", lit("'"))).alias(
        "raw_content"
    )


def _validate_rows(df: DataFrame, is_title: Column) -> DataFrame:
    """Cast each row to a ``title`` or ``comment`` and validate it. Keep ``text`` only if rejected."""
    escaped = _escaped_literal(sql_dump.get_raw_literal("content"))
    comment = sql_dump.cast_to_schema(schemas.TITLE_COMMENTS).withField(
        "escaped", escaped
    )
    title = sql_dump.cast_to_schema(schemas.CATALOG)
    reason = when(is_title, _reject_reason("title", schemas.CATALOG)).otherwise(
        _reject_reason("comment", schemas.TITLE_COMMENTS)
    )
    return (
        df.withColumns(
            {"title": when(is_title, title), "comment": when(~is_title, comment)}
        )
        .withColumn("reject_reason", reason)
        .withColumn("text", when(isnotnull("reject_reason"), col("text")))
        .drop("columns", "literals")
    )


def _reject_reason(struct_column: str, schema: str) -> Column:
    fields = StructType.fromDDL(schema).names
    has_null = array_max(array(*(isnull(f"{struct_column}.{name}") for name in fields)))
    return (
        when(isnull("literals"), "unreadable_statement")
        .when(isnull("columns"), "undeclared_table")
        .when(size(array_except(lit(fields), "columns")) > 0, "missing_columns")
        .when(size("literals") != size("columns"), "wrong_value_count")
        .when(has_null, "bad_value")
    )


def _has_duplicate_ids(comments: DataFrame) -> bool:
    """Check for duplicate ids. Ids are mostly dense, so shuffle one bitmap per bucket of 64."""
    bitmap = bit_or(expr("shiftleft(1L, int(id & 63))"))
    buckets = comments.groupBy(shiftright("id", 6))
    duplicate_flags = buckets.agg((count("*") > bit_count(bitmap)).alias("repeats"))
    return not duplicate_flags.where("repeats").isEmpty()


def _reassign_ids(comments: DataFrame) -> DataFrame:
    comments = comments.withColumn("source_id", col("id"))
    if not _has_duplicate_ids(comments):
        return comments
    sort_columns = [
        "title_key",
        "source_id",
        "episode",
        "create_time",
        "time_offset",
        "content",
    ]
    return number_rows(comments.drop("id"), sort_columns, "id").rows

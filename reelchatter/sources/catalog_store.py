"""The catalog table of a dataset: one row per exact title, with last-write-wins upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from reelchatter import schemas
from reelchatter.operators.ordering import number_rows
from reelchatter.schemas import CATALOG_COLUMNS, CATALOG_FIELDS
from reelchatter.sources.dataset import Commit, Dataset

TABLE = "catalog"

# Feeds and crawls have independent sequences, so every row stores a high-water mark for each.
LAST_APPLIED_COLUMNS = {"ingest_seq": "last_seq", "page_id": "last_page_id"}

_SCHEMA = f"{schemas.CATALOG}, last_seq bigint, last_page_id bigint"


def read_catalog(store: Dataset) -> DataFrame:
    """Read the catalog, returning an empty DataFrame if it does not exist yet."""
    return store.read(TABLE, _SCHEMA)


def import_catalog(commit: Commit, catalog: DataFrame) -> int:
    """Initialize the table from rows that already have ids and return the row count."""
    if TABLE in commit.parts:
        raise ValueError(f"{commit.dataset.root} has a catalog already")
    null_columns = {
        name: lit(None).cast("bigint") for name in LAST_APPLIED_COLUMNS.values()
    }
    return commit.replace(
        TABLE, catalog.select(*CATALOG_COLUMNS).withColumns(null_columns)
    )


def upsert_catalog(commit: Commit, updates: DataFrame, sequence_col: str) -> int:
    """Upsert valid rows by title, once per commit, and return the number of titles written.

    The row with the highest ``sequence_col`` (a key of ``LAST_APPLIED_COLUMNS``) overwrites all
    fields if it is above the title's high-water mark, so replayed and late rows are ignored.
    Existing titles keep their ids; new titles get the next ids in order of first appearance.
    """
    if commit.parts.get(TABLE) != commit.dataset.parts.get(TABLE):
        raise ValueError("a commit can merge only one batch of titles")
    last_applied_col = LAST_APPLIED_COLUMNS[sequence_col]
    stored = read_catalog(commit.dataset)
    changes = (
        updates.groupBy("title")
        .agg(
            F.max(struct(col(sequence_col).alias("latest"), *CATALOG_FIELDS)).alias(
                "winner"
            ),
            F.min(sequence_col).alias("first_seen"),
        )
        .join(stored.drop(*CATALOG_FIELDS), "title", "left")
        .where(
            isnull(last_applied_col) | (col("winner.latest") > col(last_applied_col))
        )
    )
    # New titles have a null id, so they sort first and get consecutive ids from max_id + 1.
    max_id = stored.agg(F.max("id")).first()[0] or 0
    numbered = number_rows(
        changes, ["id", "first_seen", "title"], "next_id", first=max_id + 1
    )
    if numbered.size or TABLE not in commit.parts:
        upserts = (
            numbered.rows.select("*", "winner.*")
            .withColumns(
                {"id": coalesce("id", "next_id"), last_applied_col: col("latest")}
            )
            .select(*stored.columns)
        )
        commit.replace(
            TABLE, upserts.unionByName(stored.join(upserts, "title", "anti"))
        )
    return numbered.size


def diff_catalogs(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new catalog with an ``action`` per title: inserted, updated or unchanged."""
    fields = struct(*CATALOG_FIELDS)
    action = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") != fields, "updated")
        .otherwise("unchanged")
    )
    return new_df.join(
        old_df.select("title", fields.alias("earlier")), "title", "left"
    ).select(*CATALOG_COLUMNS, action.alias("action"))

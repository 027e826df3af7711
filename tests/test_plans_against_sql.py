"""Every plan with a SQL equivalent returns the same rows as DuckDB."""

from importlib import import_module
from pathlib import Path

import duckdb
import pytest

from reelchatter import schemas
from reelchatter.cli import get_plans
from reelchatter.sources.tables import table_path
from tests.support import assert_matches_sql

PLANS = get_plans()
SQL_EQUIVALENTS = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(import_module(f"{plan.__module__}_sql"), name.upper(), None))
}


@pytest.mark.parametrize("name", SQL_EQUIVALENTS)
def test_plan_matches_sql(spark, data_dir, duck, name):
    assert_matches_sql(PLANS[name](spark, data_dir), duck, SQL_EQUIVALENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "catalog_upsert",
        "category_rollup",
        "load_comment_feed",
        "recrawl_copy_audit",
        "segment_flatten",
        "title_dashboard",
    ],
)
def test_plan_matches_sql_with_nulls_and_duplicates(spark, data_dir, name):
    edge_case_dir = Path(data_dir).with_name("odd")
    if not edge_case_dir.exists():
        pytest.skip("the samples have no folder of odd tables")
    with duckdb.connect() as conn:
        for table in schemas.TABLES:
            conn.read_parquet(table_path(edge_case_dir, table)).create_view(table)
        assert_matches_sql(
            PLANS[name](spark, str(edge_case_dir)), conn, SQL_EQUIVALENTS[name]
        )


@pytest.mark.parametrize(
    "name",
    [
        "assign_row_ids",
        "episode_keywords",
        "ingest_crawls",
        "segments_until_empty",
        "title_dashboard",
    ],
)
def test_large_input_code_paths_match_sql(spark, data_dir, duck, as_if_large, name):
    assert_matches_sql(PLANS[name](spark, data_dir), duck, SQL_EQUIVALENTS[name])

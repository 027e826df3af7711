"""Tests for word ranking on small and large graphs."""

from reelchatter.operators.word_graph import compute_word_rank
from tests.support import assert_rows, count_spark_jobs, collect_rows, table

EDGE_SCHEMA = "title_key string, word string, other string, weight bigint"
EDGES = [
    ("t", "aa", "bb", 3),
    ("t", "aa", "cc", 1),
    ("t", "cc", "dd", 2),
    ("u", "aa", "cc", 5),
]


def test_small_graph_job_count_is_independent_of_iterations(spark):
    edges_df = table(spark, EDGE_SCHEMA, EDGES)
    assert count_spark_jobs(
        spark, lambda: compute_word_rank(edges_df)
    ) == count_spark_jobs(spark, lambda: compute_word_rank(edges_df, 1))


def test_distributed_scores_match_single_task_scores(spark):
    edges_df = table(spark, EDGE_SCHEMA, EDGES)
    assert_rows(
        compute_word_rank(edges_df, 3, max_task_edges=2),
        collect_rows(compute_word_rank(edges_df, 3)),
    )

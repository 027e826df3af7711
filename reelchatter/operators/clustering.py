"""Cluster episodes by the distribution of their comments over playback time."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from reelchatter.operators.splits import SEED
from reelchatter.operators.timeline import HISTOGRAM_BINS, histogram_bin
from reelchatter.schemas import EPISODE_KEY_COLUMNS
from reelchatter.scratch import materialize


class Clusters(NamedTuple):
    """Cluster assignments and centroids.

    ``episodes`` has each episode's ``cluster`` and ``distance`` to its centroid. ``means`` has each
    cluster's centroid as ``mean_shape``.
    """

    episodes: DataFrame
    means: DataFrame


def playback_shapes(comments: DataFrame, min_comments: int = 20) -> DataFrame:
    """Compute each episode's playback histogram as ``shape``, normalized to sum to 1.

    Episodes with fewer than ``min_comments`` binned comments are dropped.
    """
    counts = (
        comments.groupBy(*EPISODE_KEY_COLUMNS, histogram_bin().alias("minute"))
        .count()
        .dropna(subset="minute")
    )
    histogram = transform(
        sequence(lit(0), lit(HISTOGRAM_BINS - 1)),
        lambda minute: zeroifnull(try_element_at("bins", minute))
        / col("comment_count"),
    )
    return (
        counts.groupBy(*EPISODE_KEY_COLUMNS)
        .agg(
            F.sum("count").alias("comment_count"),
            map_from_entries(collect_list(struct("minute", "count"))).alias("bins"),
        )
        .where(col("comment_count") >= min_comments)
        .select(*EPISODE_KEY_COLUMNS, "comment_count", histogram.alias("shape"))
    )


def cluster_shapes(
    histograms: DataFrame, k: int = 5, max_iterations: int = 50
) -> Clusters:
    """Run k-means on the output of ``playback_shapes``.

    Fewer than ``k`` clusters are returned only if there are too few distinct histograms.
    """
    histograms = materialize(histograms)
    if histograms.isEmpty():
        assignments = histograms.withColumn("cluster", lit(0))
    else:
        features = histograms.withColumn("features", array_to_vector("shape"))
        # The default solver is block-based and fails when there are fewer than k histograms.
        k_means = KMeans(
            k=k,
            seed=SEED,
            maxIter=max_iterations,
            solver="row",
            predictionCol="cluster",
        )
        assignments = k_means.fit(features).transform(features)
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("episode_count"),
        array(*(avg(col("shape")[i]) for i in range(HISTOGRAM_BINS))).alias(
            "mean_shape"
        ),
    )
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k centroids.
    episodes = assignments.join(broadcast(centroids), "cluster").select(
        *EPISODE_KEY_COLUMNS, "comment_count", "cluster", distance.alias("distance")
    )
    return Clusters(episodes, centroids)

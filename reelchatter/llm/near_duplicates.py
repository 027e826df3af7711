"""Near-duplicate document clustering with SuperMinHash, LSH banding, verification and union-find.

Identical texts collapse into one *node*. Nodes whose signatures match in a band share an LSH
*bucket*, and any two of them are a candidate pair. Pairs are never enumerated. Instead, the full
shingle sets are partitioned into *cells* of bounded size, where union-find compares only nodes that
are not yet in the same component:

1. Each node is assigned to a cell of its *home*, the smallest node it shares a bucket with. This
   resolves nearly all buckets and shuffles each set once. A skewed home is split into many cells,
   and the resulting components are compared again, using one representative each, for as long as
   that reduces the skew.
2. Some buckets still span several components, mostly texts that only quote the same passage. A node
   is pruned if its component shares too few shingles with all others to meet the threshold.
3. For the remaining nodes, cells with nodes outside a bucket's largest component are paired with
   the bucket's other cells. No link within a bucket is missed, regardless of bucket size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from reelchatter.llm import superminhash
from reelchatter.llm.arrays import SLICE_BYTES, Ragged, map_text_batches, release_memory
from reelchatter.llm.columns import pack_row, text_key
from reelchatter.operators.components import connected_components
from reelchatter.operators.joins import broadcast_if_small, lookup_join, skew_join
from reelchatter.operators.ordering import number_rows
from reelchatter.scratch import materialize, materialize_with_cleanup

# Limits memory use: each shingle in a slice stores its own permutation of the signature slots.
_SIGNATURE_SLICE_BYTES = 3 * 2**19
# Per-node overhead added to its shingle count when sizing cells. Also bounds the nodes per cell.
_NODE_WEIGHT = 256
_CELL_COUNT_THRESHOLD = 4


@dataclass(frozen=True)
class Options:
    """Similarity threshold and sizing parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``percent``. With 32 bands of 4 values, LSH misses about five in a million pairs at
    exactly 75% similarity. A cell holds about ``cell_shingles`` shingles.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 4
    cell_shingles: int = 2**20

    def __post_init__(self):
        if self.percent > 100 or min(vars(self).values()) < 1:
            raise ValueError(
                f"all options must be positive, and percent at most 100: {self}"
            )


def find_duplicate_groups(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and a row is kept if that
    equals its ``doc_id``. Null or blank texts have no shingles and are never linked. A text shorter
    than the shingle size forms a single shingle. Rows with duplicate ids are evaluated separately
    by text. A row with a null id is kept only if all ids in its component are null. Empty input
    returns no rows, and other columns are ignored.
    """
    return _compute_group_assignments(docs, options).drop("text_key")


def drop_near_duplicates(docs: DataFrame, options: Options = Options()) -> DataFrame:
    """Return the rows kept by ``find_duplicate_groups``, deduplicated by id and text.

    Empty input returns no rows, and other columns pass through.
    """
    row_counts = (
        _compute_group_assignments(docs, options)
        .groupBy(_document_join_key(col("text_key")), "kept")
        .count()
    )
    duplicate_keys = materialize(row_counts.where("NOT kept OR count > 1"))
    packed_docs = docs.select(pack_row(), _document_join_key(text_key()))
    result = packed_docs.join(broadcast_if_small(duplicate_keys), "identity", "anti")
    kept_keys = duplicate_keys.where("kept")
    if not kept_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(to_json("row"))
        )
        duplicates = packed_docs.join(broadcast_if_small(kept_keys), "identity", "semi")
        result = result.unionByName(
            duplicates.withColumn("place", row_number).where("place = 1").drop("place")
        )
    return result.select("row.*")


def _document_join_key(key: Column) -> Column:
    """Combine ``doc_id`` and the text key into a struct join key, so null ids compare equal."""
    return struct("doc_id", key).alias("identity")


def _compute_group_assignments(docs: DataFrame, options: Options) -> DataFrame:
    def compute() -> DataFrame:
        signatures = materialize(_compute_signatures(docs, options))
        distinct_texts = (
            signatures.where("size > 0")
            .groupBy("text_key")
            .agg(F.min("doc_id").alias("doc_id"), *_any_value_aggs("size", "buckets"))
        )
        nodes = number_rows(distinct_texts, ["size", "text_key"], "node").rows
        node_roots = materialize(
            _with_roots(
                nodes.drop("buckets"), _link_similar_nodes(docs, nodes, options)
            )
        )
        min_ids = materialize(
            node_roots.groupBy("root").agg(F.min("doc_id").alias("first_id"))
        )
        assignments = lookup_join(node_roots, min_ids, ["root"], ["node"]).select(
            "text_key", "first_id"
        )
        component_id = coalesce("first_id", "doc_id")
        return lookup_join(
            signatures.drop("buckets"), assignments, ["text_key"], ["doc_id"], "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
            "text_key",
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def _any_value_aggs(*columns: str) -> list[Column]:
    return [any_value(column).alias(column) for column in columns]


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _compute_signatures(docs: DataFrame, options: Options) -> DataFrame:
    """Compute each row's ``text_key``, shingle set ``size`` and LSH ``buckets``."""

    def hash_batch(texts: pa.Array) -> list:
        shingle_sets = superminhash.compute_shingle_sets(texts, options.shingle_words)
        signatures = superminhash.compute_signatures(
            shingle_sets, options.bands * options.band_values
        )
        band_keys = superminhash.compute_band_keys(signatures, options.bands)
        return [
            shingle_sets.sizes,
            Ragged.of_sizes(
                band_keys.ravel(), [options.bands] * len(band_keys)
            ).to_lists(),
        ]

    keyed_docs = docs.select("doc_id", text_key(), "text")
    return map_text_batches(
        keyed_docs,
        hash_batch,
        "size bigint, buckets array<bigint>",
        _SIGNATURE_SLICE_BYTES,
    )


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, options: Options
) -> DataFrame:
    """Recompute ``shingles`` from the source text for the given nodes only."""

    def shingle_batch(texts: pa.Array) -> list:
        shingle_sets = superminhash.compute_shingle_sets(texts, options.shingle_words)
        return [
            Ragged(shingle_sets.values.view(np.int64), shingle_sets.bounds).to_lists()
        ]

    node_keys = materialize(nodes.select("node", _document_join_key(col("text_key"))))
    node_texts = docs.select("text", _document_join_key(text_key())).join(
        broadcast_if_small(node_keys), "identity"
    )
    distinct_texts = node_texts.select("node", "text").dropDuplicates(["node"])
    return materialize(
        map_text_batches(distinct_texts, shingle_batch, "shingles array<bigint>")
    )


def _link_similar_nodes(
    docs: DataFrame, nodes: DataFrame, options: Options
) -> DataFrame:
    """Return ``node`` and ``root`` for every node except the smallest in each component."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    members = _filter_buckets(node_buckets, _has_multiple_values("node"))
    cells, max_cells = _assign_cells(members, options)
    shingle_sets = _compute_shingle_sets(
        docs, nodes.join(broadcast_if_small(cells), "node", "semi"), options
    )

    links = _verify_candidates(_with_home_nodes(cells), shingle_sets, None, options)
    members = members.join(broadcast_if_small(cells.select("node", "cell")), "node")
    members = _filter_buckets(
        _with_roots(members, links),
        _has_multiple_values("root") & _has_multiple_values("cell"),
    )
    prev_max_cells = 2 * max_cells
    while (
        _CELL_COUNT_THRESHOLD < max_cells <= prev_max_cells / 2
        and not members.isEmpty()
    ):
        min_aggs = [F.min(column).alias(column) for column in ("node", "size")]
        representatives = materialize(members.groupBy("bucket", "root").agg(*min_aggs))
        prev_max_cells, (cells, max_cells) = max_cells, _assign_cells(
            representatives, options
        )
        links = _verify_candidates(
            _with_home_nodes(cells), shingle_sets, links, options
        )
        members = _filter_buckets(
            _with_roots(members, links), _has_multiple_values("root")
        )

    candidates = (
        members
        if members.isEmpty()
        else _prune_candidates(members, shingle_sets, options)
    )
    if candidates.isEmpty():
        return links
    return _verify_candidates(
        _build_cell_pairs(candidates, options), shingle_sets, links, options
    )


def _filter_buckets(members: DataFrame, condition: Column) -> DataFrame:
    """Keep the members of buckets that satisfy the aggregate ``condition``."""
    matching_buckets = (
        members.groupBy("bucket")
        .agg(condition.alias("holds"))
        .where("holds")
        .select("bucket")
    )
    return materialize(
        lookup_join(
            members, materialize(matching_buckets), ["bucket"], ["node"], "semi"
        )
    )


def _with_roots(df: DataFrame, links: DataFrame | None) -> DataFrame:
    """Set ``root`` to the smallest node in each node's component."""
    if links is None:
        return df.withColumn("root", col("node"))
    joined = df.drop("root").join(broadcast_if_small(links), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _assign_cells(
    members: DataFrame, options: Options, hops: int = 1
) -> tuple[DataFrame, int]:
    """Return each node's ``home`` and ``cell``, and the maximum number of cells per home.

    The home is the smallest node within ``hops`` buckets. More hops produce fewer, fuller cells.
    """
    home_candidates = members.withColumn("home", col("node"))
    for _ in range(hops):
        bucket_homes = materialize(
            home_candidates.groupBy("bucket").agg(F.min("home").alias("home"))
        )
        homes = materialize(
            lookup_join(members, bucket_homes, ["bucket"], ["node"])
            .groupBy("node", "size")
            .agg(F.min("home").alias("home"))
        )
        home_candidates = members.join(broadcast_if_small(homes.drop("size")), "node")
    cell_count = ceil(F.sum(col("size") + _NODE_WEIGHT) / options.cell_shingles)
    skewed_homes = materialize(
        homes.groupBy("home").agg(cell_count.alias("cells")).where("cells > 1")
    )
    salt = pmod(xxhash64("node"), coalesce("cells", lit(1)))
    cells = lookup_join(homes, skewed_homes, ["home"], ["node"], "left").select(
        "node", "home", xxhash64("home", salt).alias("cell")
    )
    return cells, skewed_homes.agg(F.max("cells")).first()[0] or 1


def _with_home_nodes(cells: DataFrame) -> DataFrame:
    """Add the home node to each of its cells, so components can merge across those cells."""
    return cells.select("cell", explode(array("node", "home")).alias("node")).distinct()


def _verify_candidates(
    cell_nodes: DataFrame,
    shingle_sets: DataFrame,
    links: DataFrame | None,
    options: Options,
) -> DataFrame:
    """Extend ``links`` by comparing the full shingle sets of the nodes in each ``cell``."""

    def merge_components(cell: pa.Table) -> pa.Table:
        shingle_lists = cell["shingles"].combine_chunks()
        roots = cell["root"].to_numpy()
        shingles = Ragged.of_sizes(
            shingle_lists.flatten().to_numpy(), shingle_lists.value_lengths().to_numpy()
        )
        new_roots = superminhash.union_similar_sets(shingles, roots, options.percent)
        if cell.nbytes > SLICE_BYTES:
            release_memory()
        return pa.table(
            {"node": roots[new_roots != roots], "root": new_roots[new_roots != roots]}
        )

    cell_shingles = shingle_sets.join(
        broadcast_if_small(materialize(_with_roots(cell_nodes, links))), "node"
    )
    new_links = (
        cell_shingles.drop("node")
        .groupBy("cell")
        .applyInArrow(merge_components, "node bigint, root bigint")
    )
    return connected_components(
        new_links if links is None else new_links.unionByName(links)
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, options: Options
) -> DataFrame:
    """Keep the members that could still link to another component in their bucket.

    A node's overlap with another component is at most the number of shingles its own component
    shares with all others. This gives ``reach``, an upper bound on the size of any set it can
    match. ``outside`` flags members that are not in their bucket's largest component.
    """
    node_roots = materialize(members.select("node", "root").distinct())
    component_shingles = (
        shingle_sets.join(broadcast_if_small(node_roots), "node")
        .select("root", explode("shingles").alias("shingle"))
        .distinct()
    )
    # Count shared shingles as total minus exclusive, to avoid a skewed join on frequent shingles.
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.min("root").alias("root"), count("*").alias("n")
    )
    shared_counts = materialize(
        component_shingles.groupBy("root")
        .agg(count("shingle").alias("n"))
        .unionByName(shingle_counts.where("n = 1").select("root", lit(-1).alias("n")))
        .groupBy("root")
        .agg(F.sum("n").alias("shared"))
    )
    max_overlap = least("size", "shared")
    percent = options.percent
    max_match_size = floor(max_overlap * (100 + percent) / percent) - col("size")
    candidates = materialize(
        lookup_join(members, shared_counts, ["root"], ["node"])
        .where(100 * max_overlap >= percent * col("size"))
        .select("bucket", "node", "root", "size", max_match_size.alias("reach"))
    )
    unresolved_buckets = materialize(
        candidates.groupBy("bucket", "root")
        .agg(
            count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("n", "root")).alias("largest"),
            count("*").alias("n"),
            *_overlap_bound_aggs(),
        )
        .where("n > 1")
    )
    is_outside_largest = (col("root") != col("largest.root")).alias("outside")
    return materialize(
        lookup_join(candidates, unresolved_buckets, ["bucket"], ["node"])
        .where(_can_meet_threshold())
        .select("bucket", "node", "size", "reach", is_outside_largest)
    )


def _overlap_bound_aggs() -> list[Column]:
    return [F.min("size").alias("least_size"), F.max("reach").alias("most_reach")]


def _can_meet_threshold() -> Column:
    """Check whether ``size`` and ``reach`` allow a match, given the ``_overlap_bound_aggs``."""
    return (col("reach") >= col("least_size")) & (col("size") <= col("most_reach"))


def _build_cell_pairs(candidates: DataFrame, options: Options) -> DataFrame:
    """Assign nodes to cell pairs that cover each ``outside`` node's possible matches in its bucket.

    Each pair of cells is emitted once, even if several buckets require it.
    """
    cells, _ = _assign_cells(candidates, options, hops=2)
    assigned = materialize(candidates.join(broadcast_if_small(cells), "node"))
    cell_bounds = assigned.groupBy("bucket", "cell").agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    outside_cells = assigned.where("outside").groupBy(
        "bucket", col("cell").alias("guest")
    )
    pair_id = xxhash64(least("cell", "guest"), greatest("cell", "guest")).alias(
        "meeting"
    )
    cell_pairs = (
        skew_join(
            cell_bounds, outside_cells.agg(*_overlap_bound_aggs()), ["bucket"], ["cell"]
        )
        .where(_can_meet_threshold())
        .select(pair_id, explode(array("cell", "guest")).alias("cell"))
        .distinct()
    )
    pair_nodes = skew_join(materialize(cell_pairs), cells, ["cell"], ["meeting"])
    return pair_nodes.select(col("meeting").alias("cell"), "node").distinct()

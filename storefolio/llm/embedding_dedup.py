"""Near-duplicate detection for embeddings using a robust-pruned flat graph.

1. Identical vectors are deduplicated into one point, and each label's points are partitioned into overlapping shards.
2. Each shard builds a robust-pruned graph, and each point's adjacency lists are merged across shards.
3. Each point queries that graph in every shard it is assigned to, using greedy search from the shard's medoid.
4. Candidates are verified in double precision and reduced within the task to counts and a spanning forest. Cores
   (clusters of nearly identical points) are excluded from the graph: their internal links follow from the triangle
   inequality, and their links to other cores and points are computed exactly.
5. Recall is estimated by comparing a sample with all points by brute force. If it is too low, the search is retried
   with a wider margin and beam, and finally falls back to an all-pairs comparison.
"""

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.llm.batches import Ragged, lengths_to_offsets
from storefolio.llm.components import connected_components, union_labels
from storefolio.llm.exact_links import (
    LINKS_SCHEMA,
    ROWS_PER_BATCH,
    find_all_links,
    find_core_links,
    count_exact_links,
)
from storefolio.llm.flat_graph import FlatGraph, paired_dot_products, robust_prune
from storefolio.llm.vector_shards import (
    HOME,
    VISITOR,
    ShardingConfig,
    as_matrix,
    assign_shards,
    normalize_rows,
)
from storefolio.operators.joins import skew_safe_lookup
from storefolio.sources.tables import materialize

LOG = logging.getLogger(__name__)

# The search traverses nodes up to this multiple of the link distance, so it can route around gaps in the graph.
RADIUS_FACTOR = 1.2
AUDIT_SAMPLE_MODULUS = 100


@dataclass(frozen=True)
class GraphSearchConfig:
    """Parameters for building and searching the graph.

    ``margin`` is a multiple of the maximum distance between linked vectors. The recall audit samples 1% of the points
    plus ``audit_size`` more, preferring points outside the cores. The search is widened until recall reaches
    ``least_recall``, both overall and outside the cores, or it has run ``attempts`` times. If recall is then below
    ``exact_below``, it falls back to an all-pairs comparison.
    """

    shard_size: int = 2048
    degree: int = 20
    alpha: float = 1.2
    beam: int = 16
    margin: float = 1.0
    audit_size: int = 2000
    least_recall: float = 0.95
    attempts: int = 3
    exact_below: float = 0.9

    def __post_init__(self):
        if (
            self.shard_size < 8
            or min(self.degree, self.beam, self.attempts, self.alpha) < 1
        ):
            raise ValueError(
                "shard_size must be at least 8, and degree, alpha, beam and attempts at least 1"
            )


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Link vectors that share a ``label`` and have a cosine similarity of at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component),
    ``kept`` (whether it is that id) and the search's ``audited_recall``, which is null if no sampled point has a link.
    There are no false positives, but a few links may be missed.

    A vector has no links if it or its label is null, if it is empty or zero, or if it contains a null or non-finite
    value. Vectors of different dimensions never link. Rows with a null id are dropped, and duplicate ids are resolved
    by keeping the first row ordered by label and vector. Other columns are not read.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    deduplicated = materialize(_deduplicate_by_id(embeddings))
    point_keys = ["cell", "vector"]
    points = materialize(
        deduplicated.dropna()
        .groupBy(point_keys)
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    for _ in range(search.attempts):
        sharded = materialize(
            assign_shards(
                points, ShardingConfig(search.shard_size, threshold, search.margin)
            )
        )
        cores = materialize(_assign_cores(sharded))
        links = _find_links(
            sharded.join(cores, "id", "anti").drop("core"), threshold, search
        )
        if not cores.isEmpty():
            links = links.union(
                find_core_links(
                    materialize(points.join(cores, "id", "left")), threshold
                )
            )
        links = materialize(links)
        ground_truth = materialize(
            _sample_ground_truth(points, cores, threshold, search.audit_size)
        )
        recall, worst_recall = _estimate_recall(ground_truth, links)
        if worst_recall is None or worst_recall >= search.least_recall:
            break
        LOG.warning(
            "Only %.3f of the audited links were found with %s", worst_recall, search
        )
        search = replace(search, beam=2 * search.beam, margin=2 * search.margin)
    else:
        if worst_recall < search.exact_below:
            links = materialize(find_all_links(points, threshold))
            recall, _ = _estimate_recall(ground_truth, links)

    components = connected_components(links.select("id", "linked")).withColumnRenamed(
        "node", "id"
    )
    enriched_points = points.join(_sum_link_counts(links), "id", "left").join(
        components, "id", "left"
    )
    component = F.coalesce("component", "id", "vec_id")
    return skew_safe_lookup(deduplicated, enriched_points, point_keys).select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` and ``cell`` (hash of label and dimension) per ``vec_id``, both null if it cannot link."""
    min_row = F.min(F.struct("label", F.col("embedding").alias("vector"))).alias(
        "least"
    )
    deduplicated = (
        embeddings.groupBy(F.col("vec_id").cast("bigint"))
        .agg(min_row)
        .toDF("vec_id", "least")
        .dropna(subset="vec_id")
    )
    vector = F.col("least.vector")
    label = F.col("least.label")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    cell = F.xxhash64(label, F.size(vector))
    return deduplicated.select(
        "vec_id",
        F.when(is_valid, vector).alias("vector"),
        F.when(is_valid, cell).alias("cell"),
    )


def _assign_cores(sharded: DataFrame) -> DataFrame:
    """Pick one ``core`` for each ``id`` that has any, preferring its home shard's. These points skip graph search."""
    return (
        sharded.dropna(subset="core")
        .groupBy("id")
        .agg(F.min(F.struct("role", "core"))["core"].alias("core"))
    )


def _sum_link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _find_links(
    sharded: DataFrame, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Search the graph and return ``id``, a partial ``n_links`` count and ``linked``, an id in the same component."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        neighbour_idx = robust_prune(
            normalize_rows(as_matrix(shard["vector"])), search.degree, search.alpha
        )
        adjacency = Ragged(
            shard["id"].to_numpy()[neighbour_idx[neighbour_idx >= 0]],
            lengths_to_offsets((neighbour_idx >= 0).sum(1)),
        )
        return pa.table(
            {"id": shard["id"], "neighbours": adjacency.to_arrow(pa.int64())}
        )

    is_member = F.col("role") != VISITOR
    shard_graphs = (
        sharded.where(is_member)
        .groupBy("cell")
        .applyInArrow(build_shard_graph, "id bigint, neighbours array<bigint>")
    )
    graph = (
        shard_graphs.unionByName(
            sharded.select("id", "cell", "role"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.collect_list("cell").alias("cells"),
            F.max(F.when(F.col("role") == HOME, F.col("cell"))).alias("home"),
        )
    )
    # Hash-partition each shard's visitors (query-only points) into blocks, and replicate its members to every block.
    n_blocks = F.floor(F.count_if(~is_member) / (2 * search.shard_size)) + 1
    block_counts = sharded.groupBy("cell").agg(n_blocks.alias("n_blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    assigned_block = F.array(F.pmod(F.xxhash64("id"), "n_blocks"))
    search_input = (
        skew_safe_lookup(sharded.join(graph, "id"), block_counts, "cell", "inner")
        .withColumns(
            {name: F.when(is_member, F.col(name)) for name in ("neighbours", "cells")}
        )
        .withColumn(
            "block", F.explode(F.when(is_member, all_blocks).otherwise(assigned_block))
        )
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("role", "ascending"), ("id", "ascending")])
        return _verify_candidates(
            shard, _find_candidate_pairs(shard, threshold, search.beam), threshold
        )

    return search_input.groupBy("cell", "block").applyInArrow(
        search_shard, LINKS_SCHEMA
    )


def _find_candidate_pairs(
    shard: pa.Table, threshold: float, beam_width: int
) -> np.ndarray:
    """Return a mask of the (row, home row) pairs found by the search, excluding pairs counted by another task."""
    roles = shard["role"].to_numpy()
    cell = shard["cell"][0].as_py()
    home_cells = shard["home"].to_numpy()
    n_home_rows, n_members = np.searchsorted(roles, [HOME + 1, VISITOR])
    candidates = np.zeros((len(shard), n_home_rows), bool)
    if not n_home_rows:
        return candidates
    vectors = normalize_rows(as_matrix(shard["vector"]))
    adjacency = Ragged.from_arrow(shard["neighbours"].combine_chunks())
    targets = _find_indices(adjacency.values, shard["id"].to_numpy()[:n_members])
    graph = FlatGraph(
        vectors[:n_members], adjacency.owners()[targets >= 0], targets[targets >= 0]
    )
    query_idx = np.arange(n_members if shard["block"][0].as_py() else 0, len(shard))
    min_similarity = 1 - (1 - threshold) * RADIUS_FACTOR**2 - 1e-5
    candidates[query_idx] = graph.search(
        vectors[query_idx],
        np.where(query_idx < n_members, query_idx, -1),
        min_similarity,
        beam_width,
    )[:, :n_home_rows]
    candidates[:n_home_rows] = np.tril(
        candidates[:n_home_rows] | candidates[:n_home_rows].T, -1
    )

    # If two points are assigned to each other's home cells, count their link only in the cell with the smaller id.
    lower_cells = np.unique(home_cells[home_cells < cell])
    assigned_cells = Ragged.from_arrow(shard["cells"].combine_chunks()[:n_home_rows])
    in_lower_cell = np.zeros((len(lower_cells) + 1, n_home_rows), bool)
    in_lower_cell[
        _find_indices(assigned_cells.values, lower_cells), assigned_cells.owners()
    ] = True
    in_lower_cell[-1] = False
    return candidates & ~in_lower_cell[_find_indices(home_cells, lower_cells)]


def _verify_candidates(
    shard: pa.Table, candidates: np.ndarray, threshold: float
) -> pa.Table:
    vectors = as_matrix(shard["vector"])
    ids = shard["id"].to_numpy()
    copies = shard["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    labels = np.arange(len(shard))
    n_links = np.zeros(len(shard), np.int64)
    for start in range(0, len(shard), ROWS_PER_BATCH):
        left_idx, right_idx = np.nonzero(candidates[start : start + ROWS_PER_BATCH])
        left_idx += start
        is_match = (
            paired_dot_products(vectors, vectors, left_idx, right_idx)
            / (norms[left_idx] * norms[right_idx])
            >= threshold
        )
        left_idx = left_idx[is_match]
        right_idx = right_idx[is_match]
        np.add.at(
            n_links,
            np.append(left_idx, right_idx),
            copies[np.append(right_idx, left_idx)],
        )
        union_labels(labels, left_idx, right_idx)
    return pa.table({"id": ids, "n_links": n_links, "linked": ids[labels]}).filter(
        n_links > 0
    )


def _sample_ground_truth(
    points: DataFrame, cores: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Return ``id``, ``core`` and the exact link count ``n_true`` for each sampled point that has a link."""
    id_hash = F.xxhash64("id")
    is_sampled = F.pmod(id_hash, F.lit(AUDIT_SAMPLE_MODULUS)) == 0
    ranked = (
        points.where(~is_sampled)
        .join(cores, "id", "left")
        .orderBy(F.isnotnull("core"), id_hash)
    )
    sample = materialize(
        points.where(is_sampled).unionByName(ranked.limit(audit_size).drop("core"))
    )
    return count_exact_links(sample, points, threshold).join(cores, "id", "left")


def _estimate_recall(
    ground_truth: DataFrame, links: DataFrame
) -> tuple[float | None, float | None]:
    """Return the overall recall, and the minimum of that and the recall outside the cores.

    Recall is the lower of the micro (per-link) and macro (per-point) averages, or ``None`` if there are no true links.
    """

    def recall_expr(n_true: Column) -> Column:
        n_found = F.when(n_true.isNotNull(), F.zeroifnull("n_links"))
        return F.round(
            F.least(F.sum(n_found) / F.sum(n_true), F.avg(n_found / n_true)), 6
        )

    overall = recall_expr(F.col("n_true"))
    non_core = recall_expr(F.when(F.isnull("core"), F.col("n_true")))
    return tuple(
        ground_truth.join(_sum_link_counts(links), "id", "left")
        .select(overall, F.least(overall, non_core))
        .first()
    )


def _find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )

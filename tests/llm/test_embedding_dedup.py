"""Test graph-based near-duplicate search against brute-force cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefolio.llm.embedding_dedup import GraphSearchConfig, find_near_duplicates
from storefolio.llm.flat_graph import FlatGraph, robust_prune
from storefolio.llm.vector_shards import (
    HOME,
    VISITOR,
    ShardingConfig,
    assign_shards,
    normalize_rows,
)
from tests.helpers import NO_BROADCAST_CONFIG
from tests.llm.samples import documents, find_connected_components

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_vectors(n_singletons, clusters, dimensions=32):
    """Generate random unit vectors, plus a cluster around a random centre for each (size, spread) pair."""
    rng = np.random.default_rng(0)

    def sample_sphere(count):
        return normalize_rows(rng.normal(size=(count, dimensions)))

    parts = [
        sample_sphere(n_singletons),
        *(sample_sphere(1) + spread * sample_sphere(size) for size, spread in clusters),
    ]
    return rng.permutation(np.concatenate(parts)).astype(np.float32)


def brute_force_clusters(vectors, labels):
    normalized = normalize_rows(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    return adjacency.sum(1), np.array(
        list(
            find_connected_components(
                range(len(normalized)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )


def shard_vectors(spark, vectors, shard_size):
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<float>"
    )
    return assign_shards(
        vectors_df.selectExpr("*", "1L AS copies", "0L AS cell"),
        ShardingConfig(shard_size, 0.93, margin=1),
    )


def search(spark, vectors, labels, config):
    embeddings_df = documents(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    return (
        find_near_duplicates(embeddings_df, search=config).orderBy("vec_id").toPandas()
    )


def test_pruning_keeps_nearest_vector_in_each_direction():
    angles = np.array([0, 0.1, 0.11, 0.12, -0.3])
    neighbours = robust_prune(
        np.column_stack((np.cos(angles), np.sin(angles))), degree=4, alpha=1.2
    )
    assert neighbours[0].tolist() == [1, 4, -1, -1]


def test_search_from_medoid_finds_known_neighbours():
    vectors = normalize_rows(make_clustered_vectors(1500, []).astype(float))
    neighbours = robust_prune(vectors, degree=20, alpha=1.2)
    graph = FlatGraph(
        vectors, np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0]
    )
    queries = normalize_rows(vectors[:300] + 0.3 * vectors[300:600])
    matches = graph.search(queries, np.full(300, -1), reach=0.9, beam=16)
    assert matches.sum() == matches.trace() >= 295


def test_shards_are_bounded_and_overlap_with_collinear_vectors(spark):
    vectors = np.concatenate(
        (make_clustered_vectors(300, []), np.outer(np.arange(1, 301), np.ones(32)))
    )
    sharded_df = shard_vectors(spark, vectors, shard_size=64)
    members_df = sharded_df.where(F.col("role") != VISITOR)
    assert (
        max(row["count"] for row in members_df.groupBy("cell").count().collect()) <= 64
    )
    assert sorted(
        row.id for row in sharded_df.where(F.col("role") == HOME).collect()
    ) == list(range(600))
    assert min(row["count"] for row in members_df.groupBy("id").count().collect()) >= 2


def test_large_near_duplicate_cluster_produces_no_visitor_rows(spark):
    vectors = make_clustered_vectors(0, [(4000, 0.1)])
    sharded_df = shard_vectors(spark, vectors, shard_size=128)
    assert (
        sharded_df.count() < 4 * 4000
        and sharded_df.where(F.col("role") == VISITOR).isEmpty()
    )
    assert sharded_df.select(F.count_distinct("core")).first()[0] == 1


@pytest.mark.parametrize(
    "spread", [0.1, np.linspace(0.03, 0.3, 700)[:, None]], ids=["tight", "frayed"]
)
def test_cross_shard_search_has_high_recall_and_no_false_positives(
    spark, configure, spread
):
    configure(NO_BROADCAST_CONFIG)
    vectors = make_clustered_vectors(
        800, [(700, spread), (60, 0.27), *[(2, 0.26)] * 150, *[(3, 0.05)] * 30, (20, 0)]
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    result = search(
        spark, vectors, labels, GraphSearchConfig(shard_size=256, least_recall=0.98)
    )
    n_links, components = brute_force_clusters(vectors, labels)
    assert (result.n_links <= n_links).all() and (
        components[result.component_id] == components
    ).all()
    recall = min(
        result.n_links.sum() / n_links.sum(), (result.n_links / n_links).mean()
    )
    assert recall >= 0.98 and result.audited_recall[0] == pytest.approx(
        recall, abs=0.001
    )
    assert (result.component_id == components).mean() >= 0.98
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_adjacent_clusters_larger_than_shard_size_keep_all_links(spark):
    centres = np.pad([[1, 0], [0.95, math.sqrt(1 - 0.95**2)]], ((0, 0), (0, 30)))
    vectors = (
        np.repeat(centres, 300, axis=0) + 0.02 * make_clustered_vectors(600, [])
    ).astype(np.float32)
    result = search(
        spark,
        vectors,
        np.zeros(600, int),
        GraphSearchConfig(shard_size=128, attempts=1, exact_below=0),
    )
    assert set(result.n_links) == {599} and set(result.component_id) == {0}


def test_low_recall_falls_back_to_brute_force(spark):
    vectors = make_clustered_vectors(100, [(8, 0.26)] * 50)
    labels = np.zeros(500, int)
    result = search(
        spark, vectors, labels, GraphSearchConfig(degree=1, beam=1, attempts=1)
    )
    n_links, components = brute_force_clusters(vectors, labels)
    assert (result.n_links == n_links).all() and (
        result.component_id == components
    ).all()


def test_failed_recall_audit_retries_with_wider_search(spark):
    vectors = make_clustered_vectors(200, [(2, 0.25)] * 200)
    narrow_params = {
        "shard_size": 128,
        "degree": 3,
        "beam": 1,
        "margin": 0.5,
        "least_recall": 1,
    }
    baseline, retried = (
        search(
            spark,
            vectors,
            np.zeros(600, int),
            GraphSearchConfig(**narrow_params, attempts=n),
        )
        for n in (1, 3)
    )
    assert baseline.audited_recall[0] < retried.audited_recall[0]


def test_audited_recall_is_null_without_true_matches(spark):
    assert (
        search(spark, np.eye(32), np.zeros(32, int), GraphSearchConfig())
        .audited_recall.isna()
        .all()
    )


def test_audit_sample_size_scales_with_row_count(spark):
    result = search(
        spark,
        make_clustered_vectors(0, [(2, 0.1)] * 500),
        np.zeros(1000, int),
        GraphSearchConfig(audit_size=0),
    )
    assert result.audited_recall.notna().all()


def test_dense_core_does_not_mask_low_recall_elsewhere(spark):
    vectors = make_clustered_vectors(0, [(1500, 0.02), *[(8, 0.26)] * 8])
    labels = np.zeros(1564, int)
    result = search(
        spark,
        vectors,
        labels,
        GraphSearchConfig(shard_size=1024, degree=1, beam=1, attempts=1),
    )
    assert (result.n_links == brute_force_clusters(vectors, labels)[0]).all()


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *[
            (20, [1.0, 0.0], None),
            (21, [1.0, 0.0], None),
            (22, [1.0, 0.0], 2),
            (23, [1.0, 0.0, 0.0], 1),
        ],
        *[
            (30, [1.0, 0.0], 1),
            (30, [1.0, 0.0], 1),
            (31, [1.0, -0.0], 1),
            (None, [1.0, 0.0], 1),
        ],
        *[(32, [3e38, 1e38], 1), (33, [3e-30, 2e-30], 1)],
    ]
    result = {
        row.vec_id: row[1:4]
        for row in find_near_duplicates(documents(spark, rows, SCHEMA)).collect()
    }
    singletons = {vec_id: (0, vec_id, True) for vec_id in [*range(12), *range(20, 24)]}
    assert result == {
        **singletons,
        30: (2, 30, True),
        31: (2, 30, False),
        32: (3, 30, False),
        33: (1, 30, False),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [], SCHEMA)).collect() == []

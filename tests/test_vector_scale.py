"""Tests for shuffle behavior with large batches of vector search requests."""

from pyspark.sql import functions as F

from storefolio.search import vectors
from storefolio.search.requests import RequestBatch
from storefolio.search.scores import top_k_per_group
from tests.helpers import measure_shuffle_bytes


def make_entries(spark, num_entries):
    embedding = F.expr(
        "transform(sequence(1, 128), axis -> float(hash(id, axis)))"
    ).alias("embedding")
    scopes = F.expr(
        "array('', 'type=a', 'severity=b', concat('store=', id % 10))"
    ).alias("scopes")
    return spark.range(num_entries).select(
        F.lit(0).alias("segment"), F.col("id").alias("entry_id"), embedding, scopes
    )


def find_neighbors_of_first_entry(entries_df, num_requests, scope):
    select_exprs = (
        "entry_id AS request_id",
        "1 AS depth",
        "embedding",
        f"array(scopes[{scope}]) AS scopes",
    )
    batch = RequestBatch(
        make_entries(entries_df.sparkSession, num_requests).selectExpr(*select_exprs),
        False,
        1,
    )
    nearest_df = top_k_per_group(
        vectors.vector_scores(entries_df, batch), 1, "request_id"
    )
    return sorted(nearest_df.select("request_id", "entry_id").collect())


def test_vectors_are_shuffled_once_and_only_for_requested_scopes(spark):
    hits, shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: find_neighbors_of_first_entry(make_entries(spark, 4000), 10, scope=3),
    )
    assert hits == [(i, i) for i in range(10)]
    assert shuffle_bytes < 1.5 * 4000 * 128 * 4


def test_finds_nearest_neighbors_across_request_and_entry_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "REQUEST_BLOCK_ROWS", 2)
    monkeypatch.setattr(vectors, "ENTRY_BLOCK_ROWS", 50)
    assert find_neighbors_of_first_entry(make_entries(spark, 200), 60, scope=0) == [
        (i, i) for i in range(60)
    ]

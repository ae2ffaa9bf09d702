"""Tests that indexing keeps per-task sort size and shuffle size bounded, regardless of how entries are stored."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storefolio.operators import joins
from storefolio.search import index
from storefolio.sources.tables import Tables
from tests.helpers import NO_BROADCAST_CONFIG, measure_shuffle_bytes

KEYED_INDEX_SPEC = index.IndexSpec("text", ("id", "text"), key="id", embedder=None)


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(index, "TEXT_BYTES_PER_TASK", 2000)
    return spark.range(1000, numPartitions=1).withColumn(
        "text", F.format_string("cold cold shelf %d", "id")
    )


def assert_index_complete_and_chunked(spark, spec, index_dir):
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in index_dir.glob("postings.parquet/part-*")
    ]
    assert sum(row_counts) == 4000
    assert max(row_counts) < 600
    loaded_index = index.SearchIndex.load(spec, Tables(spark, str(index_dir)))
    assert loaded_index.vocabulary().where("token = 'cold'").collect() == [
        ("cold", 1000, 2000)
    ]


def test_keyed_segment_is_sorted_in_bounded_partitions(spark, rows, tmp_path):
    index.add_segment(rows, KEYED_INDEX_SPEC, Tables(spark, str(tmp_path)), 0)
    assert_index_complete_and_chunked(spark, KEYED_INDEX_SPEC, tmp_path)


def test_unkeyed_segment_write_is_idempotent_with_bounded_partitions(
    spark, rows, tmp_path
):
    spec = index.IndexSpec("text", ("text",))
    for _ in range(2):
        index.add_segment(rows, spec, Tables(spark, str(tmp_path)), 0)
    assert_index_complete_and_chunked(spark, spec, tmp_path)


def test_full_build_is_sorted_in_bounded_partitions(spark, rows, tmp_path):
    index.SearchIndex.build(rows, KEYED_INDEX_SPEC, Tables(spark, str(tmp_path)))
    assert_index_complete_and_chunked(spark, KEYED_INDEX_SPEC, tmp_path)


@pytest.mark.parametrize(("length", "is_dealt_out"), [(1, False), (2000, True)])
def test_partition_sizing_accounts_for_attributes_repeated_in_postings(
    spark, rows, tmp_path, monkeypatch, length, is_dealt_out
):
    monkeypatch.setattr(index, "TEXT_BYTES_PER_TASK", 30_000)
    attributes = {
        "severity": F.lit("x" * length),
        "floor": F.lit(1),
        "aisle": F.lit(None).cast("string"),
    }
    spec = index.IndexSpec("text", ("text",), tuple(attributes), embedder=None)
    index.add_segment(
        rows.withColumns(attributes), spec, Tables(spark, str(tmp_path)), 0
    )
    if is_dealt_out:
        assert_index_complete_and_chunked(spark, spec, tmp_path)
    else:
        assert [
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("postings.parquet/part-*")
        ] == [4000]


def test_only_embeddings_of_duplicate_keys_are_shuffled(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONFIG)
    tables = Tables(spark, str(tmp_path))
    keys_df = spark.range(2020, numPartitions=4).selectExpr("id % 2000 AS id")
    embedding_expr = (
        "transform(sequence(1, 500), axis -> float(hash(id, axis))) AS embedding"
    )
    chunks_df = tables.replace(
        "chunks", keys_df.selectExpr("id", "'cold shelf' AS text", embedding_expr)
    )
    # Spark retains the shuffle files only while the DataFrame is still referenced.
    entries_df = index._build_entries(chunks_df, KEYED_INDEX_SPEC, segment=0).select(
        chunks_df.columns
    )
    entries, shuffle_bytes = measure_shuffle_bytes(spark, entries_df.collect)
    assert shuffle_bytes < 2000 * 500 * 4 / 10
    assert sorted(entries) == sorted(chunks_df.distinct().collect())


@pytest.mark.parametrize("bitmap_bits", [64, joins.KEY_BITMAP_BITS])
def test_each_key_with_non_null_text_is_indexed_once(
    spark, tmp_path, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(joins, "KEY_BITMAP_BITS", bitmap_bits)
    unique_rows = [(None, "no key"), *((i, f"shelf {i}") for i in range(200))]
    chunks_df = spark.createDataFrame(
        [(150, None), (500, None), *unique_rows, *unique_rows[:30] * 2],
        "id bigint, text string",
    )
    search_index = index.SearchIndex.build(
        chunks_df, KEYED_INDEX_SPEC, Tables(spark, str(tmp_path))
    )
    assert Counter(search_index.entries.select("id", "text").collect()) == Counter(
        unique_rows
    )
    assert search_index.totals().first() == (201, 402)

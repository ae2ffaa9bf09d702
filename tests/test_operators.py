"""Tests that compare the generic operators with brute-force results on skewed inputs."""

import random
from collections import deque

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from storefolio.functions.columns import sql_string
from storefolio.operators.chunking import chunk_text
from storefolio.operators.groups import resolve_nested_groups
from storefolio.operators.inference import BatchModel, apply_model
from storefolio.operators.joins import (
    TILE_COLUMNS,
    broadcast_if_small,
    skew_safe_lookup,
    many_to_many_join,
    prefix_join,
    partition_into_tiles,
)
from storefolio.operators.ranking import with_global_position
from tests.helpers import NO_BROADCAST_CONFIG, to_multiset, get_final_plan


def test_prefix_join_matches_brute_force(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("ab_%😀", k=rng.randrange(6))) for _ in range(160)]
    prefixes, values = words[:40], words[40:]
    joined_df = prefix_join(
        spark.createDataFrame([*prefixes, None], "string").toDF("prefix"),
        spark.createDataFrame([*values, None], "string"),
        "prefix",
        "value",
    )
    assert to_multiset(joined_df.collect()) == to_multiset(
        (prefix, value)
        for prefix in prefixes
        for value in values
        if value.startswith(prefix)
    )


def test_many_to_many_join_splits_hot_key_into_tiles_and_preserves_all_pairs(spark):
    left_rows = [("hot", i) for i in range(200)] + [
        ("cold", 0),
        ("left only", 0),
        (None, 0),
    ]
    right_rows = [("hot", i) for i in range(60)] + [("cold", None), (None, 0)]
    left_df = spark.createDataFrame(left_rows, "key string, a int")
    right_df = spark.createDataFrame(right_rows, "key string, b int")

    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    ]
    assert to_multiset(
        many_to_many_join(left_df, right_df, "key", block_rows=20).collect()
    ) == to_multiset(expected)
    tile_sizes = (
        partition_into_tiles(left_df, right_df, "key", 20, 20)[0]
        .groupBy("key", *TILE_COLUMNS)
        .count()
        .collect()
    )
    assert (
        len(tile_sizes) == 10 * 3 + 1 and max(row["count"] for row in tile_sizes) <= 40
    )


def test_skew_safe_lookup_uses_aqe_skew_join(spark, configure):
    configure(
        NO_BROADCAST_CONFIG
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS key"
    )
    assert "skew=true" in get_final_plan(
        skew_safe_lookup(df, df.groupBy("key").count(), "key")
    )


def test_dataframe_is_broadcast_only_within_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    large_df = spark.range(100_000)
    assert "BroadcastHashJoin" in get_final_plan(
        large_df.join(broadcast_if_small(large_df.where("id < 10")), "id")
    )
    assert "BroadcastHashJoin" not in get_final_plan(
        large_df.join(broadcast_if_small(large_df.where("id < 9000")), "id")
    )


def test_global_positions_follow_sort_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr(
        "if(id % 3 = 0, 5, id % 11) AS key", "hash(id) AS value"
    )
    numbered_df = with_global_position(df, ["key", "value"])
    assert [row.position for row in sorted(numbered_df.collect())] == list(range(1000))
    assert (
        numbered_df.where("key = 5").select(F.spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize(("size", "overlap"), [(1, 0), (5, 0), (5, 2), (5, 4)])
def test_chunks_reconstruct_original_text(spark, size, overlap):
    text = "a😀\n é\r" * 4
    documents_df = spark.createDataFrame(
        [(length, text[:length]) for length in range(len(text))],
        "length int, text string",
    )
    reconstructed = {}
    for row in sorted(chunk_text(documents_df, size, overlap).collect()):
        assert (
            row.chunk == text[: row.length][row.start_offset : row.start_offset + size]
        )
        new_text = row.chunk[overlap:] if row.chunk_index else row.chunk
        assert new_text
        reconstructed[row.length] = reconstructed.get(row.length, "") + new_text
    assert reconstructed == {length: text[:length] for length in range(1, len(text))}


@pytest.mark.parametrize(("size", "overlap"), [(5, 5), (5, 6), (5, -1), (0, 0)])
def test_invalid_overlap_is_rejected(spark, size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        chunk_text(spark.sql("SELECT 'a' AS text"), size, overlap)


def test_nested_group_depths_match_breadth_first_search(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(70)]
    edges += [(rng.randrange(60, 90), rng.randrange(60, 90)) for _ in range(50)]
    expected = []
    for root in range(90):
        depths, queue = {root: 0}, deque([root])
        while queue:
            parent = queue.popleft()
            for child in {
                child for source, child in edges if source == parent
            } - depths.keys():
                depths[child] = depths[parent] + 1
                queue.append(child)
        expected += [
            (str(root), str(child), depth) for child, depth in depths.items() if depth
        ]

    rows = [(str(parent), "group", str(child)) for parent, child in edges]
    memberships_df = spark.createDataFrame(
        rows, "group_name string, member_kind string, member_name string"
    )
    assert to_multiset(resolve_nested_groups(memberships_df).collect()) == to_multiset(
        expected
    )


def test_model_errors_and_type_mismatches_are_isolated_per_row(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda x: "no number" if x == 3 else 12 // x

    rows = sorted(
        apply_model(spark.range(5, numPartitions=1), load_model, "int", "id")
        .where("id >= 0")
        .collect()
    )
    assert [row.model_output for row in rows] == [None, 12, 6, None, 3]
    assert (
        rows[0].model_error.startswith("ZeroDivisionError")
        and rows[3].model_error
        and not rows[4].model_error
    )
    assert load_count.value == 1


def test_global_positions_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    assert sorted(with_global_position(df, ["id"]).collect()) == [
        (i, i) for i in range(50)
    ]


def test_sql_string_preserves_special_characters(spark):
    text = "it's \\ \\n ${spark.app.name} \" %_ é\n"
    assert spark.sql("SELECT 1").selectExpr(sql_string(text)).first()[0] == text


def test_batch_model_bisects_only_failing_batches(spark):
    call_count = spark.sparkContext.accumulator(0)

    def predict(batch):
        call_count.add(1)
        return [12 // (x - 700) for x in batch]

    rows = apply_model(
        spark.range(1024, numPartitions=1), lambda: BatchModel(predict), "int", "id"
    ).collect()
    assert [row.model_output for row in rows] == [
        None if n == 700 else 12 // (n - 700) for n in range(1024)
    ]
    assert (
        rows[700].model_error.startswith("ZeroDivisionError")
        and call_count.value == 4 + 2 * 8
    )

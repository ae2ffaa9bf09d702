"""Skew tests: questions spanning all stores must not send all their rows to a single sort."""

import re

import pytest
from pyspark.sql import functions as F

from storefolio.operators.joins import left_join_skewed_right
from storefolio.plans.questions import jobs
from storefolio.questions import measure
from tests.helpers import NO_BROADCAST_CONFIG, to_multiset, get_final_plan


def uses_sort_merge_join_on_question_id(spark, job, data_dir):
    questions_df = spark.createDataFrame(
        [(1, "How many findings by store?"), (2, "?")],
        "question_id bigint, question string",
    )
    return re.search(
        r"SortMergeJoin \[question_id\S*, \S* LeftOuter",
        get_final_plan(job(spark, data_dir, questions=questions_df)),
    )


@pytest.mark.parametrize("threshold", ["-1", "1k"])
def test_anchor_join_avoids_sort_merge_for_hot_and_rare_keys(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    anchor = (
        F.when(F.col("id") < 200, F.col("id"))
        .otherwise(0)
        .cast("string")
        .alias("anchor")
    )
    left_df = spark.range(3000).select(
        F.lit("t").alias("table_name"), anchor, F.col("id").alias("file_id")
    )
    right_df = spark.range(100, 202).select(
        F.lit("t").alias("table_name"), anchor, "id"
    )
    joined_df = measure._join_on_anchor(
        left_df, left_df.select(measure.ANCHOR_KEYS), right_df
    )
    assert "SortMergeJoin" not in get_final_plan(joined_df)
    assert to_multiset(joined_df.collect()) == to_multiset(
        left_df.join(right_df, measure.ANCHOR_KEYS).collect()
    )


def test_left_join_skewed_right_matches_plain_left_join(spark, configure):
    configure(NO_BROADCAST_CONFIG)
    left_df = spark.createDataFrame(
        [(0, "a"), (0, "a"), (9, "b"), (None, "c")], "key bigint, name string"
    )
    right_df = spark.range(50).select(
        F.nullif(F.col("id") % 3, F.lit(2)).alias("key"), "id"
    )
    assert to_multiset(
        left_join_skewed_right(left_df, right_df, "key").collect()
    ) == to_multiset(left_df.join(right_df, "key", "left").collect())


def test_agent_answers_avoids_sort_merge_join_on_question_id(
    spark, configure, awkward_dir
):
    configure(NO_BROADCAST_CONFIG)
    assert not uses_sort_merge_join_on_question_id(
        spark, jobs.agent_answers, awkward_dir
    )


def test_question_to_metrics_avoids_sort_merge_join_on_question_id(
    spark, configure, awkward_dir
):
    configure(NO_BROADCAST_CONFIG)
    assert not uses_sort_merge_join_on_question_id(
        spark, jobs.question_to_metrics, awkward_dir
    )

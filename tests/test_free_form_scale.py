"""Tests for the joins that limit shuffle size in free-form extraction."""

import random
import string

from pyspark.sql import functions as F
from storefolio.operators import joins
from tests.helpers import to_multiset


def test_lookup_matches_left_join_for_common_rare_and_unmatched_keys(spark):
    df = spark.range(200).select(
        "id", F.nullif(F.col("id") % 20, F.lit(3)).alias("key")
    )
    lookup_df = spark.range(15).select(
        F.nullif("id", F.lit(14)).alias("key"), F.col("id").alias("uses")
    )
    joined_df = joins.lookup_by_frequency(df, lookup_df, ["key"], "uses", common_keys=5)
    assert to_multiset(joined_df.collect()) == to_multiset(
        df.join(lookup_df, "key", "left").collect()
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    candidate_ids = {
        row.id
        for row in joins.bloom_filter_rows(
            spark.range(20_000), spark.range(500), ["id"]
        ).collect()
    }
    assert candidate_ids >= set(range(500))
    assert len(candidate_ids) < 510

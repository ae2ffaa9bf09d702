"""Count each document's direct links within its known component. Pairs are counted inside tasks and never emitted."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.llm.batches import Ragged, slice_text_batches
from storefolio.llm.corpus import select_ids_and_texts, split_by_ids
from storefolio.llm.shingles import SimilarityConfig
from storefolio.llm.signature_tree import find_similar_pairs
from storefolio.operators.joins import skew_safe_lookup
from storefolio.session import checkpoint

# Each task holds an adjacency matrix of its sets, so every set counts as at least this many shingles when sizing blocks.
MIN_CAPACITY = 1024


def with_link_counts(
    components: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_block: int,
) -> DataFrame:
    """Add ``n_links`` to rows of ``doc_id``, ``n_shingles``, ``set_hash`` and ``component_id``.

    Each component's distinct shingle sets are hash-partitioned into blocks, and each block pair is compared in one tile.
    """
    id_aggs = F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias(
        "copies"
    )
    linkable = components.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = checkpoint(
        linkable.groupBy("component_id", "set_hash", "n_shingles").agg(*id_aggs)
    )
    n_blocks = F.ceil(
        F.sum(F.greatest("n_shingles", F.lit(MIN_CAPACITY))) / shingles_per_block
    ).alias("n_blocks")
    component_sizes = (
        distinct_sets.groupBy("component_id")
        .agg(n_blocks, F.count("*").alias("n_sets"))
        .where("n_sets > 1")
    )
    members = skew_safe_lookup(distinct_sets, component_sizes, "component_id", "inner")
    members = checkpoint(
        members.withColumn("block", F.pmod(F.xxhash64("set_hash"), "n_blocks"))
    )
    tiles = (
        split_by_ids(select_ids_and_texts(docs), members)[0]
        .distinct()
        .join(members, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "component_id", F.least("block", "other"), F.greatest("block", "other")
            ),
        )
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles
            for batch in slice_text_batches(tile.to_batches())
            for shingles in similarity.shingle_sets(batch["text"])
        ]
        # The join on doc_id may return several texts per id, so keep only one that matches each set_hash.
        indexed_hashes = enumerate(tile["set_hash"].to_pylist())
        row_indices = list(
            {
                set_hash: i
                for i, set_hash in indexed_hashes
                if xxhash.xxh3_128_digest(shingle_sets[i]) == set_hash
            }.values()
        )
        blocks, other_blocks, copies = (
            tile[name].to_numpy()[row_indices] for name in ("block", "other", "copies")
        )
        sides = np.where(blocks == other_blocks, np.arange(len(row_indices)), blocks)
        adjacency = np.zeros((len(row_indices),) * 2, bool)
        for left_indices, right_indices in find_similar_pairs(
            Ragged.of([shingle_sets[i] for i in row_indices]), sides, similarity.percent
        ):
            adjacency[left_indices, right_indices] = adjacency[
                right_indices, left_indices
            ] = True
        return pa.table(
            {
                "set_hash": tile["set_hash"].take(row_indices),
                "n_links": adjacency @ copies,
            }
        )

    cross_set_links = tiles.groupBy("tile").applyInArrow(
        count_tile_links, "set_hash binary, n_links bigint"
    )
    same_set_links = distinct_sets.select("set_hash", F.col("copies") - 1)
    totals = (
        cross_set_links.union(same_set_links)
        .groupBy("set_hash")
        .agg(F.sum("n_links").alias("n_links"))
    )
    n_links = F.zeroifnull(F.when(F.isnotnull("doc_id"), F.col("n_links")))
    return skew_safe_lookup(components, totals, "set_hash").withColumn(
        "n_links", n_links
    )

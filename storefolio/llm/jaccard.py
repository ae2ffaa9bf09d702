"""Group near-duplicate documents using an exact n-gram Jaccard self-join.

Similar pairs (links) are found with signature trees. A single tree over the whole corpus would prune nothing, because
its upper bitmaps would be saturated, so Spark first distributes the documents into bounded tiles such that every
similar pair shares a tile:

1. Drop documents with too few shared keys (see ``shingles``) to have a match, and deduplicate identical shingle sets.
2. Bucket the remaining documents by anchor: for each of a document's rarer keys, the lowest document id with that key.
3. In the first pass, compare each document within two random blocks of one bucket. This connects most of any duplicate
   group, however large, in linear time.
4. In the second pass, compare all pairs in each bucket that are not yet connected, block against block. For buckets
   that need several blocks, such as pages generated from one template, exact shared-shingle counts first prune the
   documents and document pairs that have too many unique shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storefolio.llm.batches import Ragged, slice_text_batches
from storefolio.llm.components import connected_components, union_labels
from storefolio.llm.corpus import select_ids_and_texts, split_by_ids
from storefolio.llm.link_counts import with_link_counts
from storefolio.llm.shingles import SimilarityConfig
from storefolio.llm.signature_tree import find_similar_pairs
from storefolio.operators.joins import skew_safe_lookup
from storefolio.session import checkpoint

# Approximate number of shingles per block. When sizing blocks, short documents count as size class MIN_BLOCK_CLASS.
BLOCK_SHINGLES = 1 << 20
MIN_BLOCK_CLASS = 8
BATCH_BYTES = 4 << 20

PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_hash": pa.binary(),
        "size_class": pa.int32(),
        "is_own_class": pa.bool_(),
        "least_shared": pa.int32(),
        "keys": pa.list_(pa.int64()),
    }
)
BUCKET_KEYS = ["size_class", "anchor"]


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    There are no false negatives or false positives, except for 64-bit hash collisions. Texts that are null or contain
    no words match nothing. Rows with a null id also match nothing and get a null component. Rows with the same id
    belong to the same component regardless of their texts. Other columns are not read.

    ``count_links`` adds ``n_links``, the number of other directly linked documents. This requires comparing all
    distinct texts within each group, which grouping alone does not.
    """
    profiles = _build_profiles(docs, similarity)
    sets = profiles.where("is_own_class").select("doc_id", "n_shingles", "set_hash")
    groups = _with_component(
        sets,
        _find_components(docs, profiles, similarity, block_shingles),
        "doc_id",
        "component_id",
    )
    return (
        with_link_counts(groups, docs, similarity, block_shingles)
        if count_links
        else groups
    ).drop("set_hash")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows whose ``doc_id`` is null or the lowest in its ``find_similar_groups`` group."""
    duplicate_ids = _find_components(
        docs, _build_profiles(docs, similarity), similarity, BLOCK_SHINGLES
    ).select("node")
    candidates, non_duplicates = split_by_ids(docs, duplicate_ids.toDF("doc_id"))
    return non_duplicates.union(
        candidates.join(duplicate_ids, docs["doc_id"] == duplicate_ids["node"], "anti")
    )


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one profile row per document and size class."""

    def build_profile_rows(doc_id: int | None, shingles: np.ndarray) -> Iterator[tuple]:
        classes = similarity.size_classes(len(shingles))
        set_hash = xxhash.xxh3_128_digest(shingles)
        for class_id in classes:
            keys = (
                similarity.keys(shingles, class_id)
                if len(shingles) and doc_id is not None
                else []
            )
            yield doc_id, len(shingles), set_hash, class_id, class_id == classes[
                0
            ], similarity.least_shared(class_id), keys

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            documents = zip(
                batch["doc_id"].to_pylist(), similarity.shingle_sets(batch["text"])
            )
            rows = (
                row for document in documents for row in build_profile_rows(*document)
            )
            yield pa.record_batch(list(zip(*rows)), PROFILE_SCHEMA)

    return _with_profile_id(
        select_ids_and_texts(docs).mapInArrow(
            profile_batches, from_arrow_schema(PROFILE_SCHEMA)
        )
    )


def _build_full_shingle_profiles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build profiles that use each document's full shingle set as ``keys``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BATCH_BYTES):
            sets = [
                shingles.view(np.int64)
                for shingles in similarity.shingle_sets(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "keys": pa.array(sets, pa.list_(pa.int64())),
                }
            )

    return _with_profile_id(
        texts.mapInArrow(shingle_batches, "doc_id bigint, keys array<bigint>")
    )


def _with_profile_id(profiles: DataFrame) -> DataFrame:
    return checkpoint(profiles.withColumn("profile", F.monotonically_increasing_id()))


def _find_components(
    docs: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    candidates = checkpoint(
        _count_shared_keys(profiles)
        .where("n_shared >= least_shared")
        .select("doc_id", "set_hash")
    )
    unique_sets = checkpoint(
        candidates.groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    )
    doc_ids = unique_sets.select(F.col("first").alias("doc_id"))
    texts = checkpoint(
        split_by_ids(select_ids_and_texts(docs), doc_ids)[0]
        .join(doc_ids, "doc_id", "semi")
        .distinct()
    )
    anchored = checkpoint(_with_anchors(_build_profiles(texts, similarity)))

    block_size = F.greatest(
        block_shingles / F.pow(2, F.greatest("size_class", F.lit(MIN_BLOCK_CLASS))),
        F.lit(1),
    )
    components = connected_components(
        _join_tiles(_build_initial_tiles(anchored, block_size), texts, similarity)
    )
    members = _prune_bucket_members(
        _build_buckets(anchored, components), texts, similarity, block_size
    )
    remaining_links = _join_tiles(
        _build_remaining_tiles(members, block_size), texts, similarity
    )
    exact_links = _with_component(
        skew_safe_lookup(candidates, unique_sets, "set_hash"),
        components,
        "first",
        "first",
    )
    return connected_components(
        components.union(remaining_links).union(exact_links.select("doc_id", "first"))
    )


def _count_shared_keys(profiles: DataFrame) -> DataFrame:
    """Replace ``keys`` with their count, ``n_keys``, and the count also found in another profile, ``n_shared``."""
    postings = profiles.select("profile", F.explode("keys").alias("key"))
    key_counts = postings.groupBy("key").agg(
        F.min("profile").alias("profile"), F.count("*").alias("n_holders")
    )
    unshared = (
        key_counts.where("n_holders = 1")
        .groupBy("profile")
        .agg(F.count("*").alias("n_unshared"))
    )
    sized = profiles.withColumn("n_keys", F.size("keys").cast("bigint")).drop("keys")
    return sized.join(unshared, "profile", "left").withColumn(
        "n_shared", F.col("n_keys") - F.zeroifnull("n_unshared")
    )


def _with_anchors(profiles: DataFrame) -> DataFrame:
    """Select each profile's anchors by prefix filtering.

    Similar documents share at least ``least_shared`` keys, so each can skip its ``least_shared - 1`` most frequent.
    """
    profile_columns = ["doc_id", "profile", "size_class", "least_shared"]
    postings = profiles.select(*profile_columns, F.explode("keys").alias("key"))
    key_counts = postings.groupBy("key").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("anchor")
    )
    shared = skew_safe_lookup(
        postings, key_counts.where("n_holders > 1"), "key", "inner"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n_holders", "key", "anchor")))
    ranked = shared.groupBy(profile_columns).agg(rarest_first.alias("keys"))
    prefix_length = F.size("keys") - F.col("least_shared") + 1
    anchors = F.array_distinct(F.slice("keys.anchor", 1, prefix_length))
    return ranked.where(prefix_length > 0).select(
        "doc_id", "size_class", anchors.alias("anchors")
    )


def _build_initial_tiles(anchored: DataFrame, block_size: Column) -> DataFrame:
    members = anchored.select(
        "doc_id", "size_class", F.array_min("anchors").alias("anchor")
    )
    sized = skew_safe_lookup(
        members,
        members.groupBy(BUCKET_KEYS).count().where("count > 1"),
        BUCKET_KEYS,
        "inner",
    )
    blocks = (
        F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.ceil(F.col("count") / block_size))
        for salt in range(2)
    )
    assigned = sized.withColumn("block", F.explode(F.array_distinct(F.array(*blocks))))
    return assigned.select(
        "doc_id",
        F.col("doc_id").alias("label"),
        F.xxhash64(*BUCKET_KEYS, "block").alias("tile"),
    )


def _build_buckets(anchored: DataFrame, components: DataFrame) -> DataFrame:
    """Return each bucket's members, with their component id as ``label`` and as the first element of ``sides``.

    A side is a group of members that need not be compared with each other. Buckets whose anchors are connected are
    merged, since they contain mostly the same documents.
    """
    labelled = _with_component(anchored, components, "doc_id", "label")
    members = labelled.select(
        "doc_id", "label", "size_class", F.explode("anchors").alias("anchor")
    )
    merged = _with_component(members, components, "anchor", "anchor").distinct()
    return checkpoint(
        merged.withColumn("sides", F.array(F.col("label").cast("string")))
    )


def _plan_bucket_layouts(members: DataFrame, block_size: Column) -> DataFrame:
    """Find each bucket's largest side and count the blocks needed inside (``n_main``) and outside it (``n_stray``)."""
    sides = members.select(*BUCKET_KEYS, F.posexplode("sides").alias("place", "side"))
    counts = sides.groupBy(*BUCKET_KEYS, "side").agg(
        F.count("*").alias("n"), F.expr("count_if(place = 0) AS firsts")
    )
    return counts.groupBy(BUCKET_KEYS).agg(
        F.max(F.struct("n", "side"))["side"].alias("main_side"),
        F.ceil(F.max("n") / block_size).alias("n_main"),
        F.ceil((F.sum("firsts") - F.max("n")) / block_size).alias("n_stray"),
    )


def _prune_bucket_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: Column,
) -> DataFrame:
    """Prune hot buckets, those with multiple blocks outside the main side, using exact shared-shingle counts.

    Given a threshold t, a document that shares less than a fraction t of its shingles has no match in any hot bucket.
    It is dropped from the hot buckets but kept in its other buckets, whose members were not counted. Two documents
    that each share less than 2t / (1 + t) cannot match in any bucket, so they are assigned a common side.
    """
    hot_buckets = checkpoint(
        _plan_bucket_layouts(members, block_size).where("n_stray > 1")
    )
    if hot_buckets.isEmpty():
        return members
    hot_texts = texts.join(
        members.join(hot_buckets, BUCKET_KEYS, "semi"), "doc_id", "semi"
    )
    n_shared = F.col("n_shared")
    n_keys = F.col("n_keys")
    percent = similarity.percent
    overlap_flags = (
        _count_shared_keys(_build_full_shingle_profiles(hot_texts, similarity))
        .groupBy("doc_id")
        .agg(
            F.bool_and(100 * n_shared < percent * n_keys).alias("is_alone"),
            F.bool_and((100 + percent) * n_shared < 2 * percent * n_keys).alias(
                "is_distinct"
            ),
        )
    )
    sides = F.when(F.col("is_distinct"), F.array_append("sides", "distinct")).otherwise(
        F.col("sides")
    )
    flagged = members.join(
        hot_buckets.select(*BUCKET_KEYS, F.lit(True).alias("is_crowded")),
        BUCKET_KEYS,
        "left",
    )
    pruned = flagged.join(overlap_flags, "doc_id", "left").where(
        "(is_alone AND is_crowded) IS NOT TRUE"
    )
    return checkpoint(pruned.withColumn("sides", sides).select(members.columns))


def _build_remaining_tiles(members: DataFrame, block_size: Column) -> DataFrame:
    """Build tiles that pair a bucket's residual members, those outside its main side, with all of its members.

    Residual blocks are numbered before main blocks, and there is one tile for each pair of blocks whose first block
    is residual.
    """
    n_residual = F.col("n_stray")
    n_main = F.col("n_main")
    doc_hash = F.xxhash64("doc_id")
    is_residual = ~F.array_contains("sides", F.col("main_side"))
    block = F.when(is_residual, F.pmod(doc_hash, n_residual)).otherwise(
        n_residual + F.pmod(doc_hash, n_main)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_residual, n_residual + n_main).otherwise(n_residual) - 1
    )
    sized = skew_safe_lookup(
        members,
        _plan_bucket_layouts(members, block_size).where(n_residual > 0),
        BUCKET_KEYS,
        "inner",
    )
    block_pairs = sized.withColumn("other", F.explode(other_blocks)).where(
        F.col("other") != block
    )
    tile = F.xxhash64(*BUCKET_KEYS, F.least(block, "other"), F.greatest(block, "other"))
    return block_pairs.select("doc_id", "label", tile.alias("tile"))


def _join_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links between labels that connect all similar documents in each tile, at most one per tile member."""

    def self_join_tile(tile: pa.Table) -> pa.Table:
        sets = [
            shingles
            for batch in slice_text_batches(tile.to_batches())
            for shingles in similarity.shingle_sets(batch["text"])
        ]
        ids, first_indices, labels = np.unique(
            tile["label"].to_numpy(), return_index=True, return_inverse=True
        )
        for lefts, rights in find_similar_pairs(
            Ragged.of(sets), labels, similarity.percent
        ):
            union_labels(labels, lefts, rights)
        root_ids = ids[labels[first_indices]]
        return pa.table(
            {"label": ids[root_ids < ids], "linked": root_ids[root_ids < ids]}
        )

    return (
        texts.join(tiles, "doc_id")
        .groupBy("tile")
        .applyInArrow(self_join_tile, "label bigint, linked bigint")
    )


def _with_component(
    df: DataFrame, components: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", join_key), join_key, "left")
    return joined.withColumn(output_column, F.coalesce("component", join_key)).drop(
        "component"
    )

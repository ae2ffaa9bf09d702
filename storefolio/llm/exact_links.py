"""Exact comparison of points (id, copies, vector, cell) in bounded-size tiles. Pairs are counted, never emitted."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.llm.components import union_labels
from storefolio.llm.vector_shards import as_matrix, normalize_rows
from storefolio.operators.joins import skew_safe_lookup
from storefolio.sources.tables import materialize

ROWS_PER_BLOCK = 4096
ROWS_PER_BATCH = 256
LINKS_SCHEMA = "id bigint, n_links bigint, linked bigint"
POINT_COLUMNS = ["id", "copies", "vector"]


def find_all_links(points: DataFrame, threshold: float) -> DataFrame:
    """Find all links within each cell by brute force and return them as ``LINKS_SCHEMA`` rows."""
    return _compare_block_pairs(
        points,
        points,
        lambda left, right: _find_block_links(left, right, threshold, np.less),
        LINKS_SCHEMA,
    )


def count_exact_links(
    queries: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Return ``id`` and ``n_true``, the exact link count against all ``points``, for each query that has a link."""

    def count_links(left: pa.Table, right: pa.Table) -> pa.Table:
        copies = right["copies"].to_numpy()
        totals = np.concatenate(
            [
                mask @ copies
                for _, mask in _iter_match_masks(left, right, threshold, np.not_equal)
            ]
        )
        return pa.table({"id": left["id"], "n_true": totals}).filter(totals > 0)

    tile_counts = _compare_block_pairs(
        queries, points, count_links, "id bigint, n_true bigint"
    )
    return tile_counts.groupBy("id").agg(F.sum("n_true").alias("n_true"))


def find_core_links(points: DataFrame, threshold: float) -> DataFrame:
    """Find all links of the points that belong to a ``core`` and return them as ``LINKS_SCHEMA`` rows.

    All members of a core link to each other, including the pivot (the member with the smallest id). Any point linked
    to a member therefore lies within twice the threshold angle of the pivot. All points in that range are compared
    with all members.
    """
    members = points.dropna(subset="core")
    pivot_threshold = math.cos(min(2 * math.acos(threshold), math.pi)) - 1e-9
    cores = materialize(
        members.groupBy("core").agg(
            F.sum("copies").alias("size"), F.min("id").alias("linked")
        )
    )
    pivots = members.join(cores.select(F.col("linked").alias("id")), "id", "semi")

    def find_nearby_cores(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = [
            np.argwhere(mask) + (start, 0)
            for start, mask in _iter_match_masks(
                left, right, pivot_threshold, np.not_equal
            )
        ]
        left_idx, right_idx = np.concatenate(pairs).T
        return pa.table(
            {"id": left["id"].take(left_idx), "near": right["core"].take(right_idx)}
        )

    # Compare each pair of cores only once, in the cell of the core with the smaller id.
    nearby = _compare_block_pairs(
        points, pivots, find_nearby_cores, "id bigint, near bigint"
    ).join(points, "id")
    candidates = materialize(
        nearby.where("core IS NULL OR core > near").select(
            *POINT_COLUMNS, F.col("near").alias("cell")
        )
    )
    core_points = members.select(*POINT_COLUMNS, F.col("core").alias("cell"))
    external_links = _compare_block_pairs(
        candidates,
        core_points,
        lambda left, right: _find_block_links(left, right, threshold, np.not_equal),
        LINKS_SCHEMA,
    )
    return external_links.union(
        skew_safe_lookup(members, cores, "core").select(
            "id", F.col("size") - F.col("copies"), "linked"
        )
    )


def _compare_block_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    compare: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of a ``left_df`` block and a ``right_df`` block in the same ``cell``."""

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias(side))

    block_counts = materialize(
        count_blocks(left_df, "left").join(count_blocks(right_df, "right"), "cell")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_block = skew_safe_lookup(df, block_counts, "cell", "inner").withColumn(
            side, F.pmod(F.xxhash64("id", F.lit(side)), side)
        )
        replicated = with_block.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        return replicated.withColumn("is_left", F.lit(side == "left"))

    def compare_sides(tile: pa.Table) -> pa.Table:
        is_left = tile["is_left"].to_numpy()
        return compare(tile.filter(is_left), tile.filter(~is_left))

    tiles = assign_tiles(left_df, "left", "right").unionByName(
        assign_tiles(right_df, "right", "left")
    )
    return tiles.groupBy("cell", "left", "right").applyInArrow(compare_sides, schema)


def _iter_match_masks(
    left: pa.Table, right: pa.Table, threshold: float, id_predicate: np.ufunc
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``left`` batch's offset and a mask of the pairs that satisfy ``threshold`` and ``id_predicate``."""
    left_vectors, right_vectors = (
        normalize_rows(as_matrix(side["vector"])) for side in (left, right)
    )
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    for start in range(0, len(left), ROWS_PER_BATCH):
        batch = slice(start, start + ROWS_PER_BATCH)
        yield start, (
            left_vectors[batch] @ right_vectors.T >= threshold
        ) & id_predicate(left_ids[batch, None], right_ids)


def _find_block_links(
    left: pa.Table, right: pa.Table, threshold: float, id_predicate: np.ufunc
) -> pa.Table:
    ids, copies = (
        np.append(left[name].to_numpy(), right[name].to_numpy())
        for name in ("id", "copies")
    )
    labels = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    n_left = len(left)
    for start, mask in _iter_match_masks(left, right, threshold, id_predicate):
        batch = slice(start, start + len(mask))
        n_links[batch] += mask @ copies[n_left:]
        n_links[n_left:] += copies[batch] @ mask
        left_idx, right_idx = np.nonzero(
            mask & (labels[batch, None] != labels[n_left:])
        )
        union_labels(labels, left_idx + start, right_idx + n_left)
    return pa.table({"id": ids, "n_links": n_links, "linked": ids[labels]}).filter(
        n_links > 0
    )

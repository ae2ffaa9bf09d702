"""Partition vectors into overlapping shards of bounded size by recursively splitting oversized cells with k-means.

Each vector has one primary shard (``HOME``). At each split it is also replicated to the second-nearest cell
(``GUEST``), so that graphs built on the shards overlap, and it probes every other cell whose boundary lies within a
margin of it (``VISITOR``).

A group of near-duplicates that spans several shards would probe all of them. But vectors within half the threshold
angle of one centroid all link with each other, so they form a *core*, whose members need no pairwise comparison and
probe no other cells. The shards therefore do not cover the links that leave a core; ``exact_links`` finds those.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.operators.joins import skew_safe_lookup
from storefolio.sources.tables import materialize

HOME, GUEST, VISITOR = 0, 1, 2
ASSIGNMENT_COLUMNS = ["id", "copies", "vector", "cell", "role", "core"]

MAX_CHILDREN = 64
SAMPLES_PER_CHILD = 32
K_MEANS_ITERATIONS = 4
ROWS_PER_BLOCK = 8192

# Jitter of this size breaks ties between centroids, so that indistinguishable vectors are spread across cells.
EPSILON = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row; zero rows stay zero."""
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for shards of at most ``shard_size`` members, where vectors link at cosine similarity ``threshold``.

    A vector probes the cells that a random step of ``margin`` times the threshold distance would typically reach.
    """

    shard_size: int
    threshold: float
    margin: float

    def fit(self, sample: pa.Table) -> pa.Table:
        """Fit the centroids of a cell's children and flag those whose core is too large for one shard."""
        vectors = normalize_rows(as_matrix(sample.sort_by("id")["vector"]))
        cell_stats = sample.slice(0, 1).to_pylist()[0]
        centroids = np.random.default_rng(0).permutation(vectors)[
            : cell_stats["n_children"]
        ]
        for _ in range(K_MEANS_ITERATIONS):
            membership = (vectors @ centroids.T).argmax(1) == np.arange(len(centroids))[
                :, None
            ]
            centroids = np.where(
                membership.any(1, keepdims=True),
                normalize_rows(membership @ vectors),
                centroids,
            )
        is_core = (vectors @ centroids.T >= self._cosine_at(0.5)).mean(0) * cell_stats[
            "n_members"
        ] > self.shard_size
        model = {
            "cell": cell_stats["cell"],
            "n_blocks": cell_stats["n_blocks"],
            "centres": centroids.ravel(),
            "is_core": is_core,
        }
        return pa.Table.from_pylist([model])

    def assign(self, block: pa.Table, model: pa.Table) -> pa.Table:
        """Assign rows to child cells, emitting each row once for every child in which it has a role."""
        is_core = as_matrix(model["is_core"]) > 0
        roles = block["role"].to_numpy()
        rows = np.arange(len(block))
        centroids = as_matrix(model["centres"]).reshape(is_core.size, -1)
        vectors = (
            normalize_rows(as_matrix(block["vector"])) if len(block) else centroids[:0]
        )
        seeds = (block["id"].to_numpy() ^ block["cell"].to_numpy()) % 1_000_003
        cosines = vectors @ centroids.T + EPSILON * (
            np.sin(seeds[:, None] * np.arange(1, len(centroids) + 1)) * 1e4 % 1
        )
        nearest = np.argsort(-cosines, axis=1)
        in_core = is_core & (cosines >= self._cosine_at(0.5))

        probe_radius = self.margin * math.sqrt(
            (2 - 2 * self.threshold) / vectors.shape[1]
        )
        centroid_distances = np.linalg.norm(centroids[:, None] - centroids, axis=2)[
            nearest[:, 0]
        ]
        near_boundary = (
            cosines.max(1, keepdims=True) - cosines
            <= centroid_distances * probe_radius + 2 * EPSILON
        )
        near_core = is_core & (cosines >= self._cosine_at(1.5))
        child_roles = np.where(
            (near_boundary | near_core) & ~in_core.any(1, keepdims=True), VISITOR, -1
        ).astype(np.int32)
        child_roles[rows[roles == HOME, None], nearest[roles == HOME, 1:2]] = GUEST
        child_roles[rows, nearest[:, 0]] = roles

        source_rows, children = np.nonzero(child_roles >= 0)
        columns = {name: block[name].take(source_rows) for name in ASSIGNMENT_COLUMNS}
        cores = np.where(in_core.any(1), in_core.argmax(1), -1)
        return pa.table(
            columns
            | {
                "role": child_roles[source_rows, children],
                "child": children,
                "core_child": cores[source_rows],
            }
        )

    def _cosine_at(self, angle_factor: float) -> float:
        """Return the cosine of ``angle_factor`` times the threshold angle, biased upwards to cover rounding error."""
        return math.cos(min(angle_factor * math.acos(self.threshold), math.pi)) + 1e-9


def assign_shards(points: DataFrame, config: ShardingConfig) -> DataFrame:
    """Assign ``points`` (id, copies, vector, cell) to shards, with one ``ASSIGNMENT_COLUMNS`` row per assignment.

    Input cells are split but never merged. ``core`` is the first core a row was assigned to, or null.
    """
    assignments = points.withColumns(
        {"role": F.lit(HOME), "core": F.lit(None).cast("bigint")}
    ).select(ASSIGNMENT_COLUMNS)
    n_members = F.count_if(F.col("role") != VISITOR)
    finalized = []
    while True:
        cell_stats = assignments.groupBy("cell").agg(
            n_members.alias("n_members"),
            F.least(
                F.ceil(4 * n_members / config.shard_size), F.lit(MAX_CHILDREN)
            ).alias("n_children"),
            F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("n_blocks"),
        )
        oversized_cells = materialize(
            cell_stats.where(F.col("n_members") > config.shard_size)
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.union, finalized, assignments)
        finalized.append(
            assignments.join(oversized_cells, "cell", "anti").select(ASSIGNMENT_COLUMNS)
        )
        assignments = materialize(
            _split_cells(
                skew_safe_lookup(assignments, oversized_cells, "cell", "inner"), config
            )
        )


def _split_cells(assignments: DataFrame, config: ShardingConfig) -> DataFrame:
    hash_bucket = F.pmod(F.xxhash64("id", "cell"), "n_members")
    sample = assignments.where(
        (F.col("role") != VISITOR)
        & (hash_bucket < F.col("n_children") * SAMPLES_PER_CHILD)
    )
    models = sample.groupBy("cell").applyInArrow(
        lambda group: config.fit(group),
        "cell bigint, n_blocks bigint, centres array<double>, is_core array<boolean>",
    )
    block_models = models.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    blocks = assignments.select(
        *ASSIGNMENT_COLUMNS, F.pmod(F.xxhash64("id"), "n_blocks").alias("block")
    )
    schema = f"{assignments.select(ASSIGNMENT_COLUMNS).schema.toNullable().toDDL()}, child bigint, core_child bigint"
    cogrouped = blocks.groupBy("cell", "block").cogroup(
        block_models.groupBy("cell", "block")
    )
    reassigned = cogrouped.applyInArrow(
        lambda block, model: config.assign(block, model), schema
    )
    core = F.coalesce(
        "core", F.when(F.col("core_child") >= 0, F.xxhash64("cell", "core_child"))
    )
    return reassigned.withColumns(
        {"cell": F.xxhash64("cell", "child"), "core": core}
    ).select(ASSIGNMENT_COLUMNS)

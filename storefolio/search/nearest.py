"""Nearest neighbour search over stored embeddings: exact by full scan, or approximate by inverted-file (IVF) index.

The index (Jégou, Douze and Schmid, 2011) clusters ``n`` vectors into about ``sqrt(n)`` cells around k-means centroids,
fitted in distributed passes over all vectors. A request probes only the cells with the nearest centroids. The number
of probes needed depends on how well the vectors cluster, so it is doubled until the request's hits stop improving.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.vectors import to_list_array, vector_sum
from storefolio.search.requests import RequestBatch
from storefolio.search.scores import top_k_per_group
from storefolio.search.vectors import UNUSABLE, UnitVectors, vector_scores
from storefolio.session import checkpoint
from storefolio.sources.tables import Tables

NUM_PROBES = 8
KMEANS_ITERATIONS = 4
MAX_SIMILARITIES_PER_BLOCK = 1 << 22

# Vectors are quantized to integer multiples of this step, so centroids do not depend on summation order.
SUM_QUANTIZATION_STEP = 2.0**-16

# Maps each vector dimension to its cell ids and centroid matrix.
Centroids = dict[int, tuple[np.ndarray, np.ndarray]]


def exact_neighbours(vectors: DataFrame, requests: DataFrame) -> DataFrame:
    """Find each request's ``max_hits`` nearest ``vectors`` (``entry_id``, ``embedding``) in a single scan."""
    global_scopes = F.array(F.lit(0))
    batch = _build_request_batch(requests, global_scopes)
    return _to_hits(
        top_k_per_group(
            _score_vectors(vectors, global_scopes, batch), batch.max_depth, "request_id"
        )
    )


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: ``vectors`` sorted by cell, and ``cells`` with each cell's centroid and size.

    All vectors in a cell have the same dimension.
    """

    vectors: DataFrame
    cells: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, tables: Tables) -> "CellIndex":
        """Index all finite, nonzero vectors, deduplicated by ``entry_id``, overwriting any existing index."""
        is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
        valid_vectors = vectors.where(
            is_finite & F.exists("embedding", lambda value: value != 0)
        )
        deduplicated = checkpoint(valid_vectors.dropDuplicates(["entry_id"]))
        cells = _init_centroids(deduplicated)
        for _ in range(KMEANS_ITERATIONS):
            cells = checkpoint(
                _update_centroids(deduplicated, _collect_centroids(cells))
            )
        assigned = deduplicated.select(
            _nearest_clusters(_collect_centroids(cells), 0, 1)[0].alias("cell"),
            "entry_id",
            "embedding",
        )
        stored_vectors = tables.replace("vectors", assigned.orderBy("cell", "entry_id"))
        cell_sizes = stored_vectors.groupBy("cell").agg(F.count("*").alias("size"))
        return cls(
            stored_vectors, tables.replace("cells", cells.join(cell_sizes, "cell"))
        )

    @classmethod
    def load(cls, tables: Tables) -> "CellIndex":
        """Load an existing index."""
        return cls(tables.read("vectors"), tables.read("cells"))

    def neighbours(self, requests: DataFrame, probes: int = NUM_PROBES) -> DataFrame:
        """Find approximate nearest neighbours, starting with ``probes`` cells per request.

        Returns as many hits as ``exact_neighbours``, scored by exact cosine similarity.
        """
        if probes < 1:
            raise ValueError("A request must probe at least one cell")
        centroids = _collect_centroids(self.cells)
        pending = checkpoint(requests.select("request_id", "max_hits", "embedding"))
        top_hits, num_probed, max_depth = None, 0, 1
        while True:
            batch = _build_request_batch(
                pending, _nearest_clusters(centroids, num_probed, probes)
            )
            scores = _score_vectors(
                batch.narrowed(self.vectors, "cell", F.col("scopes")),
                F.array("cell"),
                batch,
            )
            scores = scores.withColumn("probes", F.lit(probes))
            max_depth = max(max_depth, batch.max_depth)
            candidates = scores.union(top_hits.drop("hit_rank")) if top_hits else scores
            top_hits = checkpoint(top_k_per_group(candidates, max_depth, "request_id"))
            new_hits = top_hits.where(F.col("probes") == probes)
            if new_hits.isEmpty():
                return _to_hits(top_hits)
            pending = checkpoint(pending.join(new_hits, "request_id", "left_semi"))
            num_probed = probes
            probes = 2 * probes


def _build_request_batch(requests: DataFrame, scopes: Column) -> RequestBatch:
    return RequestBatch.of(
        requests.select(
            "request_id",
            F.col("max_hits").alias("depth"),
            "embedding",
            scopes.alias("scopes"),
        )
    )


def _score_vectors(
    vectors: DataFrame, scopes: Column, batch: RequestBatch
) -> DataFrame:
    entries = vectors if batch.is_small else vectors.dropDuplicates(["entry_id"])
    return vector_scores(
        entries.withColumns({"segment": F.lit(0), "scopes": scopes}), batch
    )


def _to_hits(top_hits: DataFrame) -> DataFrame:
    by_rank = top_hits.groupBy("request_id", "hit_rank")
    return by_rank.agg(
        F.max("score").alias("score"), F.max("entry_id").alias("entry_id")
    )


def _init_centroids(vectors: DataFrame) -> DataFrame:
    """Seed centroids by hashing each dimension's ``n`` vectors into ``sqrt(n)`` buckets and picking one per bucket."""
    with_dim = vectors.withColumn("length", F.size("embedding").cast("bigint"))
    # Safe to broadcast: the row count is bounded by the largest vector dimension.
    cell_counts = F.broadcast(
        with_dim.groupBy("length").agg(F.ceil(F.sqrt(F.count("*"))).alias("n_cells"))
    )
    cell_id = F.shiftleft("length", 32) + F.pmod(F.xxhash64("entry_id"), "n_cells")
    centroid = F.min_by("embedding", F.xxhash64("entry_id")).alias("centre")
    return (
        with_dim.join(cell_counts, "length")
        .groupBy(cell_id.alias("cell"))
        .agg(centroid)
    )


def _collect_centroids(cells: DataFrame) -> Centroids:
    table = cells.select("cell", "centre").toArrow().sort_by("cell")
    cell_ids = table["cell"].to_numpy()
    return {
        dim: (cell_ids[rows], matrix)
        for dim, rows, matrix in _group_by_dimension(table["centre"].combine_chunks())
    }


def _update_centroids(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Run one iteration of spherical k-means, with each task summing its vectors by nearest centroid."""

    def sum_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = {
            dim: np.zeros_like(matrix) for dim, (_, matrix) in centroids.items()
        }
        for record_batch in record_batches:
            for dim, _, matrix in _group_by_dimension(record_batch["embedding"]):
                np.add.at(
                    partial_sums[dim],
                    _rank_centroids(matrix, centroids[dim][1], 0, 1)[:, 0],
                    np.rint(matrix / SUM_QUANTIZATION_STEP),
                )
        for dim, sums in partial_sums.items():
            yield pa.record_batch(
                {
                    "cell": centroids[dim][0][sums.any(1)],
                    "centre": to_list_array(sums[sums.any(1)]),
                }
            )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_partition, "cell bigint, centre array<double>"
    )
    return partial_sums.groupBy("cell").agg(vector_sum("centre").alias("centre"))


def _nearest_clusters(centroids: Centroids, start: int, stop: int) -> Column:
    """Rank cells by centroid distance to each ``embedding`` and return the ids in the slice ``[start:stop]``."""

    def rank_cells(embeddings: pa.Array) -> pa.Array:
        ranked = [[]] * len(embeddings)
        for dim, rows, matrix in _group_by_dimension(embeddings):
            if dim in centroids:
                for row, cell_ids in zip(
                    rows,
                    centroids[dim][0][
                        _rank_centroids(matrix, centroids[dim][1], start, stop)
                    ],
                ):
                    ranked[row] = cell_ids
        return pa.array(ranked, pa.list_(pa.int64()))

    return F.arrow_udf(rank_cells, "array<bigint>")("embedding")


def _rank_centroids(
    matrix: np.ndarray, centroids: np.ndarray, start: int, stop: int
) -> np.ndarray:
    def rank_block(block: np.ndarray) -> np.ndarray:
        distances = -np.round(block @ centroids.T, 9)
        return (
            distances.argmin(1, keepdims=True)
            if stop == 1
            else distances.argsort(kind="stable")[:, start:stop]
        )

    num_blocks = len(matrix) * len(centroids) // MAX_SIMILARITIES_PER_BLOCK + 1
    return np.concatenate(
        [rank_block(block) for block in np.array_split(matrix, num_blocks)]
    )


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group valid vectors by dimension, yielding the dimension, row indices and normalized matrix of each group."""
    vectors = UnitVectors.of(embeddings)
    for dim in np.unique(vectors.shapes[vectors.shapes != UNUSABLE]).tolist():
        rows = np.flatnonzero(vectors.shapes == dim)
        yield dim, rows, vectors.matrix(np.arange(dim))[rows]

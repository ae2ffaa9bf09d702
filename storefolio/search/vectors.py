"""Exact cosine similarity search using matrix multiplication within tasks.

A request-entry pair is emitted as a row only if the entry is among the request's top candidates in an Arrow batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.operators.joins import (
    TILE_COLUMNS,
    bloom_filter_rows,
    partition_into_tiles,
)
from storefolio.search.requests import RequestBatch
from storefolio.search.scores import quantize_scores

SCORES_SCHEMA = (
    "request_id bigint, depth int, segment int, entry_id bigint, score double"
)
SCORES_ARROW_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "depth": pa.int32(),
        "segment": pa.int32(),
        "entry_id": pa.int64(),
        "score": pa.float64(),
    }
)

# Maximum requests and entries per matrix multiplication, to bound task memory.
REQUEST_BLOCK_ROWS = 256
ENTRY_BLOCK_ROWS = 20_000
# Entries are shuffled once per request tile in their scope, so each tile holds several request blocks.
REQUEST_BLOCKS_PER_TILE = 8

UNUSABLE, COUNTS = -1, 0


@dataclass(frozen=True)
class UnitVectors:
    """A column of dense or count vectors, L2-normalized and stored in coordinate (COO) format.

    Vectors are comparable only if they have the same value in ``shapes``: the dimension for a dense vector, ``COUNTS``
    for a count vector, or ``UNUSABLE`` for a vector that is null, is zero, or contains a null or non-finite element.
    """

    rows: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "UnitVectors":
        """Build unit vectors from an Arrow list array."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(column)), sizes)
        elements = column.flatten().to_numpy(zero_copy_only=False)
        if pa.types.is_integer(column.type.value_type):
            coords, counts = np.unique(
                rows << 32 | elements.astype(np.uint32), return_counts=True
            )
            rows = coords >> 32
            axes = coords & 0xFFFFFFFF
            values = counts.astype(np.float64)
            shapes = COUNTS
        else:
            axes = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
            values = elements.astype(np.float64)
            shapes = sizes
        norms = np.sqrt(np.bincount(rows, values * values, len(column)))
        is_valid = np.isfinite(norms) & (norms > 0)
        mask = is_valid[rows]
        return cls(
            rows[mask],
            axes[mask],
            values[mask] / norms[rows[mask]],
            np.where(is_valid, shapes, UNUSABLE),
        )

    def matrix(self, axes: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one row per vector and one column per axis. ``axes`` must be ascending."""
        matrix = np.zeros((len(self.shapes), len(axes)))
        mask = np.isin(self.axes, axes)
        matrix[self.rows[mask], np.searchsorted(axes, self.axes[mask])] = self.values[
            mask
        ]
        return matrix


def vector_scores(entries: DataFrame, batch: RequestBatch) -> DataFrame:
    """Return cosine similarities for at least the top ``depth`` in-scope entries per request and segment.

    A small batch is broadcast, so entries are not shuffled. A large batch is partitioned into tiles together with the
    entries in its requested scopes. Duplicates of an entry all land in the same tile, so there should be few of them.
    """
    entries = entries.select("segment", "entry_id", "embedding", "scopes")
    requests = batch.rows.select("request_id", "depth", "embedding", "scopes")
    if batch.is_small:
        broadcast_requests = entries.sparkSession.sparkContext.broadcast(
            requests.toArrow()
        )

        def score_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scorer = _BlockScorer(broadcast_requests.value)
            for record_batch in record_batches:
                yield from scorer.best_of(
                    pa.Table.from_batches([record_batch])
                ).to_batches()

        return entries.mapInArrow(score_partition, SCORES_SCHEMA)

    def explode_scopes(df: DataFrame) -> DataFrame:
        return df.withColumn("scope", F.explode("scopes")).withColumn(
            "scopes", F.array("scope")
        )

    scoped_requests = explode_scopes(requests)
    scoped_entries = bloom_filter_rows(
        explode_scopes(entries), scoped_requests, ["scope"]
    )
    scoped_requests, scoped_entries = partition_into_tiles(
        scoped_requests,
        scoped_entries,
        "scope",
        REQUEST_BLOCKS_PER_TILE * REQUEST_BLOCK_ROWS,
        ENTRY_BLOCK_ROWS,
    )
    tile_pairs = scoped_requests.groupBy("scope", *TILE_COLUMNS).cogroup(
        scoped_entries.groupBy("scope", *TILE_COLUMNS)
    )
    return tile_pairs.applyInArrow(
        lambda left, right: _BlockScorer(left).best_of(right), SCORES_SCHEMA
    )


class _BlockScorer:
    """Scores blocks of entries against requests that are preprocessed once per task."""

    def __init__(self, requests: pa.Table):
        vectors = UnitVectors.of(requests["embedding"].combine_chunks())
        self.ids = requests["request_id"].to_numpy()
        self.depths = requests["depth"].to_numpy()
        self.axes = np.unique(vectors.axes)
        self.matrix = vectors.matrix(self.axes)
        self.by_scope = dict(_rows_by_scope(requests, vectors.shapes))

    def best_of(self, entries: pa.Table) -> pa.Table:
        """Return the top-scoring entries per request and segment."""
        vectors = UnitVectors.of(entries["embedding"].combine_chunks())
        matrix = vectors.matrix(self.axes)
        ids = entries["entry_id"].to_numpy()
        results = []
        for (scope, shape, segment), rows in _rows_by_scope(
            entries, vectors.shapes, "segment"
        ):
            request_rows = self.by_scope.get((scope, shape), [])
            rows = rows[np.unique(ids[rows], return_index=True)[1]]
            for start in range(0, len(request_rows), REQUEST_BLOCK_ROWS):
                results.append(
                    self._best(
                        request_rows[start : start + REQUEST_BLOCK_ROWS],
                        segment,
                        ids[rows],
                        matrix[rows],
                    )
                )
        return pa.Table.from_batches(results, SCORES_ARROW_SCHEMA).combine_chunks()

    def _best(
        self,
        request_rows: np.ndarray,
        segment: int,
        ids: np.ndarray,
        matrix: np.ndarray,
    ) -> pa.RecordBatch:
        scores = self.matrix[request_rows] @ matrix.T
        k = min(self.depths[request_rows].max(), len(ids))
        # The ids are sorted ascending, so this key orders by quantized score descending, then by id.
        top_indices = np.argpartition(
            np.arange(len(ids)) - quantize_scores(scores) * len(ids), k - 1, axis=1
        )[:, :k]
        columns = [
            np.repeat(self.ids[request_rows], k),
            np.repeat(self.depths[request_rows], k),
            np.full(top_indices.size, segment, np.int32),
            ids[top_indices].ravel(),
            np.take_along_axis(scores, top_indices, axis=1).ravel(),
        ]
        return pa.record_batch(columns, SCORES_ARROW_SCHEMA)


def _rows_by_scope(
    table: pa.Table, shapes: np.ndarray, *extra_cols: str
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield the indices of rows with a valid vector, grouped by scope, shape and any ``extra_cols``."""
    scopes = table["scopes"].combine_chunks()
    rows = np.repeat(
        np.arange(len(scopes)), scopes.value_lengths().fill_null(0).to_numpy()
    )
    keys = {
        "scope": scopes.flatten(),
        "shape": shapes[rows],
        **{name: table[name].take(rows) for name in extra_cols},
    }
    valid_rows = (
        pa.table({**keys, "row": rows}).filter(shapes[rows] != UNUSABLE).drop_null()
    )
    groups = valid_rows.group_by(list(keys), use_threads=False).aggregate(
        [("row", "list")]
    )
    for *key, group in zip(
        *(groups[name].to_pylist() for name in keys), groups["row_list"]
    ):
        yield tuple(key), group.values.to_numpy()

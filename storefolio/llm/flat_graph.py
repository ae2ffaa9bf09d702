"""Flat proximity graph and range search over the unit vectors of one shard (Subramanya et al., 2019)."""

import numpy as np

from storefolio.llm.batches import Ragged

QUERIES_PER_BATCH = 64
NODES_PER_BATCH = 128
VALUES_PER_BATCH = 1 << 20

# Larger than any squared distance between unit vectors.
SENTINEL_DISTANCE = np.float32(8)


def robust_prune(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` neighbours for each vector from all other vectors, padding with -1.

    Each step selects the nearest candidate that is not occluded, meaning no selected neighbour is closer to it than
    the vector itself. This preserves edges in all directions. Once all candidates are occluded, the rule is relaxed
    to exclude only those that a selected neighbour is closer to by a factor of ``alpha``.
    """
    distances = np.maximum(2 - 2 * vectors @ vectors.T, 0).astype(np.float32)
    np.fill_diagonal(distances, 0)
    neighbours = np.full((len(vectors), degree), -1)
    for start in range(0, len(vectors), NODES_PER_BATCH):
        nodes = np.arange(start, min(start + NODES_PER_BATCH, len(vectors)))
        dist = distances[nodes]
        rows = np.arange(len(nodes))
        relaxed = dist / np.float32(alpha**2)
        neighbour_dist = np.full_like(dist, SENTINEL_DISTANCE)
        neighbour_dist[rows, nodes] = -1
        for slot in range(degree):
            priority = dist + SENTINEL_DISTANCE * (
                (neighbour_dist < dist).view(np.uint8) + (neighbour_dist < relaxed)
            )
            selected = priority.argmin(1)
            neighbours[nodes, slot] = np.where(
                priority[rows, selected] < 2 * SENTINEL_DISTANCE, selected, -1
            )
            np.minimum(neighbour_dist, distances[selected], out=neighbour_dist)
            neighbour_dist[rows, selected] = -1
    return neighbours


class FlatGraph:
    """Undirected proximity graph over unit ``vectors``, built from an edge list."""

    def __init__(self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        n_nodes = len(vectors)
        edges = np.unique(
            np.concatenate((sources * n_nodes + targets, targets * n_nodes + sources))
        )
        self.neighbours = Ragged(
            edges % n_nodes, np.searchsorted(edges, np.arange(n_nodes + 1) * n_nodes)
        )
        self.medoid = (vectors @ vectors.sum(0)).argmax()

    def search(
        self, queries: np.ndarray, query_nodes: np.ndarray, reach: float, beam: int
    ) -> np.ndarray:
        """Return a query-by-node mask of the visited nodes with cosine similarity of at least ``reach``.

        Each search starts at the medoid and at the query's own node, unless that is -1. It greedily expands the best
        frontier node while that scores higher than one of the top ``beam`` expanded nodes. Nodes that meet the
        threshold are always expanded and do not count towards the beam width.
        """
        matches = np.zeros((len(queries), len(self.vectors)), bool)
        for start in range(0, len(queries), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            self._walk(
                queries[batch].astype(np.float32),
                query_nodes[batch],
                reach,
                beam,
                matches[batch],
            )
        return matches

    def _walk(
        self,
        queries: np.ndarray,
        query_nodes: np.ndarray,
        reach: float,
        beam: int,
        matches: np.ndarray,
    ) -> None:
        rows = np.arange(len(queries))
        visited = np.zeros_like(matches)
        discovered = np.zeros_like(matches)
        frontier = np.full(matches.shape, -np.inf, np.float32)
        top_k = np.full((len(queries), beam), -np.inf, np.float32)
        discovered[:, self.medoid] = True
        discovered[rows[query_nodes >= 0], query_nodes[query_nodes >= 0]] = True
        while True:
            query_ids, nodes = np.divmod(
                np.flatnonzero(discovered & ~visited), len(self.vectors)
            )
            visited |= discovered
            cosines = paired_dot_products(queries, self.vectors, query_ids, nodes)
            matches[query_ids, nodes] = in_range = cosines >= reach
            frontier[query_ids, nodes] = np.where(in_range, -np.inf, cosines)
            best, worst = frontier.argmax(1), top_k.argmin(1)
            active = np.flatnonzero(frontier[rows, best] > top_k[rows, worst])
            top_k[active, worst[active]], frontier[active, best[active]] = (
                frontier[active, best[active]],
                -np.inf,
            )
            query_ids = np.append(query_ids[in_range], active)
            nodes = np.append(nodes[in_range], best[active])
            if not len(query_ids):
                return
            neighbours = self.neighbours.take(nodes)
            discovered[query_ids[neighbours.owners()], neighbours.values] = True


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows, in batches to bound memory use."""
    dots = np.empty(len(left_rows), left.dtype)
    batch_size = max(VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(dots), batch_size):
        batch = slice(start, start + batch_size)
        dots[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return dots

"""Exact Jaccard self-join of one tile of sets, using dual traversal of a signature tree.

Each token shared by at least two sets in the tile is assigned its own bit. A node stores the bitwise OR of its
descendants' bitmaps and the range of their set sizes. The number of bits common to two nodes is therefore an upper
bound on the overlap of any pair of their sets, and is the exact overlap for two leaves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from storefolio.llm.batches import Ragged

FAN_OUT = 4
# Maximum number of 64-bit words in the leaves of one tree, and in the node pairs compared in one step.
TREE_WORDS = 1 << 22
STEP_WORDS = 1 << 18

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Level:
    """One tree level: each node's bitmap, range of set sizes, and maximum popcount among its leaves."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    most_bits: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level, in which node ``n`` merges the ``FAN_OUT`` nodes starting at ``n * FAN_OUT``."""
        starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
            np.maximum.reduceat(self.most_bits, starts),
        )

    def promising(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, percent: int
    ) -> Pairs:
        """Return the candidate node pairs whose overlap upper bound meets the threshold for their smallest sets."""
        min_overlap = -(
            -percent
            * (self.smallest[left_nodes] + self.smallest[right_nodes])
            // (100 + percent)
        )
        max_overlap = np.minimum(self.largest, self.most_bits)
        size_mask = (
            np.minimum(max_overlap[left_nodes], max_overlap[right_nodes]) >= min_overlap
        )
        left_nodes = left_nodes[size_mask]
        right_nodes = right_nodes[size_mask]
        overlap_mask = (
            np.bitwise_count(self.bitmaps[left_nodes] & self.bitmaps[right_nodes]).sum(
                1
            )
            >= min_overlap[size_mask]
        )
        return left_nodes[overlap_mask], right_nodes[overlap_mask]


def find_similar_pairs(
    sets: Ragged, labels: np.ndarray, percent: int, members: np.ndarray | None = None
) -> Iterator[Pairs]:
    """Yield pairs of non-empty sets with different ``labels`` and a Jaccard similarity of at least ``percent``.

    Pairs are yielded in batches and may repeat. Callers can merge labels between batches to skip redundant pairs.
    """
    members = np.arange(len(sets)) if members is None else members
    member_sets = sets.take(members)
    token_ids = pa.array(member_sets.values).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(token_ids) > 1
    bitmap_words = -(-np.count_nonzero(is_shared) // 64)
    if len(members) * bitmap_words > TREE_WORDS and len(members) > 2:
        # Split the tile into three chunks; recursing on each pair of chunks covers every pair of sets.
        for chunk_pair in combinations(np.array_split(members, 3), 2):
            yield from find_similar_pairs(
                sets, labels, percent, np.concatenate(chunk_pair)
            )
    elif bitmap_words:
        shared_positions = np.flatnonzero(is_shared[token_ids])
        set_indices = member_sets.owners()[shared_positions]
        bit_indices = (np.cumsum(is_shared) - 1)[token_ids[shared_positions]]
        bitmaps = np.zeros(len(members) * bitmap_words, np.uint64)
        np.add.at(
            bitmaps,
            set_indices * bitmap_words + bit_indices // 64,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        # Similar sets usually have the same minimum shared token, so sorting by it puts them in the same subtrees.
        min_tokens = np.full(len(members), member_sets.values.max())
        np.minimum.at(min_tokens, set_indices, member_sets.values[shared_positions])
        sizes = np.diff(member_sets.offsets)
        n_bits = np.bincount(set_indices, minlength=len(members))
        order = np.lexsort((sizes, labels[members], min_tokens))
        levels = [
            Level(
                bitmaps.reshape(-1, bitmap_words)[order],
                sizes[order],
                sizes[order],
                n_bits[order],
            )
        ]
        while len(levels[-1].bitmaps) > 1:
            levels.append(levels[-1].parents())
        yield from _traverse(levels, members[order], labels, percent)


def _traverse(
    levels: list[Level], leaves: np.ndarray, labels: np.ndarray, percent: int
) -> Iterator[Pairs]:
    """Traverse depth-first, so that matches are found early and node pairs with a single common label are pruned."""
    batch_size = max(STEP_WORDS // (levels[0].bitmaps.shape[1] * FAN_OUT**2), 1)
    left_children, right_children = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(len(levels) - 2, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, left_nodes, right_nodes = stack.pop()
        left_nodes = (left_nodes[:, None] * FAN_OUT + left_children).ravel()
        right_nodes = (right_nodes[:, None] * FAN_OUT + right_children).ravel()
        is_valid = (left_nodes <= right_nodes) & (
            right_nodes < len(levels[height].bitmaps)
        )
        left_nodes, right_nodes = left_nodes[is_valid], right_nodes[is_valid]
        starts = np.arange(0, len(leaves), FAN_OUT**height)
        leaf_labels = labels[leaves]
        min_labels = np.minimum.reduceat(leaf_labels, starts)
        max_labels = np.maximum.reduceat(leaf_labels, starts)
        labels_differ = (min_labels[left_nodes] != max_labels[right_nodes]) | (
            max_labels[left_nodes] != min_labels[right_nodes]
        )
        left_nodes, right_nodes = levels[height].promising(
            left_nodes[labels_differ], right_nodes[labels_differ], percent
        )
        if height:
            batches = (
                slice(start, start + batch_size)
                for start in range(0, len(left_nodes), batch_size)
            )
            stack += (
                (height - 1, left_nodes[batch], right_nodes[batch]) for batch in batches
            )
        else:
            yield leaves[left_nodes], leaves[right_nodes]

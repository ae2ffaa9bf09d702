"""Word shingle sets, and blocking keys that similar sets are guaranteed to share.

Similar sets differ in at most ``h`` shingles. If the hash range is split into ``h + k`` buckets, the sets therefore
match exactly on at least ``k`` of them (Arasu, Ganti and Kaushik, 2006). Each key is a hash of one bucket's contents.
It covers several shingles from across the text, so unrelated texts do not share it even when they contain the same
phrase or passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from storefolio.llm.batches import split_words

# An odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length (``words``) and minimum Jaccard similarity (``percent``) used to match two texts.

    Each pair is searched for in the size class of its larger set. Class ``c`` covers set sizes up to ``2**c``.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must lie between 1 and 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with at least one word but too few for a full shingle yields a single shingle.
        """
        words, word_indices = split_words(pc.ascii_lower(texts))
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
        )
        # Zero-pad each text so that no shingle crosses into the next text.
        pad_size = self.words - 1
        padded = np.insert(
            word_hashes[word_indices.values],
            np.repeat(word_indices.offsets[1:], pad_size),
            0,
        )
        hashes = np.zeros(max(len(padded) - pad_size, 0), np.uint64)
        for offset in range(self.words):
            hashes = _mix_bits(hashes + padded[offset : offset + len(hashes)])
        n_words = np.diff(word_indices.offsets)
        starts = word_indices.offsets[:-1] + pad_size * np.arange(len(texts))
        stops = starts + np.maximum(n_words - pad_size, n_words > 0)
        return [
            _sorted_distinct(hashes[start:stop]) for start, stop in zip(starts, stops)
        ]

    def size_classes(self, size: int) -> range:
        """Return the size classes in which a set of this size can have a match, starting with its own."""
        return range(
            max(size - 1, 0).bit_length(),
            max(100 * size // self.percent - 1, 0).bit_length() + 1,
        )

    def most_differences(self, size: int, size_class: int) -> int:
        """Return the maximum size of the symmetric difference between a set and a match in the size class."""
        max_match_size = min(100 * size // self.percent, 1 << size_class)
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)

    def least_shared(self, size_class: int) -> int:
        """Return the minimum number of ``keys`` shared by two matching sets in the size class."""
        return self.most_differences(1 << size_class, size_class) // 5 + 3

    def keys(self, shingles: np.ndarray, size_class: int) -> np.ndarray:
        """Return the blocking keys of a set's largest buckets, taking ``most_differences`` plus ``least_shared``."""
        min_shared = self.least_shared(size_class)
        n_buckets = self.most_differences(1 << size_class, size_class) + min_shared
        bucket_ids = ((shingles >> 32) * n_buckets >> 32).view(np.int64)
        bucket_hashes = _mix_bits(
            np.arange(n_buckets, dtype=np.uint64) << 8 | size_class
        )
        np.add.at(bucket_hashes, bucket_ids, shingles)
        largest_buckets = np.argsort(
            -np.bincount(bucket_ids, minlength=n_buckets), kind="stable"
        )
        return bucket_hashes[
            largest_buckets[
                : self.most_differences(len(shingles), size_class) + min_shared
            ]
        ].view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * GOLDEN_RATIO_64
    return values ^ values >> 29


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))

"""Text embedders.

An embedder maps a text column to a vector column: either a dense ``array<float>`` or a sparse count vector encoded
as an ``array<int>`` of indices, one per occurrence. The default uses feature hashing (Weinberger et al., 2009), so
matching is lexical rather than semantic.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from storefolio.functions.text import tokenize
from storefolio.operators.inference import Embedder, ModelLoader, model_result_column


def hashed_counts(text: Column) -> Column:
    """Embed text as a 256-bucket sparse count vector, bucketing each token by the first byte of its MD5 digest."""
    return F.arrow_udf(_token_indexes, "array<int>")(tokenize(text))


def _token_indexes(token_lists: pa.Array) -> pa.Array:
    """Hash each distinct token once per batch, which is twice as fast as hashing every occurrence in the JVM."""
    encoded = token_lists.flatten().dictionary_encode()
    buckets = pa.array(map(_hash_token, encoded.dictionary.to_pylist()), pa.int32())
    end_offsets = np.cumsum(token_lists.value_lengths().fill_null(0).to_numpy())
    return pa.ListArray.from_arrays(
        np.append(0, end_offsets).astype(np.int32), buckets.take(encoded.indices)
    )


def _hash_token(token: str) -> int:
    return hashlib.md5(token.encode(), usedforsecurity=False).digest()[0]


def model_embedder(load_model: ModelLoader) -> Embedder:
    """Create an embedder from a Python model that maps text to a list of floats. Failed calls return null."""
    return lambda text: model_result_column(load_model, "array<float>", text)["output"]


def load_hashing_model(max_length: int) -> Callable[[str | None], str]:
    """Return a Python model equivalent to ``hashed_counts`` that outputs ``index:count`` pairs.

    The model raises ``ValueError`` if the text is null, exceeds ``max_length`` or has no tokens.
    """
    find_tokens = re.compile(r"[^\W_]+").findall
    cached_hash_token = lru_cache(maxsize=1 << 16)(_hash_token)

    def embed(text: str | None) -> str:
        if text is None:
            raise ValueError("the text is null")
        if len(text) > max_length:
            raise ValueError(f"the text exceeds {max_length} code points")
        counts = Counter(map(cached_hash_token, find_tokens(text.lower())))
        if not counts:
            raise ValueError("the text has no token")
        return ",".join(f"{index}:{count}" for index, count in sorted(counts.items()))

    return embed

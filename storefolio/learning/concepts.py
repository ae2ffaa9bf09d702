"""Word embeddings from random indexing (Sahlgren, 2005), so search can match texts that lack the query terms.

Each word has a fixed sparse signature derived from its hash, and a text's vector is the sum of its word signatures.
A word's embedding is the mean vector of the texts it co-occurs with, minus the global mean. Words that appear in
similar contexts therefore get similar embeddings, and words that appear in every context get near-zero ones.

Training takes one pass and one aggregation. Embeddings are stored in a table, one row per word, with no frequency cutoff.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once
from storefolio.functions.vectors import to_list_array, vector_sum
from storefolio.search.index import IndexSpec
from storefolio.session import checkpoint
from storefolio.sources.tables import Tables

VECTORS_TABLE = "word_vectors"

# Each signature is a sparse vector with SIGNATURE_NONZEROS entries of +1 or -1.
DIMENSIONS = 256
SIGNATURE_NONZEROS = 8
PAIRS_PER_BATCH = 8192

# Sentinel token added to every example, so its vector is the global mean of all texts.
ANY_WORD = ""


def signature_embedder(text: Column) -> Column:
    """Embed text as the L2-normalized sum of its word signatures. Requires no trained model."""
    return F.arrow_udf(_signature_lists, "array<float>")(_distinct_words(text))


@dataclass(frozen=True)
class ConceptModel:
    """Word embedding model with one learned ``vector`` per ``word``."""

    vectors: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, tables: Tables) -> "ConceptModel":
        """Train embeddings for the ``cue`` words from distinct (``cue``, ``text``) pairs and overwrite the saved model."""
        pairs = examples.select("cue", "text").dropna().distinct()
        cue_words = F.array_append(_distinct_words(F.col("cue")), ANY_WORD)
        bags = pairs.select(
            cue_words.alias("cue"), _distinct_words(F.col("text")).alias("words")
        )
        partial_sums = bags.mapInArrow(
            _sums_by_word, "word string, count bigint, sums array<float>"
        )
        totals = partial_sums.groupBy("word").agg(
            F.sum("count").alias("count"), vector_sum("sums").alias("sums")
        )
        mean = F.transform("sums", lambda total: total / F.col("count"))
        means = checkpoint(totals.select("word", mean.alias("mean")))
        global_mean = means.where(F.col("word") == ANY_WORD).select("mean").scalar()
        word_means = means.where(F.col("word") != ANY_WORD).withColumn(
            "overall", evaluate_once(global_mean)
        )
        vector = F.zip_with(
            "mean", "overall", lambda x, y: (x - y).cast("float")
        ).alias("vector")
        return cls(tables.replace(VECTORS_TABLE, word_means.select("word", vector)))

    @classmethod
    def load(cls, tables: Tables) -> "ConceptModel":
        """Load the model saved by ``fit``."""
        return cls(tables.read(VECTORS_TABLE))

    def embed_requests(self, requests: DataFrame) -> DataFrame:
        """Set ``embedding`` to the sum of the ``query_text`` word vectors; null if all words are out of vocabulary."""
        words = requests.select(
            "request_id", F.explode(_distinct_words(F.col("query_text"))).alias("word")
        )
        embeddings = (
            words.join(self.vectors, "word")
            .groupBy("request_id")
            .agg(vector_sum("vector").alias("embedding"))
        )
        return checkpoint(
            requests.drop("embedding").join(embeddings, "request_id", "left")
        )

    def applied_to(self, spec: IndexSpec) -> IndexSpec:
        """Return a copy of ``spec`` that embeds index entries with signatures and requests with this model."""
        return replace(
            spec, embedder=signature_embedder, embed_requests=self.embed_requests
        )


def _distinct_words(text: Column) -> Column:
    """Extract the distinct words of a text. Numbers are excluded because they carry no topic information."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{2,}"), 0))


def _signature_lists(bags: pa.Array) -> pa.Array:
    return to_list_array(_signature_sums(bags))


def _signature_sums(bags: pa.Array) -> np.ndarray:
    encoded = bags.flatten().dictionary_encode()
    digests = b"".join(
        hashlib.shake_128(word.encode()).digest(2 * SIGNATURE_NONZEROS)
        for word in encoded.dictionary.to_pylist()
    )
    hashes = np.frombuffer(digests, "<i2").reshape(-1, SIGNATURE_NONZEROS)[
        encoded.indices.to_numpy()
    ]
    flat_indices = _parent_indices(bags)[:, None] * DIMENSIONS + hashes % DIMENSIONS
    signs = np.where(hashes < 0, -1, 1)
    sums = np.bincount(
        flat_indices.ravel(), signs.ravel(), len(bags) * DIMENSIONS
    ).reshape(-1, DIMENSIONS)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


def _sums_by_word(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        vectors = _signature_sums(batch["words"])
        encoded = batch["cue"].flatten().dictionary_encode()
        order = np.argsort(encoded.indices.to_numpy(), kind="stable")
        word_ids = encoded.indices.to_numpy()[order]
        text_ids = _parent_indices(batch["cue"])[order]
        sums = np.zeros((len(encoded.dictionary), DIMENSIONS), np.float32)
        for start in range(0, len(word_ids), PAIRS_PER_BATCH):
            unique_ids, group_starts = np.unique(
                word_ids[start : start + PAIRS_PER_BATCH], return_index=True
            )
            sums[unique_ids] += np.add.reduceat(
                vectors[text_ids[start : start + PAIRS_PER_BATCH]], group_starts
            )
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "count": np.bincount(word_ids),
                "sums": to_list_array(sums),
            }
        )


def _parent_indices(bags: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(bags)), bags.value_lengths().fill_null(0).to_numpy())

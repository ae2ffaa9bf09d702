"""BM25 keyword relevance scoring (Robertson and Zaragoza, 2009)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.text import tokenize
from storefolio.operators.joins import fits_broadcast
from storefolio.search.index import SearchIndex, token_key
from storefolio.search.requests import RequestBatch

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
B = 0.75

# Adds the ``scopes`` array column to index entries or postings.
ScopeTransform = Callable[[DataFrame], DataFrame]


def inverse_document_frequency(doc_frequency: Column, num_entries: Column) -> Column:
    """Compute a token's BM25 inverse document frequency (IDF)."""
    return F.log(1 + (num_entries - doc_frequency + 0.5) / (doc_frequency + 0.5))


def term_frequency_weight(
    frequency: Column, token_count: Column, mean_token_count: Column
) -> Column:
    """Compute the length-normalized BM25 weight of a token that occurs ``frequency`` times in an entry."""
    return (
        (BM25_K1 + 1)
        * frequency
        / (frequency + BM25_K1 * (1 - B + B * token_count / mean_token_count))
    )


def keyword_scores(
    index: SearchIndex,
    batch: RequestBatch,
    add_scopes: ScopeTransform,
    *attributes: str
) -> DataFrame:
    """Score each request against the in-scope entries that share a token with its ``query_text``.

    Statistics cover the whole index, so a filter changes which entries are scored but not their scores. The given
    entry ``attributes`` are included in the output.
    """
    tokens = F.array_distinct(tokenize("query_text"))
    totals = index.totals().select(F.struct("entry_count", "occurrences")).scalar()
    terms = batch.rows.select(
        "request_id",
        "depth",
        F.explode("scopes").alias("scope"),
        F.explode(tokens).alias("token"),
    )
    # Each request explodes to one term per token and scope, so even a small batch may be too large to broadcast.
    with_hint = (
        F.broadcast
        if batch.is_small and fits_broadcast(terms)
        else lambda df: df.hint("rebalance")
    )
    weighted_terms = (
        index.statistics.join(with_hint(terms), "token")
        .groupBy(terms.columns)
        .agg(F.sum("entry_count").alias("entry_count"))
        .select(
            *terms.columns,
            inverse_document_frequency(
                F.col("entry_count"), totals["entry_count"]
            ).alias("rarity"),
            F.try_divide(totals["occurrences"], totals["entry_count"]).alias(
                "mean_token_count"
            ),
        )
    )
    postings = batch.narrowed(
        index.postings, "token_key", F.transform(tokens, token_key)
    )
    weight = F.col("rarity") * term_frequency_weight(
        F.col("frequency"), F.col("token_count"), F.col("mean_token_count")
    )
    return (
        add_scopes(postings)
        .withColumn("scope", F.explode("scopes"))
        .join(with_hint(weighted_terms), ["token", "scope"])
        .groupBy("request_id", "depth", "segment", "entry_id", *attributes)
        .agg(F.sum(weight).alias("score"))
    )

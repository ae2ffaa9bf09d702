"""Top-k passage retrieval per group for a single question, from an index or directly from chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once
from storefolio.functions.text import tokenize
from storefolio.operators.joins import broadcast_if_small
from storefolio.search.index import SearchIndex
from storefolio.search.keywords import (
    keyword_scores,
    term_frequency_weight,
    inverse_document_frequency,
)
from storefolio.search.requests import RequestBatch
from storefolio.search.scores import top_k_per_group
from storefolio.session import checkpoint
from storefolio.sources.tables import create_literal_df


def best_indexed_passages(
    index: SearchIndex, question: str, group_col: str, top_k: int
) -> DataFrame:
    """Compute ``best_passages`` from an index, reading only the postings for the question's tokens.

    The index must have a key and include ``group_col`` as an attribute.
    """
    request = {"request_id": 0, "query_text": question, "depth": top_k, "scopes": [0]}
    schema = "request_id bigint, query_text string, depth int, scopes array<int>"
    batch = RequestBatch.of(
        create_literal_df(index.entries.sparkSession, [request], schema)
    )
    scores = keyword_scores(
        index, batch, lambda df: df.withColumn("scopes", F.lit([0])), group_col
    )
    top_hits = broadcast_if_small(top_k_per_group(scores, top_k, group_col))
    texts = index.entries.select("segment", "entry_id", index.spec.text)
    return texts.join(top_hits, ["segment", "entry_id"]).select(
        group_col, "hit_rank", "score", index.spec.text
    )


def best_passages(
    chunks: DataFrame, question: str, group_col: str, top_k: int
) -> DataFrame:
    """Return the ``top_k`` chunks by BM25 for each value of ``group_col``, with ``hit_rank`` and ``score``.

    A single pass reduces each chunk to its token count and query term frequencies; only chunks that contain a query
    token keep their text. Statistics cover all chunks, counting each ``chunk_id`` once.
    """
    question_df = create_literal_df(
        chunks.sparkSession, [{"question": question}], "question string"
    )
    query_tokens = question_df.select(F.array_distinct(tokenize("question"))).first()[
        0
    ] or [""]
    frequencies = {
        f"frequency_{i}": F.size("tokens") - F.size(F.array_remove("tokens", token))
        for i, token in enumerate(query_tokens)
    }
    is_match = F.arrays_overlap("tokens", F.lit(query_tokens))
    chunk_stats = checkpoint(
        chunks.where(F.isnotnull("chunk"))
        .withColumn("tokens", evaluate_once(tokenize("chunk")))
        .select(
            F.col("chunk_id").alias("entry_id"),
            F.size("tokens").alias("token_count"),
            *(frequency.alias(name) for name, frequency in frequencies.items()),
            *(
                F.when(is_match, F.col(name)).alias(name)
                for name in (group_col, "chunk")
            ),
        )
        .distinct()
    )
    num_entries, mean_token_count, *doc_frequencies = chunk_stats.select(
        F.count("*"),
        F.avg("token_count"),
        *(F.count_if(F.col(name) > 0) for name in frequencies),
    ).first()
    score = sum(
        inverse_document_frequency(F.lit(doc_frequency), F.lit(num_entries))
        * term_frequency_weight(
            F.col(name), F.col("token_count"), F.lit(mean_token_count)
        )
        for name, doc_frequency in zip(frequencies, doc_frequencies)
    )
    scores = chunk_stats.where(F.isnotnull("chunk")).withColumns(
        {"score": score, "depth": F.lit(top_k)}
    )
    return top_k_per_group(scores, top_k, group_col).select(
        group_col, "hit_rank", "score", "chunk"
    )

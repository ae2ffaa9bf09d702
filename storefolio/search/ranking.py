"""Keyword, vector and hybrid search over an index.

A request has a ``request_id``, a ``query_text`` and ``max_hits``. Its filter is either ``filter_attribute`` and
``filter_value`` (both null if unfiltered), or ``scopes``: mutually exclusive keys built by ``filter_scope_key``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefolio.operators.joins import broadcast_if_small
from storefolio.search.index import IndexSpec, SearchIndex
from storefolio.search.keywords import ScopeTransform, keyword_scores
from storefolio.search.requests import RequestBatch
from storefolio.search.scores import quantized_score, top_k_per_group
from storefolio.search.vectors import vector_scores

# Reciprocal rank fusion (Cormack, Clarke and Büttcher, 2009): hits per input ranking, and the rank smoothing constant.
FUSION_DEPTH = 100
FUSION_OFFSET = 60

UNFILTERED_SCOPE = ""


def filter_scope_key(attribute: Column, value: Column) -> Column:
    """Encode a filter as a string, so it can be part of the join key instead of a post-join predicate."""
    return F.concat(attribute, F.lit("="), value)


def attribute_scopes(spec: IndexSpec) -> ScopeTransform:
    """Return a transform that gives each entry the unfiltered scope plus one scope per attribute value."""
    scopes = F.array(
        F.lit(UNFILTERED_SCOPE),
        *(filter_scope_key(F.lit(name), F.col(name)) for name in spec.attributes)
    )
    return lambda df: df.withColumn("scopes", scopes)


def keyword_search(
    index: SearchIndex, requests: DataFrame, add_scopes: ScopeTransform | None = None
) -> DataFrame:
    """Return the top ``max_hits`` entries per request by BM25. Filters are applied before the limit."""
    batch = _build_request_batch(requests.drop("embedding"), F.col("max_hits"))
    scores = keyword_scores(index, batch, add_scopes or attribute_scopes(index.spec))
    return _select_hit_columns(index, _fetch_and_rank(index, scores, batch))


def vector_search(
    index: SearchIndex, requests: DataFrame, add_scopes: ScopeTransform | None = None
) -> DataFrame:
    """Return the top ``max_hits`` entries per request by cosine similarity, keeping only positive scores."""
    batch = _build_request_batch(
        _with_query_embedding(index, requests), F.col("max_hits")
    )
    scores = vector_scores(
        (add_scopes or attribute_scopes(index.spec))(index.entries), batch
    ).where("score > 0")
    return _select_hit_columns(index, _fetch_and_rank(index, scores, batch))


def hybrid_search(
    index: SearchIndex,
    requests: DataFrame,
    add_scopes: ScopeTransform | None = None,
    cosine_threshold: float = 0.0,
) -> DataFrame:
    """Return the top ``max_hits`` entries per request by reciprocal rank fusion of keyword and vector rankings."""
    add_scopes = add_scopes or attribute_scopes(index.spec)
    batch = _build_request_batch(
        _with_query_embedding(index, requests), F.lit(FUSION_DEPTH)
    )
    by_keyword = keyword_scores(index, batch, add_scopes).withColumn(
        "method", F.lit("keyword")
    )
    by_vector = vector_scores(add_scopes(index.entries), batch).where(
        F.col("score") > cosine_threshold
    )
    rankings = _fetch_and_rank(
        index,
        by_keyword.union(by_vector.withColumn("method", F.lit("vector"))),
        batch,
        "method",
    )
    fused = rankings.groupBy(
        "request_id", "segment", "entry_id", "copy", *_columns_to_fetch(index.spec)
    ).agg(F.sum(1 / (FUSION_OFFSET + F.col("hit_rank"))).alias("score"))
    limits = batch.hinted(batch.rows.select("request_id", "max_hits"))
    return _select_hit_columns(
        index,
        _with_hit_rank(index, fused)
        .join(limits, "request_id")
        .where("hit_rank <= max_hits"),
    )


def search_responses(
    requests: DataFrame, hits: DataFrame, spec: IndexSpec
) -> DataFrame:
    """Build one JSON ``response`` per request, with only the requested ``columns`` in its ``results``."""
    values = F.create_map(
        *(
            expr
            for name in spec.columns
            for expr in (F.lit(name), F.col(name).cast("string"))
        )
    )
    hits_by_request = hits.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hit_rank", values))).alias("hits")
    )
    ranks = F.coalesce(F.sort_array(F.map_keys("hits")), F.array().cast("array<int>"))

    def project_hit(rank: Column) -> Column:
        return F.map_filter(
            F.col("hits")[rank], lambda name, _: F.array_contains("columns", name)
        )

    return requests.join(hits_by_request, "request_id", "left").select(
        "request_id",
        F.size(ranks).cast("bigint").alias("hit_count"),
        F.to_json(F.struct(F.transform(ranks, project_hit).alias("results"))).alias(
            "response"
        ),
    )


def _with_query_embedding(index: SearchIndex, requests: DataFrame) -> DataFrame:
    if index.spec.embed_requests:
        return index.spec.embed_requests(requests)
    embedder = index.spec.embedder
    return (
        requests.withColumn("embedding", embedder(F.col("query_text")))
        if embedder
        else requests
    )


def _build_request_batch(requests: DataFrame, depth: Column) -> RequestBatch:
    if "scopes" not in requests.columns:
        attribute = F.col("filter_attribute")
        value = F.col("filter_value")
        scope = F.when(attribute.isNull(), UNFILTERED_SCOPE).otherwise(
            filter_scope_key(attribute, value)
        )
        requests = requests.withColumn("scopes", F.array(scope))
    return RequestBatch.of(requests.withColumn("depth", depth))


def _columns_to_fetch(spec: IndexSpec) -> list[str]:
    return list(dict.fromkeys((*spec.tie_breakers, *spec.columns)))


def _fetch_and_rank(
    index: SearchIndex, scores: DataFrame, batch: RequestBatch, *group_cols: str
) -> DataFrame:
    """Fetch the entries for each segment's top-k candidates, expand their duplicates, and rank them."""
    candidates = broadcast_if_small(
        top_k_per_group(scores, batch.max_depth, "request_id", "segment", *group_cols)
    )
    max_copies = F.col("depth") - F.col("hit_rank") + 1
    fetched = (
        index.entries.select(
            "segment", "entry_id", "copies", *_columns_to_fetch(index.spec)
        )
        .join(candidates, ["segment", "entry_id"])
        .repartition("request_id")
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("copies", max_copies)))
        )
    )
    return _with_hit_rank(index, fetched, *group_cols).where("hit_rank <= depth")


def _with_hit_rank(index: SearchIndex, df: DataFrame, *group_cols: str) -> DataFrame:
    tie_breakers = map(
        F.asc_nulls_last, (*index.spec.tie_breakers, "segment", "entry_id", "copy")
    )
    window = Window.partitionBy("request_id", *group_cols).orderBy(
        quantized_score().desc(), *tie_breakers
    )
    return df.withColumn("hit_rank", F.row_number().over(window))


def _select_hit_columns(index: SearchIndex, ranked: DataFrame) -> DataFrame:
    return ranked.select("request_id", "hit_rank", "score", *index.spec.columns)

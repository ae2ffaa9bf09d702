"""Jobs that build the search indexes and run the saved search requests.

Given ``index_dir`` (the ``output_dir`` of an earlier build), a search job queries that index and reads only the
requests from ``input_dir``. Otherwise, it first builds the required index in a scratch directory.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefolio.learning.concepts import ConceptModel
from storefolio.operators.inference import Embedder
from storefolio.operators.reshape import structured_records
from storefolio.retail import derived, search
from storefolio.retail.landing import EXTRACTED_TABLE
from storefolio.retail.search import (
    CHUNKS_SERVICE,
    FINDINGS_INDEX,
    FINDINGS_SERVICE,
    SecureChunkIndex,
)
from storefolio.retail.tables import LAYOUTS
from storefolio.search import nearest, ranking
from storefolio.search.embedders import hashed_counts
from storefolio.search.index import IndexSpec, SearchIndex
from storefolio.search.nearest import CellIndex
from storefolio.search.passages import best_indexed_passages, best_passages
from storefolio.search.requests import SearchService, parse_requests, valid_requests
from storefolio.sources.tables import Tables

VECTOR_INDEX_FOLDER = "vector_index"


def validate_search_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the saved requests and quarantine malformed ones in ``rejected_requests`` with a rejection reason."""
    parsed = parse_requests(
        Tables(spark, input_dir).read("search_requests"), search.SERVICES
    )
    rejected = parsed.where(F.isnotnull("rejection")).select(
        "request_id", "service_name", "rejection"
    )
    Tables.for_output(spark, output_dir).replace("rejected_requests", rejected)
    is_valid = F.isnull("rejection").alias("is_valid")
    return parsed.select(
        "request_id",
        is_valid,
        "query_text",
        "max_hits",
        "filter_attribute",
        "filter_value",
    )


def build_findings_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    spec: IndexSpec = FINDINGS_INDEX,
) -> DataFrame:
    """Build the index of structured findings and return its vocabulary."""
    return derived.build_index(
        Tables(spark, input_dir), Tables.for_output(spark, output_dir), spec
    ).vocabulary()


def keyword_search(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Rank structured findings by keyword relevance, applying each request's filter and limit."""
    requests = _load_valid_requests(spark, input_dir, FINDINGS_SERVICE)
    index = _load_or_build_findings_index(
        spark,
        input_dir,
        index_dir,
        replace(FINDINGS_INDEX, embedder=None),
        only_for=requests,
    )
    return ranking.keyword_search(index, requests)


def findings_vector_search(
    spark: SparkSession,
    input_dir: str,
    index_dir: str | None = None,
    embedder: Embedder = hashed_counts,
) -> DataFrame:
    """Rank structured findings by vector similarity. A prebuilt index must use the same ``embedder``."""
    index = _load_or_build_findings_index(
        spark,
        input_dir,
        index_dir,
        replace(FINDINGS_INDEX, embedder=embedder, keywords=False),
    )
    return ranking.vector_search(
        index, _load_valid_requests(spark, input_dir, FINDINGS_SERVICE)
    )


def hybrid_search(
    spark: SparkSession,
    input_dir: str,
    index_dir: str | None = None,
    embedder: Embedder = hashed_counts,
    concepts_dir: str | None = None,
) -> DataFrame:
    """Rank structured findings by combining keyword and vector search.

    The default embeddings are lexical. For semantic search, pass a model-based ``embedder``, or set ``concepts_dir`` to
    the output of ``learned_concept_search``, which can also serve as ``index_dir``. A prebuilt index must use the same
    embeddings.
    """
    spec = replace(FINDINGS_INDEX, embedder=embedder)
    if concepts_dir:
        spec = ConceptModel.load(Tables(spark, concepts_dir)).applied_to(spec)
    index = _load_or_build_findings_index(spark, input_dir, index_dir, spec)
    return ranking.hybrid_search(
        index, _load_valid_requests(spark, input_dir, FINDINGS_SERVICE)
    )


def search_responses(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Return one JSON response per findings request, containing only the requested columns."""
    requests = _load_valid_requests(spark, input_dir, FINDINGS_SERVICE)
    index = _load_or_build_findings_index(
        spark, input_dir, index_dir, FINDINGS_INDEX, only_for=requests
    )
    return ranking.search_responses(
        requests, ranking.hybrid_search(index, requests), FINDINGS_INDEX
    )


def build_chunk_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the permission-aware index of raw chunks and return its entries."""
    tables = Tables.for_output(spark, output_dir).below(search.CHUNK_INDEX_FOLDER)
    return SecureChunkIndex.build(Tables(spark, input_dir), tables).listing()


def update_chunk_access(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    chunks_dir: str | None = None,
) -> DataFrame:
    """Refresh a chunk index's document permissions without reindexing its text, and return the reader counts.

    Set ``chunks_dir`` when the indexed chunks are not in ``input_dir``, for example after ``folder_to_search``.
    """
    tables = Tables.for_output(spark, output_dir).below(search.CHUNK_INDEX_FOLDER)
    chunks = Tables(spark, chunks_dir or input_dir).read("docs_chunks")
    return search.save_chunk_access(Tables(spark, input_dir), chunks, tables)[
        0
    ].reader_counts()


def secure_chunk_search(
    spark: SparkSession, input_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Run hybrid search over the raw chunks, returning only those the requesting user is authorized to read."""
    requests = _load_valid_requests(spark, input_dir, CHUNKS_SERVICE)
    tables = Tables.for_output(spark, index_dir).below(search.CHUNK_INDEX_FOLDER)
    if index_dir:
        return SecureChunkIndex.load(tables).search(requests)
    return SecureChunkIndex.build(
        Tables(spark, input_dir), tables, only_for=requests
    ).search(requests)


def chunk_vector_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the exact nearest chunks for each request's embedding. For administrators: permissions are not enforced."""
    hits = nearest.exact_neighbours(
        _load_chunk_vectors(spark, input_dir),
        _load_valid_requests(spark, input_dir, CHUNKS_SERVICE),
    )
    return hits.withColumnRenamed("entry_id", "chunk_id")


def approx_chunk_search(
    spark: SparkSession,
    input_dir: str,
    index_dir: str | None = None,
    probes: int = nearest.NUM_PROBES,
) -> DataFrame:
    """Run approximate nearest neighbour search for each request's embedding, scoring only chunks in the nearest cells.

    Each request initially scans ``probes`` index cells, then keeps doubling that number while its results improve.
    """
    tables = Tables.for_output(spark, index_dir).below(VECTOR_INDEX_FOLDER)
    index = (
        CellIndex.load(tables)
        if index_dir
        else CellIndex.build(_load_chunk_vectors(spark, input_dir), tables)
    )
    hits = index.neighbours(
        _load_valid_requests(spark, input_dir, CHUNKS_SERVICE), probes
    )
    return hits.withColumnRenamed("entry_id", "chunk_id")


def build_vector_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the index for approximate chunk search and return its cell sizes, to check for skew."""
    tables = Tables.for_output(spark, output_dir).below(VECTOR_INDEX_FOLDER)
    return CellIndex.build(_load_chunk_vectors(spark, input_dir), tables).cells.select(
        "cell", "size"
    )


def store_briefing(
    spark: SparkSession,
    input_dir: str,
    question: str = "refrigeration issues",
    passages: int = 3,
    index_dir: str | None = None,
) -> DataFrame:
    """Summarize each store with all its measures and the passages most relevant to a question.

    With a chunk index in ``index_dir``, only the postings for the query terms are read; otherwise all chunks are scanned.
    """
    source = Tables(spark, input_dir)
    if index_dir:
        index = SearchIndex.load(
            search.CHUNK_INDEX,
            Tables(spark, index_dir).below(search.CHUNK_INDEX_FOLDER),
        )
        top_passages = best_indexed_passages(index, question, "library_name", passages)
    else:
        top_passages = best_passages(
            source.read_spread("docs_chunks"), question, "library_name", passages
        )
    return search.store_briefing(
        structured_records(source.read_spread(EXTRACTED_TABLE), LAYOUTS),
        top_passages,
        passages,
    )


def _load_valid_requests(
    spark: SparkSession, input_dir: str, service: SearchService
) -> DataFrame:
    return valid_requests(Tables(spark, input_dir).read("search_requests"), service)


def _load_findings_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    return search.findings_corpus(Tables(spark, input_dir).read_spread(EXTRACTED_TABLE))


def _load_or_build_findings_index(
    spark: SparkSession,
    input_dir: str,
    index_dir: str | None,
    spec: IndexSpec,
    only_for: DataFrame | None = None,
) -> SearchIndex:
    tables = Tables.for_output(spark, index_dir).below(search.FINDINGS_INDEX_FOLDER)
    if index_dir:
        return SearchIndex.load(spec, tables)
    return SearchIndex.build(
        _load_findings_corpus(spark, input_dir), spec, tables, only_for
    )


def _load_chunk_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    chunks = Tables(spark, input_dir).read("docs_chunks").where(F.isnotnull("chunk"))
    return chunks.select(F.col("chunk_id").alias("entry_id"), "embedding")

"""Search services for structured findings (filtered by store, type and severity) and access-controlled raw chunks."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import ColumnOrName
from storefolio.functions.text import tokenize
from storefolio.functions.values import store_number
from storefolio.operators.identity import with_chunk_metadata
from storefolio.operators.joins import (
    get_broadcast_threshold,
    skew_safe_lookup,
    total_bytes,
)
from storefolio.operators.metrics import store_measures
from storefolio.operators.permissions import Access, Places, chunk_folder
from storefolio.operators.reshape import structured_records
from storefolio.retail.model import MODELS
from storefolio.retail.tables import LAYOUTS, search_corpus
from storefolio.search.index import IndexSpec, SearchIndex
from storefolio.search.ranking import hybrid_search
from storefolio.search.requests import SearchService
from storefolio.session import checkpoint, run_concurrently
from storefolio.sources.tables import Tables

LIBRARY_PREFIX = "store-"
FINDINGS_INDEX_FOLDER = "findings_index"
CHUNK_INDEX_FOLDER = "chunk_index"

FINDINGS_INDEX = IndexSpec(
    text="search_text",
    columns=(
        "store_number",
        "doc_type",
        "severity",
        "search_text",
        "file_name",
        "event_date",
    ),
    attributes=("store_number", "doc_type", "severity"),
)
CHUNK_INDEX = IndexSpec(
    text="chunk",
    columns=("chunk_id", "full_name", "chunk"),
    attributes=("file_id", "library_name", "folder"),
    key="chunk_id",
    embedder=None,
)
# For chunks that have no external embeddings and whose IDs depend on file arrival order.
TEXT_CHUNK_INDEX = IndexSpec(
    "chunk", ("full_name", "chunk_index", "chunk"), CHUNK_INDEX.attributes
)

FINDINGS_SERVICE = SearchService(
    "findings",
    FINDINGS_INDEX.columns,
    "@eq",
    FINDINGS_INDEX.attributes,
    {"store_number": store_number},
)
CHUNKS_SERVICE = SearchService(
    "chunks",
    ("full_name", "chunk"),
    "@contains",
    ("user_emails",),
    {"user_emails": F.lower},
)
SERVICES = (FINDINGS_SERVICE, CHUNKS_SERVICE)


def findings_corpus(raw: DataFrame) -> DataFrame:
    """Build the search corpus for all four structured tables in a single pass over the extraction table."""
    return search_corpus(structured_records(raw, LAYOUTS))


def library_of(store: ColumnOrName) -> Column:
    """Return the name of a store's document library."""
    return F.concat(F.lit(LIBRARY_PREFIX), store)


def store_number_from_library(library: ColumnOrName) -> Column:
    """Extract the store number from a library name."""
    return F.regexp_replace(library, "^" + LIBRARY_PREFIX, "")


def indexable_chunks(chunks: DataFrame) -> DataFrame:
    """Add the ``file_id``, ``full_name`` and ``folder`` columns required by the chunk index."""
    return with_chunk_metadata(chunks).withColumn("folder", chunk_folder())


def save_chunk_access(
    synced: Tables, chunks: DataFrame, tables: Tables
) -> tuple[Access, Places]:
    """Resolve read access to ``chunks`` from the grants and groups in ``synced`` and save it alongside the index."""
    folders = synced.read("library_folders")
    tasks = [
        lambda: Access.resolve(synced, chunks).save(tables),
        lambda: Places.resolve(chunks, folders).save(tables),
    ]
    return tuple(run_concurrently(tables.spark, tasks))


@dataclass(frozen=True)
class SecureChunkIndex:
    """Search index over raw chunks with document-level access control.

    Permissions are stored alongside the index and applied per request, so changing them requires no reindexing.
    """

    index: SearchIndex
    access: Access
    places: Places

    @classmethod
    def build(
        cls, synced: Tables, tables: Tables, only_for: DataFrame | None = None
    ) -> "SecureChunkIndex":
        """Index the chunks in ``synced`` and resolve their permissions, overwriting any index in ``tables``."""
        chunks = indexable_chunks(synced.read_spread("docs_chunks"))
        build_index = partial(SearchIndex.build, chunks, CHUNK_INDEX, tables, only_for)
        resolve_access = partial(
            save_chunk_access, synced, synced.read("docs_chunks"), tables
        )
        index, (access, places) = run_concurrently(
            tables.spark, [build_index, resolve_access]
        )
        return cls(index, access, places)

    @classmethod
    def load(cls, tables: Tables) -> "SecureChunkIndex":
        """Load a saved index, detecting whether it uses ``CHUNK_INDEX`` or ``TEXT_CHUNK_INDEX``."""
        spec = (
            CHUNK_INDEX
            if CHUNK_INDEX.key in tables.read("entries").columns
            else TEXT_CHUNK_INDEX
        )
        return cls(
            SearchIndex.load(spec, tables), Access.load(tables), Places.load(tables)
        )

    def listing(self) -> DataFrame:
        """List each indexed chunk with its document, token count and reader count."""
        token_count = F.size(tokenize("chunk")).cast("bigint").alias("token_count")
        entries = self.index.entries.select(
            "chunk_id", "file_id", "full_name", token_count
        )
        with_reader_counts = skew_safe_lookup(
            entries, self.access.reader_counts(), "file_id"
        )
        return with_reader_counts.select(
            *entries.columns, F.zeroifnull("reader_count").alias("reader_count")
        )

    def search(self, requests: DataFrame) -> DataFrame:
        """Run hybrid search over the chunks readable by the user in each request's ``filter_value``.

        Requests without a user return no results. A non-empty ``libraries`` array limits the search to those libraries.
        Each chunk is tagged via its folder with one audience (the set of requesting users with read access), and a
        request searches the audiences containing its user. This avoids fan-out per user or per readable document.
        """
        request_users = requests.select(F.col("filter_value").alias("user_email"))
        audiences = self.access.only_for(request_users).audiences(self.places)
        audiences = checkpoint(
            audiences.withColumn("audience", F.sha2(F.to_json("user_emails"), 224))
        )
        audience_lookup = audiences.select("folder", "file_id", "audience")
        by_library = "libraries" in requests.columns
        tasks = [
            partial(_with_scopes, requests, audiences, by_library),
            audience_lookup.select(total_bytes()).first,
        ]
        scoped_requests, (lookup_bytes,) = run_concurrently(
            requests.sparkSession, tasks
        )
        maybe_broadcast = (
            F.broadcast
            if lookup_bytes <= get_broadcast_threshold(requests.sparkSession)
            else lambda df: df
        )
        folder_defaults = maybe_broadcast(
            audience_lookup.where(F.isnull("file_id")).select(
                "folder", F.col("audience").alias("usual")
            )
        )
        file_overrides = maybe_broadcast(audience_lookup.where(F.isnotnull("file_id")))

        def apply_access_scopes(df: DataFrame) -> DataFrame:
            joined = df.join(folder_defaults, "folder", "left").join(
                file_overrides, ["folder", "file_id"], "left"
            )
            readable = joined.withColumn(
                "audience", F.coalesce("audience", "usual")
            ).dropna(subset="audience")
            scopes = F.array_distinct(
                F.array(*map(_scope_key, _library_scopes(by_library)))
            )
            return readable.withColumn("scopes", scopes)

        # Hashed counts are non-negative, and a cosine similarity of 0 means there are no shared tokens.
        return hybrid_search(
            self.index,
            scoped_requests,
            apply_access_scopes,
            0.0 if self.index.spec.embedder else -math.inf,
        )


def _library_scopes(by_library: bool) -> list[Column]:
    """Return the all-libraries scope (an empty string), plus the folder's library if ``by_library`` is set."""
    return (
        [F.lit(""), F.substring_index("folder", "/", 1)] if by_library else [F.lit("")]
    )


def _scope_key(library: Column) -> Column:
    return F.concat("audience", library)


def _with_scopes(
    requests: DataFrame, audiences: DataFrame, by_library: bool
) -> DataFrame:
    library = F.explode(F.array(*_library_scopes(by_library))).alias("library")
    library_audiences = audiences.select("audience", "user_emails", library).distinct()
    permissions = library_audiences.select(
        F.explode("user_emails").alias("filter_value"), "library", "audience"
    )
    user_scopes = permissions.groupBy("filter_value", "library").agg(
        F.collect_list(_scope_key(F.col("library"))).alias("scopes")
    )
    requested_libraries = (
        F.when(F.size("libraries") > 0, F.col("libraries")).otherwise(F.lit([""]))
        if by_library
        else F.lit([""])
    )
    request_scopes = (
        requests.select(
            "request_id",
            "filter_value",
            F.explode(requested_libraries).alias("library"),
        )
        .join(user_scopes, ["filter_value", "library"])
        .groupBy("request_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("scopes"))).alias("scopes"))
    )
    return checkpoint(requests.join(request_scopes, "request_id"))


def store_briefing(
    records: DataFrame, top_passages: DataFrame, num_passages: int
) -> DataFrame:
    """Join each store's measures to its library's ``top_passages``, pivoted on ranks 1 to ``num_passages``."""
    passage_columns = (
        F.max(F.when(F.col("hit_rank") == rank, F.col("chunk"))).alias(
            f"passage_{rank}"
        )
        for rank in range(1, num_passages + 1)
    )
    pivoted = top_passages.groupBy("library_name").agg(*passage_columns)
    measures = store_measures(records, MODELS)
    return measures.join(
        pivoted, library_of("store_number") == F.col("library_name"), "left"
    ).drop("library_name")

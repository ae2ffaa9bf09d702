"""A search index stored as three Parquet tables.

``entries``     deduplicated indexed rows, with their duplicate count (``copies``) and embedding
``postings``    one row per entry and token, with the filter attributes; each file is sorted by ``token_key``
``statistics``  entry count and occurrence count per token

Postings are partitioned by entry rather than by token, so common words cause no skew and postings are never shuffled.
Rows are added in segments. Within a segment, ``entry_id`` increases in tie-breaking order, so candidates can be
pruned by id alone, before any text is fetched.
"""

import math
import secrets
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once
from storefolio.functions.text import tokenize
from storefolio.operators.inference import Embedder
from storefolio.operators.joins import broadcast_if_small, split_by_bloom_filter
from storefolio.search.embedders import hashed_counts
from storefolio.sources.tables import Tables

# Sentinel token added to every entry. Its frequency is the entry's token count, so its statistics are the index totals.
ANY_TOKEN = ""

LOOKBACK_STEPS = (1, 8, 128, 4096)

# Approximate limit on text per task, because sorting postings needs about 30 times the memory of their source text.
TEXT_BYTES_PER_TASK = 6 << 20

# Estimates of the source text per posting, and of a posting's sort memory excluding its attribute values.
TEXT_BYTES_PER_POSTING = 6
POSTING_BYTES = 128


@dataclass(frozen=True)
class IndexSpec:
    """Index configuration: the ``text`` column, the ``columns`` returned in hits, and the filterable ``attributes``.

    ``key`` is an integer column that identifies a row and breaks ties. Without a key, duplicate rows count as separate
    entries and ``columns`` break ties. Without an ``embedder``, vector search requires an ``embedding`` column on both
    rows and requests. ``embed_requests``, if set, adds ``embedding`` to requests in place of the ``embedder``.
    If ``keywords`` is false, the index has no postings and supports only vector search.
    Rows with a ``key`` are read more than once, so checkpoint them first if they are nondeterministic.
    """

    text: str
    columns: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    key: str | None = None
    embedder: Embedder | None = hashed_counts
    embed_requests: Callable[[DataFrame], DataFrame] | None = None
    keywords: bool = True

    @property
    def tie_breakers(self) -> tuple[str, ...]:
        """The columns used to order hits with equal scores."""
        return (self.key,) if self.key else self.columns


@dataclass(frozen=True)
class SearchIndex:
    """The tables of a persisted search index."""

    spec: IndexSpec
    entries: DataFrame
    postings: DataFrame
    statistics: DataFrame

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        spec: IndexSpec,
        tables: Tables,
        only_for: DataFrame | None = None,
    ) -> "SearchIndex":
        """Index the ``rows`` with non-null text, overwriting any existing index.

        Passing requests as ``only_for`` builds a partial index, with postings only for their ``query_text`` tokens.
        It returns the same hits for those requests and is much cheaper to write, but cannot be reloaded.
        """
        # Streaming segments are numbered from 0. Each build uses a new negative number, so that if it is interrupted,
        # stale postings cannot be matched to the new entries.
        entries = tables.replace(
            "entries",
            _build_entries(rows, spec, segment=-1 - secrets.randbelow(1 << 30)),
        )
        if only_for is not None:
            tables.add_mark("entries", "partial", "postings")
        postings = _build_postings(entries, spec, only_for)
        postings = tables.replace(
            "postings", postings if spec.keywords else postings.where("false")
        )
        return cls(
            spec,
            entries,
            postings,
            tables.replace("statistics", _compute_token_statistics(postings)),
        )

    @classmethod
    def load(cls, spec: IndexSpec, tables: Tables) -> "SearchIndex":
        """Load an existing index."""
        if tables.mark("entries", "partial"):
            raise ValueError(
                f"The index in {tables.folder} was built only for certain requests"
            )
        return cls(
            spec,
            tables.read("entries"),
            tables.read("postings"),
            tables.read("statistics"),
        )

    def returning(self, *columns: str) -> "SearchIndex":
        """Return a copy whose hits contain the given stored ``columns``. The index must have a key."""
        return replace(self, spec=replace(self.spec, columns=columns))

    def vocabulary(self) -> DataFrame:
        """Return each ``token`` with its entry count and total occurrences."""
        return _sum_counts(self.statistics.where(F.col("token") != ANY_TOKEN), "token")

    def totals(self) -> DataFrame:
        """Return a single row with the total entry and token counts."""
        return _sum_counts(self.statistics.where(F.col("token") == ANY_TOKEN))


def token_key(token: Column) -> Column:
    """Hash a token into the sort and lookup key for postings; integers sort much faster than strings."""
    return F.hash(token)


def add_segment(rows: DataFrame, spec: IndexSpec, tables: Tables, segment: int) -> None:
    """Append ``rows`` to an index. Idempotent: retrying a segment only completes its unfinished writes."""

    def append_once(table_name: str, df: DataFrame) -> DataFrame:
        tables.append(table_name, df, once_for=segment)
        return tables.read(table_name, df.schema).where(F.col("segment") == segment)

    entries = append_once("entries", _build_entries(rows, spec, segment))
    append_once(
        "statistics",
        _compute_token_statistics(
            append_once("postings", _build_postings(entries, spec))
        ),
    )


def _build_entries(rows: DataFrame, spec: IndexSpec, segment: int) -> DataFrame:
    stored_columns = list(
        dict.fromkeys((*spec.tie_breakers, *spec.columns, *spec.attributes, spec.text))
    )
    rows = rows.where(F.isnotnull(spec.text)).select(
        *stored_columns, *({"embedding"} & set(rows.columns))
    )
    if spec.key:
        entries = _deduplicate_by_key(rows, spec.key).withColumns(
            {"copies": F.lit(1).cast("bigint"), "entry_id": F.col(spec.key)}
        )
    else:
        distinct_rows = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
        # The rows are distinct and totally ordered, so a retried task assigns the same ids.
        entries = distinct_rows.orderBy(
            *map(F.asc_nulls_last, rows.columns)
        ).withColumn("entry_id", F.monotonically_increasing_id())
    if spec.embedder:
        entries = entries.withColumn("embedding", spec.embedder(F.col(spec.text)))
    return entries.withColumn("segment", F.lit(segment))


def _deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``. Keys are counted first, so only possible duplicates are sorted and shuffled.

    Deduplicating all rows would sort every input split, including text and embeddings, and large splits would spill.
    """
    duplicate_keys = (
        rows.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        rows, duplicate_keys, [key]
    )
    return unique_rows.unionByName(possible_duplicates.dropDuplicates([key]))


def _build_postings(
    entries: DataFrame, spec: IndexSpec, only_for: DataFrame | None = None
) -> DataFrame:
    entry_columns = ["segment", "entry_id", "copies", *spec.attributes]
    # Compute term frequencies without a shuffle: sort each entry's tokens, keep the last of each run of equal tokens,
    # and take the run length. The lookback stops at the first step outside the run, keeping long texts linear in cost.
    lookback_cases = (
        f"WHEN NOT token <=> get(tokens, place - {step}) THEN {step}"
        for step in LOOKBACK_STEPS
    )
    frequency_sql = """CASE WHEN place = 0 THEN size(tokens) - 1 WHEN reach = 1 THEN 1
        ELSE int(reach + 1 - array_position(slice(tokens, place + 2 - reach, reach), token)) END"""
    postings = (
        _repartition_by_text_size(entries, spec)
        .select(
            *entry_columns,
            evaluate_once(F.sort_array(_indexed_tokens(spec.text))).alias("tokens"),
        )
        .selectExpr("*", "posexplode(tokens) AS (place, token)")
        .where("NOT token <=> get(tokens, place + 1)")
        .selectExpr(
            "*", f"least(CASE {' '.join(lookback_cases)} END, place + 1) AS reach"
        )
        .selectExpr(
            "token",
            f"{frequency_sql} AS frequency",
            "size(tokens) - 1 AS token_count",
            *entry_columns,
        )
    )
    if only_for is not None:
        query_tokens = only_for.select(
            F.explode(_indexed_tokens("query_text")).alias("token")
        ).distinct()
        postings = postings.join(broadcast_if_small(query_tokens), "token")
    return postings.withColumn(
        "token_key", token_key(F.col("token"))
    ).sortWithinPartitions("token_key")


def _repartition_by_text_size(entries: DataFrame, spec: IndexSpec) -> DataFrame:
    """Repartition the persisted ``entries`` if any partition exceeds ``TEXT_BYTES_PER_TASK``."""
    partition_sizes = entries.groupBy(F.spark_partition_id()).agg(
        F.sum(_weighted_text_bytes(spec)).alias("size")
    )
    total_size, max_size = partition_sizes.select(
        F.sum("size"), F.zeroifnull(F.max("size"))
    ).first()
    if max_size <= TEXT_BYTES_PER_TASK:
        return entries
    num_tasks = max(
        math.ceil(total_size / TEXT_BYTES_PER_TASK),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    return entries.repartition(num_tasks, "entry_id")


def _weighted_text_bytes(spec: IndexSpec) -> Column:
    """Estimate an entry's text size, including ``ANY_TOKEN``, weighted for the attributes repeated in each posting."""
    attributes = F.concat_ws(
        "", *(F.col(name).cast("string") for name in spec.attributes)
    )
    return (F.octet_length(spec.text) + TEXT_BYTES_PER_POSTING) * (
        1 + F.octet_length(attributes) / POSTING_BYTES
    )


def _indexed_tokens(text: str) -> Column:
    return F.array_append(tokenize(text), ANY_TOKEN)


def _compute_token_statistics(postings: DataFrame) -> DataFrame:
    counts = postings.selectExpr(
        "segment", "token", "copies AS entry_count", "copies * frequency AS occurrences"
    )
    return _sum_counts(counts, "segment", "token")


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("entry_count").alias("entry_count"),
        F.sum("occurrences").alias("occurrences"),
    )

"""Parsing, validation and batch size estimation for JSON search requests."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once, sql_string
from storefolio.functions.jsontext import (
    variant_type_sql,
    variant_value_sql,
    with_parsed_json,
)
from storefolio.operators.joins import (
    MAX_PUSHDOWN_VALUES,
    get_broadcast_threshold,
    total_bytes,
)
from storefolio.session import checkpoint

MAX_HITS = 1000


@dataclass(frozen=True)
class SearchService:
    """The request options an index supports: output columns, and one filter operator on one of the ``attributes``.

    ``cleaners`` maps attributes to functions that normalize filter values to the format stored in the index.
    """

    name: str
    columns: tuple[str, ...]
    operator: str
    attributes: tuple[str, ...]
    cleaners: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


def parse_requests(requests: DataFrame, services: Sequence[SearchService]) -> DataFrame:
    """Parse and validate requests. Invalid requests get a ``rejection`` reason and null parsed fields."""
    allowed_columns_sql = " ".join(
        f"WHEN {sql_string(service.name)} THEN array({', '.join(map(sql_string, service.columns))})"
        for service in services
    )
    filters_sql = " ".join(
        _parse_filter_sql(service, attribute)
        for service in services
        for attribute in service.attributes
    )
    parsed = with_parsed_json(requests, "body", "body").selectExpr(
        "*",
        f"{variant_value_sql('body', 'query')} AS query_text",
        f"{variant_value_sql('body', 'limit', as_type='int')} AS max_hits",
        f"array_distinct({variant_value_sql('body', 'columns', as_type='array<string>')}) AS columns",
        f"CASE service_name {allowed_columns_sql} END AS offered",
        f"inline(array(CASE {filters_sql} END)) AS (filter_attribute, filter_value)",
    )
    rules = {
        "unknown service": "offered IS NOT NULL",
        "body is not a JSON object": f"{variant_type_sql('body')} LIKE 'OBJECT%'",
        "query is not a string": f"{variant_type_sql('body', 'query')} = 'STRING'",
        "limit is not an integer": f"{variant_type_sql('body', 'limit')} = 'BIGINT'",
        f"limit is not from 1 to {MAX_HITS}": f"max_hits >= 1 AND max_hits <= {MAX_HITS}",
        "columns is not a non-empty list": "array_size(columns) > 0",
        "columns names one that the service lacks": "array_size(array_except(columns, offered)) = 0",
        "filter is not supported": f"filter_value IS NOT NULL OR {variant_type_sql('body', 'filter')} = 'VOID'",
    }
    rejection_sql = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    )
    value = F.col("filter_value")
    cleaned_values = (
        F.when(
            (F.col("service_name") == service.name)
            & (F.col("filter_attribute") == attribute),
            clean(value),
        )
        for service in services
        for attribute, clean in service.cleaners.items()
    )
    validated = parsed.withColumn(
        "rejection", evaluate_once(F.expr(f"CASE {rejection_sql} END"))
    )
    field_names = (
        "query_text",
        "max_hits",
        "columns",
        "filter_attribute",
        "filter_value",
    )
    field_exprs = (
        f"if(rejection IS NULL, {name}, NULL) AS {name}" for name in field_names
    )
    return validated.withColumn(
        "filter_value", F.coalesce(*cleaned_values, value)
    ).selectExpr("request_id", "service_name", "rejection", *field_exprs, "embedding")


def _parse_filter_sql(service: SearchService, attribute: str) -> str:
    """Build a WHEN clause extracting the attribute and value if the filter is ``{operator: {attribute: string}}``."""
    expected_type = sql_string(
        f"OBJECT<{service.operator}: OBJECT<{attribute}: STRING>>"
    )
    return (
        f"WHEN service_name = {sql_string(service.name)} AND replace({variant_type_sql('body', 'filter')}, '`') = {expected_type} "
        f"THEN struct({sql_string(attribute)}, {variant_value_sql('body', 'filter', service.operator, attribute)})"
    )


def valid_requests(requests: DataFrame, service: SearchService) -> DataFrame:
    """Parse the requests for ``service`` and return the valid ones."""
    parsed = parse_requests(
        requests.where(F.col("service_name") == service.name), [service]
    )
    return parsed.where(F.isnull("rejection")).drop("service_name", "rejection")


@dataclass(frozen=True)
class RequestBatch:
    """A materialized batch of requests with size metadata.

    Each request has a ``request_id``, a ``depth`` (the number of hits to keep) and ``scopes``, and can match only
    index entries that share one of its scopes. A batch within the broadcast threshold is broadcast, so the index is
    never shuffled. Larger batches use a shuffle join.
    """

    rows: DataFrame
    is_small: bool
    max_depth: int

    @classmethod
    def of(cls, requests: DataFrame) -> "RequestBatch":
        """Materialize ``requests`` in memory if they fit the broadcast threshold, or as a checkpoint otherwise."""
        spark = requests.sparkSession
        size_bytes, max_depth = requests.select(
            total_bytes(), F.coalesce(F.max("depth"), F.lit(1))
        ).first()
        if size_bytes <= get_broadcast_threshold(spark):
            return cls(
                spark.createDataFrame(requests.toArrow(), requests.schema),
                True,
                max_depth,
            )
        return cls(checkpoint(requests), False, max_depth)

    def hinted(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``df`` if the batch is small. ``df`` must be no larger than the batch."""
        return F.broadcast(df) if self.is_small else df

    def narrowed(self, df: DataFrame, column: str, lookup_keys: Column) -> DataFrame:
        """Push down an IN filter on ``column`` if the requests' numeric ``lookup_keys`` arrays have few enough keys."""
        if not self.is_small:
            return df
        keys = sorted(
            {
                key
                for (keys,) in self.rows.select(lookup_keys).collect()
                for key in keys or ()
            }
        )
        if len(keys) > MAX_PUSHDOWN_VALUES:
            return df
        return df.where(f"{column} IN ({', '.join(map(str, keys)) or 'NULL'})")

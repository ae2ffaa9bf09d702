"""Measure and dimension definitions for the structured tables, and the aggregations that use them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.values import store_number
from storefolio.operators.reshape import TableLayout
from storefolio.sources.tables import create_literal_df


@dataclass(frozen=True)
class CountMeasure:
    """A row count, or a distinct count of column ``distinct``, with an optional (column, value) filter in ``where``.

    ``shared_name`` is an optional alias used when the measure appears alongside measures from other tables.
    """

    name: str
    synonyms: tuple[str, ...] = ()
    where: tuple[str, str] | None = None
    distinct: str | None = None
    shared_name: str | None = None

    def aggregate(self, row_filter: Column | None = None) -> Column:
        """Return the measure's aggregate expression, optionally restricted to rows matching ``row_filter``."""
        condition = F.lit(True) if row_filter is None else row_filter
        if self.where:
            condition &= F.col(self.where[0]) == self.where[1]
        return (
            F.count_distinct(F.when(condition, F.col(self.distinct)))
            if self.distinct
            else F.count_if(condition)
        )


@dataclass(frozen=True)
class NumericMeasure:
    """The sum or mean of the numbers that ``read`` parses from a text column. Each document is counted once."""

    name: str
    synonyms: tuple[str, ...]
    column: str
    read: Callable[[Column], Column]
    is_mean: bool = False


@dataclass(frozen=True)
class TableModel:
    """The semantic model of a structured table: its key, dimensions and their synonyms, measures, and value domains.

    For natural-language questions, ``nouns`` maps terms for the table's entity to the measure they refer to, and
    ``amounts`` holds the non-count measures. Values stored in ``open_domains`` columns can be referenced like declared
    domain values.
    """

    layout: TableLayout
    key: tuple[str, ...]
    dimensions: Mapping[str, tuple[str, ...]]
    measures: tuple[CountMeasure, ...]
    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    nouns: Mapping[str, str] = field(default_factory=dict)
    amounts: tuple[NumericMeasure, ...] = ()
    open_domains: tuple[str, ...] = ()

    def dimension(self, name: str) -> str:
        """Resolve a dimension name or synonym to its column name."""
        return _resolve_name(name, self.dimensions, f"dimension of {self.layout.name}")

    def measure(self, name: str) -> CountMeasure:
        """Look up a measure by name or synonym."""
        synonyms = {measure.name: measure.synonyms for measure in self.measures}
        resolved_name = _resolve_name(name, synonyms, f"measure of {self.layout.name}")
        return next(
            measure for measure in self.measures if measure.name == resolved_name
        )


@dataclass(frozen=True)
class MetricRequest:
    """A query for one table's measures grouped by dimensions; ``where`` filters dimensions to one or more values."""

    table: str
    measures: Sequence[str]
    dimensions: Sequence[str] = ()
    where: Mapping[str, str | Sequence[str]] = field(default_factory=dict)


def find_table_model(name: str, models: Sequence[TableModel]) -> TableModel:
    """Look up a table model by table name."""
    resolved_name = _resolve_name(
        name, {model.layout.name: () for model in models}, "table"
    )
    return next(model for model in models if model.layout.name == resolved_name)


def _resolve_name(name: str, synonyms: Mapping[str, Sequence[str]], kind: str) -> str:
    normalized = name.casefold()
    matches = [
        canonical
        for canonical, aliases in synonyms.items()
        if normalized in map(str.casefold, (canonical, *aliases))
    ]
    if not matches:
        raise ValueError(f"{name!r} is no {kind}; known are {', '.join(synonyms)}")
    if len(matches) > 1:
        raise ValueError(f"{name!r} is ambiguous as a {kind}: {', '.join(matches)}")
    return matches[0]


def metric_query(
    records: DataFrame, models: Sequence[TableModel], requests: Sequence[MetricRequest]
) -> DataFrame:
    """Aggregate the unioned ``records`` into one row per request, observed dimension combination, and measure.

    Each record is replicated once per matching request, so one scan and one aggregation serve all requests. Requests
    are numbered from 1. A request without dimensions produces rows even if no record passes its filter.
    """
    if not requests or not all(request.measures for request in requests):
        raise ValueError("There must be a request, and each must name a measure")
    requests_by_number = {
        number: (request, find_table_model(request.table, models))
        for number, request in enumerate(requests, start=1)
    }
    max_dimensions = max(len(request.dimensions) for request in requests)
    keys = [
        "request_number",
        *(f"dimension_{position}" for position in range(1, max_dimensions + 1)),
    ]

    def build_group_key(
        number: int, request: MetricRequest, model: TableModel
    ) -> Column:
        values = [
            F.lit(number),
            *(F.col(model.dimension(name)) for name in request.dimensions),
        ]
        values += [F.lit(None).cast("string")] * (len(keys) - len(values))
        return F.when(
            _matches_request(request, model),
            F.struct(*(value.alias(key) for value, key in zip(values, keys))),
        )

    def build_measure_struct(number: int, measure: CountMeasure) -> Column:
        is_current_request = F.col("request_number") == number
        value = measure.aggregate(is_current_request & F.isnotnull("doc_type"))
        return F.when(
            is_current_request,
            F.struct(
                F.lit(measure.name).alias("measure_name"), value.alias("measure_value")
            ),
        )

    group_keys = F.array(
        *(
            build_group_key(number, request, model)
            for number, (request, model) in requests_by_number.items()
        )
    )
    exploded = records.select("*", F.inline(group_keys)).dropna(subset="request_number")
    if grand_total_rows := [
        {"request_number": number}
        for number, (request, _) in requests_by_number.items()
        if not request.dimensions
    ]:
        placeholders = create_literal_df(
            records.sparkSession, grand_total_rows, "request_number int"
        )
        exploded = exploded.unionByName(placeholders, allowMissingColumns=True)
    measure_structs = (
        build_measure_struct(number, measure)
        for number, (request, model) in requests_by_number.items()
        for measure in dict.fromkeys(map(model.measure, request.measures))
    )
    aggregated = exploded.groupBy(keys).agg(
        F.array_compact(F.array(*measure_structs)).alias("figures")
    )
    return aggregated.select(*keys, F.inline("figures"))


def _matches_request(request: MetricRequest, model: TableModel) -> Column:
    """Return a predicate for records that belong to the request's table and pass its filter."""
    condition = F.col("doc_type") == model.layout.doc_type
    for name, allowed in request.where.items():
        column = model.dimension(name)
        values = map(F.lit, [allowed] if isinstance(allowed, str) else allowed)
        condition &= F.col(column).isin(
            *(map(store_number, values) if column == "store_number" else values)
        )
    return condition


def store_measures(records: DataFrame, models: Sequence[TableModel]) -> DataFrame:
    """Aggregate the unioned ``records`` by store, with one column per measure in ``models``.

    The store is not a unique key of any table, so a join would fan out and inflate the measures. Grouping the unioned
    rows avoids this.
    """
    measures = (
        measure.aggregate(F.col("doc_type") == model.layout.doc_type).alias(
            measure.shared_name or measure.name
        )
        for model in models
        for measure in model.measures
    )
    return (
        records.where(F.isnotnull("store_number"))
        .groupBy("store_number")
        .agg(*measures)
    )

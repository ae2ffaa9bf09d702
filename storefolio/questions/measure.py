"""Execute a table of metric or record requests in one pass over the structured records.

Each request uses the values of one of its conditions as a join key (its anchor), so it joins only to records with one
of those values. For metrics, records are pre-aggregated once per slice, which is shared by all requests with the same
table, anchor, topic and columns. This avoids duplicating records per question, even for chain-wide questions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once
from storefolio.operators.joins import (
    fits_broadcast,
    with_hash_join_hint,
    skew_safe_lookup,
    bloom_filter_rows,
    left_join_skewed_right,
)
from storefolio.operators.metrics import TableModel
from storefolio.operators.reshape import table_name
from storefolio.questions.vocabulary import MONTH, TOWN, resolve_column
from storefolio.questions.wording import singular_tokens
from storefolio.session import checkpoint

REQUEST_COLUMNS = ("table_name", "measure_name", "dimensions", "conditions", "topic")
ANCHOR_KEYS = ["table_name", "anchor"]
SLICE_KEYS = [*ANCHOR_KEYS, "topic", "columns"]

# An anchor with more rows than this is a hot key; its rows are never shuffled by anchor alone.
HOT_KEY_ROWS = 2000


def compute_request_measures(
    requests: DataFrame, records: DataFrame, text: Column, models: Sequence[TableModel]
) -> DataFrame:
    """Return one row per request and result group, with ``dimension_values`` and ``measure_value``.

    A request with no matching records returns one row with 0 (null for a mean). Duplicate requests are computed once.
    """
    keyed_requests = checkpoint(_with_request_key(requests))
    required_columns, aggregates = zip(
        *(exprs for model in models for exprs in _measure_expressions(model))
    )
    columns = F.sort_array(
        F.array_distinct(
            F.concat("dimensions", "conditions.name", F.coalesce(*required_columns))
        )
    )
    distinct_requests = checkpoint(
        _explode_anchors(keyed_requests).withColumn("columns", columns)
    )
    rows = _join_slices_to_records(
        distinct_requests.select(SLICE_KEYS).distinct(), records, text, models
    )
    slice_counts = rows.groupBy(
        *SLICE_KEYS, F.transform("columns", _column_value).alias("values")
    ).count()
    results = (
        skew_safe_lookup(
            with_hash_join_hint(distinct_requests), slice_counts, SLICE_KEYS, "inner"
        )
        .withColumn("values", F.map_from_arrays("columns", "values"))
        .where(_meets_conditions())
        .groupBy(
            "request_key",
            F.transform("dimensions", _column_value).alias("dimension_values"),
        )
        .agg(F.coalesce(*aggregates).alias("measure_value"))
    )
    mean_measures = [
        amount.name for model in models for amount in model.amounts if amount.is_mean
    ]
    is_mean = F.col("measure_name").isin(mean_measures)
    joined = left_join_skewed_right(keyed_requests, results, "request_key").drop(
        "request_key"
    )
    return joined.withColumn(
        "measure_value", F.coalesce("measure_value", F.when(~is_mean, 0.0))
    )


def matching_rows(
    requests: DataFrame,
    records: DataFrame,
    text: Column,
    models: Sequence[TableModel],
    *output_columns: Column
) -> DataFrame:
    """Return one row per request and record it would count, with ``output_columns`` evaluated on that record."""
    filtered_measures = [
        measure for model in models for measure in model.measures if measure.where
    ]
    measure_filters = (
        F.when(
            F.col("measure_name") == measure.name,
            F.struct(F.lit(name), F.lit(False), F.lit([value])),
        )
        for measure in filtered_measures
        for name, value in [measure.where]
    )
    conditions = F.array_compact(F.array(*measure_filters)).cast(
        requests.schema["conditions"].dataType.simpleString()
    )
    keyed_requests = checkpoint(
        _with_request_key(
            requests.withColumn("conditions", F.concat("conditions", conditions))
        )
    )
    distinct_requests = _explode_anchors(keyed_requests).withColumn(
        "columns", F.col("conditions.name")
    )
    rows = (
        _join_slices_to_records(distinct_requests, records, text, models)
        .where(_meets_conditions())
        .select("request_key", *output_columns)
    )
    return rows.join(with_hash_join_hint(keyed_requests), "request_key").drop(
        "request_key"
    )


def format_conditions() -> Column:
    """Format a request's conditions and topic as human-readable text."""

    def format_condition(condition: Column) -> Column:
        operator = F.when(condition["is_negated"], "is not").otherwise("is")
        return F.concat_ws(
            " ", condition["name"], operator, F.array_join(condition["values"], " or ")
        )

    topic = F.when(F.size("topic") > 0, F.concat_ws(" ", F.lit("text has"), "topic"))
    return F.concat_ws("; ", F.transform("conditions", format_condition), topic)


def _with_request_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "request_key", F.md5(F.to_json(F.struct(*REQUEST_COLUMNS)))
    )


def _explode_anchors(keyed_requests: DataFrame) -> DataFrame:
    """Return one row per distinct request and anchor value.

    Only non-negated conditions on columns other than month can be anchors, with store and town preferred. Requests
    without such a condition get an empty anchor.
    """
    candidates = F.filter(
        "conditions",
        lambda condition: ~condition["is_negated"] & (condition["name"] != MONTH),
    )
    preferred = F.get(
        F.concat(
            F.filter(
                candidates,
                lambda condition: condition["name"].isin("store_number", TOWN),
            ),
            candidates,
        ),
        0,
    )
    anchors = F.coalesce(
        F.transform(
            preferred["values"],
            lambda value: _format_key_value(preferred["name"], value),
        ),
        F.lit([""]),
    )
    return keyed_requests.select(
        "request_key", *REQUEST_COLUMNS, F.explode(anchors).alias("anchor")
    ).distinct()


def _join_slices_to_records(
    slices: DataFrame, records: DataFrame, text: Column, models: Sequence[TableModel]
) -> DataFrame:
    """Join slices to the records matching their table, anchor and topic, adding a ``values`` map of record columns."""
    slices = checkpoint(slices)
    slice_columns = slices.select("topic", F.explode_outer("columns").alias("name"))
    names, has_topics = slice_columns.select(
        F.collect_set("name"), F.bool_or(F.size("topic") > 0)
    ).first()
    names = sorted({"store_number", *names})
    values = F.create_map(
        *(
            expr
            for name in names
            for expr in (F.lit(name), resolve_column(name, models))
        )
    )
    anchor_values = (
        _format_key_value(F.lit(name), resolve_column(name, models))
        for name in names
        if name != MONTH
    )
    key_columns = table_name([model.layout for model in models]), F.explode(
        F.array(F.lit(""), *anchor_values)
    ).alias("anchor")
    rows = records.withColumn("values", evaluate_once(values)).select("*", *key_columns)
    joined = _join_on_anchor(rows, records.select(*key_columns), slices)
    missing_word_count = F.size(
        F.array_except("topic", singular_tokens(F.coalesce(text, F.lit(""))))
    )
    return (
        joined.where(
            F.when(F.size("topic") > 0, missing_word_count == 0).otherwise(True)
        )
        if has_topics
        else joined
    )


def _join_on_anchor(
    rows: DataFrame, row_keys: DataFrame, slices: DataFrame
) -> DataFrame:
    """Join ``rows`` to the checkpointed ``slices``, handling skew. ``row_keys`` holds just the join keys of ``rows``.

    A hot key, such as a severity, covers a large share of a table but has few slices, so those are broadcast. If they
    are still too large, the key's rows are salted and its slices replicated. Only the remaining rows are shuffled by
    anchor alone.
    """
    if fits_broadcast(slices):
        return rows.join(F.broadcast(slices), ANCHOR_KEYS)
    hot_keys = checkpoint(
        row_keys.groupBy(ANCHOR_KEYS).count().where(F.col("count") > HOT_KEY_ROWS)
    )
    hot_slices, cold_slices = (
        checkpoint(slices.join(hot_keys, ANCHOR_KEYS, how))
        for how in ("left_semi", "left_anti")
    )
    cold_joined = bloom_filter_rows(rows, cold_slices, ANCHOR_KEYS).join(
        with_hash_join_hint(cold_slices), ANCHOR_KEYS
    )
    if fits_broadcast(hot_slices):
        return cold_joined.unionByName(rows.join(F.broadcast(hot_slices), ANCHOR_KEYS))
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = bloom_filter_rows(rows, hot_slices, ANCHOR_KEYS).withColumn(
        "lot", F.pmod(F.hash("file_id"), F.lit(num_salts))
    )
    replicated_slices = hot_slices.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return cold_joined.unionByName(
        salted_rows.join(
            replicated_slices.hint("shuffle_hash"), [*ANCHOR_KEYS, "lot"]
        ).drop("lot")
    )


def _measure_expressions(model: TableModel) -> list[tuple[Column, Column]]:
    """Return each measure's required columns and its aggregate over the pre-aggregated rows.

    Both expressions are null for requests that ask for a different measure.
    """

    def match_measure(name: str, required_columns: list[str]) -> tuple[Column, Column]:
        is_requested = (F.col("table_name") == model.layout.name) & (
            F.col("measure_name") == name
        )
        return is_requested, F.when(
            is_requested, F.lit(required_columns).cast("array<string>")
        )

    expressions = []
    for measure in model.measures:
        is_requested, required_columns = match_measure(
            measure.name,
            [name for name in (measure.distinct, *(measure.where or ())[:1]) if name],
        )
        if measure.where:
            is_requested &= _column_value(F.lit(measure.where[0])) == measure.where[1]
        count_input = F.when(
            is_requested,
            (
                _column_value(F.lit(measure.distinct))
                if measure.distinct
                else F.col("count")
            ),
        )
        expressions.append(
            (
                required_columns,
                (
                    F.nullifzero(F.count_distinct(count_input))
                    if measure.distinct
                    else F.sum(count_input)
                ),
            )
        )
    for amount in model.amounts:
        is_requested, required_columns = match_measure(
            amount.name, ["file_id", "store_number", amount.column]
        )
        value = F.when(is_requested, amount.read(_column_value(F.lit(amount.column))))
        expressions.append(
            (
                required_columns,
                F.round(F.avg(value), 6) if amount.is_mean else F.sum(value),
            )
        )
    return [
        (required_columns, aggregate.cast("double"))
        for required_columns, aggregate in expressions
    ]


def _meets_conditions() -> Column:
    """Check that all conditions hold. Nulls never match, even when negated, and a month also matches its year."""

    def is_satisfied(condition: Column) -> Column:
        value = _column_value(condition["name"])
        year = F.when(condition["name"] == MONTH, F.left(value, F.lit(4))).otherwise(
            value
        )
        is_listed = F.array_contains(condition["values"], value) | F.array_contains(
            condition["values"], year
        )
        return is_listed != condition["is_negated"]

    return F.forall("conditions", is_satisfied)


def _column_value(name: Column) -> Column:
    return F.col("values")[name]


def _format_key_value(name: Column, value: Column) -> Column:
    return F.concat(name, F.lit(" = "), value)

"""Chronological event history for each store.

Documents can be heavily skewed by store, so window functions never run directly over a store's documents. The data
is first aggregated to one row per store and day, which bounds the partition size by the date range. Windows run over
the daily rows, and the results are joined back to the documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once
from storefolio.functions.values import parse_date
from storefolio.operators.ranking import with_global_position
from storefolio.operators.reshape import case_by_doc_type, payload_text, with_payload
from storefolio.retail.documents import INCIDENT, INSPECTION, MAINTENANCE
from storefolio.retail.tables import LAYOUTS
from storefolio.session import checkpoint

REPEAT_WINDOW_DAYS = 30


def store_timeline(raw: DataFrame) -> DataFrame:
    """Number each store's dated documents chronologically and add the days since the previous document."""
    date_text = case_by_doc_type(
        (layout.doc_type, payload_text(layout.date)) for layout in LAYOUTS
    )
    raw_events = with_payload(raw, LAYOUTS).select(
        payload_text("store_number").alias("store_number"),
        "file_id",
        "doc_type",
        date_text.alias("event_day"),
    )
    events = (
        raw_events.withColumn("event_day", evaluate_once(parse_date("event_day")))
        .dropna()
        .distinct()
    )
    ordered_events = with_global_position(
        events, ["store_number", "event_day", "file_id", "doc_type"]
    )

    store_window = Window.partitionBy("store_number").orderBy("event_day")
    daily_stats = ordered_events.groupBy("store_number", "event_day").agg(
        F.min("position").alias("day_start")
    )
    daily_stats = daily_stats.withColumns(
        {
            "store_start": F.first("day_start").over(store_window),
            "gap": F.datediff("event_day", F.lag("event_day").over(store_window)),
        }
    )
    return ordered_events.join(daily_stats, ["store_number", "event_day"]).select(
        "store_number",
        (F.col("position") - F.col("store_start") + 1).alias("event_number"),
        "file_id",
        "doc_type",
        "event_day",
        F.when(F.col("position") == F.col("day_start"), F.col("gap"))
        .otherwise(0)
        .alias("days_since_previous"),
    )


def repeat_incidents(
    incidents: DataFrame, window_days: int = REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Return incidents with another of the same type and store on the same day or up to ``window_days`` earlier."""
    group_keys = ["store_number", "incident_type", "incident_day"]
    parsed = incidents.withColumn(
        "incident_day", evaluate_once(parse_date("incident_date"))
    )
    events = checkpoint(
        parsed.select("store_number", "incident_type", "file_id", "incident_day")
        .dropna()
        .distinct()
    )
    incident_window = Window.partitionBy("store_number", "incident_type").orderBy(
        F.unix_date("incident_day")
    )
    recent_count = (
        F.sum("count").over(incident_window.rangeBetween(-window_days, 0)) - 1
    )
    rolling_counts = (
        events.groupBy(group_keys)
        .count()
        .select(*group_keys, recent_count.alias("recent_count"))
    )
    return events.join(rolling_counts.where("recent_count > 0"), group_keys).select(
        *events.columns, "recent_count"
    )


def critical_followup_chain(records: DataFrame) -> DataFrame:
    """Link each critical inspection to the next emergency order, the incident following it, and the next inspection.

    ``records`` is the union of inspection findings, work orders and incidents.
    """
    doc_type = F.col("doc_type")
    documents = checkpoint(
        records.where((doc_type != MAINTENANCE) | (F.col("priority") == "EMERGENCY"))
        .withColumn(
            "day",
            evaluate_once(
                parse_date(
                    F.coalesce("inspection_date", "date_opened", "incident_date")
                )
            ),
        )
        .dropna(subset=["store_number", "day"])
        .groupBy("store_number", "day", "doc_type", "file_id")
        .agg(
            F.bool_or(
                (doc_type == INSPECTION) & F.col("severity").eqNullSafe("Critical")
            ).alias("is_critical")
        )
    )
    return (
        documents.where("is_critical")
        .join(_next_events_by_store_day(documents), ["store_number", "day"])
        .select(
            "store_number",
            "file_id",
            F.col("day").alias("inspection_day"),
            F.col("next.order.file_id").alias("order_file_id"),
            F.col("next.order.day").alias("order_day"),
            F.col("next.incident.file_id").alias("incident_file_id"),
            F.col("next.incident.day").alias("incident_day"),
            F.col("followup.file_id").alias("followup_file_id"),
            F.col("followup.day").alias("followup_day"),
            (~F.col("followup.is_critical")).alias("followup_clear"),
        )
    )


def _next_events_by_store_day(documents: DataFrame) -> DataFrame:
    """Find the ``next`` order with its subsequent incident, and the ``followup`` inspection, per store and day."""

    def first_event_of_type(doc_type: str) -> Column:
        return F.min(
            F.when(
                F.col("doc_type") == doc_type, F.struct("day", "file_id", "is_critical")
            )
        )

    daily_events = documents.groupBy("store_number", "day").agg(
        first_event_of_type(MAINTENANCE).alias("order"),
        first_event_of_type(INCIDENT).alias("incident"),
        first_event_of_type(INSPECTION).alias("inspection"),
    )
    # Order by day descending so a running minimum finds the next event in a single pass.
    descending_window = Window.partitionBy("store_number").orderBy(F.desc("day"))
    on_or_after_day = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    after_day = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_events.withColumn(
        "incident", F.min("incident").over(on_or_after_day)
    ).select(
        "store_number",
        "day",
        F.min(F.when(F.isnotnull("order"), F.struct("order", "incident")))
        .over(on_or_after_day)
        .alias("next"),
        F.min("inspection").over(after_day).alias("followup"),
    )

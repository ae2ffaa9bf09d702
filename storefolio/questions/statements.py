"""Format results as answer text. No content is generated: every metric and passage comes from the tables."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefolio.functions.text import clean_lines, empty_to_null, join_lines


def format_record(columns: Iterable[str]) -> Column:
    """Format a row as a pipe-delimited string, rendering nulls as empty strings."""
    return F.array_join(
        F.array(*(F.col(name).cast("string") for name in columns)), " | ", ""
    )


def format_figure() -> Column:
    """Format a metric value with its ``measure_name``, ``conditions``, ``dimensions`` and dimension values."""

    def format_dimension(name: Column, value: Column) -> Column:
        return F.concat_ws(" ", name, F.coalesce(value, F.lit("unknown")))

    measure_label = F.concat_ws(" where ", "measure_name", empty_to_null("conditions"))
    group_label = empty_to_null(
        F.array_join(
            F.zip_with("dimensions", "dimension_values", format_dimension), ", "
        )
    )
    number = F.regexp_replace(
        F.col("measure_value").cast("decimal(38,2)").cast("string"), r"\.00$", ""
    )
    return F.concat_ws(
        ": ",
        F.concat_ws(" for ", measure_label, group_label),
        F.coalesce(number, F.lit("none")),
    )


def format_passage() -> Column:
    """Format ``chunk`` as a quoted, single-line string."""
    return F.format_string('"%s"', join_lines(clean_lines("chunk")))

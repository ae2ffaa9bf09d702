"""Convert raw extraction payloads to structured rows. No step shuffles, so all work in both batch and streaming."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import sql_string
from storefolio.functions.jsontext import (
    get_variant_value,
    variant_value_sql,
    with_parsed_json,
)


@dataclass(frozen=True)
class TableLayout:
    """Layout of a document type's structured table: one row per finding, or per document if it defines no findings.

    ``fields`` are columns read from the payload key of the same name, unless mapped in ``renamed``. ``findings`` maps
    columns to the parallel arrays in the payload's ``findings`` object. ``date`` names the document date field.
    """

    name: str
    doc_type: str
    fields: tuple[str, ...]
    date: str
    findings: Mapping[str, str] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The table's columns, in order."""
        return ["file_id", "file_name", *self.fields, *self.findings, "extract_ts"]

    @property
    def schema(self) -> str:
        """The table's DDL schema. All extracted values are strings, including dates and costs."""
        return ", ".join(
            f"{column} {'timestamp_ntz' if column == 'extract_ts' else 'string'}"
            for column in self.columns
        )

    def key_of(self, column: str) -> str:
        """Return the payload key that ``column`` is read from."""
        return self.renamed.get(column, column)


def case_by_doc_type(cases: Iterable[tuple[str, Column]]) -> Column:
    """Build an expression that selects the value for each row's ``doc_type``, or null if no case matches."""
    branches = (
        F.when(F.expr(f"doc_type = {sql_string(doc_type)}"), value)
        for doc_type, value in cases
    )
    return F.coalesce(*branches, F.lit(None))


def _case_by_doc_type_sql(
    layouts: Iterable[TableLayout], value_sql: Callable[[TableLayout], str]
) -> str:
    """Build the SQL string equivalent of ``case_by_doc_type``."""
    branches = (
        f"WHEN {sql_string(layout.doc_type)} THEN {value_sql(layout)}"
        for layout in layouts
    )
    return f"CASE doc_type {' '.join(branches)} END"


def table_name(layouts: Sequence[TableLayout]) -> Column:
    """Map each record's ``doc_type`` to the name of its structured table."""
    return F.expr(
        _case_by_doc_type_sql(layouts, lambda layout: sql_string(layout.name))
    ).alias("table_name")


def with_payload(
    raw: DataFrame, layouts: Sequence[TableLayout] | None = None
) -> DataFrame:
    """Add the parsed ``payload`` column, filtering to the document types in ``layouts`` if provided."""
    if layouts is not None:
        raw = raw.where(
            f"doc_type IN ({', '.join(sql_string(layout.doc_type) for layout in layouts)})"
        )
    return with_parsed_json(raw, "extracted", "payload")


def _text_sql(key: str) -> str:
    value = variant_value_sql("payload", key)
    return f"replace({value}, '#', '')" if key == "store_number" else value


def _array_sql(name: str) -> str:
    return variant_value_sql("payload", "findings", name, as_type="array<string>")


def payload_text(key: str) -> Column:
    """Extract a payload value as a string, removing ``#`` from ``store_number``."""
    return F.expr(_text_sql(key))


def findings_array(name: str) -> Column:
    """Extract a findings array from the payload, or null if it is missing or not an array."""
    return F.expr(_array_sql(name))


def structured_records(raw: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    """Build the combined rows of several structured tables, tagged by ``doc_type``, in a single pass over ``raw``.

    Findings arrays are zipped and truncated to the shortest, which determines each document's row count.
    """
    field_columns = list(
        dict.fromkeys(column for layout in layouts for column in layout.fields)
    )
    finding_columns = list(
        dict.fromkeys(column for layout in layouts for column in layout.findings)
    )

    def field_sql(column: str) -> str:
        matching_layouts = (layout for layout in layouts if column in layout.fields)
        return f"{_case_by_doc_type_sql(matching_layouts, lambda layout: _text_sql(layout.key_of(column)))} AS `{column}`"

    def findings_sql(column: str) -> str:
        def layout_array_sql(layout: TableLayout) -> str:
            return (
                _array_sql(layout.findings[column])
                if column in layout.findings
                else "array(string(NULL))"
            )

        return f"{_case_by_doc_type_sql(layouts, layout_array_sql)} AS `each {column}`"

    def output_sql(column: str) -> str:
        sources = [f"`each {column}`"] * (column in finding_columns) + [
            f"`{column}`"
        ] * (column in field_columns)
        return f"coalesce({', '.join(sources)}) AS `{column}`"

    passthrough = ["doc_type", "file_id", "file_name", "extract_ts"]
    df = with_payload(raw, layouts).selectExpr(
        *passthrough,
        *map(field_sql, field_columns),
        *map(findings_sql, finding_columns),
    )
    if finding_columns:
        zipped = (
            f"arrays_zip({', '.join(f'`each {column}`' for column in finding_columns)})"
        )
        findings = f"inline(slice({zipped}, 1, {_case_by_doc_type_sql(layouts, _row_count_sql)}))"
        df = df.selectExpr(
            *passthrough, *(f"`{column}`" for column in field_columns), findings
        )
    return df.selectExpr(
        *passthrough, *map(output_sql, dict.fromkeys(field_columns + finding_columns))
    )


def _row_count_sql(layout: TableLayout) -> str:
    sizes = ", ".join(f"array_size(`each {column}`)" for column in layout.findings)
    return f"array_min(array({sizes or 1}))"


def structured_table(raw: DataFrame, layout: TableLayout) -> DataFrame:
    """Build one structured table. Duplicate and failed extractions are kept, and malformed payloads yield nulls."""
    return structured_records(raw, [layout]).select(layout.columns)


def stack_tables(tables: Iterable[tuple[TableLayout, DataFrame]]) -> DataFrame:
    """Union stored structured tables into the format returned by ``structured_records``."""
    tagged_dfs = (
        table.withColumn("doc_type", F.lit(layout.doc_type)) for layout, table in tables
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def extracted_values(raw: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the extracted values without any cleaning. A document with no findings still produces one row."""
    keys = [layout.key_of(column) for column in layout.fields]
    documents = with_payload(raw, [layout]).select(
        "file_id",
        F.isnotnull("extract_error").alias("failed"),
        *(get_variant_value("payload", key).alias(key) for key in keys),
        *(
            findings_array(name).alias(column)
            for column, name in layout.findings.items()
        ),
    )
    if not layout.findings:
        return documents
    findings = F.posexplode_outer(F.arrays_zip(*layout.findings)).alias(
        "finding_index", "finding"
    )
    exploded = documents.select("file_id", "failed", *keys, findings)
    return exploded.select("file_id", "finding_index", "failed", *keys, "finding.*")


def flatten_findings(raw: DataFrame) -> DataFrame:
    """Explode every array in each payload's ``findings`` object to one row per element, without truncation."""
    entries = F.explode(
        get_variant_value("payload", "findings", as_type="map<string, array<string>>")
    )
    arrays = with_payload(raw).select(
        "file_id", "doc_type", entries.alias("array_name", "elements")
    )
    return arrays.select(
        "file_id",
        "doc_type",
        "array_name",
        F.posexplode("elements").alias("element_index", "element_value"),
    )

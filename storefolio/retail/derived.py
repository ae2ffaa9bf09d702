"""Build the structured tables and findings index from an extraction table, recording lineage so a stream can resume."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.operators.reshape import TableLayout, structured_table
from storefolio.retail.landing import CLASSIFIED_TABLE, EXTRACTED_TABLE
from storefolio.retail.search import (
    FINDINGS_INDEX,
    FINDINGS_INDEX_FOLDER,
    findings_corpus,
)
from storefolio.retail.tables import LAYOUTS, read_stored_records
from storefolio.search.index import IndexSpec, SearchIndex
from storefolio.session import run_concurrently
from storefolio.sources.lineage import Derivation, Snapshot
from storefolio.sources.tables import Tables


def table_derivation(source: Tables, target: Tables, layout: TableLayout) -> Derivation:
    """Return the lineage from ``source`` to a structured table in ``target``."""
    return Derivation(source, EXTRACTED_TABLE, target, layout.name)


def index_derivation(source: Tables, target: Tables) -> Derivation:
    """Return the lineage from ``source`` to the findings index in ``target``.

    Lineage is tracked on the index's entries table, which a build overwrites first.
    """
    return Derivation(
        source, EXTRACTED_TABLE, target.below(FINDINGS_INDEX_FOLDER), "entries"
    )


def build_table(
    source: Tables, target: Tables, layout: TableLayout, raw: Snapshot | None = None
) -> DataFrame:
    """Create or overwrite a structured table and return it. Pass ``raw`` to reuse an open snapshot."""
    raw = raw or Snapshot.of(source.read(EXTRACTED_TABLE))
    table_df = target.replace(layout.name, structured_table(raw.rows, layout))
    table_derivation(source, target, layout).record_build(raw)
    return table_df


def build_index(
    source: Tables,
    target: Tables,
    spec: IndexSpec = FINDINGS_INDEX,
    raw: Snapshot | None = None,
) -> SearchIndex:
    """Create or overwrite the findings index and return it. Pass ``raw`` to reuse an open snapshot."""
    raw = raw or Snapshot.of(source.read(EXTRACTED_TABLE))
    derivation = index_derivation(source, target)
    index = SearchIndex.build(
        findings_corpus(source.spread(EXTRACTED_TABLE, raw.rows)),
        spec,
        derivation.target,
    )
    derivation.record_build(raw)
    return index


def build_all(tables: Tables) -> None:
    """Build the four structured tables and the findings index from the extraction table in the same location."""
    raw = Snapshot.of(tables.read(EXTRACTED_TABLE)).listed_once()
    builds = (partial(build_table, tables, tables, layout, raw) for layout in LAYOUTS)
    run_concurrently(
        tables.spark, [partial(build_index, tables, tables, raw=raw), *builds]
    )


def change_outcomes(
    before: Tables, after: Tables, changed_files: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Return the ``action`` and resulting state for each file with a landing row before or after the changes.

    ``classifications`` holds the replacement classification rows for ``changed_files``.
    """
    file_states = [
        before.read(CLASSIFIED_TABLE).selectExpr(
            "file_id", "true AS had_rows", "doc_type AS old_type"
        ),
        before.read(EXTRACTED_TABLE).selectExpr("file_id", "true AS had_rows"),
        classifications.selectExpr("file_id", "doc_type AS new_type"),
        read_stored_records(after).selectExpr(
            "file_id", "true AS is_derived", "status = 'OPEN' AS is_open"
        ),
        changed_files.selectExpr("file_id", "true AS is_touched"),
    ]
    # Rows with a null file_id never match a change, so they are retained even if a change also has a null file_id.
    is_unchanged = (F.count("is_touched") == 0) | F.isnull("file_id")
    doc_type = F.when(is_unchanged, F.min("old_type")).otherwise(F.min("new_type"))
    had_rows = F.count("had_rows") > 0
    has_rows = doc_type.isNotNull()
    action = (
        F.when(F.count("is_touched") == 0, "kept")
        .when(had_rows & has_rows, "replaced")
        .when(had_rows, "removed")
        .when(has_rows, "added")
    )
    grouped_by_file = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), file_states
    ).groupBy("file_id")
    return grouped_by_file.agg(
        action.alias("action"),
        doc_type.alias("doc_type"),
        F.count("is_derived").alias("derived_rows"),
        F.count_if("is_open").alias("open_orders"),
    ).dropna(subset="action")

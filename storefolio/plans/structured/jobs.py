"""Jobs that transform extraction payloads into the structured tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storefolio.operators import changes, reshape
from storefolio.operators.classify import classification_rows
from storefolio.operators.decoding import Decoders
from storefolio.operators.inference import Embedder
from storefolio.operators.joins import broadcast_if_small
from storefolio.operators.metrics import find_table_model
from storefolio.operators.quality import chunked_document_count
from storefolio.operators.sync import Sync
from storefolio.retail import derived, search, tables
from storefolio.retail.landing import (
    CLASSIFIED_TABLE,
    DEFAULT_READER,
    EXTRACTED_TABLE,
    DocumentReader,
)
from storefolio.retail.model import MODELS
from storefolio.session import checkpoint, run_concurrently
from storefolio.sources.tables import Tables

LOG = logging.getLogger(__name__)


def inspection_findings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the inspection table, with one row per finding."""
    return _write_table(spark, input_dir, output_dir, tables.INSPECTION_FINDINGS)


def maintenance_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the work order table, with one row per extraction."""
    return _write_table(spark, input_dir, output_dir, tables.MAINTENANCE_ORDERS)


def incident_reports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the incident table, with one row per extraction."""
    return _write_table(spark, input_dir, output_dir, tables.INCIDENT_REPORTS)


def planogram_findings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the planogram audit table, with one row per finding."""
    return _write_table(spark, input_dir, output_dir, tables.PLANOGRAM_FINDINGS)


def _write_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    layout: reshape.TableLayout,
) -> DataFrame:
    source = Tables(spark, input_dir)
    target = Tables.for_output(spark, output_dir)
    if output_dir:
        return derived.build_table(source, target, layout)
    return target.replace(
        layout.name, reshape.structured_table(source.read(EXTRACTED_TABLE), layout)
    )


def preview_table(
    spark: SparkSession,
    input_dir: str,
    table: str = "maintenance_orders",
    rows: int = 10,
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of a structured table, to check that it is populated."""
    layout = find_table_model(table, MODELS).layout
    return reshape.structured_table(
        Tables(spark, input_dir).read(EXTRACTED_TABLE), layout
    ).limit(rows)


def search_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the four structured tables into one table of searchable text."""
    return search.findings_corpus(Tables(spark, input_dir).read(EXTRACTED_TABLE))


def flatten_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode every findings array, including elements truncated from the structured tables."""
    return reshape.flatten_findings(Tables(spark, input_dir).read(EXTRACTED_TABLE))


def rebuild_derived(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> DataFrame:
    """Recompute the landing tables, the structured tables and the findings index from the synced data.

    Use this to reprocess failed, edited or incorrectly parsed documents. Returns the outcome for each document.
    Nothing in ``output_dir`` is read before it is overwritten, so an interrupted run is safe to retry. Streams that
    update this directory must be stopped during the rebuild; they then resume from the rebuilt tables.
    """
    source = Tables(spark, input_dir)
    target = Tables.for_output(spark, output_dir)
    chunks = source.read("docs_chunks")
    registry = source.read("file_hashes")
    staged = source.read("staged_files")
    LOG.info(
        "Rebuilding from %d ingested documents",
        chunked_document_count(chunks).first()[0],
    )
    classified = target.replace(
        CLASSIFIED_TABLE,
        reader.new_classifications(
            chunks, registry, staged, target.empty(CLASSIFIED_TABLE)
        ),
    )
    extracted = target.replace(
        EXTRACTED_TABLE,
        reader.new_extractions(classified, staged, target.empty(EXTRACTED_TABLE)),
    )
    derived.build_all(target)
    return tables.document_outcomes(
        classified, extracted, tables.read_stored_records(target)
    ).drop("file_name")


def propagate_library_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reader: DocumentReader = DEFAULT_READER,
    decoders: Decoders | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Sync the library and propagate its edits, renames and deletions to copies of all downstream datasets.

    A file counts as changed unless its name and content match the registry. Its landing rows are dropped and, if it
    still exists, it is reclassified and re-extracted; unchanged files are not read. For each file with a current or
    previous landing row, returns the action taken and the resulting document type, structured rows and open orders.
    Rerun the job if it is interrupted.
    """
    source = Tables(spark, input_dir)
    target = Tables.for_output(spark, output_dir)
    target.require_apart_from(source)
    sync = Sync(source, decoders)
    changed_files = broadcast_if_small(
        changes.touched_files(sync.changed_ids, sync.registered, sync.decoded)
    )
    documents = checkpoint(
        reader.classify(sync.decoded.join(changed_files, "file_id", "left_semi"))
    )

    def merge_changes(table_name: str, new_rows: DataFrame) -> DataFrame:
        return target.replace(
            table_name,
            new_rows.unionByName(
                source.read(table_name).join(changed_files, "file_id", "left_anti")
            ),
        )

    def extract_and_build_derived() -> None:
        merge_changes(EXTRACTED_TABLE, reader.extract(documents))
        derived.build_all(target)

    classified = classification_rows(documents)
    run_concurrently(
        spark,
        [
            partial(sync.write, target, embedder),
            partial(merge_changes, CLASSIFIED_TABLE, classified),
            extract_and_build_derived,
        ],
    )
    return derived.change_outcomes(source, target, changed_files, classified)

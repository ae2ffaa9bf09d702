"""Streaming jobs that ingest new files."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefolio.operators import changes
from storefolio.operators.chunking import chunk_rows, next_chunk_id, build_passage_rows
from storefolio.operators.classify import classification_rows
from storefolio.operators.decoding import Decoders, decode_files
from storefolio.operators.inference import Embedder
from storefolio.operators.permissions import Access, Places
from storefolio.operators.reshape import structured_table
from storefolio.retail import search
from storefolio.retail.landing import (
    CLASSIFIED_TABLE,
    DEFAULT_READER,
    EXTRACTED_TABLE,
    DocumentReader,
)
from storefolio.retail.tables import LAYOUTS, document_outcomes, read_stored_records
from storefolio.search.index import SearchIndex, add_segment
from storefolio.search.ranking import hybrid_search
from storefolio.search.requests import valid_requests
from storefolio.session import checkpoint, run_concurrently
from storefolio.sources.files import DOCUMENT_EXTENSIONS
from storefolio.sources.tables import Tables
from storefolio.streaming.folders import WatchedFolder
from storefolio.streaming.sinks import (
    get_existing_ids,
    start_append_stream,
    start_foreach_batch,
)

LIBRARY_FILES = "library_files"
LIBRARY_SCHEMA = "full_name string, folder string, file_name string, size_bytes bigint, sha256 string, content binary"


class _BatchWriter:
    """Appends batches of decoded and classified files to every table in ``target``, once per table and batch."""

    def __init__(self, target: Tables, embedder: Embedder | None, first_chunk_id: int):
        self._target = target
        self._embedder = embedder
        self._next_id = first_chunk_id

    def add(
        self, documents: DataFrame, extract: Callable[[], DataFrame], batch_id: int
    ) -> None:
        """Write a batch and the extraction rows returned by ``extract``, skipping existing tables with no new rows."""
        spark = documents.sparkSession
        doc_types, n_failed = documents.select(
            F.collect_set("doc_type"), F.count("decode_error")
        ).first()
        has_rows = {layout.name: layout.doc_type in doc_types for layout in LAYOUTS} | {
            "decode_failures": n_failed > 0
        }

        def append(table_name: str, df: DataFrame) -> None:
            if has_rows.get(table_name, bool(doc_types)) or not self._target.exists(
                table_name
            ):
                self._target.append(table_name, df, once_for=batch_id)

        def write_extractions() -> None:
            extracted = extract()
            derived_writes = (
                partial(append, layout.name, structured_table(extracted, layout))
                for layout in LAYOUTS
            )
            run_concurrently(
                spark, [partial(append, EXTRACTED_TABLE, extracted), *derived_writes]
            )

        def write_chunks() -> None:
            chunks = chunk_rows(documents, self._next_id, self._embedder)
            written_chunks = self._target.append(
                "docs_chunks", chunks, once_for=batch_id
            )
            self._next_id = written_chunks.select(
                F.greatest(F.max("chunk_id") + 1, F.lit(self._next_id))
            ).first()[0]

        file_tables = {
            "staged_files": changes.stage_rows(documents),
            "file_hashes": documents.select("doc_id", "sha256").sortWithinPartitions(
                "doc_id"
            ),
            "decode_failures": changes.failure_rows(documents),
        }
        run_concurrently(
            spark,
            [
                write_extractions,
                write_chunks,
                *(partial(append, *table) for table in file_tables.items()),
            ],
        )
        # Classification marks a file as processed, so write it last: until then, a replay finds the same new files.
        append(CLASSIFIED_TABLE, classification_rows(documents))


def stream_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "2 minutes",
    extensions: Sequence[str] = DOCUMENT_EXTENSIONS,
) -> list[StreamingQuery]:
    """Watch ``input_dir`` recursively and append each new document, with its binary content, to ``library_files``."""
    target = Tables(spark, output_dir)
    watcher = WatchedFolder(spark, input_dir, checkpoint_dir, extensions)
    if watcher.needs_file_source():
        return [
            start_append_stream(
                watcher.file_source(),
                target.path(LIBRARY_FILES),
                checkpoint_dir,
                interval,
            )
        ]

    def process_batch(files: DataFrame, batch_id: int) -> None:
        target.append(LIBRARY_FILES, files, once_for=batch_id)

    if not target.exists(LIBRARY_FILES):
        target.append(LIBRARY_FILES, target.empty(LIBRARY_FILES, LIBRARY_SCHEMA))
    return [watcher.start(process_batch, interval)]


def live_add(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "2 minutes",
    arrivals: DataFrame | None = None,
    reader: DocumentReader = DEFAULT_READER,
    decoders: Decoders | None = None,
    embedder: Embedder | None = None,
) -> list[StreamingQuery]:
    """Ingest each new file in the change feed end to end, from binary content to structured rows.

    A file is new if it has no classification in either the input or the output. Only its first usable version is
    ingested, so the feed must arrive in ``change_id`` order. The output contains the new files' registry, staging,
    chunk, landing and structured rows. An undecodable file is classified as ``UNKNOWN``, with the error recorded in
    ``decode_failures``. Chunk IDs start above the highest ID in either directory when the stream starts.
    """
    source = Tables(spark, input_dir)
    target = Tables(spark, output_dir)
    target.require_apart_from(source)
    writer = _BatchWriter(target, embedder, next_chunk_id(source, target))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_ids = (
            get_existing_ids(source, CLASSIFIED_TABLE, batch_df)
            .union(get_existing_ids(target, CLASSIFIED_TABLE, batch_df))
            .distinct()
        )
        new_files = changes.first_versions(batch_df).join(
            processed_ids, "file_id", "left_anti"
        )
        documents = checkpoint(reader.classify(decode_files(new_files, decoders)))
        writer.add(documents, lambda: checkpoint(reader.extract(documents)), batch_id)

    return [
        start_foreach_batch(
            arrivals or source.stream("library_changes"),
            process_batch,
            checkpoint_dir,
            interval,
        )
    ]


def folder_to_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "2 minutes",
    access_dir: str | None = None,
    file_ids: DataFrame | None = None,
    reader: DocumentReader = DEFAULT_READER,
    decoders: Decoders | None = None,
) -> list[StreamingQuery]:
    """Ingest each file added under ``input_dir`` into every table and both search indexes.

    Once its batch completes, a file is searchable through ``hybrid_search`` and ``secure_chunk_search`` with
    ``output_dir`` as their index. Its readers, also written to ``document_readers``, are resolved from the folders,
    groups, users and shares in ``access_dir`` (default: ``output_dir``). These are reloaded on each start and by
    ``update_chunk_access``.

    ``file_ids`` maps ``full_name`` to the library's ``file_id``; unmapped files use the SHA-256 of their path.
    """
    target = Tables(spark, output_dir)
    access_tables = Tables(spark, access_dir or output_dir)
    findings_index = target.below(search.FINDINGS_INDEX_FOLDER)
    chunk_index = target.below(search.CHUNK_INDEX_FOLDER)
    writer = _BatchWriter(target, None, next_chunk_id(target))

    def update_indexes(
        documents: DataFrame, extracted: DataFrame, segment: int
    ) -> None:
        passages = search.indexable_chunks(build_passage_rows(documents))
        tasks = [
            partial(
                add_segment,
                search.findings_corpus(extracted),
                search.FINDINGS_INDEX,
                findings_index,
                segment,
            ),
            partial(
                add_segment, passages, search.TEXT_CHUNK_INDEX, chunk_index, segment
            ),
        ]
        run_concurrently(spark, tasks)

    def update_access(documents: DataFrame, batch_id: int) -> None:
        batch_places = Places.of_paths(
            documents.withColumn("chunk_id", F.lit(0)),
            access_tables.read("library_folders"),
        )
        placements = checkpoint(batch_places.placements)
        doc_folders = placements.select("file_id", "governing_folder")
        new_rows_by_table = {
            "access_places": batch_places.places.join(
                chunk_index.read("access_places"), "folder", "left_anti"
            ),
            "access_placements": placements.join(
                get_existing_ids(chunk_index, "access_placements", doc_folders),
                "file_id",
                "anti",
            ),
            "access_documents": doc_folders.join(
                get_existing_ids(chunk_index, "access_documents", doc_folders),
                "file_id",
                "anti",
            ),
        }
        run_concurrently(
            spark,
            (
                partial(chunk_index.append, *table)
                for table in new_rows_by_table.items()
            ),
        )
        target.append(
            "document_readers",
            Access.load(chunk_index).only_to(doc_folders).readers(),
            once_for=batch_id,
        )

    def process_batch(files: DataFrame, batch_id: int) -> None:
        decoded = checkpoint(decode_files(files, decoders))
        documents = checkpoint(reader.classify(changes.as_documents(decoded, file_ids)))
        extracted = checkpoint(reader.extract(documents))
        write_tables = partial(writer.add, documents, lambda: extracted, batch_id)
        run_concurrently(
            spark,
            [
                write_tables,
                partial(update_indexes, documents, extracted, batch_id),
                partial(update_access, documents, batch_id),
            ],
        )

    # Write an empty initial segment so both indexes can be queried before any file arrives.
    empty_docs = target.empty(
        "documents",
        "file_id string, full_name string, modified_at timestamp_ntz, text string",
    )
    resolve_access = partial(
        search.save_chunk_access,
        access_tables,
        target.read_or_empty("docs_chunks"),
        chunk_index,
    )
    run_concurrently(
        spark,
        [
            resolve_access,
            partial(update_indexes, empty_docs, target.empty(EXTRACTED_TABLE), -1),
        ],
    )
    return [
        WatchedFolder(spark, input_dir, checkpoint_dir).start(process_batch, interval)
    ]


def answers_from_indexes(
    spark: SparkSession, output_dir: str, requests: DataFrame
) -> DataFrame:
    """Run the valid ``requests`` against both ``folder_to_search`` indexes and return hits with their file and text."""
    target = Tables(spark, output_dir)
    columns = ["request_id", "hit_rank", "score"]

    def search_findings() -> DataFrame:
        index = SearchIndex.load(
            search.FINDINGS_INDEX, target.below(search.FINDINGS_INDEX_FOLDER)
        )
        hits = hybrid_search(index, valid_requests(requests, search.FINDINGS_SERVICE))
        return hits.select(*columns, "file_name", "search_text")

    def search_chunks() -> DataFrame:
        index = search.SecureChunkIndex.load(target.below(search.CHUNK_INDEX_FOLDER))
        return index.search(valid_requests(requests, search.CHUNKS_SERVICE)).select(
            *columns, "full_name", "chunk"
        )

    return DataFrame.union(
        *run_concurrently(spark, [search_findings, search_chunks])
    ).toDF(*columns, "source_name", "hit_text")


def added_documents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the processing outcome of each file ingested by ``live_add``."""
    target = Tables(spark, output_dir)
    outcomes = document_outcomes(
        target.read_or_empty(CLASSIFIED_TABLE),
        target.read_or_empty(EXTRACTED_TABLE),
        read_stored_records(target),
    )
    return outcomes.drop("searchable_rows")

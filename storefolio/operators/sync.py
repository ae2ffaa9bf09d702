"""Apply a change feed to the registry, staging and chunk tables."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.functions.paths import file_id_from_registry_id
from storefolio.operators import changes
from storefolio.operators.chunking import USED_IDS_TABLE, next_chunk_id
from storefolio.operators.decoding import Decoders, decode_files
from storefolio.operators.identity import with_chunk_metadata
from storefolio.operators.inference import Embedder
from storefolio.operators.joins import broadcast_if_small
from storefolio.session import checkpoint, run_concurrently
from storefolio.sources.keyed import KeyedTable
from storefolio.sources.tables import Tables, create_literal_df


@dataclass(frozen=True)
class Sync:
    """Applies the change feed in ``source``, decoding files with the built-in decoders and any custom ``decoders``."""

    source: Tables
    decoders: Decoders | None = None

    @cached_property
    def changed_ids(self) -> DataFrame:
        """The distinct ``file_id`` values in the change feed."""
        return broadcast_if_small(
            self.source.read("library_changes").select("file_id").distinct()
        )

    @cached_property
    def registered(self) -> DataFrame:
        """The registry rows that the change feed may affect, checkpointed for reuse across steps."""
        return checkpoint(
            changes.registered_rows(self.source.read("file_hashes"), self.changed_ids)
        )

    @cached_property
    def decoded(self) -> DataFrame:
        """The current files in the change feed, checkpointed so that each is decoded only once."""
        current_docs = changes.current_documents(
            self.source.read_spread("library_changes", "file_id")
        )
        return checkpoint(decode_files(current_docs, self.decoders))

    def write(self, target: Tables, embedder: Embedder | None) -> DataFrame:
        """Write the three tables and ``decode_failures``, and return the registry with each row's ``sync_action``.

        An in-place sync rewrites only the affected buckets. Any other target gets full bucketed copies of the tables.
        """
        source = self.source
        changed_ids = self.changed_ids
        in_place = target.is_same_as(self.source)
        merge_keys = {
            "file_hashes": "doc_id",
            "staged_files": "relative_path",
            "docs_chunks": "metadata",
        }
        target_tables = {
            name: KeyedTable(target, name, F.col(key))
            for name, key in merge_keys.items()
        }
        if in_place:
            run_concurrently(
                source.spark, (table.recover for table in target_tables.values())
            )

        def merge(name: str, stale_keys: DataFrame, updates: DataFrame) -> None:
            if in_place:
                target_tables[name].upsert(
                    updates, stale_keys.union(updates.select(merge_keys[name]))
                )
            else:
                unchanged = source.read(name).join(
                    broadcast_if_small(stale_keys.distinct()),
                    merge_keys[name],
                    "left_anti",
                )
                target_tables[name].replace(updates.unionByName(unchanged))

        def read_existing_chunks() -> DataFrame:
            chunks = changes.rows_of_files(
                with_chunk_metadata(source.read("docs_chunks")), changed_ids
            )
            if in_place:
                # Read only the metadata column from unaffected buckets.
                chunks = with_chunk_metadata(
                    target_tables["docs_chunks"].rows_of(chunks.select("metadata"))
                )
            return checkpoint(chunks)

        def allocate_first_chunk_id() -> int:
            next_id = next_chunk_id(source)
            target.append(
                USED_IDS_TABLE,
                create_literal_df(
                    source.spark, [{"chunk_id": next_id - 1}], "chunk_id bigint"
                ),
            )
            return next_id

        reads = [
            lambda: self.decoded,
            lambda: self.registered,
            read_existing_chunks,
            allocate_first_chunk_id,
        ]
        decoded, registered, old_chunks, first_id = run_concurrently(
            source.spark, reads
        )

        def sync_stage() -> None:
            stale_paths = changes.staged_paths_of(
                source.read("library_changes"), changed_ids, registered, old_chunks
            )
            merge("staged_files", stale_paths, changes.stage_rows(decoded))

        def sync_chunks() -> None:
            updated_chunks = changes.renewed_chunks(
                old_chunks, decoded, first_id, embedder
            )
            merge("docs_chunks", old_chunks.select("metadata"), updated_chunks)

        def sync_registry() -> DataFrame:
            merged = checkpoint(
                changes.merge_registry(
                    source.read("file_hashes"), changed_ids, decoded, registered
                )
            )
            if in_place:
                affected = registered.join(
                    changed_ids,
                    file_id_from_registry_id("doc_id") == F.col("file_id"),
                    "left_semi",
                )
                doc_ids = affected.select("doc_id").union(decoded.select("doc_id"))
                merge(
                    "file_hashes",
                    doc_ids,
                    merged.join(doc_ids, "doc_id", "left_semi").drop("sync_action"),
                )
            else:
                target_tables["file_hashes"].replace(merged.drop("sync_action"))
            return merged

        steps = [
            sync_registry,
            sync_chunks,
            partial(target.replace, "decode_failures", changes.failure_rows(decoded)),
        ]
        if in_place:
            # Run first: stale paths come from the old chunks and registry rows, which must survive if this step fails.
            sync_stage()
        return run_concurrently(
            source.spark, steps if in_place else [*steps, sync_stage]
        )[0]

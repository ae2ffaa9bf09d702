"""Handoff of a derived table between the batch job that builds it and the stream that updates it incrementally.

A stream updates a table in *generations*, each with its own checkpoint. A generation ends when a batch job overwrites
the table or its source table. The next one continues from the batch build if that was made from files still in the
source table, and starts from an empty table otherwise.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.session import checkpoint
from storefolio.sources.folders import Location
from storefolio.sources.tables import Tables


@dataclass(frozen=True)
class Snapshot:
    """A table's ``rows`` and underlying data ``files`` as of the time it was read."""

    rows: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Snapshot":
        """Create a snapshot from a direct read of a table."""
        return cls(df, _with_source_file(df).select("file").distinct())

    def listed_once(self) -> "Snapshot":
        """Return a copy with the file list checkpointed, so that multiple builds do not each rescan the table."""
        return Snapshot(self.rows, checkpoint(self.files))


@dataclass(frozen=True)
class Derivation:
    """Lineage of table ``name`` in ``target``, which is derived from the append-only table ``origin`` in ``source``."""

    source: Tables
    origin: str
    target: Tables
    name: str

    def record_build(self, snapshot: Snapshot) -> None:
        """Record that the table has just been built from ``snapshot`` of its source table."""
        snapshot.files.write.text(self._list_path)
        self.target.add_mark(self.name, "built", "whole")

    def resume(
        self,
        checkpoint_dir: str,
        input_stream: DataFrame | None,
        reset_table: Callable[[], object],
    ) -> tuple[DataFrame, str]:
        """Return a stream of unprocessed source rows and the checkpoint location to run it with.

        ``input_stream`` overrides the source table, and ``reset_table`` is called if the table must start from scratch.
        A table written by neither a batch build nor such a stream is left unchanged and raises ``ValueError``.
        """
        version = (
            "given"
            if input_stream
            else self.source.mark(self.origin, "version") or "first"
        )
        generation = self.target.mark(self.name, "stream")
        is_current = (
            generation
            and Location(
                self.target.spark, f"{checkpoint_dir}/{version}-{generation}"
            ).exists()
        )
        if not is_current:
            if self.target.size(self.name) and not self.target.mark(
                self.name, "version"
            ):
                raise ValueError(
                    f"Table {self.name} in {self.target.folder} has another writer; build it anew first"
                )
            if generation or input_stream or not self._is_built_from_origin():
                reset_table()
            generation = uuid.uuid4().hex
            Location(
                self.target.spark, f"{checkpoint_dir}/{version}-{generation}"
            ).make_folder()
            self.target.add_mark(self.name, "stream", generation)
        stream_df = input_stream or self.source.stream(self.origin)
        if self.target.mark(self.name, "built"):
            stream_df = (
                _with_source_file(stream_df)
                .join(self._covered_files(), "file", "left_anti")
                .drop("file")
            )
        return stream_df, f"{checkpoint_dir}/{version}-{generation}"

    @property
    def _list_path(self) -> str:
        return f"{self.target.path(self.name)}/_origin/files"

    def _covered_files(self) -> DataFrame:
        return self.target.spark.read.text(self._list_path).toDF("file")

    def _is_built_from_origin(self) -> bool:
        if not self.target.mark(self.name, "built"):
            return False
        current_files_df = (
            _with_source_file(self.source.read(self.origin)).select("file").distinct()
        )
        return (
            self._covered_files().join(current_files_df, "file", "left_anti").isEmpty()
        )


def _with_source_file(df: DataFrame) -> DataFrame:
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return df.withColumn(
        "file",
        F.concat_ws(" ", "_metadata.file_name", "_metadata.file_size", modified_ms),
    )

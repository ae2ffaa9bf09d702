"""A directory of Parquet tables, each stored as a file or directory named ``<name>.parquet``."""

import uuid
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storefolio.session import run_concurrently, new_work_dir
from storefolio.sources.folders import Location
from storefolio.sources.schemas import SCHEMAS

FILES_PER_BATCH = 10_000

# Partition column of bucketed tables. It is not part of the table's logical schema.
BUCKET_COLUMN = "key_bucket"

# Spark's minimum split size, and the smaller size at which compressed text already justifies its own task.
SPLIT_BYTES = 4 << 20
SPREAD_BYTES = 128 << 10


@dataclass(frozen=True)
class Tables:
    """Reads and writes the tables in one directory. Each table supports only one writer at a time."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> "Tables":
        """Return the tables in ``output_dir``, defaulting to a new directory under the shared work directory."""
        return cls(spark, output_dir or new_work_dir(spark))

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def below(self, subdir: str) -> "Tables":
        """Return the tables in a subdirectory."""
        return Tables(self.spark, f"{self.folder}/{subdir}")

    def is_same_as(self, other: "Tables") -> bool:
        """Return whether ``other`` resolves to the same fully qualified directory."""
        return (
            Location(self.spark, self.folder).qualified()
            == Location(self.spark, other.folder).qualified()
        )

    def require_apart_from(self, source: "Tables") -> None:
        """Raise ``ValueError`` if ``source`` uses the same directory."""
        if self.is_same_as(source):
            raise ValueError(
                f"The output folder must differ from the input folder {source.folder}"
            )

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return Location(self.spark, self.path(name)).exists()

    def require(self, *names: str) -> None:
        """Fail fast if a table or declared column is missing. A read would silently fill missing columns with nulls."""
        run_concurrently(self.spark, (partial(self._require, name) for name in names))

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise FileNotFoundError(f"Table {name} is missing from {self.folder}")
        actual_columns = self.spark.read.parquet(self.path(name)).columns
        missing_columns = [
            column
            for column in StructType.fromDDL(SCHEMAS[name]).names
            if column not in actual_columns
        ]
        if missing_columns:
            raise ValueError(
                f"Table {name} lacks the columns {', '.join(missing_columns)}"
            )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table with the given or declared schema, falling back to the schema of its Parquet files."""
        schema = schema or SCHEMAS.get(name)
        return (
            (self.spark.read.schema(schema) if schema else self.spark.read)
            .parquet(self.path(name))
            .drop(BUCKET_COLUMN)
        )

    def size(self, name: str) -> int:
        """Return the table's storage size in bytes, or 0 if it does not exist."""
        location = Location(self.spark, self.path(name))
        return location.size() if location.exists() else 0

    def is_small(self, name: str) -> bool:
        """Return whether the table is too small to provide one input split per core."""
        return (
            self.size(name) < self.spark.sparkContext.defaultParallelism * SPLIT_BYTES
        )

    def read_spread(self, name: str, *keys: str) -> DataFrame:
        """Read a table for expensive per-row work. Small tables are repartitioned, by ``keys`` if given."""
        return self.spread(name, self.read(name), *keys)

    def spread(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition an already loaded table ``df`` in the same way as ``read_spread``."""
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, self.size(name) // SPREAD_BYTES
        )
        return (
            df.repartition(num_partitions, *keys)
            if num_partitions > 1 and self.is_small(name)
            else df
        )

    def empty(self, name: str, schema: str | None = None) -> DataFrame:
        """Return an empty DataFrame with the given or declared schema."""
        return create_literal_df(self.spark, [], schema or SCHEMAS[name])

    def read_or_empty(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema) if self.exists(name) else self.empty(name, schema)
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table with its declared schema as a file stream, processing the oldest files first."""
        path = self.path(name)
        if Location(self.spark, path).is_file():
            # The file stream source rejects a single file path but accepts a glob that matches only that file.
            path = f"{self.folder}/{{{name}.parquet}}"
        # Missing files are safe to ignore in a bucketed table: a rewritten bucket's rows reappear in its new files.
        options = {
            **file_stream_options(files_per_batch),
            "ignoreMissingFiles": self.mark(name, "buckets") is not None,
        }
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(path)
            .drop(BUCKET_COLUMN)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written table."""
        df.write.mode("overwrite").parquet(self.path(name))
        self.add_mark(name, "version", uuid.uuid4().hex)
        return self.read(name, df.schema)

    def mark(self, name: str, marker_type: str) -> str | None:
        """Return the value of a table marker, or ``None`` if unset. Overwriting a table clears its markers."""
        markers = Location(self.spark, self.path(name)).names_starting_with(
            f"_{marker_type}-"
        )
        return markers[0].removeprefix(f"_{marker_type}-") if markers else None

    def add_mark(self, name: str, marker_type: str, value: int | str) -> None:
        """Add a metadata marker to the table, stored as a hidden empty directory."""
        Location(self.spark, f"{self.path(name)}/_{marker_type}-{value}").make_folder()

    def append(
        self, name: str, df: DataFrame, once_for: int | str | None = None
    ) -> DataFrame:
        """Append ``df`` to the table and return the rows added by this call.

        The rows are written to a hidden staging directory and moved into place once complete. A plain append would
        also commit any output left behind by the finished tasks of a killed run.

        ``once_for`` is an idempotency key, usually a micro-batch ID. Its staging directory is kept as a marker, so
        a retry only completes an interrupted move and never appends duplicates.
        """
        if self.mark(name, "buckets"):
            raise ValueError(
                f"Table {name} in {self.folder} is kept by key and cannot be appended to"
            )
        staging_path = self._pending_path(
            name, uuid.uuid4().hex if once_for is None else once_for
        )
        if not Location(self.spark, f"{staging_path}/_written").exists():
            df.write.mode("overwrite").parquet(staging_path)
            Location(self.spark, f"{staging_path}/_written").make_folder()
        added_paths = Location(self.spark, staging_path).move_parts_to(
            Location(self.spark, self.path(name))
        )
        return self.spark.read.schema(df.schema).parquet(*added_paths)

    def has_begun(self, name: str, once_for: int | str) -> bool:
        """Return whether an ``append`` with this idempotency key has started, even if it did not finish."""
        return Location(self.spark, self._pending_path(name, once_for)).exists()

    def start_from(self, source: "Tables", name: str) -> None:
        """Initialize the table as a copy of the one in ``source``, if any. An initialized table is left unchanged."""
        may_need_copy = not self.exists(name) or self.has_begun(name, "copy")
        if may_need_copy and source.exists(name):
            self.append(name, source.read(name), once_for="copy")

    def _pending_path(self, name: str, idempotency_key: int | str) -> str:
        return f"{self.path(name)}/_append-{idempotency_key}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives Spark size statistics.
    """
    return Tables.for_output(df.sparkSession, None).replace("rows", df)


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options that cap the micro-batch size and effectively disable the file age limit."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "365000d"}


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimizer. Missing keys become nulls."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )

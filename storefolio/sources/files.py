"""Document directory trees, written on executors and read either on executors or with Spark's ``binaryFile`` source.

Spark hides names that start with ``_`` or ``.`` and cannot open names containing a colon. ``write_files``
percent-encodes only those characters and the readers decode them, so every name round-trips, while real marker,
checksum and temporary files stay hidden.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefolio.functions import paths
from storefolio.session import checkpoint, temporary_settings
from storefolio.sources.folders import Location
from storefolio.sources.tables import file_stream_options, create_literal_df

DOCUMENT_EXTENSIONS = ("pdf", "xlsx")
DOCUMENTS_PER_BATCH = 100_000

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Names that Spark's file sources ignore.
HIDDEN_NAME_PATTERN = re.compile(r"^\.|^_[^=]*\Z|\._COPYING_\Z")
LISTING_BATCH_SIZE = 10_000

# Estimated cost of opening a file, target input size per task, and approximate read buffer size per task.
FILE_OPEN_COST_BYTES = 128 << 10
BYTES_PER_TASK = 128 << 20
READ_BATCH_BYTES = 8 << 20

# (character, escape sequence, pattern matching where to encode it). The percent sign is encoded first and decoded last.
ENCODED_CHARACTERS = (
    ("%", "%25", "%(?=25|5F|2E|3A|00)"),
    ("_", "%5F", r"(?<![^/])_|(?<=\._COPYING)_(?![^/])"),
    (".", "%2E", r"(?<![^/])\."),
    (":", "%3A", ":"),
    ("\0", "%00", r"\x00"),
)


def is_safe_relative_path(path: Column) -> Column:
    """Return whether a relative path has no empty, ``.`` or ``..`` segment."""
    return ~path.rlike(r"(?:^|/)\.{0,2}(?:/|\z)")


def write_files(files_df: DataFrame, path_col: str, root: str) -> None:
    """Write each row's ``content`` to the relative path in ``path_col``, overwriting any existing file.

    Paths must be unique; those that would escape ``root`` are skipped. Each file is committed by a rename, so
    readers never see partial files and task retries are idempotent.
    """
    location = Location(files_df.sparkSession, root)
    location.make_folder()
    uri = _arrow_uri(location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                target_path = f"{base_path}/{name.as_py()}"
                temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.tmp"
                fs.create_dir(posixpath.dirname(target_path))
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, target_path)
            yield pa.record_batch({"written": [batch.num_rows]})

    valid_df = files_df.where(is_safe_relative_path(F.col(path_col))).select(
        _encode_path(F.col(path_col)).alias("name"), "content"
    )
    valid_df.mapInArrow(write_partition, "written bigint").write.format("noop").mode(
        "append"
    ).save()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``relative_path`` and ``size_bytes`` of all files under ``root`` without opening them."""
    files_df = _load_files(spark, root)
    return files_df.select(
        _relative_path(spark, root).alias("relative_path"),
        F.col("length").alias("size_bytes"),
    )


def scan_files(
    spark: SparkSession, root: str, extensions: Sequence[str] = DOCUMENT_EXTENSIONS
) -> DataFrame:
    """Return the name, folder, size, hash and ``content`` of the files under ``root`` that match ``extensions``."""
    return _select_file_columns(
        _load_files(spark, root, pathGlobFilter=_extension_glob(extensions)),
        _relative_path(spark, root),
    )


def stream_files(
    spark: SparkSession,
    root: str,
    extensions: Sequence[str] = DOCUMENT_EXTENSIONS,
    files_per_batch: int = DOCUMENTS_PER_BATCH,
) -> DataFrame:
    """Stream the same rows as ``scan_files``, emitting each path once.

    The stream keeps listing the directory tree while it runs, so it uses a separate session tuned for small files.
    Spark holds the full listing on the driver; ``walk_files`` and ``read_files`` avoid this.
    """
    stream_session = spark.newSession()
    stream_session.conf.set(LISTING_PARALLELISM_KEY, _listing_parallelism(spark))
    stream_session.conf.set("spark.sql.files.openCostInBytes", FILE_OPEN_COST_BYTES)
    reader = (
        stream_session.readStream.format("binaryFile")
        .schema(FILE_SCHEMA)
        .options(**file_stream_options(files_per_batch))
    )
    files_df = reader.load(
        root, recursiveFileLookup=True, pathGlobFilter=_extension_glob(extensions)
    )
    return _select_file_columns(files_df, _relative_path(spark, root))


def can_walk(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` is a directory that Arrow can access. Some stores are only supported by Hadoop."""
    try:
        fs, base_path = FileSystem.from_uri(_arrow_uri(Location(spark, root)))
        return fs.get_file_info(base_path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def walk_files(
    spark: SparkSession, root: str, extensions: Sequence[str] = DOCUMENT_EXTENSIONS
) -> DataFrame:
    """List the ``stored_path`` and ``length`` of the files that ``scan_files`` would read, without opening them.

    The traversal is breadth-first. Executors list each level's directories, and the listing is never collected.
    """
    uri = _arrow_uri(Location(spark, root))
    num_partitions = spark.sparkContext.defaultParallelism
    name_pattern = re.compile(
        rf"\.(?:{'|'.join(map(re.escape, extensions))})\Z", re.IGNORECASE | re.ASCII
    )

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        parents = (
            folder for batch in batches for folder in batch["stored_path"].to_pylist()
        )
        children = (
            child
            for folder in parents
            for child in _list_children(fs, base_path, folder, name_pattern)
        )
        for entries in batched(children, LISTING_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(entries))

    schema = "stored_path string, length bigint, is_folder boolean"
    files_df = create_literal_df(spark, [], schema)
    dirs_df = create_literal_df(spark, [{"stored_path": ""}], schema)
    while True:
        level_df = checkpoint(dirs_df.mapInArrow(list_children, schema))
        files_df = files_df.union(level_df.where("NOT is_folder"))
        dirs_df = level_df.where("is_folder")
        if dirs_df.isEmpty():
            return files_df.drop("is_folder")
        dirs_df = dirs_df.repartition(num_partitions, "stored_path")


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the files listed by ``walk_files`` into the ``scan_files`` schema, skipping any that no longer exist."""
    spark = listing_df.sparkSession
    uri = _arrow_uri(Location(spark, root))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["stored_path"].to_pylist()
        ):
            with suppress(FileNotFoundError), fs.open_input_file(
                f"{base_path}/{path}"
            ) as file:
                content = file.read()
                buffer.append(
                    {"stored_path": path, "length": len(content), "content": content}
                )
                buffered_bytes += len(content)
            if buffered_bytes >= READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    num_files, cost_bytes = listing_df.select(
        F.count("*"), F.zeroifnull(F.sum(F.col("length") + FILE_OPEN_COST_BYTES))
    ).first()
    num_partitions = max(
        math.ceil(cost_bytes / BYTES_PER_TASK),
        min(num_files, spark.sparkContext.defaultParallelism),
        1,
    )
    paths_df = listing_df.select("stored_path").repartition(
        num_partitions, "stored_path"
    )
    files_df = paths_df.mapInArrow(
        read_partition, "stored_path string, length bigint, content binary"
    )
    return _select_file_columns(files_df, _decode_path(F.col("stored_path")))


def _list_children(
    fs: FileSystem, base_path: str, folder: str, name_pattern: re.Pattern
) -> Iterator[dict]:
    """Yield subdirectories and matching files. Like Spark, skip hidden names, non-UTF-8 names and empty files."""
    for entry in fs.get_file_info(
        FileSelector(f"{base_path}/{folder}", allow_not_found=True)
    ):
        try:
            name = entry.base_name
        except UnicodeDecodeError:
            continue
        if HIDDEN_NAME_PATTERN.search(name):
            continue
        if entry.type == FileType.Directory:
            yield {"stored_path": f"{folder}{name}/", "length": 0, "is_folder": True}
        elif entry.size and name_pattern.search(name):
            yield {
                "stored_path": f"{folder}{name}",
                "length": entry.size,
                "is_folder": False,
            }


def _arrow_uri(location: Location) -> str:
    return location.uri().replace("s3a://", "s3://", 1)


def _load_files(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Load binary files recursively. ``load`` does the listing, so listing parallelism is overridden only for it."""
    with temporary_settings(
        spark, {LISTING_PARALLELISM_KEY: _listing_parallelism(spark)}
    ):
        return spark.read.format("binaryFile").load(
            root, recursiveFileLookup=True, **options
        )


def _listing_parallelism(spark: SparkSession) -> int:
    """Cap the number of listing tasks. Spark's default of one per directory costs far more than the listing itself."""
    return min(
        int(spark.conf.get(LISTING_PARALLELISM_KEY)),
        2 * spark.sparkContext.defaultParallelism,
    )


def _extension_glob(extensions: Sequence[str]) -> str:
    patterns = (
        "".join(f"[{letter.lower()}{letter.upper()}]" for letter in extension)
        for extension in extensions
    )
    return "*.{" + ",".join(patterns) + "}"


def _select_file_columns(files_df: DataFrame, full_name: Column) -> DataFrame:
    return files_df.withColumn("full_name", full_name).select(
        "full_name",
        paths.parent_folder("full_name").alias("folder"),
        paths.file_name("full_name").alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        "content",
    )


def _encode_path(path: Column) -> Column:
    for _, escape, pattern in ENCODED_CHARACTERS:
        path = F.regexp_replace(path, pattern, escape)
    return path


def _relative_path(spark: SparkSession, root: str) -> Column:
    return _decode_path(
        F.substr("path", F.lit(len(Location(spark, root).qualified().rstrip("/")) + 2))
    )


def _decode_path(path: Column) -> Column:
    for character, escape, _ in reversed(ENCODED_CHARACTERS):
        path = F.replace(path, F.lit(escape), F.lit(character))
    return path

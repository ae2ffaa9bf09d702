"""Basic file and directory operations on any Hadoop-compatible file system."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._make_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        hadoop_path = self._make_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, as Spark's file sources report it."""
        return self._path.toString()

    def uri(self) -> str:
        """Return the absolute path as an escaped URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names_starting_with(self, prefix: str) -> list[str]:
        """List entry names that start with ``prefix`` (no wildcards). A missing directory gives an empty list."""
        statuses = (
            self._system.listStatus(self._path, self._make_filter(f"{prefix}*"))
            if self.exists()
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def move_parts_to(self, target_dir: "Location") -> list[str]:
        """Move this directory's Spark part files into ``target_dir`` and return their new paths."""

        def move_file(name: str) -> str:
            source = self._make_path(self._path, name)
            target = self._make_path(target_dir._path, name)
            if not self._system.rename(source, target):
                raise OSError(
                    f"Could not move {source.toString()} to {target.toString()}"
                )
            return target.toString()

        # Renames are copies on object stores, so run them concurrently.
        with ThreadPoolExecutor() as pool:
            return list(pool.map(move_file, self.names_starting_with("part-")))

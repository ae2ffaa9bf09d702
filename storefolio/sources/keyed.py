"""Tables that support upserts by key. They are plain Parquet, so a regular read always returns the current rows."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.operators.joins import broadcast_if_small
from storefolio.sources.folders import Location
from storefolio.sources.schemas import SCHEMAS
from storefolio.sources.tables import BUCKET_COLUMN, Tables


@dataclass(frozen=True)
class KeyedTable:
    """A table with a declared schema, hash-partitioned by ``key`` so that upserts rewrite only the affected buckets.

    The bucket count is the session's number of shuffle partitions at the time of the last full write.
    """

    tables: Tables
    name: str
    key: Column

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        num_buckets = int(self.tables.spark.conf.get("spark.sql.shuffle.partitions"))
        self._write(df, num_buckets, self._path)
        self.tables.add_mark(self.name, "version", uuid.uuid4().hex)
        self.tables.add_mark(self.name, "buckets", num_buckets)

    def is_written(self) -> bool:
        """Return whether the table has been written with a bucketed layout."""
        return self.tables.mark(self.name, "buckets") is not None

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the single-column ``keys_df``, reading only the matching buckets."""
        return self._in_buckets_of(keys_df, "left_semi")[0]

    def upsert(self, updates_df: DataFrame, keys_df: DataFrame | None = None) -> None:
        """Replace all rows matching ``keys_df`` (by default, the keys of the updates) with ``updates_df``.

        The operation is idempotent. All affected buckets are fully staged before any of them is overwritten.
        """
        self.recover()
        unchanged_df, buckets = self._in_buckets_of(
            keys_df or updates_df.select(self.key), "left_anti"
        )
        if buckets:
            self._write(
                unchanged_df.unionByName(updates_df), self._n_buckets(), self._staging
            )
            for bucket in buckets:
                Location(
                    self.tables.spark, f"{self._staging}/{BUCKET_COLUMN}={bucket}"
                ).make_folder()
            Location(
                self.tables.spark, f"{self._staging}/_written-{uuid.uuid4().hex}"
            ).make_folder()
            self.recover()

    def recover(self) -> None:
        """Commit staged buckets unless they are already committed. This also completes an interrupted upsert."""
        spark = self.tables.spark
        schema = f"{SCHEMAS[self.name]}, {BUCKET_COLUMN} int"
        markers = Location(spark, self._staging).names_starting_with("_written")
        if (
            not markers
            or (
                commit_marker := Location(spark, f"{self._path}/_upsert/{markers[0]}")
            ).exists()
        ):
            return
        staged_df = (
            spark.read.schema(schema)
            .parquet(self._staging)
            .sortWithinPartitions(BUCKET_COLUMN, self.key)
        )
        staged_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, "overwrite", BUCKET_COLUMN
        )
        for bucket_dir in Location(spark, self._staging).names_starting_with(
            BUCKET_COLUMN
        ):
            if not Location(spark, f"{self._staging}/{bucket_dir}").names_starting_with(
                "part-"
            ):
                self.tables.empty(self.name).write.parquet(
                    f"{self._path}/{bucket_dir}", "overwrite"
                )
        commit_marker.make_folder()
        self.tables.empty(self.name).write.parquet(self._staging, "overwrite")

    @property
    def _path(self) -> str:
        return self.tables.path(self.name)

    @property
    def _staging(self) -> str:
        return f"{self._path}/_upsert/rows"

    def _n_buckets(self) -> int:
        if not self.is_written():
            raise ValueError(
                f"Table {self.name} in {self.tables.folder} has not been written in buckets"
            )
        return int(self.tables.mark(self.name, "buckets"))

    def _write(self, df: DataFrame, num_buckets: int, path: str) -> None:
        bucketed_df = df.withColumn(
            BUCKET_COLUMN, _bucket_id(self.key, num_buckets)
        ).hint("rebalance", BUCKET_COLUMN)
        writer = bucketed_df.sortWithinPartitions(BUCKET_COLUMN, self.key).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(path, "overwrite", BUCKET_COLUMN)

    def _in_buckets_of(
        self, keys_df: DataFrame, join_type: str
    ) -> tuple[DataFrame, list[int]]:
        lookup_df = broadcast_if_small(keys_df.toDF("wanted").distinct())
        buckets = lookup_df.select(
            F.collect_set(_bucket_id(F.col("wanted"), self._n_buckets()))
        ).first()[0]
        table_df = self.tables.spark.read.schema(
            f"{SCHEMAS[self.name]}, {BUCKET_COLUMN} int"
        ).parquet(self._path)
        pruned_df = table_df.where(F.col(BUCKET_COLUMN).isin(buckets)).drop(
            BUCKET_COLUMN
        )
        return (
            pruned_df.join(lookup_df, self.key.eqNullSafe(F.col("wanted")), join_type),
            buckets,
        )


def _bucket_id(key: Column, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")

"""Deduplicate, number and sort rows without shuffling an entire table or group into a single partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.session import checkpoint

# monotonically_increasing_id() stores the row number within the partition in its lower 33 bits.
ROW_NUMBER_MASK = (1 << 33) - 1


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per ``key``, ordered by ``order_by``. Map-side aggregation avoids skew from hot keys."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the last row per ``key``, ordered by ``order_by``."""
    return _select_row_per_key(df, key, order_by, F.max_by)


def _select_row_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_columns = F.struct(*(column for column in df.columns if column != key))
    aggregated = df.groupBy(key).agg(
        agg_func(non_key_columns, F.struct(*order_by)).alias("picked")
    )
    return aggregated.select(key, "picked.*").select(df.columns)


def with_global_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``position``, a zero-based global row number ordered by ``order_by``.

    Rows are sorted into range partitions and checkpointed to fix the boundaries. Each partition then numbers its own
    rows, offset by the sizes of the preceding partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "range": F.spark_partition_id(),
                "position": F.monotonically_increasing_id().bitwiseAND(ROW_NUMBER_MASK),
            }
        )
    )
    sizes = dict(sorted_df.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
            initial=0,
        )
    )
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "range")
    return sorted_df.withColumn("position", F.col("position") + offset).drop("range")


def sort_with_salt(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort by ``order_by`` with a row hash as tiebreaker, since Spark cannot split equal keys across partitions."""
    return df.orderBy(*order_by, F.xxhash64(*df.columns))

"""Skew-resistant joins and size-checked broadcasts."""

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefolio.functions.columns import sql_string
from storefolio.session import MAX_TESTED_VALUES, checkpoint, run_concurrently
from storefolio.sources.tables import materialize

PAIR_BLOCK_ROWS = 1000
MAX_PUSHDOWN_VALUES = 5000
MAX_PUSHDOWN_PREFIXES = 100
TILE_COLUMNS = ("left_block", "right_block")

# Broadcast limits for ``lookup_by_frequency``, ``find_hot_keys`` and ``bloom_filter_rows``, regardless of input size.
MAX_BROADCAST_KEYS = 20_000
KEY_BITMAP_BITS = 1 << 24


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def total_bytes() -> Column:
    """Return an aggregate expression for the total size in bytes of the rows serialized as JSON."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def measure_size_bytes(df: DataFrame) -> int:
    """Return the JSON size of ``df`` in bytes. This triggers a Spark job, so pass a checkpointed DataFrame."""
    return df.select(total_bytes()).first()[0]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the session's broadcast threshold."""
    return measure_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its measured size allows; otherwise fall back to a shuffle join.

    Adaptive query execution (AQE) would choose the same join, but only after shuffling the large side.
    """
    checkpointed = checkpoint(df)
    return F.broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Mark a checkpointed DataFrame as the build side of a hash join: broadcast if small, otherwise shuffle hash.

    The probe side is streamed without sorting, so a hot key on that side needs no extra memory.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def left_join_skewed_right(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join the smaller, checkpointed ``left`` to ``right``, which may be skewed on ``key``.

    Spark can neither broadcast the left side of a left join nor split its right side, so it would sort all rows of a
    key in one task. An inner join allows both, so this unions an inner join with the unmatched left rows.
    """
    right = materialize(right)
    unmatched = left.join(right.select(key).distinct(), key, "left_anti")
    return (
        with_hash_join_hint(left)
        .join(right, key)
        .unionByName(unmatched, allowMissingColumns=True)
    )


def prefilter_by_values(
    df: DataFrame, column: str, filter_values: DataFrame, as_prefixes: bool = False
) -> DataFrame:
    """Return a superset of the rows whose ``column`` matches a string in ``filter_values``, exactly or by prefix.

    A short list is pushed down as a predicate, so the scan skips files and pages without a match. For a long list,
    Parquet statistics would be checked only against the minimum and maximum, so only that range is pushed down.
    With too many prefixes, ``df`` is returned unfiltered.
    """
    max_values = MAX_PUSHDOWN_PREFIXES if as_prefixes else MAX_TESTED_VALUES
    literals = [
        sql_string(value)
        for (value,) in filter_values.dropna().limit(max_values + 1).collect()
    ]
    if len(literals) > max_values:
        bounds = filter_values.select(F.min(filter_values[0]), F.max(filter_values[0]))
        return df if as_prefixes else df.where(F.col(column).between(*bounds.first()))
    if as_prefixes:
        return df.where(
            " OR ".join(
                [*(f"startswith({column}, {value})" for value in literals), "false"]
            )
        )
    return df.where(f"{column} IN ({', '.join(literals) or 'NULL'})")


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that was aggregated on the join keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. An aggregate would keep
    its own partitioning and prevent that; rebalancing it first lets a hot key spread across many tasks.
    """
    return df.join(lookup_df.hint("rebalance"), keys, how)


def find_hot_keys(
    df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the ``max_keys`` most frequent ``key`` values with more than ``PAIR_BLOCK_ROWS`` rows, including null."""
    hot_keys = df.groupBy(key).count().where(F.col("count") > PAIR_BLOCK_ROWS)
    return checkpoint(
        hot_keys.orderBy(F.desc("count"), key).limit(max_keys).select(key)
    )


def lookup_with_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Left join to a ``lookup_df`` with large rows, such as arrays, that ``skew_safe_lookup`` would shuffle twice more.

    Only ``hot_keys``, from ``find_hot_keys``, need rebalancing. Other keys reuse the aggregation's partitioning.
    """
    broadcast_keys = F.broadcast(hot_keys.toDF("crowded_key"))

    def filter_sides(how: str) -> list[DataFrame]:
        return [
            side.join(broadcast_keys, F.col(key).eqNullSafe(F.col("crowded_key")), how)
            for side in (df, lookup_df)
        ]

    cold_df, cold_lookup_df = filter_sides("left_anti")
    return cold_df.join(cold_lookup_df, key, "left").unionByName(
        skew_safe_lookup(*filter_sides("left_semi"), key)
    )


def lookup_by_frequency(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    frequency_column: str,
    common_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Left join to ``lookup_df`` on long-tailed keys, such as words, where a few values account for most rows.

    The top keys by ``frequency_column`` are broadcast, so only rows with rarer keys are shuffled. Both sides are read
    twice.
    """
    common = F.broadcast(
        checkpoint(
            lookup_df.orderBy(F.desc(frequency_column), *keys).limit(common_keys)
        )
    )
    return df.join(common, keys).unionByName(
        df.join(common, keys, "left_anti").join(lookup_df, keys, "left")
    )


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` occur in ``keys_df``, plus a few false positives.

    Key types must match on both sides. A broadcast bitmap of key hashes drops the other rows map-side, so a later exact
    join does not have to shuffle them.
    """
    return split_by_bloom_filter(df, keys_df, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the ``bloom_filter_rows`` and the rest without shuffling it. Null keys match each other."""
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(KEY_BITMAP_BITS))
    slot = F.shiftright(bit_index, 6)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = keys_df.groupBy(slot.alias("bitmap_slot")).agg(
        F.bit_or(mask).alias("bitmap_flags")
    )
    is_set = (slot == F.col("bitmap_slot")) & (
        mask.bitwiseAND(F.col("bitmap_flags")) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi"), df.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


def with_prefixes(
    values: DataFrame, value: str, prefixes: DataFrame, prefix: str
) -> DataFrame:
    """Explode column ``value`` into its prefixes as column ``prefix``, one row per distinct length in ``prefixes``."""
    lengths = prefixes.select(F.collect_set(F.length(prefix))).scalar()
    return (
        values.withColumn("prefix_length", F.explode(lengths))
        .where(F.col("prefix_length") <= F.length(value))
        .withColumn(prefix, F.left(value, "prefix_length"))
        .drop("prefix_length")
    )


def prefix_join(
    prefixes: DataFrame, values: DataFrame, prefix: str, value: str
) -> DataFrame:
    """Inner join where ``value`` starts with ``prefix`` (no wildcards), using an equi-join instead of a nested loop."""
    return prefixes.join(with_prefixes(values, value, prefixes, prefix), prefix)


def partition_into_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_block_rows: int,
    right_block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides by ``key`` and ``TILE_COLUMNS`` so that each matching row pair shares exactly one tile.

    For each key, each side is salted into blocks of roughly the given row count and replicated once per block of the
    other side. Only keys that exceed a block are split, and keys missing from either side are dropped.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    block_counts = broadcast_if_small(
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / left_block_rows).alias("left_blocks"),
            F.ceil(F.count_if(~F.col("is_left")) / right_block_rows).alias(
                "right_blocks"
            ),
        )
        .where((F.col("left_blocks") > 0) & (F.col("right_blocks") > 0))
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = skew_safe_lookup(df, block_counts, key, "inner").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_blocks")).alias(
                f"{side}_block"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        # An explicit partition count stops AQE from coalescing the small inputs back into a few tasks.
        return salted.repartition(num_partitions, key, *TILE_COLUMNS)

    return assign_tiles(left, "left", "right"), assign_tiles(right, "right", "left")


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = PAIR_BLOCK_ROWS
) -> DataFrame:
    """Inner join two deduplicated DataFrames whose join output is much larger than the input.

    Spark detects skew by input size, so a single task would produce a hot key's entire output. Tiling distributes it.
    """
    sides = run_concurrently(
        left.sparkSession, [partial(checkpoint, left), partial(checkpoint, right)]
    )
    return tiled_join_if_skewed(
        *sides, key, max_join_rows_per_key(*sides, key), block_rows
    )


def max_join_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> int:
    """Return the maximum number of rows that a single key produces in an inner join of the two sides."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    pair_counts = tagged_keys.groupBy(key).agg(
        (F.count_if("is_left") * F.count_if(~F.col("is_left")).cast("double")).alias(
            "n"
        )
    )
    return int(pair_counts.select(F.max("n")).first()[0] or 0)


def tiled_join_if_skewed(
    left: DataFrame,
    right: DataFrame,
    key: str,
    max_rows_per_key: int,
    block_rows: int = PAIR_BLOCK_ROWS,
) -> DataFrame:
    """Inner join on ``key``, with tiling if ``max_rows_per_key`` (from ``max_join_rows_per_key``) exceeds one tile."""
    if max_rows_per_key <= block_rows**2:
        return left.join(right, key)
    left, right = partition_into_tiles(left, right, key, block_rows, block_rows)
    return left.join(right.hint("merge"), [key, *TILE_COLUMNS]).drop(*TILE_COLUMNS)

"""Corpus table schemas and DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefolio.functions.columns import ColumnOrName
from storefolio.operators.joins import skew_safe_lookup
from storefolio.sources.tables import Tables

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"

# Caps the ``split_by_ids`` bitmap at 2**19 64-bit words, regardless of the number of ids.
ID_BITMAP_BITS = 1 << 25


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from ``folder`` with its declared schema. Small tables are repartitioned across all cores."""
    tables = Tables(spark, folder)
    return tables.spread(name, tables.read(name, CORPUS_SCHEMAS[name]))


def or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName) -> Column:
    """Split the text into words, in order. Null yields an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def select_ids_and_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only what a Python task needs: a 64-bit id, non-null valid UTF-8 text and any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(or_empty("text")).alias("text"),
        *extra_cols
    )


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` may be in ``ids`` and those whose ``doc_id`` definitely is not.

    A broadcast bitmap of id hashes acts as a map-side Bloom filter, so a subsequent exact join only shuffles the texts
    of the possible matches. With very many ids the bitmap saturates and filters out fewer rows.
    """

    def bit_index(df: DataFrame) -> Column:
        return F.pmod(F.xxhash64(df["doc_id"].cast("string")), F.lit(ID_BITMAP_BITS))

    bits = ids.select(bit_index(ids).alias("bit"))
    bitmap = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.expr("bit_or(1L << int(bit % 64))").alias("mask")
    )
    is_set = (F.shiftright(bit_index(docs), 6) == bitmap["word"]) & (
        F.getbit(bitmap["mask"], bit_index(docs) % 64) == 1
    )
    return docs.join(F.broadcast(bitmap), is_set, "semi"), docs.join(
        F.broadcast(bitmap), is_set, "anti"
    )


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``value_col`` within each group.

    Rows are ordered by ``bucket_col``, then ``order_cols``. Buckets are summed independently, so a window partition
    holds either one bucket of a group or one row per bucket.
    """
    keys = [*group_cols, bucket_col]

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value_col).over(window), F.lit(0))

    bucket_totals = df.groupBy(keys).agg(F.sum(value_col).alias(value_col))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding(group_cols, [bucket_col]).alias("stripe_start")
    )
    local_sums = df.withColumn("total_before", sum_preceding(keys, order_cols))
    joined = skew_safe_lookup(local_sums, bucket_offsets, keys, "inner")
    return joined.withColumn(
        "total_before", F.col("total_before") + F.col("stripe_start")
    ).drop("stripe_start")

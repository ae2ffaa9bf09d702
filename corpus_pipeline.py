"""Preprocess raw documents into training token ids: filter, deduplicate, rebalance sources, and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from storefolio.llm.byte_bpe import encode_documents
from storefolio.llm.corpus import read_corpus_table
from storefolio.llm.jaccard import remove_near_duplicates
from storefolio.llm.line_dedup import BOILERPLATE_THRESHOLDS, deduplicate_lines
from storefolio.llm.mixing import mix_sources
from storefolio.llm.quality import filter_by_quality
from storefolio.llm.shingles import SimilarityConfig
from storefolio.sources.tables import Tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop documents left empty."""
    return deduplicate_lines(docs, BOILERPLATE_THRESHOLDS, length_column="n_chars")


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return remove_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def temperature_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return mix_sources(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ``ids`` and flag whether they decode back to the original text."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("temperature_mix", temperature_mix),
    ("byte_bpe", byte_bpe),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_tables = Tables.for_output(spark, None)
    for name, stage in STAGES:
        output_df = output_tables.replace(name, stage(spark, docs, sf_dir))
        docs = output_tables.spread(name, output_df)
    return output_df

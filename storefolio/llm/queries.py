"""Queries that run each operator with its production settings, given a Spark session and a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefolio.llm.byte_bpe import round_trip
from storefolio.llm.corpus import read_corpus_table
from storefolio.llm.embedding_dedup import find_near_duplicates
from storefolio.llm.encoders import ID_TYPE
from storefolio.llm.jaccard import find_similar_groups
from storefolio.llm.line_dedup import BOILERPLATE_THRESHOLDS, remove_repeated_lines
from storefolio.llm.mixing import build_mixing_schedule
from storefolio.llm.pii import KINDS, find_personal_data
from storefolio.llm.quality import (
    REPEATED_PHRASES,
    TOO_SHORT,
    apply_cascade,
    plan_cascade,
)
from storefolio.llm.shingles import SimilarityConfig
from storefolio.llm.token_counts import SENTENCE_END, count_tokens
from storefolio.llm.token_files import read_token_files, write_token_files
from storefolio.llm.toxicity import fit_toxicity, score_toxicity
from storefolio.session import new_work_dir

END_ID = 2
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and per sentence, assigning tokens that cross a boundary by largest overlap."""
    counts_df = count_tokens(
        read_corpus_table(spark, sf_dir, "documents"), SENTENCE_END
    )
    return counts_df.select(
        "doc_id",
        "n_tokens",
        "n_crossing",
        F.size("sections").cast("bigint").alias("n_sections"),
        F.col("sections.end").alias("section_ends"),
        F.col("sections.n_tokens").cast("array<bigint>").alias("section_tokens"),
    )


def temperature_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mix that shifts weight from large to small sources."""
    return build_mixing_schedule(read_corpus_table(spark, sf_dir, "documents")).drop(
        "row_hash"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and digest of regex-matched PII spans, plus all its spans serialized as text."""

    def serialize_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_personal_data(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(pattern_spans, kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("bigint").alias("n_added"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    evaluated_df = apply_cascade(docs, plan_cascade(docs), report=BASE_METRICS)
    metrics = {name: F.col(name) for name in BASE_METRICS}
    base_failed = TOO_SHORT.rejects(metrics) | REPEATED_PHRASES.rejects(metrics)
    return evaluated_df.select(
        "doc_id", *BASE_METRICS, base_failed.alias("base_failed"), "kept"
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each vector's same-label near-duplicates (cosine similarity >= 0.93) and flag group representatives."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, holding out the labels of 20% of the documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        docs, read_corpus_table(spark, sf_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.to_json("evidence").alias("evidence"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document, and report the lines removed in full."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_lines(docs, BOILERPLATE_THRESHOLDS)
    return deduplicated_df.select(
        "doc_id",
        "text",
        F.array_join("removed_lines", ",").alias("removed_lines"),
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )


def byte_bpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return round_trip(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        (F.length("packed_ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, and read back each document's location, length and checksum."""
    path = output_dir or new_work_dir(spark)
    write_token_files(read_corpus_table(spark, sf_dir, "documents"), path, END_ID)
    return read_token_files(spark, path, with_ids=False)


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents by linking pairs whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    return find_similar_groups(
        read_corpus_table(spark, sf_dir, "documents"),
        SimilarityConfig(words=3, percent=90),
    )

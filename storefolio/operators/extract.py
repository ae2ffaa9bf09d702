"""Extract fields from each document using the form for its type, and build the extraction table rows."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import built_once, evaluate_once
from storefolio.functions.text import clean_lines, has_content
from storefolio.functions.values import processing_time
from storefolio.operators.forms import Form
from storefolio.operators.inference import ModelLoader, apply_model

FORM_READER_VERSION = "form-reader-1"

Forms = Mapping[str, Form]

# An extractor takes documents with doc_type, text and extract_error. For rows without an error it populates the JSON
# columns extracted and scores, or sets extract_error on failure. It records its version in model_version.
Extractor = Callable[[DataFrame, Forms], DataFrame]


def with_lines(documents: DataFrame) -> DataFrame:
    """Add ``lines``, the normalized ``text`` that fields are extracted from."""
    return documents.withColumn("lines", evaluate_once(clean_lines("text")))


def extract_fields(documents: DataFrame, form: Form) -> DataFrame:
    """Replace ``text`` with one column per field of ``form``."""
    passthrough_columns = [column for column in documents.columns if column != "text"]
    return with_lines(documents).select(*passthrough_columns, *form.columns())


def form_extractor(documents: DataFrame, forms: Forms) -> DataFrame:
    """Extract all document types in one pass, without leaving the JVM. This is the default extractor."""
    values, payloads, scores = zip(
        *(_form_expressions(*type_and_form) for type_and_form in forms.items())
    )
    return (
        with_lines(documents)
        .select(*documents.columns, *values)
        .select(
            *documents.columns,
            F.coalesce(*payloads).alias("extracted"),
            F.coalesce(*scores).alias("scores"),
            F.lit(FORM_READER_VERSION).alias("model_version"),
        )
    )


@built_once
def _form_expressions(doc_type: str, form: Form) -> tuple[Column, Column, Column]:
    """Build the struct of field values, the JSON payload and the JSON scores for readable documents of one type."""
    struct_name = f"values of {doc_type}"
    should_extract = F.isnull("extract_error") & (F.col("doc_type") == doc_type)
    values = F.col(f"`{struct_name}`")
    return (
        F.when(should_extract, F.struct(*form.columns())).alias(struct_name),
        F.to_json(values, {"ignoreNullFields": "false"}),
        F.when(values.isNotNull(), F.to_json(F.struct(*form.scores(values)))),
    )


def model_extractor(load_model: ModelLoader, model_version: str) -> Extractor:
    """Build an extractor from a Python model.

    The model takes a text and a mapping of field names to descriptions, and returns two dictionaries keyed by field
    name: the values and their scores.
    """

    def extract(documents: DataFrame, forms: Forms) -> DataFrame:
        descriptions = {
            doc_type: {field.name: field.description for field in form.fields}
            for doc_type, form in forms.items()
        }

        def load_predictor() -> Callable[[str, str, str | None], list[str] | None]:
            model = load_model()
            return lambda text, doc_type, error: (
                None
                if error
                else list(map(json.dumps, model(text, descriptions[doc_type])))
            )

        output_columns = {
            "extracted": F.get("model_output", 0),
            "scores": F.get("model_output", 1),
            "extract_error": F.coalesce("extract_error", "model_error"),
            "model_version": F.lit(model_version),
        }
        predictions = apply_model(
            documents,
            load_predictor,
            "array<string>",
            "text",
            "doc_type",
            "extract_error",
        )
        return predictions.withColumns(output_columns).drop(
            "model_output", "model_error"
        )

    return extract


def build_extraction_rows(
    documents: DataFrame, forms: Forms, extractor: Extractor = form_extractor
) -> DataFrame:
    """Build one extraction table row per classified document whose type has a form.

    A document whose file is missing or blank is recorded with an error and no payload, so it is not retried. Rows
    are sorted by type within each partition, so that queries filtering on one type can skip the other pages.
    """
    supported = documents.where(F.col("doc_type").isin(*forms)).withColumn(
        "extract_error", _unreadable_reason()
    )
    return extractor(supported.sortWithinPartitions("doc_type"), forms).select(
        "file_id",
        "file_name",
        F.col("staged_file_path").alias("relative_path"),
        "doc_type",
        "extracted",
        "scores",
        "extract_error",
        "model_version",
        processing_time().alias("extract_ts"),
    )


def _unreadable_reason() -> Column:
    return F.when(~F.col("file_found"), "file is not in the stage").when(
        ~has_content("text"), "file has no text"
    )


def field_scores(extracted: DataFrame) -> DataFrame:
    """Return one row per field of each successful extraction, with a ``found`` flag and a confidence ``score``."""
    scores = F.explode(F.from_json("scores", "map<string, double>")).alias(
        "field_name", "score"
    )
    return extracted.select("file_id", "doc_type", scores).select(
        "file_id",
        "field_name",
        "doc_type",
        (F.col("score") > 0).alias("found"),
        "score",
    )

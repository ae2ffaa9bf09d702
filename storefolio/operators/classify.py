"""Classify documents and map each label to a document type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import bind, evaluate_once
from storefolio.functions.text import LINE_FLAGS, any_of_pattern, literal_pattern
from storefolio.functions.values import processing_time
from storefolio.operators.inference import ModelLoader, model_result_column

UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Label:
    """A classifier label, the document type it maps to, and the keyword that identifies it."""

    name: str
    doc_type: str
    term: str


Classifier = Callable[[Column, Sequence[Label]], Column]


def first_term_classifier(text: Column, labels: Sequence[Label]) -> Column:
    """Classify by the first line that contains any label's term, breaking ties by the order of ``labels``.

    A form's title states its type, while its body may mention other document types.
    """
    first_matching_line = F.regexp_extract(
        text, f"{LINE_FLAGS}^.*?{any_of_pattern(label.term for label in labels)}.*", 0
    )

    def match_label(title: Column) -> Column:
        return F.coalesce(
            *(
                F.when(title.rlike("(?i)" + literal_pattern(label.term)), label.name)
                for label in labels
            )
        )

    return bind(first_matching_line, match_label)


def model_classifier(load_model: ModelLoader) -> Classifier:
    """Build a classifier from a Python model that takes a text and the label names. A failed call yields null."""

    def classify(text: Column, labels: Sequence[Label]) -> Column:
        return model_result_column(
            load_model, "string", text, F.lit([label.name for label in labels])
        )["output"]

    return classify


def route_doc_type(label: Column, labels: Sequence[Label]) -> Column:
    """Map a label to its document type, or to ``UNKNOWN`` if it is null or not in ``labels``."""
    return F.coalesce(
        *(F.when(label == candidate.name, candidate.doc_type) for candidate in labels),
        F.lit(UNKNOWN),
    )


def classify_documents(
    documents: DataFrame,
    labels: Sequence[Label],
    classifier: Classifier = first_term_classifier,
) -> DataFrame:
    """Add ``classify_label`` and ``doc_type`` based on each document's full ``text``."""
    labelled = documents.withColumn(
        "classify_label", evaluate_once(classifier(F.col("text"), labels))
    )
    return labelled.withColumn(
        "doc_type", route_doc_type(F.col("classify_label"), labels)
    )


def classification_rows(classified: DataFrame) -> DataFrame:
    """Build classification table rows from classified documents, stamped with the processing time."""
    columns = ("file_id", "file_name", "staged_file_path", "doc_type", "classify_label")
    return classified.select(*columns, processing_time().alias("classify_ts"))

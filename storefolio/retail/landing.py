"""Classification and extraction steps that populate the landing tables, shared by batch and streaming jobs.

Both steps are idempotent: they only process documents missing from the target table, so reruns and restarts add no
duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.operators import classify, extract, identity
from storefolio.retail.documents import FORMS, LABELS

CLASSIFIED_TABLE = "doc_classify_raw"
EXTRACTED_TABLE = "doc_extract_raw"


@dataclass(frozen=True)
class DocumentReader:
    """Classifies documents and extracts their fields. All components are pluggable; the defaults need no model."""

    labels: Sequence[classify.Label] = LABELS
    classifier: classify.Classifier = classify.first_term_classifier
    forms: extract.Forms = field(default_factory=FORMS.copy)
    extractor: extract.Extractor = extract.form_extractor

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add ``classify_label`` and ``doc_type`` to documents that have a ``text`` column."""
        return classify.classify_documents(documents, self.labels, self.classifier)

    def extract(self, documents: DataFrame) -> DataFrame:
        """Build extraction rows for classified documents that already have a ``text`` column."""
        return extract.build_extraction_rows(
            documents.withColumn("file_found", F.lit(True)), self.forms, self.extractor
        )

    def new_classifications(
        self,
        chunks: DataFrame,
        registry: DataFrame,
        staged: DataFrame,
        classified: DataFrame,
    ) -> DataFrame:
        """Build classification rows for chunked documents not yet in ``classified``."""
        pending = identity.find_unclassified_documents(chunks, registry, classified)
        return classify.classification_rows(
            self.classify(identity.join_pending_staged_files(pending, staged))
        )

    def new_extractions(
        self,
        classified: DataFrame,
        staged: DataFrame,
        extracted: DataFrame,
        doc_type: str | None = None,
    ) -> DataFrame:
        """Build extraction rows for classified documents not yet in ``extracted``.

        Processes only ``doc_type`` if given, otherwise all types in a single pass.
        """
        pending = identity.find_unextracted_documents(classified, extracted, self.forms)
        forms = {doc_type: self.forms[doc_type]} if doc_type else self.forms
        documents = identity.join_pending_staged_files(
            pending.where(pending["doc_type"].isin(*forms)), staged
        )
        return extract.build_extraction_rows(documents, forms, self.extractor)


DEFAULT_READER = DocumentReader()

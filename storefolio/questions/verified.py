"""Match questions to predefined reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.operators.metrics import TableModel
from storefolio.questions.wording import FILLER_WORDS, GROUPING_WORDS, LISTING_WORDS


@dataclass(frozen=True)
class VerifiedQuestion:
    """A ``report``, the input tables for each of its arguments (``reads``), and the keywords that select it.

    A question must contain every word in ``needs``, in any order, where ``|`` separates alternatives. It may also
    contain words in ``allows`` and stop words, but nothing else, so a question with an extra condition never matches.
    """

    report: Callable[..., DataFrame]
    reads: tuple[tuple[TableModel, ...], ...]
    needs: str
    allows: str = ""
    measures: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the report."""
        return self.report.__name__

    def is_asked_by(self, words: Column) -> Column:
        """Check whether a question's words match this report."""
        required_words = [
            alternatives.split("|") for alternatives in self.needs.split()
        ]
        allowed_words = [
            *sum(required_words, []),
            *self.allows.split(),
            *FILLER_WORDS,
            *GROUPING_WORDS,
            *LISTING_WORDS,
        ]
        has_required = F.forall(
            F.lit(required_words),
            lambda alternatives: F.arrays_overlap(words, alternatives),
        )
        return has_required & F.forall(words, lambda word: word.isin(allowed_words))

    def answer(self, records: DataFrame) -> DataFrame:
        """Run the report on the unioned structured records."""
        input_types = (
            [model.layout.doc_type for model in models] for models in self.reads
        )
        return self.report(
            *(
                records.where(F.col("doc_type").isin(doc_types))
                for doc_types in input_types
            )
        )


def match_verified_report(
    words: Column, verified_questions: Sequence[VerifiedQuestion]
) -> Column:
    """Return the name of the first report matching the words, or null if none matches."""
    return F.coalesce(
        *(
            F.when(question.is_asked_by(words), question.name)
            for question in verified_questions
        ),
        F.lit(None).cast("string")
    )

"""Jobs that answer natural-language questions, passed as a DataFrame or read from the input ``questions`` table."""

from pyspark.sql import DataFrame, SparkSession

from storefolio.operators.reshape import structured_records
from storefolio.retail.assistant import PASSAGES_PER_QUESTION, Assistant
from storefolio.retail.landing import EXTRACTED_TABLE
from storefolio.retail.search import CHUNK_INDEX_FOLDER, SecureChunkIndex
from storefolio.retail.tables import LAYOUTS, read_records
from storefolio.sources.tables import Tables


def question_to_metrics(
    spark: SparkSession, input_dir: str, questions: DataFrame | None = None
) -> DataFrame:
    """Translate analytical questions into metric requests over the structured tables and run them.

    A question can filter by store, town, month, year or enumerated value, negate filters, and group by any dimension.
    The parsed interpretation is returned with the metric values. If a question contains an unrecognized word, that
    word is returned with no metric values.
    """
    return _build_assistant(spark, input_dir, questions).figures()


def question_to_records(
    spark: SparkSession, input_dir: str, questions: DataFrame | None = None
) -> DataFrame:
    """Answer verified questions with their reports, and list-type questions with the matching rows.

    Each result row is serialized as one pipe-delimited ``record``. Results are not truncated. Other question types
    return no rows.
    """
    return _build_assistant(spark, input_dir, questions).listed_records()


def agent_answers(
    spark: SparkSession,
    input_dir: str,
    index_dir: str | None = None,
    questions: DataFrame | None = None,
    passages: int = PASSAGES_PER_QUESTION,
) -> DataFrame:
    """Answer questions about stores with reports, records, metrics or passages, one line per row, with store citations.

    Passages are retrieved by hybrid search over the documents the user is authorized to read. Uses the chunk index in
    ``index_dir`` if given; otherwise builds one for these questions.
    """
    tables = Tables.for_output(spark, index_dir).below(CHUNK_INDEX_FOLDER)

    def load_or_build_index(requests: DataFrame) -> SecureChunkIndex:
        if index_dir:
            return SecureChunkIndex.load(tables)
        return SecureChunkIndex.build(
            Tables(spark, input_dir), tables, only_for=requests
        )

    return _build_assistant(spark, input_dir, questions).answers(
        load_or_build_index, passages
    )


def _build_assistant(
    spark: SparkSession, input_dir: str, questions: DataFrame | None
) -> Assistant:
    source = Tables(spark, input_dir)
    input_questions = (
        source.empty("questions").unionByName(questions, True)
        if questions
        else source.read("questions")
    )
    if not source.exists(EXTRACTED_TABLE):
        return Assistant.of(input_questions, read_records(source))
    # Materialize the records so payloads are parsed only once and later scans benefit from column pruning.
    records = structured_records(source.read_spread(EXTRACTED_TABLE), LAYOUTS)
    return Assistant.of(
        input_questions, Tables.for_output(spark, None).replace("records", records)
    )

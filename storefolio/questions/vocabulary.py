"""Build the vocabulary that maps phrases to tables, measures, dimensions and values."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefolio.functions.values import parse_date
from storefolio.operators.metrics import TableModel
from storefolio.operators.reshape import case_by_doc_type
from storefolio.questions.wording import FILLER_WORDS, MEAN_WORDS, singular_tokens
from storefolio.sources.tables import create_literal_df

TABLE = "table"
MEASURE = "measure"
MANNER = "manner"
DIMENSION = "dimension"
VALUE = "value"
TOPIC = "topic"

# Weight that a phrase contributes to its table's evidence score, by role.
EVIDENCE_WEIGHTS = {TABLE: 4, MEASURE: 3, VALUE: 2, DIMENSION: 1, MANNER: 0}

# Derived columns that questions can use on any table: the town of the store location and the month of the record date.
TOWN, MONTH = "town", "month"

PHRASE_SCHEMA = "phrase string, table_name string, role string, name string, value string, evidence int"


def resolve_column(name: str, models: Sequence[TableModel]) -> Column:
    """Resolve a name to a column of the unioned structured records, or to the derived ``TOWN`` or ``MONTH``."""
    if name == MONTH:
        date = case_by_doc_type(
            (model.layout.doc_type, F.col(model.layout.date)) for model in models
        )
        return F.left(parse_date(date).cast("string"), F.lit(7))
    return F.substring_index("store_location", ",", 1) if name == TOWN else F.col(name)


def vocabulary(records: DataFrame, models: Sequence[TableModel]) -> DataFrame:
    """Return one row per ``phrase``, table and meaning, built from the models and the values in ``records``."""
    return _phrases_from_models(records.sparkSession, models).unionByName(
        _phrases_from_records(records, models)
    )


def _phrases_from_models(
    spark: SparkSession, models: Sequence[TableModel]
) -> DataFrame:
    rows = [
        {
            "phrase": phrase.replace("_", " "),
            "table_name": model.layout.name,
            "role": role,
            "name": name,
            "value": phrase if role == VALUE else None,
            "evidence": (
                0
                if all(name in (*other.dimensions, TOWN, MONTH) for other in models)
                else EVIDENCE_WEIGHTS[role]
            ),
        }
        for model in models
        for role, name, phrases in _iter_model_terms(model)
        for phrase in phrases
    ]
    return create_literal_df(spark, rows, PHRASE_SCHEMA).withColumn(
        "phrase", singular_tokens("phrase")
    )


def _iter_model_terms(model: TableModel) -> Iterator[tuple[str, str, Sequence[str]]]:
    for noun, measure in model.nouns.items():
        yield TABLE, measure, (noun,)
    for measure in (*model.measures, *model.amounts):
        # "Number of inspections" would match the start of "number of inspection findings"; rely on the nouns instead.
        synonyms = (
            synonym
            for synonym in measure.synonyms
            if not synonym.startswith(("number of ", "total "))
        )
        yield MEASURE, measure.name, (measure.name, *synonyms)
    for amount in model.amounts:
        yield MANNER, amount.name, MEAN_WORDS if amount.is_mean else ()
    for name, synonyms in {**model.dimensions, TOWN: (), MONTH: ()}.items():
        yield DIMENSION, name, (name, *synonyms)
    for name, values in model.domains.items():
        yield VALUE, name, values


def _phrases_from_records(
    records: DataFrame, models: Sequence[TableModel]
) -> DataFrame:
    """Extract towns and open-domain values in their most frequent spelling, and topic words from ``*_type`` columns."""
    tables_by_column = {TOWN: [model.layout.name for model in models]}
    for model in models:
        for name in (
            *model.open_domains,
            *(name for name in model.dimensions if name.endswith("_type")),
        ):
            tables_by_column.setdefault(name, []).append(model.layout.name)
    values = (
        F.struct(F.lit(name).alias("name"), resolve_column(name, models).alias("value"))
        for name in tables_by_column
    )
    counts = (
        records.select(F.inline(F.array(*values)))
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    is_type = F.col("name").endswith("_type")
    words = singular_tokens("value")
    phrases = F.when(is_type, F.transform(words, lambda word: F.array(word))).otherwise(
        F.array(words)
    )
    table_names = F.coalesce(
        *(
            F.when(F.col("name") == name, F.lit(tables))
            for name, tables in tables_by_column.items()
        )
    )
    return (
        counts.withColumn("phrase", F.explode(phrases))
        .where(F.exists("phrase", lambda word: ~word.isin(FILLER_WORDS)))
        .groupBy("name", "phrase")
        .agg(F.max_by("value", F.struct("count", "value")).alias("value"))
        .withColumns(
            {"role": F.when(is_type, TOPIC).otherwise(VALUE), "evidence": F.lit(0)}
        )
        .withColumn("table_name", F.explode(table_names))
    )

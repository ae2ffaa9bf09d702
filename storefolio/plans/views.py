"""Expose the tables in a directory as temporary views for ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from storefolio.functions.jsontext import with_parsed_json
from storefolio.retail.landing import EXTRACTED_TABLE
from storefolio.retail.tables import LAYOUTS, read_records, search_corpus
from storefolio.sources.schemas import SCHEMAS
from storefolio.sources.tables import Tables

JSON_COLUMNS = {"docs_chunks": ("metadata",), EXTRACTED_TABLE: ("extracted", "scores")}


def register_views(spark: SparkSession, input_dir: str) -> None:
    """Create a temporary view for each stored table, each structured table and ``search_corpus``.

    JSON columns are exposed as VARIANT, so path expressions such as ``metadata:id::string`` work.
    """
    tables = Tables(spark, input_dir)
    for name in filter(tables.exists, SCHEMAS):
        df = tables.read(name)
        for column in JSON_COLUMNS.get(name, ()):
            df = with_parsed_json(df, column, column)
        df.createOrReplaceTempView(name)
    if tables.exists(EXTRACTED_TABLE) or all(
        tables.exists(layout.name) for layout in LAYOUTS
    ):
        for layout in LAYOUTS:
            read_records(tables, [layout]).select(
                layout.columns
            ).createOrReplaceTempView(layout.name)
        search_corpus(read_records(tables)).createOrReplaceTempView("search_corpus")


def sql(spark: SparkSession, input_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the stored and structured tables."""
    register_views(spark, input_dir)
    return spark.sql(statement)

"""Helpers for parsing string columns that may contain malformed JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.columns import evaluate_once, sql_string

END_SENTINEL = "end of JSON text"


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` once per row into the variant ``output_col``; null unless the entire string is valid JSON.

    Spark's parser ignores trailing content after the first value. To detect it, the string is parsed as the first
    element of an array whose second element must be a sentinel.

    Valid JSON may contain duplicate keys, in which case the last value is used. This function enables the session
    config that allows them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed_array = F.expr(
        f"""try_parse_json('[' || `{input_col}` || ',"{END_SENTINEL}"]')"""
    )
    is_valid = f"try_variant_get(`{output_col}`, '$[1]', 'string') = '{END_SENTINEL}'"
    value = F.expr(
        f"CASE WHEN {is_valid} THEN try_variant_get(`{output_col}`, '$[0]', 'variant') END"
    )
    return df.withColumn(output_col, evaluate_once(parsed_array)).withColumn(
        output_col, value
    )


def variant_value_sql(variant_col: str, *keys: str, as_type: str = "string") -> str:
    """Return the SQL expression for ``get_variant_value``."""
    path = "$" + "".join(f'["{key}"]' for key in keys)
    return f"try_variant_get(`{variant_col}`, {sql_string(path)}, '{as_type}')"


def get_variant_value(variant_col: str, *keys: str, as_type: str = "string") -> Column:
    """Extract the value at the case-sensitive path ``keys``; null if missing, JSON null or not castable to ``as_type``.

    When cast to string, JSON strings are unquoted and other values are serialized as compact JSON.
    """
    return F.expr(variant_value_sql(variant_col, *keys, as_type=as_type))


def variant_type_sql(variant_col: str, *keys: str) -> str:
    """Return SQL for the data type at path ``keys``, such as ``STRING`` or ``BIGINT``; ``VOID`` if null or missing."""
    return f"coalesce(schema_of_variant({variant_value_sql(variant_col, *keys, as_type='variant')}), 'VOID')"


def is_object(variant_col: str) -> Column:
    """Check whether the value is a JSON object; false for null."""
    return get_variant_value(variant_col, as_type="struct<>").isNotNull()

"""Run inference with a user-supplied Python model, capturing errors per row."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from storefolio.functions.columns import ColumnOrName, as_column

ModelLoader = Callable[[], Callable[..., Any]]

# Maps a text column to a vector column.
Embedder = Callable[[Column], Column]


@dataclass(frozen=True)
class BatchModel:
    """A model that takes one list of up to ``batch_rows`` values per input column and returns one output per row."""

    predict: Callable[..., Sequence]
    batch_rows: int = 256


def model_result_column(
    load_model: ModelLoader, output_type: str, *inputs: ColumnOrName
) -> Column:
    """Return a struct column with the model's ``output`` for ``inputs``, or its ``error`` if the call raised.

    ``load_model`` runs once per task and returns a per-row function or a ``BatchModel``. A load error fails the task,
    since it is not specific to any row.
    """
    result_type = DataType.fromDDL(f"struct<output: {output_type}, error: string>")
    arrow_type = to_arrow_type(result_type)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded = load_model()
        model = (
            loaded
            if isinstance(loaded, BatchModel)
            else BatchModel(lambda *columns: list(map(loaded, *columns)), 1)
        )
        for batch in batches:
            model_batches = batched(
                (row.values() for row in batch.to_pylist()), model.batch_rows
            )
            yield _to_arrow(
                [
                    result
                    for rows in model_batches
                    for result in _predict_with_error_isolation(model, rows)
                ],
                arrow_type,
            )

    input_struct = F.struct(
        *(
            as_column(column).alias(f"input_{index}")
            for index, column in enumerate(inputs)
        )
    )
    # Marked non-deterministic so that a filter on the result never makes Spark call the model twice.
    return F.arrow_udf(predict_batches, result_type).asNondeterministic()(input_struct)


def apply_model(
    df: DataFrame, load_model: ModelLoader, output_type: str, *inputs: ColumnOrName
) -> DataFrame:
    """Add ``model_output`` and ``model_error`` from a classifier, extractor or embedder."""
    scored = df.withColumn(
        "result", model_result_column(load_model, output_type, *inputs)
    )
    result_columns = {
        "model_output": F.col("result.output"),
        "model_error": F.col("result.error"),
    }
    return scored.withColumns(result_columns).drop("result")


def _predict_with_error_isolation(model: BatchModel, rows: Sequence) -> list[dict]:
    """Run the model on a batch, bisecting on error to isolate the failing rows."""
    try:
        return [
            {"output": output}
            for _, output in zip(
                rows, model.predict(*map(list, zip(*rows))), strict=True
            )
        ]
    except Exception as error:
        if len(rows) == 1:
            return [_error_result(error)]
    middle = len(rows) // 2
    return _predict_with_error_isolation(
        model, rows[:middle]
    ) + _predict_with_error_isolation(model, rows[middle:])


def _error_result(error: Exception) -> dict:
    return {
        "error": f"{type(error).__name__}: {error}".encode(errors="replace").decode()
    }


def _to_arrow(results: list[dict], arrow_type: pa.DataType) -> pa.Array:
    """Convert a batch to Arrow, bisecting on error to isolate outputs that do not match the declared type."""
    try:
        return pa.array(results, arrow_type)
    except (ValueError, TypeError, OverflowError) as error:
        if len(results) == 1:
            return pa.array([_error_result(error)], arrow_type)
    middle = len(results) // 2
    return pa.concat_arrays(
        [
            _to_arrow(results[:middle], arrow_type),
            _to_arrow(results[middle:], arrow_type),
        ]
    )

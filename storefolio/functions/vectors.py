"""Helpers for dense vectors stored as array columns."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column


def vector_sum(column: str) -> Column:
    """Aggregate equal-length arrays into their element-wise sum, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(column)))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )

"""Score quantization and top-k selection."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared at six decimal places, so floating-point summation order does not affect ranking.
SCORE_SCALE = 1_000_000


def quantized_score() -> Column:
    """Quantize the ``score`` column to the integer used for ranking."""
    return F.floor(F.col("score") * SCORE_SCALE + 0.5)


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize a NumPy array of scores in the same way as ``quantized_score``."""
    return np.floor(scores * SCORE_SCALE + 0.5).astype(np.int64)


def top_k_per_group(scores: DataFrame, max_depth: int, *group_cols: str) -> DataFrame:
    """Return the top ``depth`` entries per group, with ``hit_rank`` assigned by score and then ``entry_id``.

    The constant bound ``max_depth`` lets each task prune its candidates before the shuffle, so a request that matches
    everything does not become a hot key. Duplicates of an entry share a rank.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        quantized_score().desc(), "entry_id"
    )
    ranked = scores.withColumn("hit_rank", F.dense_rank().over(window))
    return ranked.where(
        (F.col("hit_rank") <= max_depth) & (F.col("hit_rank") <= F.col("depth"))
    )

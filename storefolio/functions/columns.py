"""General column helpers.

Every operation that builds a ``Column`` is a JVM call. Expressions with hundreds of operations are therefore written as
SQL strings or built by cached functions, to avoid repeating that overhead for every job or micro-batch.
"""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder. The cache is keyed by SparkContext because expressions are JVM objects."""
    cached = lru_cache(maxsize=128)(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached(SparkContext.getOrCreate(), *args))


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression exactly once per row; pass the result directly to ``select`` or ``withColumn``.

    Predicate pushdown inlines a projected expression into every pushed filter and null check. Spark does not push
    predicates through a generator, so the value is produced by exploding a single-element array.
    """
    return F.explode(F.array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)`` as a single expression that evaluates ``expr`` once, however often ``func`` uses it."""
    return F.transform(F.array(expr), func)[0]


def sql_string(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )

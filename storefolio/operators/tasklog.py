"""The run history: one row per task, with its state and error."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.sources.schemas import SCHEMAS
from storefolio.sources.tables import Tables, create_literal_df

HISTORY = "task_history"


class TaskLog:
    """Tracks the outcome of each task planned for a run. Tasks that never start remain ``SKIPPED``."""

    def __init__(self, planned: Sequence[str]):
        self._runs = {
            name: {
                "run_id": run_id,
                "task_name": name,
                "scheduled_time": _utc_now(),
                "state": "SKIPPED",
            }
            for run_id, name in enumerate(planned, start=1)
        }

    @contextmanager
    def running(self, *task_names: str) -> Iterator[None]:
        """Record the outcome of the enclosed block for each of ``task_names``. Exceptions are re-raised."""
        outcome = {"state": "FAILED"}
        try:
            yield
            outcome = {"state": "SUCCEEDED"}
        except Exception as error:
            code = error.getCondition() if isinstance(error, PySparkException) else None
            outcome.update(
                error_code=code or type(error).__name__, error_message=str(error)
            )
            raise
        finally:
            for name in task_names:
                self._runs[name].update(outcome, completed_time=_utc_now())

    def append_to(self, tables: Tables) -> None:
        """Append the outcomes to the history table, using the next available run ids."""
        runs = create_literal_df(
            tables.spark, list(self._runs.values()), SCHEMAS[HISTORY]
        )
        if tables.exists(HISTORY):
            last_id = (
                tables.read(HISTORY)
                .select(F.coalesce(F.max("run_id"), F.lit(0)))
                .scalar()
            )
            runs = runs.withColumn("run_id", F.col("run_id") + last_id)
        tables.append(HISTORY, runs.coalesce(1))


@contextmanager
def logged_run(tables: Tables, planned: Sequence[str]) -> Iterator[TaskLog]:
    """Yield a log of the ``planned`` tasks and append it to the history in ``tables``, even if the run fails."""
    log = TaskLog(planned)
    try:
        yield log
    finally:
        log.append_to(tables)


def latest_runs(history: DataFrame, task_name: str, limit: int) -> DataFrame:
    """Return the ``limit`` most recent runs of a task, newest first."""
    return (
        history.where(F.col("task_name") == task_name)
        .select("run_id", "scheduled_time", "state", "error_code", "error_message")
        .orderBy(F.desc("scheduled_time"), F.desc("run_id"))
        .limit(limit)
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)

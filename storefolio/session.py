"""Spark session setup, the shared work directory, and reliable checkpoints that survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CHECKPOINT_DIR_LOCK = threading.Lock()

# IN lists up to this size are checked against Parquet statistics value by value; longer ones only by min/max range.
MAX_TESTED_VALUES = 256

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Every micro-batch creates checkpoints and reuses the same generated code.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The cluster configuration takes precedence over these defaults.
SQL_DEFAULTS = {
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is expensive per byte, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Paths and search terms are scattered, so a range filter would prune no pages. Spark's default threshold is 10.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_TESTED_VALUES),
    # Spark regenerates the plan description after every stage, even if it is never displayed.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("storefolio").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        spark.conf.set(key, spark.sparkContext.getConf().get(key, value))
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="storefolio-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def rebalance_and_checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint before expensive per-row work, then repartition if there are fewer partitions than cores."""
    checkpointed_df = checkpoint(frame)
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df.repartition(num_cores)
        if checkpointed_df.rdd.getNumPartitions() < num_cores
        else checkpointed_df
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. Wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

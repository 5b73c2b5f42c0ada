"""Spark session setup, tuning settings and the shared folder for intermediate results."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Number of consecutive rows in a series that are sorted together.
SPAN_ROWS = Setting("spark.tapeline.spanRows", 16_384)
# Maximum in-memory size of a broadcast table.
BROADCAST_BYTES = Setting("spark.tapeline.broadcastBytes", 64 * 1024 * 1024)
# Number of rows per key that one task handles in a salted join or an ordered send.
HOT_KEY_ROWS = Setting("spark.tapeline.hotKeyRows", 100_000)

# Below this size, a separate task or shuffle is not worth the overhead.
MIN_TASK_BYTES = 256 * 1024
SMALL_INPUT_BYTES = 16 * 1024 * 1024

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("tapeline").config(
        map=_SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tapeline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a file scan, this is the compressed file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's leaves. Unlike the output estimate, joins do not inflate this."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism before expensive per-row work.

    Spark's minimum file split is 4 MB, which can leave one task with 100,000 payloads to parse.
    Larger inputs already have enough partitions and are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    num_tasks = min(
        size_bytes // MIN_TASK_BYTES, rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes <= SMALL_INPUT_BYTES
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. A failure is raised only after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

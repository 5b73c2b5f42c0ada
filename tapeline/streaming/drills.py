"""Fault injection and simulated file fragmentation, for testing recovery on a copy of the feed."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapeline.functions.times import epoch_millis, period_start
from tapeline.sources.hot_store import HotStore
from tapeline.sources.tables import Batch
from tapeline.streaming.consumers import FolderWriter
from tapeline.streaming.job import BatchWriter, StreamJob


class PlannedFailure(ConnectionError):
    """Raised only by fault injection, never by a real failure."""


class DrillError(RuntimeError):
    """Raised when an expected injected failure never occurred, so recovery was not tested."""


@dataclass(frozen=True)
class CrashingJob(StreamJob):
    """A job that simulates a worst-case crash: after writing a batch, before checkpointing it."""

    crash_after_batch: int = 0

    def write_batch(self, writer: BatchWriter, rows: DataFrame, batch: Batch) -> None:
        super().write_batch(writer, rows, batch)
        if batch.number == self.crash_after_batch:
            raise PlannedFailure(f"Crash after writing batch {batch.number}")


def make_crashing_job(job: StreamJob, after_batch: int) -> CrashingJob:
    return CrashingJob(job.progress, job.interval, job.retry, after_batch)


@contextmanager
def planned_crash() -> Iterator[None]:
    """Suppress an injected query failure, and raise if none occurs. Other errors propagate."""
    try:
        yield
    except StreamingQueryException as error:
        if PlannedFailure.__name__ not in str(error):
            raise
    else:
        raise DrillError("The planned crash never happened")


@dataclass
class Outage:
    """A ``FolderWriter`` that fails its first ``failures`` attempts at one batch after writing."""

    writer: FolderWriter
    batch_number: int
    failures: int

    def __call__(self, rows: DataFrame, number: int, folder: str) -> None:
        self.writer(rows, number, folder)
        if number == self.batch_number and self.failures > 0:
            self.failures -= 1
            raise PlannedFailure(f"Outage while writing batch {number}")

    def require_over(self) -> None:
        if self.failures:
            raise DrillError(f"{self.failures} planned failures never happened")


def append_in_hourly_files(store: HotStore, entries: DataFrame) -> None:
    """Populate an empty store with separate files for each hour to simulate frequent appends."""
    hourly_df = (
        entries.withColumn("hour", period_start("processed_at", timedelta(hours=1)))
        .withColumn("hour", epoch_millis("hour"))
        .withColumn("bucket", expr(store.layout.derived["bucket"]))
        .repartitionByRange("hour", "ticker", "seq")
    )
    with store.new_part() as part:
        hourly_df.write.parquet(
            part.folder.path, mode="append", partitionBy=["bucket", "hour"]
        )

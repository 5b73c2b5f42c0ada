"""Replay a stored table as a stream to run streaming jobs on recorded data."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import epoch_micros
from tapeline.operators.series import Series
from tapeline.sources.folders import create_scratch_folder
from tapeline.sources.tables import ParquetSource


class Replay:
    """A source that emits all of ``rows`` unchanged, one slice at a time.

    ``cuts`` are inclusive upper bounds on the numeric ``order_col`` and default to its quantiles.
    A row with a lower value never arrives after one with a higher value, so ordering by offset
    preserves per-partition order. Rows are staged in the shared folder until the context exits.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_col: Column | str,
        slices: int = 3,
        cuts: Sequence[float] | None = None,
    ):
        spark = rows.sparkSession
        order_col = col(order_col) if isinstance(order_col, str) else order_col
        cuts = (
            compute_quantile_boundaries(rows, order_col, slices)
            if cuts is None
            else cuts
        )
        slice_index = sum(
            ((order_col > boundary).cast("int") for boundary in cuts), lit(0)
        )

        self._folder = create_scratch_folder(spark, "replay")
        staging_dir = self._folder / "held"
        rows.withColumn("slice", slice_index).write.parquet(
            staging_dir.path, partitionBy="slice"
        )
        partitions = staging_dir.names()
        self._pending = [
            index for index in range(len(cuts) + 1) if f"slice={index}" in partitions
        ]
        self.slice_count = len(self._pending)
        source_dir = (self._folder / "arrived").create()
        self._arrived = ParquetSource(
            spark, source_dir.path, rows.schema.toDDL(), nested=True
        )

    def read(self) -> DataFrame:
        """Return the rows released so far."""
        return self._arrived.read()

    def stream(self) -> DataFrame:
        return self._arrived.stream()

    def release_next(self) -> bool:
        """Release the next slice atomically. Return False if no slices remain."""
        if not self._pending:
            return False
        index = self._pending.pop(0)
        self._folder.move_inside(f"held/slice={index}", f"arrived/slice-{index}")
        return True

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def compute_quantile_boundaries(
    rows: DataFrame, order_col: Column, slices: int
) -> list[float]:
    probabilities = [i / slices for i in range(1, slices)]
    return rows.select(order_col.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )


def replay_by_log_time(records: DataFrame) -> Replay:
    """Replay topic records by log time, delaying them as needed to preserve offset order."""
    timestamped = records.withColumn("logged", epoch_micros("logged_at"))
    series = Series.by_offset(timestamped, ["partition_id"], "msg_offset")
    return Replay(series.running(maxima={"due": "logged"}).drop("logged"), "due")


def replay_by_store_time(entries: DataFrame, cuts: Sequence[float]) -> Replay:
    """Replay hot entries by store time, releasing them early as needed to preserve series order.

    ``cuts`` are in epoch microseconds.
    """
    timestamped = entries.withColumn("lead", -epoch_micros("processed_at"))
    reversed_series = Series.by_offset(timestamped, ["ticker"], "seq").reversed()
    scheduled = reversed_series.running(maxima={"best_lead": "lead"})
    return Replay(
        scheduled.selectExpr(*entries.columns, "-best_lead AS due"), "due", cuts=cuts
    )


def run_replays(
    query: StreamingQuery | Sequence[StreamingQuery], *replays: Replay
) -> None:
    """Release all remaining slices, draining the queries in order after each, then stop them."""
    queries = [query] if isinstance(query, StreamingQuery) else query
    try:
        while True:
            for active_query in queries:
                active_query.processAllAvailable()
            if not any([replay.release_next() for replay in replays]):
                return
    finally:
        for active_query in queries:
            active_query.stop()

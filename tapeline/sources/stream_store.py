"""Write hot entries to an external low-latency store, as one capped stream per symbol."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from datetime import datetime, timedelta
from itertools import batched, groupby
from operator import attrgetter
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tapeline.defaults import (
    MAX_BATCH_RECORDS,
    MAX_ENTRY_AGE,
    MAX_SERIES_LENGTH,
    SERIES_PREFIX,
    SERIES_TTL,
)
from tapeline.functions.messages import series_key
from tapeline.functions.times import epoch_millis, format_iso_timestamp, to_epoch_millis
from tapeline.operators.arrival import to_arrival_series, lane
from tapeline.operators.serving import ENTRY_VALUE_COLUMNS
from tapeline.retry import RetryPolicy
from tapeline.session import materialize
from tapeline.sources.waves import iter_ordered_batches


class StreamEntry(NamedTuple):
    """An entry sent to the store, with its store time as an ISO string and in epoch milliseconds.

    ``seq`` is monotonic only within a ``lane``, the entry's source topic partition.
    """

    series_key: str
    lane: int
    seq: int
    stored_millis: int
    price: float
    volume: int
    created_at: str
    processed_at: str

    def fields(self) -> dict[str, Any]:
        """Return the payload fields exposed to subscribers."""
        return {name: getattr(self, name) for name in ENTRY_VALUE_COLUMNS}


class StreamClient(Protocol):
    """Per-task connection to the store. Transient failures raise ``ConnectionError``."""

    def append(
        self, series_key: str, entries: Sequence[StreamEntry], ttl_seconds: int
    ) -> None:
        """Append the entries in order and refresh the series' TTL.

        Must be idempotent for retries: skip any seq at or below the series' last seq for that lane.
        """

    def keys(self) -> Iterable[str]:
        """Return all stream keys in the store, unordered and possibly with duplicates."""

    def length(self, series_key: str) -> int: ...

    def entries(self, series_key: str) -> Iterable[dict[str, Any]]:
        """Return the payload of each entry in the series, oldest first."""

    def trim_length(self, series_key: str, max_length: int) -> None:
        """Keep only the last ``max_length`` entries. Trimming must be exact."""

    def trim_age(self, series_key: str, cutoff_millis: int) -> None:
        """Drop the entries stored before the cutoff. Trimming must be exact."""

    def close(self) -> None: ...


ClientFactory = Callable[[], StreamClient]


def push_entries(
    entries: DataFrame,
    connect: ClientFactory,
    ttl: timedelta = SERIES_TTL,
    group_size: int = MAX_BATCH_RECORDS,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Write each series in batches, in arrival order. Writes and ``connect`` run on executors."""
    ttl_seconds = int(ttl.total_seconds())
    output_columns = {
        "series_key": series_key(),
        "lane": lane(entries),
        "stored_millis": epoch_millis("processed_at"),
        "processed_at": format_iso_timestamp("processed_at"),
    }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_LazyConnection(connect, retry)) as connection:
            for key, series in groupby(
                _iter_stream_entries(batches), attrgetter("series_key")
            ):
                for chunk in batched(series, group_size):
                    connection.run(
                        lambda client: client.append(key, chunk, ttl_seconds)
                    )
        yield from ()

    for batch_df in iter_ordered_batches(
        to_arrival_series(entries.drop("series_key", "entry_id"))
    ):
        output_df = batch_df.withColumns(output_columns).select(*StreamEntry._fields)
        output_df.mapInArrow(write_partition, "nothing INT").write.format("noop").save(
            mode="append"
        )


def bound_series(
    spark: SparkSession,
    connect: ClientFactory,
    now: datetime,
    max_length: int = MAX_SERIES_LENGTH,
    max_age: timedelta = MAX_ENTRY_AGE,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Trim each series in the store by length, then by age, and return retention metrics.

    Keys without the series prefix are ignored. Each step's metrics are materialized before the
    next step starts, so task retries do not distort them.
    """
    if max_length < 0:
        raise ValueError("The maximum length cannot be negative")
    cutoff_millis = to_epoch_millis(now - max_age)

    def scan_keys(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as client:
            for keys in batched(client.keys(), MAX_BATCH_RECORDS):
                yield pa.record_batch({"series_key": pa.array(keys, pa.string())})

    def map_series(
        series: DataFrame, command: Callable[[StreamClient, str], dict], schema: str
    ):
        result_type = to_arrow_type(StructType.fromDDL(schema))

        def run_command(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_LazyConnection(connect, retry)) as connection:
                for keys in batches:
                    results = [connection.run(command, key) for key in keys.to_pylist()]
                    yield pa.array(results, result_type)

        result_df = series.withColumn(
            "answer", arrow_udf(run_command, schema)("series_key")
        )
        return materialize(result_df.select(*series.columns, "answer.*"))

    def get_initial_size(client: StreamClient, key: str) -> dict:
        return {"size_before": client.length(key)}

    def trim_length(client: StreamClient, key: str) -> dict:
        client.trim_length(key, max_length)
        return {"size_between": client.length(key)}

    def trim_age(client: StreamClient, key: str) -> dict:
        client.trim_age(key, cutoff_millis)
        return _summarize(client.entries(key))

    keys = spark.range(1, numPartitions=1).mapInArrow(scan_keys, "series_key STRING")
    series = keys.where(col("series_key").startswith(SERIES_PREFIX))
    series = series.repartition(
        spark.sparkContext.defaultParallelism, "series_key"
    ).distinct()
    series = map_series(series, get_initial_size, "size_before BIGINT")
    series = map_series(series, trim_length, "size_between BIGINT")
    series = map_series(
        series, trim_age, "size_after BIGINT, total_volume BIGINT, oldest STRING"
    )
    return series.selectExpr(
        "series_key",
        "size_before",
        "size_before - size_between AS dropped_by_length",
        "size_between - size_after AS dropped_by_age",
        "size_after",
        "total_volume",
        "CAST(oldest AS TIMESTAMP_NTZ) AS oldest_stored_at",
    )


def _summarize(entries: Iterable[dict[str, Any]]) -> dict:
    size, volume, oldest = 0, 0, None
    for entry in entries:
        size = size + 1
        volume = volume + int(entry["volume"])
        oldest = min(oldest or entry["processed_at"], entry["processed_at"])
    return {"size_after": size, "total_volume": volume, "oldest": oldest}


def _iter_stream_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[StreamEntry]:
    for batch in batches:
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        yield from map(StreamEntry, *columns)


class _LazyConnection:
    """Connects on first use and reconnects after a connection error."""

    def __init__(self, connect: ClientFactory, retry: RetryPolicy):
        self._connect = connect
        self._retry = retry
        self._client: StreamClient | None = None

    def run(self, command: Callable[..., Any], *args: Any) -> Any:
        def attempt() -> Any:
            try:
                self._client = self._client or self._connect()
                return command(self._client, *args)
            except ConnectionError:
                self.close()
                raise

        return self._retry.run(attempt, retry_on=ConnectionError)

    def close(self) -> None:
        client, self._client = self._client, None
        if client is not None:
            client.close()

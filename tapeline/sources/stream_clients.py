"""Stream store clients: a Redis client and a file-backed fake for dry runs."""

import hashlib
import time
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import count
from typing import Any, Self
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.defaults import CHUNK_SIZE
from tapeline.operators.series import SPAN_COLUMN, Series
from tapeline.operators.serving import ENTRY_VALUE_COLUMNS
from tapeline.sources.stream_store import StreamEntry


class RedisClient:
    """Stores each series as a Redis stream with entry ids ``<store time in milliseconds>-<seq>``.

    The hash ``offsets:<series key>`` tracks the last seq per topic partition and has the same TTL.
    """

    def __init__(self, connection: Any, outages: tuple[type[Exception], ...] = ()):
        self._connection = connection
        self._outages = outages

    @classmethod
    def from_url(cls, url: str) -> Self:
        """Create a client from a URL. Requires the optional ``redis`` package on the executors."""
        import redis

        connection = redis.Redis.from_url(url, decode_responses=True)
        return cls(connection, (redis.ConnectionError, redis.TimeoutError))

    def append(
        self, series_key: str, entries: Sequence[StreamEntry], ttl_seconds: int
    ) -> None:
        offsets_key = f"offsets:{series_key}"
        with self._redis() as redis:
            latest = redis.xrevrange(series_key, count=1)
            last_id = tuple(map(int, latest[0][0].split("-"))) if latest else (0, 0)
            offsets = {
                int(lane): int(seq) for lane, seq in redis.hgetall(offsets_key).items()
            }
            transaction = redis.pipeline(transaction=True)
            for entry in entries:
                if entry.seq > offsets.get(entry.lane, -1):
                    offsets[entry.lane] = entry.seq
                    # Ids must increase, even after a clock rollback or another partition's entry.
                    min_millis = last_id[0] + (entry.seq <= last_id[1])
                    last_id = max(entry.stored_millis, min_millis), entry.seq
                    transaction.xadd(
                        series_key, entry.fields(), id="{}-{}".format(*last_id)
                    )
            transaction.hset(offsets_key, mapping=offsets)
            for key in (series_key, offsets_key):
                transaction.expire(key, ttl_seconds)
            transaction.execute()

    def keys(self) -> Iterator[str]:
        with self._redis() as redis:
            yield from redis.scan_iter(count=CHUNK_SIZE, _type="stream")

    def length(self, series_key: str) -> int:
        with self._redis() as redis:
            return redis.xlen(series_key)

    def entries(self, series_key: str) -> Iterator[dict[str, Any]]:
        cursor = "-"
        with self._redis() as redis:
            while page := redis.xrange(series_key, min=cursor, count=CHUNK_SIZE):
                yield from (fields for _, fields in page)
                cursor = f"({page[-1][0]}"

    def trim_length(self, series_key: str, max_length: int) -> None:
        with self._redis() as redis:
            redis.xtrim(series_key, maxlen=max_length, approximate=False)

    def trim_age(self, series_key: str, cutoff_millis: int) -> None:
        with self._redis() as redis:
            redis.xtrim(series_key, minid=cutoff_millis, approximate=False)

    def close(self) -> None:
        self._connection.close()

    @contextmanager
    def _redis(self) -> Iterator[Any]:
        try:
            yield self._connection
        except self._outages as error:
            raise ConnectionError(str(error)) from error


_JOURNAL_SCHEMA = pa.schema(
    {
        "series_key": pa.string(),
        "lane": pa.int64(),
        "seq": pa.int64(),
        "stored_millis": pa.int64(),
        "price": pa.float64(),
        "volume": pa.int32(),
        "created_at": pa.string(),
        "processed_at": pa.string(),
        "ttl_seconds": pa.int32(),
        "stage": pa.int64(),
        "opened_ns": pa.int64(),
        "receipt_no": pa.int64(),
    }
)
_JOURNAL_ROWS_PER_PAGE = 100_000


class JournalClient:
    """Fake client that logs appends to a shared folder. Applies trims but does not enforce TTLs.

    A series is stored as a sequence of pages named ``<key hash>-<write time>.0.parquet``. A trim
    writes a new version of each affected page, and reads use the latest version.
    """

    def __init__(self, folder: str):
        # Hadoop URIs are not percent-encoded, but Arrow requires them to be.
        uri = quote(folder, safe="/:@") if urlsplit(folder).scheme else folder
        self._files, self._folder = pyarrow.fs.FileSystem.from_uri(uri)
        self._connection = (TaskContext.get().stageId(), time.time_ns())
        self._receipt_numbers = count()
        self._open_key: str | None = None
        self._receipts: list[tuple] = []
        self._reached: dict[int, int] = {}

    def append(
        self, series_key: str, entries: Sequence[StreamEntry], ttl_seconds: int
    ) -> None:
        if series_key != self._open_key:
            self._flush()
            self._open_key, self._reached = series_key, {}
            for _, page in self._pages(series_key):
                self._reached |= zip(page["lane"].to_pylist(), page["seq"].to_pylist())
        for entry, receipt_no in zip(entries, self._receipt_numbers):
            if entry.lane not in self._reached or entry.seq > self._reached[entry.lane]:
                self._reached[entry.lane] = entry.seq
                self._receipts.append(
                    (*entry, ttl_seconds, *self._connection, receipt_no)
                )
        if len(self._receipts) >= _JOURNAL_ROWS_PER_PAGE:
            self._flush()

    def keys(self) -> Iterator[str]:
        for page_versions in self._editions.values():
            yield self._read(min(page_versions), 0)["series_key"][0].as_py()

    def length(self, series_key: str) -> int:
        return sum(page.num_rows for _, page in self._pages(series_key))

    def entries(self, series_key: str) -> Iterator[dict[str, Any]]:
        for _, page in self._pages(series_key):
            yield from page.select(ENTRY_VALUE_COLUMNS).to_pylist()

    def trim_length(self, series_key: str, max_length: int) -> None:
        excess = self.length(series_key) - max_length
        for name, page in self._pages(series_key):
            if excess <= 0:
                break
            self._write(name, page.slice(excess))
            excess -= page.num_rows

    def trim_age(self, series_key: str, cutoff_millis: int) -> None:
        for name, page in self._pages(series_key):
            retained = page.filter(
                pc.greater_equal(page["stored_millis"], cutoff_millis)
            )
            if retained.num_rows < page.num_rows:
                self._write(name, retained)

    def close(self) -> None:
        self._flush()

    @staticmethod
    def received(spark: SparkSession, folder: str) -> DataFrame:
        """Return the accepted appends, with ``pos`` giving the arrival order within each series."""
        # Deduplicate, since concurrent attempts of a task can log the same entries.
        deduplicated = (
            spark.read.schema(from_arrow_schema(_JOURNAL_SCHEMA))
            .parquet(folder, pathGlobFilter="*.0.parquet")
            .withColumn(SPAN_COLUMN, struct("stage", "opened_ns"))
            .groupBy("series_key", "lane", "seq", *ENTRY_VALUE_COLUMNS, "ttl_seconds")
            .agg(F.min(struct(SPAN_COLUMN, "receipt_no")).alias("first"))
            .select("*", "first.*")
        )
        numbered = Series(deduplicated, ("series_key",), ("receipt_no",)).numbered(
            "pos"
        )
        return numbered.select("series_key", "pos", *ENTRY_VALUE_COLUMNS, "ttl_seconds")

    @cached_property
    def _editions(self) -> dict[str, dict[str, int]]:
        """Mapping of series key hash to the latest version of each of its pages."""
        versions_by_hash = defaultdict(dict)
        for file_info in self._files.get_file_info(
            pyarrow.fs.FileSelector(self._folder)
        ):
            if not file_info.base_name.startswith(("_", ".")):
                name, version, _ = file_info.base_name.split(".")
                page_versions = versions_by_hash[name.partition("-")[0]]
                page_versions[name] = max(page_versions.get(name, 0), int(version))
        return versions_by_hash

    def _pages(self, series_key: str) -> Iterator[tuple[str, pa.Table]]:
        for name, version in sorted(
            self._editions.get(_hash_series_key(series_key), {}).items()
        ):
            yield name, self._read(name, version)

    def _read(self, name: str, version: int) -> pa.Table:
        with self._files.open_input_file(
            f"{self._folder}/{name}.{version}.parquet"
        ) as file:
            return pq.ParquetFile(file).read(use_threads=False)

    def _write(self, name: str, page: pa.Table) -> None:
        page_versions = self._editions[name.partition("-")[0]]
        page_versions[name] = page_versions.get(name, -1) + 1
        filename = f"{name}.{page_versions[name]}.parquet"
        # Write to a hidden file and rename, so a lost executor's partial write is never read.
        pq.write_table(page, f"{self._folder}/_{filename}", filesystem=self._files)
        self._files.move(f"{self._folder}/_{filename}", f"{self._folder}/{filename}")

    def _flush(self) -> None:
        if self._receipts:
            name = f"{_hash_series_key(self._open_key)}-{self._connection[0]:010}-{time.time_ns()}"
            self._write(
                name, pa.table(list(zip(*self._receipts)), schema=_JOURNAL_SCHEMA)
            )
            self._receipts = []


def _hash_series_key(series_key: str) -> str:
    return hashlib.sha256(series_key.encode()).hexdigest()

"""Topics: partitioned logs of keyed records, backed by Kafka or a Parquet folder."""

import json
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Literal, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tapeline import schemas
from tapeline.defaults import MAX_BATCH_RECORDS, TOPIC_NAME
from tapeline.functions.times import from_instant, utc_now
from tapeline.operators.joins import join_lookup
from tapeline.operators.offsets import advance_offsets
from tapeline.operators.series import Series
from tapeline.operators.wire import encode_ticks
from tapeline.sources.tables import Batch, Layout, Part, Source, Table
from tapeline.sources.waves import iter_ordered_batches

RECORD_LAYOUT = Layout(
    schemas.RECORD,
    sort_by=schemas.RECORD_OFFSET_COLUMNS,
    bookmark_schema=schemas.PARTITION_OFFSET,
)


class Topic(Source, Protocol):
    def publish(self, ticks: Series, batch: Batch | None = None) -> None:
        """Encode ticks, given as one series per ``partition_id``, and append them in order."""


class FolderTopic(Table):
    """A Parquet-backed topic. Its bookmarks store each partition's end offset."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = TOPIC_NAME,
        max_files_per_batch: int | None = None,
    ):
        super().__init__(spark, path, RECORD_LAYOUT, max_files_per_batch)
        self.name = name

    def publish(self, ticks: Series, batch: Batch | None = None) -> None:
        """Append ticks at each partition's next offsets, unless ``batch`` is already committed."""
        if self.has(batch):
            return
        with self.new_part(batch) as part:
            end_offsets = self.bookmarks(part.base)
            ticks_with_offsets = (
                join_lookup(
                    ticks.numbered("earlier", start=0),
                    end_offsets,
                    ["partition_id"],
                    "left",
                )
                .withColumn("msg_offset", expr("nvl(next_offset, 0) + earlier"))
                .repartitionByRange(*schemas.RECORD_OFFSET_COLUMNS)
            )
            metadata_cols = {"topic": lit(self.name), "logged_at": utc_now()}
            part.write(encode_ticks(ticks_with_offsets).withColumns(metadata_cols))
            part.write_bookmarks(advance_offsets(end_offsets, part.read()))

    @contextmanager
    def new_part(
        self, batch: Batch | None = None, rewrite: bool = False
    ) -> Iterator[Part]:
        with super().new_part(batch, rewrite) as part:
            yield part
            _set_mtimes_in_offset_order(part)


def _set_mtimes_in_offset_order(part: Part) -> None:
    """Set file mtimes in offset order, as ``maxFilesPerTrigger`` picks the oldest files first."""
    files = [name for name in part.folder.names() if name.endswith(".parquet")]
    last_ms = part.base.notes.get("last_file_time", 0)
    # Rewritten records must sort before any that are published concurrently.
    mtime = (
        max(last_ms - len(files), 0)
        if part.rewrite
        else max(time.time_ns() // 10**6, last_ms)
    )
    for name in sorted(files, key=lambda name: int(name.split("-")[1])):
        mtime += 1
        part.folder.set_modified(name, mtime)
    if not part.rewrite:
        part.notes["last_file_time"] = mtime


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    By default, a batch reads all available records, and reads fail on data loss.
    """

    spark: SparkSession
    servers: str
    name: str = TOPIC_NAME
    start: Literal["earliest", "latest"] = "earliest"
    max_records_per_batch: int | None = None
    skips_lost_offsets: bool = False
    partition: int | None = None
    # Passed through to the connector unchanged, for example `kafka.security.protocol`.
    options: Mapping[str, str] = field(default_factory=dict)

    def for_live_use(self) -> Self:
        """Return a copy for low-latency reads that limits batch size and skips lost offsets."""
        max_records = self.max_records_per_batch or MAX_BATCH_RECORDS
        return replace(self, max_records_per_batch=max_records, skips_lost_offsets=True)

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.stream_options())
        return from_kafka(reader.load())

    def publish(self, ticks: Series, batch: Batch | None = None) -> None:
        """Send each partition's ticks in order. The Kafka sink provides at-least-once delivery."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        for batch_df in iter_ordered_batches(ticks):
            to_kafka(batch_df).write.format("kafka").options(**options).save()

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options. Large partitions are split across multiple tasks."""
        subscription = (
            {"subscribe": self.name}
            if self.partition is None
            else {"assign": json.dumps({self.name: [self.partition]})}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "failOnDataLoss": str(not self.skips_lost_offsets).lower(),
            "maxRecordsPerPartition": "1000000",
            **subscription,
            **self.options,
        }

    def stream_options(self) -> dict[str, str]:
        options = {"startingOffsets": self.start}
        if self.max_records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options | self.read_options()


def from_kafka(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the topic record schema."""
    return df.select(
        expr("CAST(partition AS BIGINT) AS partition_id"),
        col("offset").alias("msg_offset"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        from_instant("timestamp").alias("logged_at"),
    )


def to_kafka(ticks: DataFrame) -> DataFrame:
    """Encode ticks with an assigned ``partition_id`` into the Kafka sink schema."""
    return encode_ticks(ticks).selectExpr(
        "msg_key AS key", "msg_value AS value", "CAST(partition_id AS INT) AS partition"
    )

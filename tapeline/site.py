"""A deployment of the feed: its tables under one root folder and the jobs that connect them."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tapeline import schemas
from tapeline.defaults import TRIGGER_INTERVAL
from tapeline.operators.serving import build_quote_board
from tapeline.sources.archive import Archive
from tapeline.sources.folders import create_scratch_folder
from tapeline.sources.hot_store import HotStore
from tapeline.sources.tables import Layout, Source, Table
from tapeline.sources.topic import FolderTopic, KafkaTopic
from tapeline.streaming.consumers import (
    ForwardCallback,
    start_archive_consumer,
    start_hot_consumer,
)
from tapeline.streaming.job import StreamJob, drain
from tapeline.streaming.metrics import IngestMetrics
from tapeline.streaming.producers import publish_ticks
from tapeline.streaming.subscriptions import Outbox, start_delivery_to_all

CONSUMERS = ("archive", "hot")


class Site:
    """Defines the folder layout under ``root`` so separate jobs resolve the same table paths."""

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = TRIGGER_INTERVAL
    ):
        self.spark = spark
        self.root = root
        self.interval = interval

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Create an empty deployment in the shared folder, with a zero trigger interval."""
        return cls(
            spark, create_scratch_folder(spark, purpose).path, interval="0 seconds"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @cached_property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.path("topic"))

    @cached_property
    def archive(self) -> Archive:
        return Archive(self.spark, self.path("archive"))

    @cached_property
    def hot_store(self) -> HotStore:
        return HotStore(self.spark, self.path("hot"))

    @cached_property
    def outbox(self) -> Outbox:
        return Outbox(self.spark, self.path("outbox"))

    @cached_property
    def metrics(self) -> IngestMetrics:
        return IngestMetrics(self.spark, self.path("metrics"))

    def table(self, name: str, layout: Layout) -> Table:
        return Table(self.spark, self.path(name), layout)

    def quarantine(self, job_name: str, schema: str = schemas.REJECTED_RECORD) -> Table:
        return self.table(f"quarantine/{job_name}", Layout(schema))

    def tables(self) -> dict[str, Table]:
        """Return the tables that the deployment's jobs append to, keyed by folder name."""
        return {
            "topic": self.topic,
            "archive": self.archive,
            "hot": self.hot_store,
            "outbox": self.outbox,
            "metrics": self.metrics,
            "quarantine/publisher": self.quarantine("publisher", schemas.REJECTED_TICK),
            **{f"quarantine/{name}": self.quarantine(name) for name in CONSUMERS},
        }

    def job(self, name: str) -> StreamJob:
        return StreamJob(self.path(f"progress/{name}"), self.interval)


class FanOut:
    """Manages a topic's consumers, each with its own query, checkpoint and quarantine table.

    On Kafka, only the hot consumer limits its batch size by default and skips lost offsets.
    ``forward`` maps consumer names to callbacks that also send their rows to another sink.
    """

    def __init__(
        self,
        topic: Source,
        site: Site,
        forward: Mapping[str, ForwardCallback] | None = None,
    ):
        self.topic = topic
        self.site = site
        self.forward = forward or {}
        self.queries: dict[str, StreamingQuery] = {}

    def start(
        self,
        names: Sequence[str] = CONSUMERS,
        jobs: Mapping[str, StreamJob] | None = None,
    ) -> Self:
        """Start the consumers. ``jobs`` overrides the deployment's job settings per consumer."""
        for name in names:
            self._start(name, (jobs or {}).get(name))
        return self

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for query in self.queries.values():
            query.stop()

    def restart_failed(self) -> list[str]:
        """Restart failed consumers and return their names. The others keep running."""
        failed = [
            name
            for name, query in self.queries.items()
            if query.exception() is not None
        ]
        for name in failed:
            self.queries[name].stop()
            self._start(name)
        return failed

    def report(self) -> DataFrame:
        """Summarize stored and quarantined records per store and topic partition."""
        stores = {
            "archive": self.site.archive.read(),
            "hot": self.site.hot_store.read().withColumnRenamed("seq", "msg_offset"),
        }
        archive, hot = (
            stored.select("partition_id", "msg_offset", "volume")
            .union(
                self.site.quarantine(name)
                .read()
                .selectExpr("partition_id", "NULL", "NULL")
            )
            .withColumn("store_name", lit(name))
            for name, stored in stores.items()
        )
        return (
            archive.unionByName(hot)
            .groupBy("store_name", "partition_id")
            .agg(
                expr("count(msg_offset) AS stored_count"),
                expr("count_if(msg_offset IS NULL) AS rejected_count"),
                expr("nvl(sum(volume), 0) AS total_volume"),
                expr("max(msg_offset) AS last_offset"),
            )
        )

    def _start(self, name: str, job: StreamJob | None = None) -> None:
        site = self.site
        common_kwargs = {
            "quarantine": site.quarantine(name),
            "job": job or site.job(name),
            "forward": self.forward.get(name),
        }
        if name == "archive":
            query = start_archive_consumer(self.topic, site.archive, **common_kwargs)
        else:
            topic = (
                self.topic.for_live_use()
                if isinstance(self.topic, KafkaTopic)
                else self.topic
            )
            query = start_hot_consumer(
                topic, site.hot_store, metrics=site.metrics, **common_kwargs
            )
        self.queries[name] = query


def start_live_path(topic: Source, site: Site) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest (topic to hot store) and delivery (hot store to outbox) queries.

    Every ticker is subscribed from the start. Each query has its own checkpoint in the deployment.
    """
    store = site.hot_store
    ingest_query = start_hot_consumer(
        topic, store, site.quarantine("hot"), site.job("hot")
    )
    try:
        return ingest_query, start_delivery_to_all(
            store, site.outbox, site.job("deliver")
        )
    except Exception:
        ingest_query.stop()
        raise


def run_feed(ticks: DataFrame, routes: DataFrame, site: Site) -> DataFrame:
    """Publish ``ticks``, wait for both consumers to catch up, and return the latest quote board."""
    publish_ticks(
        ticks, routes, site.topic, site.quarantine("publisher", schemas.REJECTED_TICK)
    )
    with FanOut(site.topic, site).start() as consumers:
        drain(*consumers.queries.values())
    return build_quote_board(routes, site.archive.read(), site.hot_store.read())

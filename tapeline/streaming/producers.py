"""Producers that publish ticks to the topic and quarantine rejected rows with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import epoch_seconds
from tapeline.operators.routing import (
    order_for_publishing,
    route_partitions,
    round_prices,
)
from tapeline.operators.series import Series, is_sparse
from tapeline.schemas import TICK_FIELDS
from tapeline.session import materialize
from tapeline.sources.folders import set_aside
from tapeline.sources.tables import Batch, Source, Table
from tapeline.sources.topic import Topic
from tapeline.streaming.job import StreamJob


def publish_ticks(
    ticks: DataFrame,
    routes: DataFrame,
    topic: Topic,
    quarantine: Table,
    batch: Batch | None = None,
) -> None:
    """Publish raw ticks to their ticker's partition in time order, rounding prices to cents."""
    # The generated IDs are non-deterministic, so materialize them before any downstream use.
    routed = materialize(
        route_partitions(ticks, routes).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    quarantine.append(routed.filter("reject_reason IS NOT NULL"), batch)
    accepted = round_prices(routed.filter("reject_reason IS NULL"))
    topic.publish(order_for_publishing(accepted, "serial"), batch)


def start_publisher(
    source: Source, routes: DataFrame, topic: Topic, quarantine: Table, job: StreamJob
) -> StreamingQuery:
    """Publish raw ticks as they arrive, ordered by time within each batch."""
    return job.start(
        source.stream(),
        lambda df, batch: publish_ticks(df, routes, topic, quarantine, batch),
    )


def start_republisher(
    archive: Source, routes: DataFrame, topic: Topic, quarantine: Table, job: StreamJob
) -> StreamingQuery:
    """Republish archive rows to backfill consumers that need older history.

    Rows must arrive in ID order. After a batch is published, the last processed ID is saved in the
    quarantine table's metadata, so rows redelivered after an archive rewrite are skipped.
    """

    def process_batch(df: DataFrame, batch: Batch) -> None:
        last_processed_id = quarantine.version().notes.get("last_id")
        if last_processed_id is not None:
            df = df.filter(col("id") > last_processed_id)
        reason = expr("nvl(reject_reason, IF(created_at IS NULL, 'bad_time', NULL))")
        routed = route_partitions(df, routes).withColumn("reject_reason", reason)

        with set_aside(_summarize_routing_results(routed)) as routing_results:
            last_id, has_sparse_ids = routing_results.selectExpr(
                "max(last_id)", "any(sparse)"
            ).first()
            if last_id is None:
                return
            accepted = routed.filter("reject_reason IS NULL")
            ticks = accepted.withColumn("created_at", epoch_seconds("created_at"))
            series = Series.by_offset(
                ticks, ["partition_id"], "id", sparse=has_sparse_ids
            )
            topic.publish(series.distinct(), batch)
            with quarantine.new_part(batch) as part:
                part.write(routing_results.filter("reject_reason IS NOT NULL"))
                part.notes["last_id"] = last_id

    return job.start(job.follow(archive).select("id", *TICK_FIELDS), process_batch)


def _summarize_routing_results(routed: DataFrame) -> DataFrame:
    """Return the distinct rejected rows, plus one aggregate row per partition for accepted rows.

    ``last_id`` and ``sparse`` are computed over the IDs in each group.
    """
    rejected_cols = [
        expr(f"IF(reject_reason IS NULL, NULL, {name}) AS {name}")
        for name in ("id", *TICK_FIELDS)
    ]
    return routed.groupBy("partition_id", "reject_reason", *rejected_cols).agg(
        F.max(routed["id"]).alias("last_id"), is_sparse(routed, "id")
    )

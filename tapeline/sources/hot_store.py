"""Hot store holding one series of recent entries per ticker, with retention and rebuild support."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tapeline import schemas
from tapeline.defaults import MAX_ENTRY_AGE, MAX_SERIES_LENGTH
from tapeline.functions.values import hash_bucket
from tapeline.operators.arrival import arrival_order_sql
from tapeline.operators.entries import entries_from_archive
from tapeline.operators.retention import expire_idle, trim_age, trim_length
from tapeline.operators.serving import series_lengths
from tapeline.session import materialize
from tapeline.sources.tables import Batch, Layout, Part, Table


class HotStore(Table):
    """Table of recent entries. Retention and compaction are atomic and allow concurrent appends.

    Tickers are external input and unsafe as folder names, so they are hashed into ``buckets``
    partitions; an existing store keeps its original bucket count. Files within a bucket are
    sorted, so single-ticker reads can skip data using Parquet statistics.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        schema_ddl = f"{schemas.HOT_ENTRY}, partition_id BIGINT, bucket INT"
        super().__init__(
            spark, path, Layout(schema_ddl, "bucket", sort_by=("ticker", "seq"))
        )
        self.buckets = self.version().notes.get("buckets", buckets)
        bucket_expr = f"pmod(xxhash64(ticker), {self.buckets})"
        self.layout = replace(self.layout, derived={"bucket": bucket_expr})

    @contextmanager
    def new_part(
        self, batch: Batch | None = None, rewrite: bool = False
    ) -> Iterator[Part]:
        with super().new_part(batch, rewrite) as part:
            part.notes["buckets"] = self.buckets
            yield part

    def series(self, symbol: str) -> DataFrame:
        """Return a symbol's entries, oldest first, scanning only its bucket."""
        bucket_expr = hash_bucket(self.buckets, lit(symbol))
        [bucket_id] = self.spark.sql("VALUES (0)").select(bucket_expr).first()
        entries = self.read_partitions([bucket_id]).filter(col("ticker") == symbol)
        return entries.orderBy(expr(arrival_order_sql(entries)))

    def sweep(
        self,
        now: datetime,
        max_length: int = MAX_SERIES_LENGTH,
        max_age: timedelta = MAX_ENTRY_AGE,
        ttl: timedelta | None = None,
    ) -> DataFrame:
        """Trim every series by length, then by age, and return its size before and after.

        If ``ttl`` is set, idle series are expired first. Only parts with deleted entries are
        rewritten, along with older small appends. Nothing is written if no entries are deleted.
        """
        self.require_existing()
        with self.new_part(rewrite=True) as part:
            base = part.base
            entries = self.read_parts(base.live, tagged=True)
            unexpired = entries if ttl is None else expire_idle(entries, now, ttl)
            retained = trim_age(trim_length(unexpired, max_length), now, max_age)
            sizes = materialize(
                entries.selectExpr("part", "ticker", "1 AS before", "0 AS after")
                .union(retained.selectExpr("part", "ticker", "0", "1"))
                .groupBy("part", "ticker")
                .agg(expr("sum(before) AS before"), expr("sum(after) AS after"))
            )
            part_sizes = sizes.groupBy("part").sum("before", "after").collect()
            trimmed = {number for number, before, after in part_sizes if after < before}
            non_empty = {number for number, _, after in part_sizes if after}

            part.is_needed = bool(trimmed)
            part.spares = [
                number for number in base.settled if number in non_empty - trimmed
            ]
            part.spares_from = (
                max(trimmed & set(base.appended), default=base.first_live - 1) + 1
            )
            unchanged_parts = part.spares + [
                n for n in base.appended if n >= part.spares_from
            ]
            if parts_to_rewrite := non_empty.difference(unchanged_parts):
                part.write(retained.filter(col("part").isin(parts_to_rewrite)))
        self.discard_own_superseded()

        sizes_before = sizes.groupBy("ticker").agg(expr("sum(before) AS size_before"))
        result = (
            self.read_parts(unchanged_parts).union(part.read())
            if trimmed
            else self.read(base)
        )
        return sizes_before.join(series_lengths(result), "ticker", "left").selectExpr(
            "ticker",
            "size_before",
            "nvl(entry_count, 0) AS size_after",
            "first_seq",
            "last_seq",
        )

    def rebuild(
        self,
        archive: DataFrame,
        now: datetime,
        max_length: int = MAX_SERIES_LENGTH,
        max_age: timedelta = MAX_ENTRY_AGE,
    ) -> None:
        """Overwrite the store with recent ticks from the archive."""
        self.replace(entries_from_archive(archive, now, max_age, max_length))
        self.discard_own_superseded()

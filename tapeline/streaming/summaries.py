"""Incrementally maintained summary tables: quotes, OHLCV bars, sliding VWAP and sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tapeline.functions.times import partition_date_sql, period_start, whole_second
from tapeline.functions.values import hash_bucket, is_valid_price
from tapeline.operators.bars import TIME_ORDER, clean_trades
from tapeline.operators.entries import format_ticks
from tapeline.operators.wire import decode_valid_ticks
from tapeline.schemas import RECORD_OFFSET_COLUMNS
from tapeline.sources.summary_table import SummaryTable
from tapeline.sources.tables import Layout, Source
from tapeline.streaming.job import StreamJob

# Open and close are stored with their ordering keys so that late ticks can update them.
_BAR_MEASURES = {
    "open": "min",
    "close": "max",
    "high_price": "max",
    "low_price": "min",
    "total_volume": "sum",
    "tick_count": "sum",
}
_BAR_REPORT_EXPRS = (
    "open.price AS open_price",
    "high_price",
    "low_price",
    "close.price AS close_price",
    "total_volume",
    "tick_count",
)


def start_summary(
    source: Source, table: SummaryTable, job: StreamJob
) -> StreamingQuery:
    """Merge every batch of ``source`` into ``table``. Rewritten rows are not double-counted."""
    return job.start(job.follow(source, rewrites=False), table.merge)


def _build_bar_schema(order_ddl: str) -> str:
    return (
        f"open STRUCT<{order_ddl}, price: DOUBLE>, close STRUCT<{order_ddl}, price: DOUBLE>,"
        " high_price DOUBLE, low_price DOUBLE, total_volume BIGINT, tick_count BIGINT"
    )


def _build_single_tick_bar_exprs(order_cols: Sequence[str]) -> list[str]:
    price_struct = f"struct({', '.join(order_cols)}, price)"
    return [
        f"{price_struct} AS open",
        f"{price_struct} AS close",
        "price AS high_price",
        "price AS low_price",
        "volume AS total_volume",
        "1 AS tick_count",
    ]


class Quotes(SummaryTable):
    """Each ticker's latest tick by arrival order and its update count, built from topic records."""

    BUCKETS = 4
    LAYOUT = Layout(
        "ticker STRING, latest STRUCT<logged_at: TIMESTAMP_NTZ, msg_offset: BIGINT,"
        " partition_id: BIGINT, price: DOUBLE, volume: INT, created_at: DOUBLE>,"
        " update_count BIGINT, bucket INT",
        partition_by="bucket",
        sort_by=("ticker",),
    )
    MEASURES = {"latest": "max", "update_count": "sum"}

    def contributions(self, df: DataFrame) -> DataFrame:
        return decode_valid_ticks(df).select(
            "ticker",
            struct(*self.schema["latest"].dataType.names).alias("latest"),
            lit(1).alias("update_count"),
            hash_bucket(self.BUCKETS, "ticker").alias("bucket"),
        )

    def report(self) -> DataFrame:
        quotes = format_ticks(self.read().select("ticker", "latest.*", "update_count"))
        return quotes.select(
            "ticker",
            *RECORD_OFFSET_COLUMNS,
            "price",
            "volume",
            "created_at",
            "update_count",
        )


class LiveBars(SummaryTable):
    """Five-minute OHLCV bars by event time, built from topic records."""

    LENGTH = timedelta(minutes=5)
    LAYOUT = Layout(
        "ticker STRING, bar_start TIMESTAMP_NTZ, bar_date DATE, "
        + _build_bar_schema(
            "created_at: DOUBLE, partition_id: BIGINT, msg_offset: BIGINT"
        ),
        partition_by="bar_date",
        sort_by=("ticker", "bar_start"),
    )
    MEASURES = _BAR_MEASURES

    def contributions(self, df: DataFrame) -> DataFrame:
        return (
            decode_valid_ticks(df)
            .filter("price > 0 AND volume > 0")
            .withColumn("second", whole_second("created_at"))
            .withColumn("bar_start", period_start("second", self.LENGTH))
            .selectExpr(
                "ticker",
                "bar_start",
                f"{partition_date_sql('bar_start')} AS bar_date",
                *_build_single_tick_bar_exprs(["created_at", *RECORD_OFFSET_COLUMNS]),
            )
        )

    def report(self) -> DataFrame:
        return self.read().selectExpr("ticker", "bar_start", *_BAR_REPORT_EXPRS)


class DailyBars(SummaryTable):
    """Daily OHLCV bars built from archive rows, with the last merged ID as a high-water mark."""

    LAYOUT = Layout(
        "ticker STRING, tick_date DATE, tick_month DATE, "
        + _build_bar_schema("created_at: TIMESTAMP_NTZ, id: BIGINT"),
        partition_by="tick_month",
        sort_by=("ticker", "tick_date"),
    )
    MEASURES = _BAR_MEASURES

    def last_id(self) -> int | None:
        return self.version().notes.get("last_id")

    def catch_up(self, archive: DataFrame, max_id: int | None = None) -> None:
        """Merge rows after the last merged ID, through ``max_id`` (default: the highest ID).

        The ID range is pushed down to the scan, which skips files from earlier loads.
        """
        last_id = self.last_id()
        unmerged = archive if last_id is None else archive.filter(col("id") > last_id)
        if max_id is None:
            max_id = unmerged.agg(F.max("id")).first()[0]
        if max_id is not None and (last_id is None or max_id > last_id):
            self.merge(unmerged.filter(col("id") <= max_id), last_id=max_id)

    def contributions(self, df: DataFrame) -> DataFrame:
        return clean_trades(df).selectExpr(
            "ticker",
            "date(created_at) AS tick_date",
            f"trunc({partition_date_sql('created_at')}, 'month') AS tick_month",
            *_build_single_tick_bar_exprs(TIME_ORDER),
        )

    def report(self) -> DataFrame:
        return self.read().selectExpr("ticker", "tick_date", *_BAR_REPORT_EXPRS)


class SlidingVwap(SummaryTable):
    """Volume and VWAP of hot entries over a one-hour window that slides every 15 minutes.

    The table stores 15-minute buckets, so each entry is counted once; a window sums four buckets.
    """

    LENGTH, EVERY = timedelta(hours=1), timedelta(minutes=15)
    LAYOUT = Layout(
        "ticker STRING, step_start TIMESTAMP_NTZ, store_date DATE, tick_count BIGINT,"
        " total_volume BIGINT, turnover DOUBLE",
        partition_by="store_date",
        sort_by=("ticker", "step_start"),
    )
    MEASURES = {"tick_count": "sum", "total_volume": "sum", "turnover": "sum"}

    def contributions(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(is_valid_price() & expr("volume > 0"))
            .withColumn("step_start", period_start("processed_at", self.EVERY))
            .selectExpr(
                "ticker",
                "step_start",
                f"{partition_date_sql('step_start')} AS store_date",
                "1 AS tick_count",
                "volume AS total_volume",
                "price * volume AS turnover",
            )
        )

    def report(self) -> DataFrame:
        return (
            self.read()
            .withColumn(
                "period_start", period_start("step_start", self.LENGTH, self.EVERY)
            )
            .groupBy("ticker", "period_start")
            .agg(
                expr("sum(tick_count) AS tick_count"),
                expr("sum(total_volume) AS total_volume"),
                expr("sum(turnover) / sum(total_volume) AS vwap"),
            )
        )


class ActivitySessions(SummaryTable):
    """Per-ticker session windows over hot entries, split at gaps longer than ``MAX_IDLE``.

    Such a gap cannot fit within a time bucket of length ``MAX_IDLE``, so only bucket aggregates are
    stored and the report merges them into sessions. An always-active ticker adds one row per bucket.
    """

    MAX_IDLE = timedelta(minutes=30)
    LAYOUT = Layout(
        "ticker STRING, step_start TIMESTAMP_NTZ, store_date DATE, first_at TIMESTAMP_NTZ,"
        " last_at TIMESTAMP_NTZ, entry_count BIGINT, total_volume BIGINT",
        partition_by="store_date",
        sort_by=("ticker", "step_start"),
    )
    MEASURES = {
        "first_at": "min",
        "last_at": "max",
        "entry_count": "sum",
        "total_volume": "sum",
    }

    def contributions(self, df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(
            "step_start", period_start("processed_at", self.MAX_IDLE)
        )
        return bucketed.selectExpr(
            "ticker",
            "step_start",
            f"{partition_date_sql('step_start')} AS store_date",
            "processed_at AS first_at",
            "processed_at AS last_at",
            "1 AS entry_count",
            "volume AS total_volume",
        )

    def report(self) -> DataFrame:
        ticker_window = Window.partitionBy("ticker").orderBy("step_start")
        idle_gap = col("first_at") - lag("last_at").over(ticker_window)
        return (
            self.read()
            .withColumn("after_pause", idle_gap > lit(self.MAX_IDLE))
            .withColumn("session", count_if("after_pause").over(ticker_window))
            .groupBy("ticker", "session")
            .agg(
                *(
                    expr(f"{agg_fn}({name}) AS {name}")
                    for name, agg_fn in self.MEASURES.items()
                )
            )
            .drop("session")
        )

"""Conversion of ticks to hot store entries."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tapeline.defaults import MAX_ENTRY_AGE, MAX_SERIES_LENGTH
from tapeline.functions.messages import entry_id, series_key
from tapeline.functions.times import (
    to_local_time,
    moment,
    format_timestamp,
    whole_second,
)
from tapeline.operators.retention import trim_length
from tapeline.operators.series import Series
from tapeline.schemas import TICK_FIELDS


def format_ticks(ticks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Format ``created_at`` as a string, truncated (never rounded) to whole seconds."""
    return ticks.withColumn(
        "created_at", format_timestamp(to_local_time(whole_second("created_at"), zone))
    )


def to_hot_entries(
    formatted_ticks: DataFrame, processed_at: Column, seq: str = "msg_offset"
) -> DataFrame:
    """Add the series key, processing time and entry id. ``seq`` names the arrival order column."""
    return (
        formatted_ticks.withColumnRenamed(seq, "seq")
        .withColumns({"series_key": series_key(), "processed_at": processed_at})
        .withColumn("entry_id", entry_id())
    )


def entries_from_archive(
    archive: DataFrame,
    now: datetime,
    max_age: timedelta = MAX_ENTRY_AGE,
    max_length: int = MAX_SERIES_LENGTH,
) -> DataFrame:
    """Rebuild each ticker's series from its recent, complete ticks, ordered by archive id."""
    recent_ticks = (
        archive.select("id", *TICK_FIELDS)
        .filter("ticker IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL")
        .filter(col("created_at") >= moment(now - max_age))
    )
    retained = trim_length(recent_ticks.withColumn("seq", col("id")), max_length).drop(
        "seq"
    )
    numbered = (
        Series.by_offset(retained, ["ticker"], "id").numbered("seq", start=0).drop("id")
    )
    formatted_ticks = numbered.withColumn("created_at", format_timestamp("created_at"))
    return to_hot_entries(formatted_ticks, moment(now), seq="seq")

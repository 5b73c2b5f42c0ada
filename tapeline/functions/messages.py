"""Column expressions that build keys, ids and subscriber messages from hot store entries."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, struct, to_json

from tapeline.defaults import SERIES_PREFIX
from tapeline.functions.times import epoch_millis, format_iso_timestamp


def series_key() -> Column:
    return concat(lit(SERIES_PREFIX), "ticker")


def entry_id() -> Column:
    """Build the display id ``<processed_at epoch millis>-<seq>``. Not sortable as a string."""
    return concat_ws("-", epoch_millis("processed_at"), "seq")


def entry_fields() -> Column:
    """Build an entry's subscriber payload as a struct of four string fields."""
    return struct(
        expr("CAST(price AS STRING) AS price"),
        expr("CAST(volume AS STRING) AS volume"),
        "created_at",
        format_iso_timestamp("processed_at").alias("processed_at"),
    )


def live_message(sent_at: Column) -> Column:
    """Serialize a new entry as the JSON message ``{id, data, timestamp}``."""
    return to_json(
        struct(
            col("entry_id").alias("id"),
            entry_fields().alias("data"),
            format_iso_timestamp(sent_at).alias("timestamp"),
        )
    )


def historical_message(items: str) -> Column:
    """Wrap comma-separated JSON entries in a historical message. Null input gives an empty list."""
    return concat_ws("", lit('{"type":"historical","data":['), expr(items), lit("]}"))


def feed_line() -> Column:
    """Format an entry as one line of display text."""
    return expr(
        "concat('Price: $', price, ' | Volume: ', volume, ' | Time: ', created_at)"
    )

"""Readers for a recorded snapshot of the feed, stored as one Parquet file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from tapeline import schemas
from tapeline.operators.bars import clean_trades
from tapeline.sources.tables import ParquetSource

TABLE_SCHEMAS = {
    "symbol_routes": schemas.ROUTE,
    "producer_ticks": schemas.TICK,
    "topic_records": schemas.RECORD,
    "stocks": schemas.ARCHIVE_ROW,
    "hot_entries": schemas.HOT_ENTRY,
    "subscriptions": schemas.SUBSCRIPTION,
    "archive_lookups": schemas.ARCHIVE_LOOKUP,
    "offset_commits": schemas.OFFSET_COMMIT,
    "write_attempts": schemas.WRITE_ATTEMPT,
}


def get_table_source(spark: SparkSession, data_dir: str, table: str) -> ParquetSource:
    return ParquetSource(spark, f"{data_dir}/{table}.parquet", TABLE_SCHEMAS[table])


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return get_table_source(spark, data_dir, table).read()


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded archive, keeping only trades that are valid for analysis."""
    return clean_trades(read(spark, data_dir, "stocks"))

"""Helpers for creating small test DataFrames and collecting their values."""

from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeline import schemas
from tapeline.session import BROADCAST_BYTES, HOT_KEY_ROWS, SPAN_ROWS
from tests.awkward_feed import payload

NOON = datetime(2024, 1, 2, 12)

# Force small inputs through the large-scale code paths: span splitting, salting and
# processing in waves.
LARGE_SCALE_CONF = {
    SPAN_ROWS.key: 5,
    HOT_KEY_ROWS.key: 40,
    BROADCAST_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    columns = columns or tuple(df.columns)
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def make_entry(
    ticker: str, seq: int, stored_at: datetime = NOON, price: float = 1.5
) -> tuple:
    return (
        ticker,
        f"stock:{ticker}",
        seq,
        f"1-{seq}",
        price,
        3,
        "2024-01-01 00:00:00",
        stored_at,
    )


def entries(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of hot entries from ``(ticker, seq[, stored_at[, price]])`` tuples."""
    return create_df(spark, schemas.HOT_ENTRY, (make_entry(*row) for row in rows))


def records(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of topic records from ``(partition_id, msg_offset[, value])`` tuples.

    ``value`` defaults to a valid tick payload.
    """

    def make_record(
        partition: int, offset: int, value: bytes | None = payload()
    ) -> tuple:
        return partition, offset, "stock_data", b'"ABC"', value, NOON

    return create_df(spark, schemas.RECORD, (make_record(*row) for row in rows))

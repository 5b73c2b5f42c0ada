"""Filter documents by a table of keys, broadcasting it when small to avoid shuffling the texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct

from tapeline.session import BROADCAST_BYTES

_BYTES_PER_KEY = 64


def semi_join(docs: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``join_key`` is in ``keys_df``.

    ``keys_df`` should be materialized and have a single column, with one or two numbers per key.
    """
    return _join_on_keys(docs, join_key, keys_df, "left_semi")


def anti_join(docs: DataFrame, join_key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``join_key`` is not in ``keys_df``."""
    return _join_on_keys(docs, join_key, keys_df, "left_anti")


def _join_on_keys(
    docs: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    keys_df = keys_df.toDF("key")
    if keys_df.count() * _BYTES_PER_KEY <= BROADCAST_BYTES.get(docs.sparkSession):
        keys_df = broadcast(keys_df)
    # Nest the document columns in a struct to avoid name collisions with the join key.
    nested_df = docs.select(join_key.alias("key"), struct("*").alias("row"))
    return nested_df.join(keys_df, "key", how).select("row.*")

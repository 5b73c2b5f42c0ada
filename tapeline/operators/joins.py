"""Equi-joins that handle skewed join keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, struct
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tapeline.functions.values import hash_bucket
from tapeline.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    estimate_size_bytes,
    materialize,
)

_BYTES_PER_FIELD = 16
# Salt at most this many of the hottest keys. Any key past the limit has under 1/8192 of the rows.
_MAX_SALTED_KEYS = 8_192


def join_lookup(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table that is usually small, such as one with a row per ticker.

    Uses a plain join if the table fits Spark's auto-broadcast threshold. Otherwise the table is
    materialized and measured, then broadcast if it fits ``spark.tapeline.broadcastBytes``. Larger
    tables fall back to a salted join. ``how`` must be inner, left, left_semi or left_anti.
    """
    if _fits_auto_broadcast_threshold(lookup):
        return facts.join(lookup, list(join_keys), how)
    lookup = materialize(lookup)
    if _measure_size_bytes(lookup) <= BROADCAST_BYTES.get(lookup.sparkSession):
        return facts.join(broadcast(lookup), list(join_keys), how)
    return join_salted(facts, lookup, join_keys, how)


def join_salted(
    facts: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Join a table of any size with about ``fan_out`` rows per key, salting hot keys.

    Each hot key gets a number of salts proportional to its row count, and only rows of ``other``
    with a hot key are replicated. The salt is a hash of the fact row, so it is deterministic
    across task retries.
    """
    if _fits_auto_broadcast_threshold(other):
        return facts.join(other, list(join_keys), how)

    rows_per_salt = HOT_KEY_ROWS.get(facts.sparkSession)
    hot_keys = broadcast(
        facts.groupBy(struct(*join_keys).alias("_busy_key"))
        .agg(
            expr(f"CAST(ceil(count(*) * {fan_out} / {rows_per_salt}) AS INT) AS _salts")
        )
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_busy_key")
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, struct(*join_keys) == col("_busy_key"), "left")

    hashable_columns = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    salted = add_salt_counts(facts).select(
        *facts.columns,
        hash_bucket(expr("coalesce(_salts, 1)"), *hashable_columns).alias("_salt"),
    )
    replicated = add_salt_counts(other).select(
        *other.columns, expr("explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt")
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _fits_auto_broadcast_threshold(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _measure_size_bytes(df: DataFrame) -> int:
    size_exprs = [str(_BYTES_PER_FIELD * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"nvl(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"nvl(octet_length(to_json(`{field.name}`)), 0) * {_BYTES_PER_FIELD}"
            )
    return df.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()[0]

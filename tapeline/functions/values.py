"""Validation and conversion expressions for numeric, binary and JSON values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    pmod,
    regexp_extract,
    schema_of_variant,
    when,
    xxhash64,
)


def is_finite(number: str) -> Column:
    """Check that a number is neither infinite nor NaN, returning null for null input.

    The upper bound also excludes NaN because Spark orders it above infinity.
    """
    return expr(f"{number} > double('-inf') AND {number} < double('inf')")


def is_valid_price(price: str = "price") -> Column:
    """Check that a price is finite and positive. Both predicates are pushed down to Parquet."""
    return expr(f"{price} > 0 AND {price} < double('inf')")


def decode_utf8(binary: str) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return expr(f"try_validate_utf8(CAST({binary} AS STRING))")


def json_string(text: str) -> Column:
    """Encode text as a JSON string, including the surrounding quotes."""
    return expr(f"to_json(CAST({text} AS VARIANT))")


def json_type(variant: Column) -> Column:
    """Return the JSON type name of a VARIANT value."""
    sql_type = lower(regexp_extract(schema_of_variant(variant), "^[A-Z]+", 0))
    is_number = sql_type.isin("decimal", "bigint", "double")
    return (
        when(is_number, "number").when(sql_type == "void", "null").otherwise(sql_type)
    )


def hash_bucket(num_buckets: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")

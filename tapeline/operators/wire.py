"""Encoding, decoding and validation for the wire format: ticks as keyed JSON records.

All transformations are row-wise and support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    sha1,
    split,
    struct,
    to_json,
    try_parse_json,
    when,
)

from tapeline.functions.times import MAX_EPOCH_SECONDS, from_epoch, is_valid_event_time
from tapeline.functions.values import is_finite, json_string, decode_utf8
from tapeline.schemas import TICK_FIELDS
from tapeline.session import repartition_small_input

# Which decoded records each store accepts. The archive also keeps ticks with explicit nulls.
HOT_ACCEPT_CONDITION = "reject_reason IS NULL"
ARCHIVE_ACCEPT_CONDITION = "reject_reason IS NULL OR reject_reason = 'null_field'"

# Maps each field to its Spark type and a regex matching the variant types it accepts.
_FIELD_TYPES = {
    "ticker": ("STRING", "^STRING"),
    "price": ("DOUBLE", "^(DECIMAL|BIGINT|DOUBLE)"),
    "volume": ("INT", "^BIGINT"),
    "created_at": ("DOUBLE", "^(DECIMAL|BIGINT|DOUBLE)"),
}

# Fast path for the layout that producers write: the four keys in order, a ticker without escapes,
# and numbers too short to overflow. It is strict JSON by construction and can be split on quotes,
# which is about twice as fast as parsing. All other payloads fall back to the JSON parser.
_FAST_PATH_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,20})?(?:E-?\d{1,2})?"
FAST_PATH_PAYLOAD_PATTERN = (
    r'^\{"ticker": ?"[^"\\\x00-\x1f]*+"'
    rf', ?"price": ?{_FAST_PATH_NUMBER_PATTERN}'
    r', ?"volume": ?-?(?:0|[1-9]\d{0,8})'
    rf', ?"created_at": ?{_FAST_PATH_NUMBER_PATTERN}\}}\z'
)
_FAST_PATH_FIELD_EXPRS = {
    "ticker": "_pieces[3]",
    "price": "CAST(btrim(_pieces[6], ':, ') AS DOUBLE)",
    "volume": "CAST(btrim(_pieces[8], ':, ') AS INT)",
    "created_at": "CAST(btrim(_pieces[10], ':} ') AS DOUBLE)",
}


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value``. Both are JSON-encoded, so the key includes its quotes."""
    payload = to_json(struct(*TICK_FIELDS), {"ignoreNullFields": "false"})
    return ticks.withColumns(
        {
            "msg_key": json_string("ticker").cast("binary"),
            "msg_value": payload.cast("binary"),
        }
    )


def drop_empty(records: DataFrame) -> DataFrame:
    """Drop tombstones and records with a zero-length payload."""
    return records.filter("length(msg_value) > 0")


def drop_malformed(records: DataFrame) -> DataFrame:
    """Drop records that are not exactly one valid UTF-8 JSON value. Duplicate keys are allowed."""
    # The parser stops after the first value. To detect trailing content, wrap the payload in an
    # array followed by a sentinel: its own digest, which it cannot contain. The sentinel is the
    # second and last element only if nothing follows the payload's first value.
    sentinel = sha1("msg_value")
    wrapped_json = concat(
        lit("["), decode_utf8("msg_value"), lit(',"'), sentinel, lit('"]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    trailing_elements = F.slice(
        from_json(wrapped_json, "ARRAY<STRING>", strict_options), 2, 2
    )
    return records.filter(trailing_elements == array(sentinel))


def decode_ticks(records: DataFrame) -> DataFrame:
    """Add the four tick fields and a ``reject_reason`` to every record.

    A field is null if it is missing, null or of the wrong JSON type; one invalid field does not
    affect the others. The reason is the first of these that applies, or null for a valid tick:

    ``empty``          the payload is null or zero-length
    ``bad_encoding``   it is not UTF-8
    ``bad_json``       it is not strict JSON
    ``not_object``     it is valid JSON but not an object
    ``missing_field``  one of the four keys is missing
    ``bad_type``       a non-null field has the wrong type
    ``bad_time``       the event time is null or outside the years 1970 to 9999
    ``null_field``     ticker, price or volume is null
    """
    parsed = (
        repartition_small_input(records)
        .withColumn("_text", decode_utf8("msg_value"))
        .withColumn(
            "_pieces",
            when(col("_text").rlike(FAST_PATH_PAYLOAD_PATTERN), split("_text", '"')),
        )
        .withColumn(
            "_payload", expr("IF(_pieces IS NULL, try_parse_json(_text), NULL)")
        )
        .selectExpr(
            "*",
            *(f"variant_get(_payload, '$.{name}') AS _{name}" for name in TICK_FIELDS),
        )
        .withColumns({name: _extract_field(name) for name in TICK_FIELDS})
    )
    # The generator blocks predicate pushdown. Without it, each filter on a decoded column would
    # be rewritten into a copy of the whole parsing expression.
    decoded = struct(*TICK_FIELDS, _reject_reason().alias("reject_reason"))
    return parsed.select(*records.columns, inline(array(decoded)))


def _extract_field(name: str) -> Column:
    spark_type, type_pattern = _FIELD_TYPES[name]
    cast_expr = f"try_cast(_{name} AS {spark_type})"
    is_valid = expr(f"schema_of_variant(_{name}) RLIKE '{type_pattern}'")
    if spark_type == "DOUBLE":
        is_valid &= is_finite(cast_expr)
    is_fast_path = expr("_pieces IS NOT NULL")
    return when(is_fast_path, expr(_FAST_PATH_FIELD_EXPRS[name])).when(
        is_valid, expr(cast_expr)
    )


def _reject_reason() -> Column:
    has_missing_field = " OR ".join(f"_{name} IS NULL" for name in TICK_FIELDS)
    has_type_mismatch = " OR ".join(
        f"{name} IS NULL AND NOT is_variant_null(_{name})" for name in TICK_FIELDS
    )
    return expr(f"""CASE
            WHEN msg_value IS NULL OR length(msg_value) = 0 THEN 'empty'
            WHEN _text IS NULL THEN 'bad_encoding'
            WHEN _pieces IS NULL AND _payload IS NULL THEN 'bad_json'
            WHEN _pieces IS NULL AND ({has_missing_field}) THEN
                IF(schema_of_variant(_payload) LIKE 'OBJECT%', 'missing_field', 'not_object')
            WHEN {has_type_mismatch} THEN 'bad_type'
            WHEN created_at IS NULL OR created_at < 0 OR created_at >= {MAX_EPOCH_SECONDS} THEN 'bad_time'
            WHEN ticker IS NULL OR price IS NULL OR volume IS NULL THEN 'null_field'
        END""")


def classify_records(records: DataFrame) -> DataFrame:
    """Decode records and add ``archive_ok`` and ``hot_ok`` to flag which stores accept each one."""
    return decode_ticks(records).selectExpr(
        "*",
        f"{ARCHIVE_ACCEPT_CONDITION} AS archive_ok",
        f"{HOT_ACCEPT_CONDITION} AS hot_ok",
    )


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid records to save space; only rejects need them."""
    return decoded.withColumns(
        {
            name: expr(f"IF({HOT_ACCEPT_CONDITION}, NULL, {name})")
            for name in ("msg_key", "msg_value")
        }
    )


def decode_valid_ticks(records: DataFrame) -> DataFrame:
    """Decode records and keep only complete, valid ticks."""
    return decode_ticks(records).filter(HOT_ACCEPT_CONDITION).drop("reject_reason")


def repair_ticks(rejected: DataFrame) -> DataFrame:
    """Repair quoted numbers and millisecond timestamps in decoded records that were rejected.

    ``created_at`` is converted to a timestamp. ``repaired_fields`` lists the changed fields, or is
    null if the record is still invalid for another reason.
    """
    is_epoch_millis = expr(f"created_at >= {MAX_EPOCH_SECONDS}")
    repaired_fields = concat_ws(
        ",",
        expr("IF(price IS NULL, 'price', NULL)"),
        expr("IF(volume IS NULL, 'volume', NULL)"),
        when(is_epoch_millis, "created_at"),
    )
    repaired = rejected.withColumn(
        "_payload", try_parse_json(decode_utf8("msg_value"))
    ).withColumns(
        {
            "price": coalesce(
                "price", _parse_quoted_number("price", r"^-?[0-9]+(\.[0-9]+)?\z")
            ),
            "volume": coalesce(
                "volume", _parse_quoted_number("volume", r"^-?[0-9]+\z")
            ),
            "created_at": when(
                is_epoch_millis, from_epoch("created_at", unit_micros=1_000)
            ).when(is_valid_event_time("created_at"), from_epoch("created_at")),
            "repaired_fields": repaired_fields,
        }
    )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in TICK_FIELDS))
    return repaired.drop("_payload").withColumn(
        "repaired_fields",
        when(is_complete & is_finite("price"), col("repaired_fields")),
    )


def _parse_quoted_number(name: str, pattern: str) -> Column:
    field_expr = f"variant_get(_payload, '$.{name}')"
    text = expr(
        f"IF(schema_of_variant({field_expr}) = 'STRING', CAST({field_expr} AS STRING), NULL)"
    )
    return when(text.rlike(pattern), text.try_cast(_FIELD_TYPES[name][0]))

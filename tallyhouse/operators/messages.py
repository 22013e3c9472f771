"""Decoding, validation, repair and joins for broker records with JSON values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions.json_fields import (
    as_declared_type,
    as_number,
    declared_fields,
    with_tokens,
)
from tallyhouse.functions.text import utf8_text
from tallyhouse.functions.times import epoch_seconds, microseconds, seconds, to_instant

RECORD_ID = ["topic", "partition_no", "offset_no"]
RECORD_METADATA_COLUMNS = [*RECORD_ID, "logged_at"]
RECORD_COLUMNS = [*RECORD_METADATA_COLUMNS, "msg_key", "msg_value"]
# Sort columns that define the event order of records within a topic.
LOG_ORDER = ["logged_at", "partition_no", "offset_no"]

# Maps each action column to its JSON field name and data type. Amounts are in cents.
ACTION_FIELDS = {
    "action_id": ("id", "string"),
    "user_name": ("name", "string"),
    "action_type": ("action", "string"),
    "amount": ("amount", "bigint"),
    "acted_at": ("ts", "timestamp_ntz"),
    "device": ("device", "string"),
}

_REQUIRED_FIELDS = ["id", "name", "action", "ts"]
_DECODE_ERROR_SQL = """
    CASE WHEN tokens IS NOT NULL THEN NULL
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN NOT is_valid_utf8(string(msg_value)) THEN 'not_utf8'
        ELSE 'not_object' END
"""


def filter_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Filter records to the given topics."""
    return records.filter(F.col("topic").isin(*topics))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop duplicate records."""
    # distinct() runs as a hash aggregate and needs no sort, but it does not support map columns.
    has_maps = any("map<" in data_type for _, data_type in records.dtypes)
    return records.dropDuplicates(RECORD_ID) if has_maps else records.distinct()


def decode_values(records: DataFrame, schema: str) -> DataFrame:
    """Decode record values into the fields declared in `schema` and add a rejection ``reason``.

    The reason is null for a UTF-8 JSON object, and otherwise null_value, not_utf8 or not_object.
    A field with a type mismatch becomes null without affecting the others.
    """
    value_schema = StructType.fromDDL(schema)
    if conflicts := {name.lower() for name in value_schema.names} & {
        *RECORD_COLUMNS,
        "reason",
    }:
        raise ValueError(f"value fields cannot be named {', '.join(sorted(conflicts))}")
    return with_tokens(
        records, utf8_text(F.col("msg_value")), value_schema.names
    ).select(
        *RECORD_COLUMNS,
        F.expr(f"{_DECODE_ERROR_SQL} AS reason"),
        *declared_fields(value_schema),
    )


def decode_actions(
    records: DataFrame, columns: Iterable[str] = ACTION_FIELDS
) -> DataFrame:
    """Decode action records into the given `columns` (all by default) and add log_day."""
    fields = {column: ACTION_FIELDS[column] for column in columns}
    return (
        decode_values(records, ", ".join(map(" ".join, fields.values())))
        .withColumnsRenamed({name: column for column, (name, _) in fields.items()})
        .withColumn("log_day", F.col("logged_at").cast("date"))
    )


def validate_actions(records: DataFrame) -> DataFrame:
    """Validate action records, adding the first ``reason`` that applies, or null if none does.

    Extends the reasons of `decode_values` with missing_field (id, name, action or ts is absent or
    null) and bad_number (ts or amount is not a 64-bit JSON integer).
    """
    return _with_action_tokens(records).select(
        *RECORD_COLUMNS, _rejection_reason().alias("reason")
    )


def _with_action_tokens(records: DataFrame) -> DataFrame:
    return with_tokens(
        records, utf8_text(F.col("msg_value")), [*_REQUIRED_FIELDS, "amount"]
    )


def _rejection_reason() -> Column:
    is_missing = F.expr(
        " OR ".join(f"tokens.{name} IS NULL" for name in _REQUIRED_FIELDS)
    )
    numeric_cols = ["tokens.ts", "tokens.amount"]
    is_invalid = F.greatest(
        *[F.isnotnull(col) & F.isnull(as_number(col)) for col in numeric_cols]
    )
    return F.coalesce(
        F.expr(_DECODE_ERROR_SQL),
        F.when(is_missing, "missing_field").when(is_invalid, "bad_number"),
    )


def repair_actions(records: DataFrame) -> DataFrame:
    """Repair and decode invalid action records, reporting any remaining error in ``reason``.

    Quoted integers in ts and amount are unquoted, and a missing ts defaults to logged_at.
    """

    def unquote_integer(token: str) -> Column:
        return F.regexp_replace(token, r"\A~(-?[0-9]+)\z", "$1")

    default_ts = F.unix_millis(to_instant(F.col("logged_at"))).cast("string")
    tokens = F.col("tokens").withField("amount", unquote_integer("tokens.amount"))
    tokens = tokens.withField(
        "ts", F.coalesce(unquote_integer("tokens.ts"), default_ts)
    )
    fields = (
        as_declared_type(f"tokens.{name}", DataType.fromDDL(data_type)).alias(column)
        for column, (name, data_type) in ACTION_FIELDS.items()
        if name in (*_REQUIRED_FIELDS, "amount")
    )
    return (
        _with_action_tokens(records)
        .withColumn("tokens", tokens)
        .select(*RECORD_COLUMNS, _rejection_reason().alias("reason"), *fields)
        .withColumn("log_day", F.col("logged_at").cast("date"))
    )


def clear_valid_raw_bytes(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and value of valid records to reduce their size."""
    is_rejected = F.col("reason").isNotNull()
    return decoded.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in ("msg_key", "msg_value")}
    )


def get_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the valid records without their raw bytes."""
    return decoded.filter(F.col("reason").isNull()).drop(
        "reason", "msg_key", "msg_value"
    )


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the rejected records in raw form, with the rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason")


def join_acknowledgements(
    orders: DataFrame, acks: DataFrame, wait_seconds: int
) -> DataFrame:
    """Left join each order to the acks for its action_id logged within `wait_seconds` after it.

    An unmatched order yields one row with null ack columns. The join key is the id plus a time
    bucket of `wait_seconds`, with each ack replicated to two buckets. This spreads a frequently
    reused id across buckets and avoids a Cartesian product of all its orders and acks.
    """
    time_bucket = epoch_seconds("logged_at", wait_seconds)
    left = orders.select(
        F.col("partition_no").alias("order_partition"),
        F.col("offset_no").alias("order_offset"),
        "action_id",
        F.col("logged_at").alias("ordered_at"),
        time_bucket.alias("order_slot"),
    )
    right = acks.select(
        F.col("partition_no").alias("ack_partition"),
        F.col("offset_no").alias("ack_offset"),
        "status",
        F.col("action_id").alias("acked_id"),
        F.col("logged_at").alias("acked_at"),
        F.explode(F.array(time_bucket, time_bucket - wait_seconds)).alias("ack_slot"),
    )
    ack_latency = F.col("acked_at") - F.col("ordered_at")
    join_conditions = [
        F.col("action_id") == F.col("acked_id"),
        F.col("order_slot") == F.col("ack_slot"),
        ack_latency.between(seconds(0), seconds(wait_seconds)),
    ]
    return (
        left.join(right, join_conditions, "left")
        .withColumn("wait_ms", F.floor(microseconds(ack_latency) / 1000))
        .drop("order_slot", "acked_id", "acked_at", "ack_slot")
    )

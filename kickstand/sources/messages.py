"""Batch and streaming decoders for the status and task topics. Malformed messages never raise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, least, timestamp_seconds, when

from kickstand.functions.clock import parse_iso_timestamp
from kickstand.functions.json_values import (
    as_int,
    as_text,
    as_long,
    field,
    extract_fields,
    is_truthy,
)
from kickstand.operators.frames import (
    evaluate_once,
    ensure_parallelism,
    with_parsed_json,
)
from kickstand.schemas import (
    COUNT_COLUMNS,
    FLAG_COLUMNS,
    REPORT_COLUMNS,
    STATUS_TOPIC,
    TASK_TOPIC,
)

# The last second of the year 9999.
_MAX_EPOCH_SECONDS = 253_402_300_799


def decode_status(messages: DataFrame) -> DataFrame:
    """Decode status messages, adding `outcome` and the report columns (null unless 'ok').

    A missing count defaults to zero, but a null or string count marks the message as 'bad'. The
    event time comes from the station's clock, so a redelivered message decodes to the same key.
    """
    # Extracting the fields first also keeps the generated code small enough for the JVM to compile.
    raw_fields = extract_fields(
        "value", ["station_id", "last_reported", *COUNT_COLUMNS, *FLAG_COLUMNS]
    )
    flattened = evaluate_once(
        _parse_topic_messages(messages, STATUS_TOPIC), value=raw_fields
    ).select("*", "value.*")
    decoded = evaluate_once(
        flattened,
        station_id=as_text(col("station_id")),
        last_reported=as_long(col("last_reported")),
        **{
            name: when(isnull(name), 0).otherwise(as_int(col(name)))
            for name in COUNT_COLUMNS
        },
        **{name: is_truthy(col(name)) for name in FLAG_COLUMNS},
    )
    has_required_fields = least(*map(isnotnull, ["station_id", *COUNT_COLUMNS]))
    is_valid = has_required_fields & col("last_reported").between(0, _MAX_EPOCH_SECONDS)
    report_exprs = {name: col(name) for name in REPORT_COLUMNS}
    report_exprs["observed_at"] = timestamp_seconds("last_reported")
    return decoded.withColumn("outcome", _decode_outcome(is_valid)).select(
        *messages.columns,
        "outcome",
        *[
            when(col("outcome") == "ok", expr).alias(name)
            for name, expr in report_exprs.items()
        ],
    )


def decode_task_events(messages: DataFrame) -> DataFrame:
    """Decode task messages, adding `outcome` and envelope fields. 'ok' requires an `outbox_id`."""
    decoded = evaluate_once(
        _parse_topic_messages(messages, TASK_TOPIC),
        outbox_id=as_long(field("value", "outbox_id")),
        event_type=as_text(field("value", "event_type")),
        aggregate_id=as_long(field("value", "aggregate_id")),
        station_id=as_text(field("value", "payload.station_id")),
        action=as_text(field("value", "payload.action")),
        bike_count=as_int(field("value", "payload.bike_count")),
        created_at=as_text(field("value", "created_at")),
    )
    outcome = _decode_outcome(isnotnull("outbox_id"))
    created_at = parse_iso_timestamp(col("created_at"))
    return decoded.withColumns({"outcome": outcome, "created_at": created_at}).drop(
        "value"
    )


def _parse_topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    topic_messages = ensure_parallelism(messages.filter(col("topic") == topic))
    return with_parsed_json(topic_messages, "msg_value", "value")


def _decode_outcome(is_valid: Column) -> Column:
    return when(isnull("msg_value"), "tombstone").when(is_valid, "ok").otherwise("bad")

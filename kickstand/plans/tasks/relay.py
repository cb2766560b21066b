"""Outbox relay with at-least-once delivery: send events, then mark them as published.

An interruption between the two steps causes redelivery, never data loss. The message key is the
outbox id, which consumers use to deduplicate.
"""

import logging
import time
from collections.abc import Iterator
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    map_from_arrays,
    struct,
    to_json,
    try_element_at,
)

from kickstand.functions.clock import format_iso_timestamp
from kickstand.operators.batches import iter_batches
from kickstand.operators.frames import with_parsed_json
from kickstand.schemas import TASK_CREATED, TASK_TOPIC
from kickstand.storage.staging import retry_on_conflict
from kickstand.storage.table import TableSpec
from kickstand.storage.topics import MessageSink
from kickstand.storage.warehouse import OUTBOX, PENDING, Warehouse

log = logging.getLogger(__name__)

# Maps event types to topics. Events of other types stay pending until a mapping is added.
TOPICS = {TASK_CREATED: TASK_TOPIC}

OUTBOX_ORDER = ("created_at", "id")
DEFAULT_BATCH_SIZE = 1_000_000

# Acknowledgements from the sink that have not yet been applied to the outbox.
ACKNOWLEDGEMENTS_LAYOUT = TableSpec(
    "outbox_acknowledgements", "msg_key string, logged_at timestamp", ("msg_key",)
)


class Backoff(NamedTuple):
    """Exponential backoff settings in seconds: initial delay, maximum delay and timeout."""

    first: float = 1.0
    longest: float = 60.0
    timeout: float = 3600.0


class RelayTimeout(TimeoutError):
    """Raised when the sink acknowledges nothing within the timeout. The events stay pending."""


class RelayReport(NamedTuple):
    """Counts of published events, retried deliveries and events without a topic in a run."""

    published: int
    retried: int
    unroutable: int


def event_topic() -> Column:
    """Return the destination topic for an outbox row, or null if its event type has none."""
    topic_map = map_from_arrays(lit(list(TOPICS)), lit(list(TOPICS.values())))
    return try_element_at(topic_map, "event_type")


def message_key() -> Column:
    """Return the message key for an outbox row: its id cast to a string."""
    return col("id").cast("string").alias("msg_key")


def to_messages(events: DataFrame) -> DataFrame:
    """Add message columns to outbox rows. The payload is nested as JSON, or null if malformed."""
    envelope = struct(
        col("id").alias("outbox_id"),
        "event_type",
        "aggregate_type",
        "aggregate_id",
        col("parsed").alias("payload"),
        format_iso_timestamp("created_at").alias("created_at"),
    )
    return with_parsed_json(events, "payload", "parsed").select(
        *events.columns,
        event_topic().alias("topic"),
        message_key(),
        to_json(envelope, {"ignoreNullFields": "false"}).alias("msg_value"),
        current_timestamp().alias("logged_at"),
    )


def relay(
    warehouse: Warehouse,
    sink: MessageSink,
    batch_size: int = DEFAULT_BATCH_SIZE,
    backoff: Backoff = Backoff(),
) -> RelayReport:
    """Publish pending events, oldest first, until no routable events remain.

    Each pass covers the whole queue before any event is retried, so unroutable and failing events
    cause no head-of-line blocking. Each batch appends its acknowledgements, and the outbox is
    rewritten once per pass.
    """
    outbox = warehouse.table(OUTBOX)
    is_routable = event_topic().isNotNull()
    published_count = _mark_acknowledged(warehouse)
    retry_count = 0
    delay = backoff.first
    last_success = time.monotonic()
    while pending_count := (
        pending := outbox.read([PENDING]).filter(is_routable)
    ).count():
        for batch in iter_batches(pending, pending_count, OUTBOX_ORDER, batch_size):
            _publish_batch(warehouse, sink, batch)
        marked_count = _mark_acknowledged(warehouse)
        published_count = published_count + marked_count
        retry_count = retry_count + pending_count - marked_count
        if marked_count == pending_count:
            break
        if marked_count:
            delay = backoff.first
            last_success = time.monotonic()
        elif time.monotonic() - last_success >= backoff.timeout:
            raise RelayTimeout(
                f"{pending_count} events were refused for {backoff.timeout:g} seconds"
            )
        time.sleep(delay)
        delay = min(2 * delay, backoff.longest)

    report = RelayReport(
        published_count,
        retry_count,
        outbox.read([PENDING]).filter(~is_routable).count(),
    )
    log.log(
        logging.WARNING if report.unroutable else logging.INFO, "relayed: %s", report
    )
    return report


def relay_continuously(
    warehouse: Warehouse,
    sink: MessageSink,
    pause: float,
    batch_size: int = DEFAULT_BATCH_SIZE,
    backoff: Backoff = Backoff(),
) -> Iterator[RelayReport]:
    """Run `relay` in a loop, yielding each report and sleeping `pause` seconds between runs."""
    while True:
        yield retry_on_conflict(lambda: relay(warehouse, sink, batch_size, backoff))
        time.sleep(pause)


def _publish_batch(warehouse: Warehouse, sink: MessageSink, events: DataFrame) -> None:
    try:
        acks = sink.publish(to_messages(events), OUTBOX_ORDER)
    except (OSError, Py4JJavaError) as error:
        log.warning("a batch was not delivered and stays pending: %s", error)
    else:
        timestamped_acks = acks.withColumn("logged_at", current_timestamp())
        warehouse.table(ACKNOWLEDGEMENTS_LAYOUT).write(timestamped_acks)


def _mark_acknowledged(warehouse: Warehouse) -> int:
    ack_table = warehouse.table(ACKNOWLEDGEMENTS_LAYOUT)
    acks = ack_table.read()
    if not acks.inputFiles():
        return 0
    marked_count = mark_published(warehouse, acks)
    ack_table.publish(None, replacing=acks)
    return marked_count


def mark_published(warehouse: Warehouse, acks: DataFrame) -> int:
    """Set `published_at` on pending rows to the earliest `logged_at` for their `msg_key`.

    Returns the number of rows updated.
    """
    outbox = warehouse.table(OUTBOX)
    pending = outbox.read([PENDING])
    first_acks = acks.groupBy("msg_key").agg(F.min("logged_at").alias("published_at"))
    keyed = pending.drop("published_at").select("*", message_key())
    staged = outbox.stage(keyed.join(first_acks, "msg_key", "left"))
    marked_count = outbox.read_staged(staged).dropna(subset="published_at").count()
    if marked_count:
        outbox.publish(staged, pending)
        outbox.merge_small_files(outbox.partitions())
    return marked_count


def get_delivered_events(messages: DataFrame) -> DataFrame:
    """Return the messages that confirm delivery of an outbox event to its topic."""
    event_messages = messages.filter(col("topic").isin(*TOPICS.values()))
    return event_messages.dropna(subset=["msg_key", "msg_value"])


def recover_published_status(warehouse: Warehouse, messages: DataFrame) -> int:
    """Mark delivered events as published after an interrupted relay, to avoid redelivery."""
    marked_count = mark_published(warehouse, get_delivered_events(messages))
    log.info("marked %d outbox rows that had already reached their topic", marked_count)
    return marked_count

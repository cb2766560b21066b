"""Task and outbox jobs and reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    unix_micros,
)

from kickstand.operators.frames import max_or_default
from kickstand.plans.status.availability import find_dockout_episodes
from kickstand.plans.tasks import intake, outcomes, relay, reports
from kickstand.sources.tables import Tables
from kickstand.storage.topics import ParquetTopic
from kickstand.storage.warehouse import OUTBOX, TASKS

_ENVELOPE_SCHEMA = """
    outbox_id bigint, event_type string, aggregate_type string, aggregate_id bigint,
    created_at string"""


def task_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all requests and return the tasks table with each task's count of new outbox events.

    The first valid request for an idempotency key creates the task. Retries are no-ops, even if
    their body differs, and invalid requests are quarantined.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.trial_warehouse(TASKS, OUTBOX)
    max_event_id = warehouse.table(OUTBOX).greatest("id")
    intake.ingest_requests(warehouse, tables.task_requests)
    new_events = warehouse.read(OUTBOX).filter(col("id") > max_event_id)
    event_counts = new_events.groupBy(col("aggregate_id").alias("id")).agg(
        count("*").alias("new_events")
    )
    return (
        warehouse.read(TASKS)
        .drop("created_here", "completed_at")
        .join(event_counts, "id", "left")
        .fillna({"new_events": 0})
    )


def task_request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each request: created, replayed with the original task, or rejected.

    `body_differs` flags clients that reuse an idempotency key for a different task.
    """
    tables = Tables(spark, data_dir)
    return intake.build_responses(tables.task_requests, tables.tasks)


def outbox_relay(
    spark: SparkSession, data_dir: str, batch_size: int = relay.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Relay all pending outbox events and return the messages read back from the topic.

    An event is marked as published only after its delivery is acknowledged. Events without a topic
    stay pending.
    """
    warehouse = Tables(spark, data_dir).trial_warehouse(OUTBOX)
    topic = ParquetTopic(spark, warehouse.path("messages"))
    relay.relay(warehouse, topic, batch_size)
    return (
        topic.read()
        .withColumn("sent", from_json("msg_value", _ENVELOPE_SCHEMA))
        .select(
            "sent.outbox_id",
            "topic",
            "msg_key",
            "sent.event_type",
            "sent.aggregate_type",
            "sent.aggregate_id",
            col("sent.created_at").alias("created_at_text"),
            "msg_value",
        )
    )


def outbox_mark_acknowledged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark pending events that already reached the topic as published and return the outbox.

    Run this after a relay is interrupted between sending and marking, to avoid redelivery.
    """
    tables = Tables(spark, data_dir)
    warehouse = tables.trial_warehouse(OUTBOX)
    relay.recover_published_status(warehouse, tables.messages)
    was_pending = tables.outbox.filter(isnull("published_at")).select(
        "id", lit(True).alias("was_pending")
    )
    newly_marked = isnotnull("was_pending") & isnotnull("published_at")
    return (
        warehouse.read(OUTBOX)
        .join(was_pending, "id", "left")
        .select(
            "id",
            "event_type",
            "created_at",
            "published_at",
            newly_marked.alias("newly_marked"),
        )
    )


def outbox_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 oldest pending outbox events with their destination topics."""
    return reports.get_oldest_pending(Tables(spark, data_dir).outbox)


def outbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize backlog and publish latency per event type, flagging types without a topic."""
    return reports.summarize_backlog(Tables(spark, data_dir).outbox)


def outbox_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost, unmarked and duplicated outbox events, and orphan messages with no event.

    Delivery is at-least-once, so 'duplicate' is harmless, whereas 'lost' must never occur.
    """
    tables = Tables(spark, data_dir)
    return reports.find_delivery_discrepancies(tables.outbox, tables.messages)


def task_outcome_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station availability changes in the hour after each completed task was created.

    `bikes_moved` is positive when the bike count changed in the direction the task intended.
    """
    tables = Tables(spark, data_dir)
    return outcomes.compute_task_outcomes(tables.tasks, tables.snapshots)


def open_task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open tasks per region and action, as of the latest task's creation time."""
    tables = Tables(spark, data_dir)
    now = max_or_default(tables.tasks, unix_micros("created_at"))
    return outcomes.summarize_open_tasks(tables.tasks, tables.stations, now)


def dockout_task_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's dock-outs by whether a task was created before, during, or not at all.

    Outcomes of completed tasks cannot reveal tasks that were never created. This report identifies
    the stations that planning misses.
    """
    tables = Tables(spark, data_dir)
    return outcomes.summarize_dockout_responses(
        find_dockout_episodes(tables.snapshots), tables.tasks
    )

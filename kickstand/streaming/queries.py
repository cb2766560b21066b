"""Streaming jobs that process all input in a data directory and write to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kickstand.operators.frames import max_or_default
from kickstand.operators.merge import find_new_rows
from kickstand.operators.skew import lookup_join
from kickstand.parallel import run_concurrently
from kickstand.plans.status.rollup import with_means
from kickstand.plans.tasks.intake import TASK_BODY_COLUMNS, reserve_ids
from kickstand.plans.tasks.relay import relay
from kickstand.sources.messages import decode_task_events
from kickstand.sources.polls import TRACKED_FIELDS
from kickstand.sources.tables import Tables
from kickstand.storage.topics import ParquetTopic
from kickstand.storage.warehouse import OUTBOX, SNAPSHOTS, STATIONS, TASKS, Warehouse
from kickstand.streaming import views
from kickstand.streaming.change_feed import CHANGE_HEADERS_SCHEMA, publish_changes
from kickstand.streaming.current_status import CURRENT_STATUS, maintain_current_status
from kickstand.streaming.feed_health import FEED_HEALTH, monitor_feed_health
from kickstand.streaming.runner import DEFAULT_BATCH_ROWS, Pace
from kickstand.streaming.silence_alerts import SILENCE_ALERTS, monitor_silences
from kickstand.streaming.status_consumer import IncrementalView, ingest_status
from kickstand.streaming.task_events import (
    TASK_EVENTS,
    consume_task_events,
    task_completions,
    build_task_confirmations_view,
)
from kickstand.streaming.task_requests import consume_task_requests


def status_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages published for stations whose status changed between polls.

    Most stations do not change within a poll interval, so this greatly reduces topic volume.
    """
    data = Tables(spark, data_dir)
    messages_df = _publish_changes_to_topic(data, data.trial_warehouse()).read()
    return messages_df.select(
        "feed_id",
        "poll_id",
        col("msg_key").alias("station_id"),
        *TRACKED_FIELDS,
        "msg_value"
    )


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the status topic and return the resulting snapshot table.

    Delivery is at-least-once and messages may be weeks late. Reports are deduplicated, keeping the
    first message; malformed messages are quarantined.
    """
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse(SNAPSHOTS)
    ingest_status(warehouse, data.stream("topic_messages"))
    return warehouse.read(SNAPSHOTS)


def live_status_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polls through the change feed and its topic, and return the inserted snapshots.

    Two streams run sequentially: polls to messages, then messages to the snapshot table.
    """
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse()
    topic, _ = run_concurrently(
        spark,
        lambda: _publish_changes_to_topic(data, warehouse),
        lambda: data.copy_into(warehouse, SNAPSHOTS),
    )
    ingest_status(warehouse, topic.stream())
    return find_new_rows(data.snapshots, warehouse.read(SNAPSHOTS), SNAPSHOTS.key)


def task_event_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the task topic and return its deduplicated events.

    The relay may redeliver an event after a restart. The first delivery is kept.
    """
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse()
    consume_task_events(warehouse, data.stream("topic_messages"))
    return warehouse.read(TASK_EVENTS)


def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the status topic and return the latest status of each station.

    Reports are ordered by event time, so a late report never overwrites a newer one.
    """
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse()
    maintain_current_status(warehouse, data.stream("topic_messages"), data.snapshots)
    return warehouse.read(CURRENT_STATUS)


def stream_snapshot_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly station rollup, backfilled from snapshots and updated from the topic."""
    data = Tables(spark, data_dir)
    return with_means(
        _materialize_view(data, data.trial_warehouse(SNAPSHOTS), views.hourly_rollup())
    )


def stream_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts of status rows attempted, inserted and rejected by the consumer.

    The difference between `attempted` and `inserted` is the number of duplicate reports.
    """
    data = Tables(spark, data_dir)
    return _materialize_view(
        data, data.trial_warehouse(SNAPSHOTS), views.build_ingest_rate_view()
    )


def stream_dockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts, at five-minute intervals, for stations projected to empty within 30 minutes.

    A late report recomputes the windows that contain it, and may raise or retract their alerts.
    """
    data = Tables(spark, data_dir)
    return _materialize_view(data, data.trial_warehouse(), views.dockout_alerts())


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reporting sessions and the gaps between them.

    A gap of over 20 minutes ends a session. A late report can merge two sessions.
    """
    data = Tables(spark, data_dir)
    return views.merge_sessions_with_gaps(
        _materialize_view(
            data, data.trial_warehouse(), views.build_reporting_sessions_view()
        )
    )


def stream_region_dockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of empty and full stations per region and ten-minute window."""
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse(STATIONS)
    return _materialize_view(
        data, warehouse, views.build_region_dockouts_view(warehouse.table(STATIONS))
    )


def stream_task_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the task and status topics and return the time each task was first confirmed.

    A report confirms a task if, within an hour, it shows at least `bike_count` bikes or docks.
    """
    data = Tables(spark, data_dir)
    confirmations_df = _materialize_view(
        data, data.trial_warehouse(), build_task_confirmations_view()
    )
    return confirmations_df.select(
        "outbox_id", "station_id", "action", "created_at", "confirmed_at"
    )


def task_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete every open task confirmed by its station's reports and return the task table.

    A station becomes eligible for a new task only once its previous task is no longer open.
    """
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse(TASKS)
    ingest_status(
        warehouse, data.stream("topic_messages"), [task_completions(warehouse)]
    )
    return warehouse.read(TASKS).drop("created_here")


def task_flow_end_to_end(
    spark: SparkSession, data_dir: str, batch_rows: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Run requests through intake, relay and consumer, and return the events delivered to crews.

    Topic offsets continue from the existing messages. Events are deduplicated, and those for
    tasks created in this run include their `idempotency_key`.
    """
    data = Tables(spark, data_dir)
    trigger_config = Pace(batch_rows=batch_rows)
    warehouse, last_offset = run_concurrently(
        spark,
        lambda: data.trial_warehouse(TASKS, OUTBOX),
        lambda: max_or_default(data.messages, "log_offset"),
    )
    topic = ParquetTopic(spark, warehouse.path("task_messages"), after=last_offset)
    reserve_ids(warehouse, decode_task_events(data.messages))
    consume_task_requests(warehouse, data.stream("task_requests"), trigger_config)
    relay(warehouse, topic, batch_rows)
    consume_task_events(
        warehouse, data.stream("topic_messages").union(topic.stream()), trigger_config
    )

    new_tasks_df = find_new_rows(
        data.tasks, warehouse.read(TASKS).filter("created_here"), ["id"]
    )
    idempotency_keys_df = new_tasks_df.select(
        col("id").alias("aggregate_id"), "idempotency_key"
    )
    return lookup_join(
        warehouse.read(TASK_EVENTS), idempotency_keys_df, ["aggregate_id"], "left"
    ).select(
        "outbox_id",
        "event_type",
        "aggregate_id",
        "idempotency_key",
        *TASK_BODY_COLUMNS,
        "created_at"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return poll and failure counts per feed and five-minute window, aggregated incrementally."""
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse()
    monitor_feed_health(warehouse, data.stream("status_polls"))
    return warehouse.read(FEED_HEALTH)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a station sent nothing for 20 minutes and may be offline."""
    data = Tables(spark, data_dir)
    warehouse = data.trial_warehouse()
    monitor_silences(warehouse, data.stream("topic_messages"))
    return warehouse.read(SILENCE_ALERTS)


def _publish_changes_to_topic(data: Tables, warehouse: Warehouse) -> ParquetTopic:
    topic = ParquetTopic(
        data.spark, warehouse.path("status_messages"), CHANGE_HEADERS_SCHEMA
    )
    publish_changes(warehouse, data.stream("status_polls"), topic)
    return topic


def _materialize_view(
    data: Tables, warehouse: Warehouse, view: IncrementalView
) -> DataFrame:
    ingest_status(warehouse, data.stream("topic_messages"), [view])
    return warehouse.read(view.layout)

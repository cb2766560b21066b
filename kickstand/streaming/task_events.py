"""Consume the task topic and match its events to the status reports that confirm them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from kickstand.functions.clock import floor_div, add_micros, utc_date
from kickstand.operators.merge import find_new_rows
from kickstand.operators.ranking import first_per_key
from kickstand.operators.skew import join_many_to_many
from kickstand.operators.temporal import as_of_join
from kickstand.parallel import run_concurrently
from kickstand.plans.tasks.completion import complete_tasks
from kickstand.plans.tasks.outcomes import TASK_WINDOW
from kickstand.schemas import TASK_TOPIC
from kickstand.scratch import cached, materialize
from kickstand.sources.messages import decode_task_events
from kickstand.storage.table import TableSpec, PartitionSpec, Table
from kickstand.storage.warehouse import Warehouse
from kickstand.streaming.quarantine import quarantine_invalid_messages
from kickstand.streaming.runner import Pace, consume_in_batches
from kickstand.streaming.status_consumer import ViewUpdate, StatusBatch, IncrementalView

log = logging.getLogger(__name__)

_EVENT_SCHEMA = """
    event_type string, aggregate_id bigint,
    station_id string, action string, bike_count int, created_at timestamp"""

TASK_EVENTS = TableSpec(
    "task_events",
    f"outbox_id bigint, first_offset bigint, {_EVENT_SCHEMA}",
    ("outbox_id",),
)
CONFIRMATIONS = TableSpec(
    "task_confirmations",
    f"outbox_id bigint, {_EVENT_SCHEMA}, confirmed_at timestamp",
    ("outbox_id",),
    PartitionSpec(
        "day", lambda: coalesce(utc_date("created_at").cast("string"), lit("unknown"))
    ),
)


def consume_task_events(
    warehouse: Warehouse, messages_df: DataFrame, trigger_config: Pace = Pace()
) -> StreamingQuery:
    """Store each outbox event exactly once, regardless of how often or late it is redelivered."""
    events_table = warehouse.table(TASK_EVENTS)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with cached(decode_task_events(batch_df)) as decoded_df:
            message_count = decoded_df.count()
            inserted_count, rejected_count = run_concurrently(
                warehouse.spark,
                lambda: events_table.write(get_new_events(events_table, decoded_df)),
                lambda: quarantine_invalid_messages(warehouse, TASK_TOPIC, decoded_df),
            )
        events_table.merge_small_files()
        log.info(
            "%d task messages, %d inserted, %d bad",
            message_count,
            inserted_count,
            rejected_count,
        )

    return consume_in_batches(
        messages_df, warehouse, "task_events", process_batch, trigger_config
    )


def get_new_events(table: Table, decoded_df: DataFrame) -> DataFrame:
    """Return the first valid delivery of each event whose `outbox_id` is not yet in `table`."""
    valid_df = decoded_df.filter(col("outcome") == "ok").withColumnRenamed(
        "log_offset", "first_offset"
    )
    deduped_df = first_per_key(
        valid_df.drop("msg_value"), ["outbox_id"], ["first_offset"]
    )
    if not table.exists():
        return deduped_df
    # IDs increase over time, so a range filter lets the scan skip all but the newest files.
    min_id, max_id = valid_df.agg(F.min("outbox_id"), F.max("outbox_id")).first()
    existing_df = table.read().filter(col("outbox_id").between(min_id, max_id))
    return find_new_rows(existing_df, deduped_df, ["outbox_id"])


def build_task_confirmations_view() -> IncrementalView:
    """Build a view that matches each task event to the first report that confirms it.

    New events are matched against stored reports, and new reports against stored events, so
    arrival order does not matter. The consumer's stream must include both topics.
    """

    def compute_update(table: Table, batch: StatusBatch) -> ViewUpdate:
        new_events_df = materialize(
            get_new_events(table, decode_task_events(batch.messages))
            .withColumn("confirmed_at", lit(None).cast("timestamp"))
            .select(*table.schema.names)
        )
        created_at_bounds = explode(
            array(add_micros("observed_at", -TASK_WINDOW), "observed_at")
        )
        timestamps_df = new_events_df.select("created_at").union(
            batch.fresh.select(created_at_bounds)
        )
        existing_df = table.read(table.partitions_of(timestamps_df))
        reports_df = batch.fresh.union(
            batch.known.around(new_events_df, "created_at", after=TASK_WINDOW)
        )
        return ViewUpdate(
            confirm_events(existing_df.union(new_events_df), reports_df), existing_df
        )

    return IncrementalView(CONFIRMATIONS, compute_update, starts_from_stored=False)


def task_completions(warehouse: Warehouse) -> IncrementalView:
    """Wrap `build_task_confirmations_view` to also complete confirmed tasks in the warehouse.

    Tasks are updated before the view is committed, so an interrupted batch completes them on
    replay.
    """
    confirmations_view = build_task_confirmations_view()

    def compute_update(table: Table, batch: StatusBatch) -> ViewUpdate:
        confirmations_df, replaced_df = confirmations_view.revise(table, batch)
        confirmations_df = materialize(confirmations_df)
        complete_tasks(warehouse, confirmations_df)
        return ViewUpdate(confirmations_df, replaced_df)

    return confirmations_view._replace(revise=compute_update)


def confirm_events(events_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Update each event's `confirmed_at` to the earliest report that fulfills it within an hour.

    Events with the same station, action and bike count share one set of qualifying reports, matched
    by a forward as-of join. This avoids a cross product of a busy station's events and reports.
    """
    join_keys = ["station_id", "action", "bike_count"]
    timed_events_df = events_df.withColumn("at", unix_micros("created_at") + 1)
    time_bucket = floor_div("at", TASK_WINDOW)
    requirements_df = timed_events_df.select(
        *join_keys, explode(array(time_bucket, time_bucket + 1)).alias("period")
    ).distinct()
    available_count = when(col("action") == "dropoff", col("num_bikes_available")).when(
        col("action") == "pickup", col("num_docks_available")
    )
    timed_reports_df = reports_df.withColumn(
        "at", unix_micros("observed_at")
    ).withColumn("period", time_bucket)
    candidates_df = join_many_to_many(
        timed_reports_df, requirements_df, ["station_id", "period"]
    )
    qualifying_df = candidates_df.filter(available_count >= col("bike_count"))
    matched_df = as_of_join(
        timed_events_df,
        qualifying_df.select(*join_keys, "at"),
        join_keys,
        TASK_WINDOW,
        forward=True,
    )
    earliest_confirmation = least("confirmed_at", timestamp_micros("match.at"))
    return matched_df.withColumn("confirmed_at", earliest_confirmation).select(
        *events_df.columns
    )

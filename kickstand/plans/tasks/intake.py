"""Idempotent task creation: one task and one outbox event per idempotency key."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct, to_json, when

from kickstand import schemas
from kickstand.operators.merge import find_new_rows
from kickstand.operators.ranking import first_per_key, with_global_row_number
from kickstand.operators.skew import lookup_join
from kickstand.parallel import run_concurrently
from kickstand.storage.table import TableSpec
from kickstand.storage.warehouse import OUTBOX, TASKS, Warehouse

log = logging.getLogger(__name__)

TASK_BODY_COLUMNS = ("station_id", "action", "bike_count")
REQUEST_ORDER = ("received_at", "request_id")

QUARANTINED_REQUESTS_LAYOUT = TableSpec(
    "quarantined_task_requests",
    f"{schemas.TABLE_SCHEMAS['task_requests']}, problem string",
    ("request_id",),
)


class IntakeReport(NamedTuple):
    """Counts of tasks created and invalid requests newly quarantined in a run."""

    created: int
    quarantined: int


def request_validation_error() -> Column:
    """Return the first validation error for a request, or null if it is valid.

    Unknown stations are allowed because station lists lag behind the feeds.
    """
    return (
        when(isnull("idempotency_key"), "missing_key")
        .when(isnull("station_id"), "missing_station")
        .when(
            isnull("action") | ~col("action").isin(*schemas.TASK_ACTIONS), "bad_action"
        )
        .when(isnull("bike_count") | (col("bike_count") <= 0), "bad_bike_count")
    )


def get_first_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest valid request for each idempotency key."""
    valid = requests.filter(request_validation_error().isNull())
    first_requests = first_per_key(valid, ["idempotency_key"], REQUEST_ORDER)
    return first_requests.withColumnRenamed("received_at", "created_at")


def ingest_requests(warehouse: Warehouse, requests: DataFrame) -> IntakeReport:
    """Create tasks from valid requests and quarantine the invalid ones."""
    invalid = (
        requests.withColumn("problem", request_validation_error())
        .dropna(subset="problem")
        .distinct()
    )
    report = IntakeReport(
        *run_concurrently(
            warehouse.spark,
            lambda: create_tasks(warehouse, get_first_valid_requests(requests)),
            lambda: warehouse.table(QUARANTINED_REQUESTS_LAYOUT).insert_absent(invalid),
        )
    )
    log.info("took task requests: %s", report)
    return report


def create_tasks(warehouse: Warehouse, requests: DataFrame) -> int:
    """Insert tasks with a new `idempotency_key`, enqueue their events and return the task count.

    The two tables cannot be updated atomically. Tasks are written first with `created_here` set,
    and events are derived from that stored flag, so the next run completes an interrupted one.
    """
    tasks = warehouse.table(TASKS)
    requests = requests.select("idempotency_key", *TASK_BODY_COLUMNS, "created_at")
    new_tasks = with_global_row_number(
        find_new_rows(tasks.read(), requests, TASKS.key), ["created_at", *TASKS.key]
    )
    max_task_id = max(
        tasks.greatest("id"), warehouse.table(OUTBOX).greatest("aggregate_id")
    )
    defaults = {
        "id": col("position") + max_task_id,
        "status": lit("pending"),
        "created_here": lit(True),
        "completed_at": lit(None).cast("timestamp"),
    }
    created_count = tasks.write(new_tasks.withColumns(defaults))
    enqueue_task_events(warehouse)
    tasks.merge_small_files()
    return created_count


def reserve_ids(warehouse: Warehouse, events: DataFrame) -> None:
    """Advance the id high-water marks to cover decoded `events` from a topic predating the outbox.

    Consumers would drop a new event as a duplicate if the topic already contained its id.
    """
    outbox = warehouse.table(OUTBOX)
    max_event_id, max_task_id = events.agg(
        F.max("outbox_id"), F.max("aggregate_id")
    ).first()
    outbox.publish(
        None,
        greatest_id=max(max_event_id or 0, outbox.greatest("id")),
        greatest_aggregate_id=max(max_task_id or 0, outbox.greatest("aggregate_id")),
    )


def enqueue_task_events(warehouse: Warehouse) -> int:
    """Enqueue a creation event for each `created_here` task without one and return the count.

    Task ids increase monotonically, so the last enqueued id serves as a high-water mark. The outbox
    commits it together with the events.
    """
    outbox = warehouse.table(OUTBOX)
    tasks_to_enqueue = warehouse.read(TASKS).filter("created_here")
    if (last_enqueued_id := outbox.notes().get("last_announced")) is not None:
        tasks_to_enqueue = tasks_to_enqueue.filter(col("id") > last_enqueued_id)
    min_task_id, max_task_id = tasks_to_enqueue.agg(F.min("id"), F.max("id")).first()
    if min_task_id is None:
        return 0
    events = tasks_to_enqueue.select(
        (col("id") - min_task_id + outbox.greatest("id") + 1).alias("id"),
        lit("rebalance_task").alias("aggregate_type"),
        col("id").alias("aggregate_id"),
        lit(schemas.TASK_CREATED).alias("event_type"),
        to_json(struct(*TASK_BODY_COLUMNS)).alias("payload"),
        "created_at",
        lit(None).cast("timestamp").alias("published_at"),
    )
    return outbox.write(events, last_announced=max_task_id)


def build_responses(requests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Build a response for each request. Retries get the original task, even if the body differs."""
    task_struct = struct(struct(*TASK_BODY_COLUMNS).alias("body"), "created_at")
    existing_tasks = tasks.groupBy("idempotency_key").agg(
        min_by(task_struct, "id").alias("task")
    )
    requested_tasks = get_first_valid_requests(requests).select(
        "idempotency_key",
        task_struct.alias("task"),
        col("request_id").alias("created_by"),
    )
    all_tasks = existing_tasks.unionByName(
        requested_tasks.join(existing_tasks, "idempotency_key", "left_anti"),
        allowMissingColumns=True,
    )
    distinct_requests = requests.distinct()
    valid = distinct_requests.filter(request_validation_error().isNull())
    accepted = lookup_join(valid, all_tasks, ["idempotency_key"]).select(
        "request_id",
        when(col("created_by") == col("request_id"), "created")
        .otherwise("replayed")
        .alias("outcome"),
        "task.body.*",
        col("task.created_at").alias("task_created_at"),
        (col("task.body") != struct(*TASK_BODY_COLUMNS)).alias("body_differs"),
    )
    rejected = distinct_requests.filter(request_validation_error().isNotNull()).select(
        "request_id", lit("rejected").alias("outcome")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)

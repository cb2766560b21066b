"""Generate rebalancing tasks for at-risk stations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, floor, isnotnull, lit, when

from kickstand.functions.clock import timestamp_literal
from kickstand.plans.rebalancing.risk import (
    assess_station_risk,
    compute_station_outlook,
)
from kickstand.plans.tasks.intake import TASK_BODY_COLUMNS, create_tasks
from kickstand.schemas import OPEN_TASK_STATUSES
from kickstand.storage.snapshots import SnapshotHistory
from kickstand.storage.warehouse import TASKS, Warehouse


def build_task_proposals(
    risk_df: DataFrame, tasks_df: DataFrame, now: int
) -> DataFrame:
    """Propose a task to leave each at-risk station half full, unless the same action is already open."""
    bikes = col("bikes_now").cast("bigint")
    shortfall = floor((bikes + col("docks_now")) / 2) - bikes
    is_running_empty = col("risk") == "empty"
    candidates_df = risk_df.filter(isnotnull("risk")).select(
        "station_id",
        when(is_running_empty, "dropoff").otherwise("pickup").alias("action"),
        when(is_running_empty, shortfall)
        .otherwise(-shortfall)
        .try_cast("int")
        .alias("bike_count"),
    )
    open_tasks_df = (
        tasks_df.filter(col("status").isin(*OPEN_TASK_STATUSES))
        .select("station_id", "action")
        .distinct()
    )
    new_tasks_df = candidates_df.join(
        open_tasks_df, ["station_id", "action"], "left_anti"
    )
    return new_tasks_df.filter(col("bike_count") > 0).select(
        concat_ws(":", lit(f"risk:{now}"), "action", "station_id").alias(
            "idempotency_key"
        ),
        *TASK_BODY_COLUMNS,
        timestamp_literal(now).alias("created_at"),
    )


def propose_tasks(
    warehouse: Warehouse, history: SnapshotHistory, stations_df: DataFrame
) -> int:
    """Create tasks and their outbox events from the latest snapshots; return the task count."""
    now = history.latest_ingest()
    risk_df = assess_station_risk(compute_station_outlook(history, now), stations_df)
    return create_tasks(
        warehouse, build_task_proposals(risk_df, warehouse.read(TASKS), now)
    )

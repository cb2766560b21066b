"""Rebalancing task reports: open backlog, task outcomes and dock-out coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    posexplode,
    try_subtract,
    unix_micros,
    when,
    zeroifnull,
)

from kickstand.functions.clock import HOUR, floor_div, timestamp_literal
from kickstand.operators.sequences import with_running_total
from kickstand.operators.temporal import SLICE_MICROS, interleave, as_of_frame
from kickstand.plans.stations.dimension import current_stations, region_label
from kickstand.plans.status.timeline import MAX_REPORT_GAP
from kickstand.schemas import OPEN_TASK_STATUSES, TASK_ACTIONS

# Time allowed for a crew to complete a task.
TASK_WINDOW = HOUR


def summarize_open_tasks(tasks: DataFrame, stations: DataFrame, now: int) -> DataFrame:
    """Count open tasks and bikes per region and action. Tasks over an hour old are `overdue`."""
    is_overdue = col("created_at") < timestamp_literal(now - TASK_WINDOW)
    per_station = (
        tasks.filter(col("status").isin(*OPEN_TASK_STATUSES))
        .groupBy("station_id", "action")
        .agg(
            count("*").alias("open_tasks"),
            F.sum("bike_count").alias("bikes"),
            count_if(is_overdue).alias("overdue"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )
    regions = current_stations(stations).select("station_id", "region_id")
    return (
        per_station.join(regions, "station_id", "left")
        .groupBy(region_label(), "action")
        .agg(
            count("*").alias("station_count"),
            *[F.sum(name).alias(name) for name in ("open_tasks", "bikes", "overdue")],
            F.min("oldest_created_at").alias("oldest_created_at"),
        )
    )


def summarize_dockout_responses(episodes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count `foreseen`, `answered` and `missed` dock-out episodes per station and kind.

    An episode is `foreseen` if a task with the corrective action was created less than an hour
    before it started, and otherwise `answered` if one was created before it ended. Cancelled tasks
    are ignored.
    """
    keys = ["station_id", "kind"]
    start = unix_micros("started_at")
    end = unix_micros("ended_at")
    probe_times = posexplode(array(start - TASK_WINDOW, start, end - 1)).alias(
        "reading", "at"
    )
    probes = episodes.select(*keys, "started_at", "duration_seconds", probe_times)

    def task_count_at(probe_index: int) -> Column:
        return F.max(when(col("reading") == probe_index, col("tasks_so_far")))

    hour_before, at_start, at_end = map(task_count_at, range(3))
    response = when(at_start > hour_before, "foreseen").when(
        at_end > at_start, "answered"
    )
    is_missed = isnull("response")
    return (
        _with_cumulative_task_count(probes, tasks)
        .groupBy(*keys, "started_at", "duration_seconds")
        .agg(response.alias("response"))
        .groupBy(*keys)
        .agg(
            count_if(col("response") == "foreseen").alias("foreseen"),
            count_if(col("response") == "answered").alias("answered"),
            count_if(is_missed).alias("missed"),
            F.sum(when(is_missed, col("duration_seconds")).otherwise(0)).alias(
                "missed_seconds"
            ),
        )
    )


def _with_cumulative_task_count(probes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add the cumulative task count per station and kind as of each probe's timestamp.

    Subtracting two cumulative counts gives the tasks created in an interval without a range join.
    """
    action = col("action")
    kind = (
        when(action == "dropoff", "empty")
        .when(action == "pickup", "full")
        .alias("kind")
    )
    task_counts = (
        tasks.filter((col("status") != "cancelled") & action.isin(*TASK_ACTIONS))
        .groupBy("station_id", kind, unix_micros("created_at").alias("at"))
        .agg(count("*").alias("tasks"))
    )
    running_totals = with_running_total(
        probes.unionByName(task_counts, allowMissingColumns=True),
        keys=["station_id", "kind"],
        slice_of=floor_div("at", SLICE_MICROS),
        order=["at", asc_nulls_first("reading")],
        value=zeroifnull("tasks"),
        name="tasks_so_far",
    )
    return running_totals.filter(isnotnull("reading"))


def compute_task_outcomes(tasks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute bike counts before and after each completed task, and dock-out reports in between.

    The station's running state is looked up as of task creation and again an hour later. The
    dock-out count is the difference between the two, which avoids joining tasks to snapshots.
    """
    completed = tasks.filter(
        (col("status") == "completed") & col("action").isin(*TASK_ACTIONS)
    )
    task_columns = [col("id").alias("task_id"), "station_id", "action", "bike_count"]
    probes = completed.select(*task_columns, unix_micros("created_at").alias("at"))
    reports = snapshots.select(
        "station_id",
        unix_micros("observed_at").alias("at"),
        col("num_bikes_available").alias("bikes"),
        col("num_docks_available").alias("docks"),
    )
    interleaved, partition_keys = interleave(
        probes, reports, ["station_id"], MAX_REPORT_GAP, TASK_WINDOW
    )

    def bikes_at(offset: int, is_fresh: Column) -> Column:
        return F.max(when((col("wait") == offset) & is_fresh, col("stock")))

    before = bikes_at(0, col("age") <= MAX_REPORT_GAP)
    after = bikes_at(TASK_WINDOW, col("age") < TASK_WINDOW)
    added = try_subtract(after, before)
    removed = try_subtract(before, after)
    return (
        _get_state_before_and_after(interleaved, partition_keys)
        .groupBy("task_id", *partition_keys, "action", "bike_count")
        .agg(
            before.alias("bikes_before"),
            after.alias("bikes_after"),
            when(col("action") == "dropoff", added)
            .otherwise(removed)
            .alias("bikes_moved"),
            (F.max("dockouts") - F.min("dockouts")).alias("dockout_reports"),
        )
        .drop(*[name for name in partition_keys if name != "station_id"])
    )


def _get_state_before_and_after(
    interleaved: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Return the latest `stock`, its `age` and cumulative `dockouts` per task and `wait` offset."""
    offsets = when(col("is_probe"), lit([0, TASK_WINDOW])).otherwise(lit([0]))
    window = as_of_frame(partition_keys)
    empty_count = count_if(col("bikes") <= 0).over(window)
    full_count = count_if(col("docks") <= 0).over(window)
    state_columns = {
        "age": col("at") - F.max(when(~col("is_probe"), col("at"))).over(window),
        "stock": last("bikes", ignorenulls=True).over(window),
        "dockouts": when(col("action") == "dropoff", empty_count).otherwise(full_count),
    }
    return (
        interleaved.withColumn("wait", explode(offsets))
        .withColumn("at", col("at") + col("wait"))
        .withColumns(state_columns)
        .filter("is_probe")
    )

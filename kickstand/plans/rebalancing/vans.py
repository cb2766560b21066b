"""Plan van routes that complete open tasks on time while keeping driving distance low."""

from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    atan2,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    unix_micros,
    when,
)

from kickstand.functions.clock import MINUTE
from kickstand.functions.geo import place
from kickstand.operators.ranking import SortOrder, with_global_row_number
from kickstand.operators.skew import lookup_join
from kickstand.operators.spatial import knn_join
from kickstand.plans.rebalancing.driving import ROUTE_SCHEMA, RoutingConfig, route_vans
from kickstand.plans.rebalancing.risk import minutes_left
from kickstand.plans.stations.dimension import current_stations
from kickstand.schemas import OPEN_TASK_STATUSES, TASK_ACTIONS
from kickstand.scratch import materialize_as_parquet

_ROWS_PER_BATCH = 10_000


def get_usable_vans(vans: DataFrame, depots: DataFrame, now: int) -> DataFrame:
    """Return vans with positive capacity, a depot with coordinates and shift time remaining.

    Shift bounds are given in minutes from `now`.
    """

    def minutes_from_now(timestamp_col: str) -> Column:
        return greatest((unix_micros(timestamp_col) - now) / MINUTE, lit(0.0))

    depot_locations = depots.select("depot_id", place().alias("other_place")).dropna()
    shifts = lookup_join(vans, depot_locations, ["depot_id"]).select(
        "van_id",
        "depot_id",
        "other_place",
        "capacity",
        minutes_from_now("shift_start").alias("start_minute"),
        minutes_from_now("shift_end").alias("end_minute"),
    )
    return shifts.where(
        (col("capacity") > 0) & (col("end_minute") > col("start_minute"))
    )


def get_open_tasks(
    tasks: DataFrame, stations: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Return open tasks with their station's location (`place`) and a deadline.

    The deadline is when the station runs out of bikes (for dropoffs) or docks (otherwise).
    """

    def depletion_minute(stock: str) -> Column:
        return (
            when(col(f"{stock}_now") <= 0, 0.0)
            .otherwise(minutes_left(stock))
            .alias(stock)
        )

    station_forecasts = (
        current_stations(stations)
        .join(forecast, "station_id", "left")
        .select(
            "station_id",
            place().alias("place"),
            depletion_minute("bikes"),
            depletion_minute("docks"),
        )
    )
    open_tasks = tasks.where(col("status").isin(*OPEN_TASK_STATUSES)).select(
        col("id").alias("task_id"), "station_id", "action", "bike_count"
    )
    deadline = when(col("action") == "dropoff", col("bikes")).otherwise(col("docks"))
    return lookup_join(open_tasks, station_forecasts, ["station_id"], "left").select(
        *open_tasks.columns, "place", deadline.alias("deadline_minute")
    )


def plan_routes(
    tasks: DataFrame, vans: DataFrame, config: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Assign tasks to vans and plan each van's route in parallel.

    Expects the output of `get_open_tasks` and `get_usable_vans`. Each task is assigned to the
    nearest depot that has a van. A depot's tasks are divided evenly into angular sectors, one per
    van, and routed by cheapest insertion in order of urgency. A task that exceeds the van's
    capacity is split over several visits, and vans reload at their depot.

    Returns one row per stop, with `outcome` 'on_time', 'late' or 'at_depot'; times are minutes from
    now. Bikes that are not moved get a row with the reason: 'no_time', 'no_depot', 'no_location' or
    'invalid'. Each task's rows therefore sum to its `bike_count`.
    """
    rejection_reason = when(
        ~col("action").isin(*TASK_ACTIONS) | (col("bike_count") <= 0), "invalid"
    ).when(isnull("place"), "no_location")
    tasks = materialize_as_parquet(tasks)
    assigned = materialize_as_parquet(
        _assign_tasks_to_vans(
            tasks.where(rejection_reason.isNull()), vans, config.range_metres
        )
    )

    def route_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task_rows = (task for batch in batches for task in batch.itertuples())
        for rows in batched(route_vans(task_rows, config), _ROWS_PER_BATCH):
            yield pd.DataFrame(rows, dtype=object)

    # Shifts are small but slow to plan, so fix the partition count to stop AQE coalescing by size.
    num_partitions = tasks.sparkSession.sparkContext.defaultParallelism
    stops = (
        assigned.repartition(num_partitions, "van_id")
        .sortWithinPartitions("van_id", asc_nulls_last("deadline_minute"), "task_id")
        .mapInPandas(route_partition, ROUTE_SCHEMA)
    )
    unassigned = tasks.join(assigned, "task_id", "left_anti").withColumn(
        "outcome", rejection_reason.otherwise("no_depot")
    )
    return stops.unionByName(unassigned.drop("place"), allowMissingColumns=True)


def _assign_tasks_to_vans(
    tasks: DataFrame, vans: DataFrame, range_metres: int
) -> DataFrame:
    """Assign each task within range of a depot to the van that covers its sector."""
    fleet = _number_rows_per_depot(vans, ["van_id"], "van_no", "fleet_size")
    depots = fleet.where("van_no = 0").select("depot_id", "other_place", "fleet_size")
    delta_lat, delta_lon = (
        col(f"place.{axis}") - col(f"other_place.{axis}") for axis in ("lat", "lon")
    )
    angular_order = [atan2(delta_lat, delta_lon), "station_id", "task_id"]
    tasks_with_depot = materialize_as_parquet(
        knn_join(tasks, depots, "depot_id", 1, range_metres)
    )
    tasks_with_sector = _number_rows_per_depot(
        tasks_with_depot, angular_order, "task_no", "task_count"
    ).select(
        *tasks.columns,
        "depot_id",
        expr("task_no * fleet_size div task_count").alias("van_no"),
    )
    return lookup_join(tasks_with_sector, fleet, ["depot_id", "van_no"]).select(
        *tasks.drop("place").columns,
        "place.*",
        *vans.drop("other_place").columns,
        col("other_place.lat").alias("depot_lat"),
        col("other_place.lon").alias("depot_lon"),
    )


def _number_rows_per_depot(
    df: DataFrame, order_by: SortOrder, index_col: str, count_col: str
) -> DataFrame:
    """Add a zero-based row index within each depot and the depot's row count."""
    numbered = with_global_row_number(df, ["depot_id", *order_by])
    depot_offsets = numbered.groupBy("depot_id").agg(
        F.min("position").alias("first"), count("*").alias(count_col)
    )
    index_in_depot = (col("position") - col("first")).alias(index_col)
    return lookup_join(
        numbered, materialize_as_parquet(depot_offsets), ["depot_id"]
    ).select(*df.columns, index_in_depot, count_col)

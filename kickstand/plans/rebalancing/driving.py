"""Sequential routing heuristics: nearest-neighbour tour segments and per-van route insertion."""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from kickstand.functions.geo import EARTH_RADIUS_METRES

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUTE_SCHEMA = """
    depot_id bigint, van_id bigint, stop_no int, task_id bigint, station_id string, action string,
    bike_count int, load_after int, leg_metres bigint, arrival_minute double,
    deadline_minute double, outcome string"""

# Lateness bucket size: an already late stop may be delayed by up to this much to shorten the route.
_LATE_STEP_MINUTES = 15


@dataclass(frozen=True)
class RoutingConfig:
    """Van speed, service time per stop, and maximum distance from a depot."""

    metres_per_minute: float = 250.0
    minutes_per_stop: float = 3.0
    range_metres: int = 50_000


def great_circle_metres(origins: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    """Return great-circle distances between rows of (lat, lon), rounded to whole metres."""
    (lat1, lon1), (lat2, lon2) = np.radians(origins).T, np.radians(destinations).T
    lat_term = np.sin((lat2 - lat1) / 2) ** 2
    lon_term = np.sin((lon2 - lon1) / 2) ** 2
    haversine = np.minimum(lat_term + np.cos(lat1) * np.cos(lat2) * lon_term, 1.0)
    return np.floor(
        2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine)) + 0.5
    ).astype("int64")


def extend_tour(candidates: pd.DataFrame, max_candidates: int) -> pd.DataFrame:
    """Extend a tour from its head (last stop) while the candidates contain the nearest neighbour.

    The candidates are the `max_candidates` unvisited stops nearest to the head. If that list may be
    truncated, a stop is added only when no stop outside the candidate radius could be as close.
    """
    stops = candidates.sort_values("position", ignore_index=True)
    head_distances = stops.pop("from_head").to_numpy()
    is_at_head = stops.pop("at_head").to_numpy()
    search_radius = head_distances.max() if len(stops) == max_candidates else np.inf
    coords = stops[["lat", "lon"]].to_numpy()
    unvisited_xyz = np.array([stops.pop(axis) for axis in "xyz"])

    order = [int(head_distances.argmin())]
    legs = [head_distances.min()]
    while len(order) < len(stops):
        current = order[-1]
        current_xyz, unvisited_xyz[:, current] = unvisited_xyz[:, [current]], np.inf
        # Euclidean distance is cheap and preserves order, so only the nearest few need haversine.
        squared_distances = ((unvisited_xyz - current_xyz) ** 2).sum(axis=0)
        shortlist = np.flatnonzero(
            squared_distances <= (np.sqrt(squared_distances.min()) + 2) ** 2
        )
        distances = great_circle_metres(coords[current], coords[shortlist])
        if (
            not is_at_head[current]
            and distances.min() >= search_radius - head_distances[current] - 1
        ):
            break
        order.append(shortlist[distances.argmin()])
        legs.append(distances.min())

    segment = stops.iloc[order]
    return segment.assign(
        stop_no=segment["stop_no"] + np.arange(1, len(order) + 1),
        leg_metres=legs,
        total_metres=segment["total_metres"] + np.cumsum(legs),
    )


class _Stop(NamedTuple):
    """A stop that changes the van's load by `loaded` bikes, or a depot stop if `task` is None."""

    place: tuple[float, float]
    task: Any = None
    loaded: int = 0
    due: float = math.inf


class _Shift:
    """One van's route: round trips from its depot, where it loads the bikes each trip needs."""

    def __init__(self, van: Any, config: RoutingConfig):
        self.van, self.driving = van, config
        self.depot = _Stop((van.depot_lat, van.depot_lon))
        self.stops = [self.depot, self.depot]

    def take(self, task: Any) -> int:
        """Schedule as much of a task as fits, in one or more visits; return the unassigned bike count."""
        remaining = task.bike_count
        sign = 1 if task.action == "pickup" else -1
        deadline = math.inf if pd.isna(task.deadline_minute) else task.deadline_minute
        while bike_count := min(remaining, self.van.capacity):
            if not self._insert(
                _Stop((task.lat, task.lon), task, sign * bike_count, deadline)
            ):
                break
            remaining -= bike_count
        return remaining

    def rows(self) -> Iterator[tuple]:
        """Yield the planned stops as `ROUTE_SCHEMA` rows, with the depot departure as stop 0."""
        if len(self.stops) == 2:
            return
        timetable = zip(self.stops, *self._timetable(), _compute_van_loads(self.stops))
        for stop_no, ((_, task, load_delta, _), leg, arrival, load) in enumerate(
            timetable
        ):
            stop_key = self.van.depot_id, self.van.van_id, stop_no
            if task is None:
                yield *stop_key, None, None, None, None, load, leg, arrival, None, "at_depot"
            else:
                task_fields = (
                    task.task_id,
                    task.station_id,
                    task.action,
                    abs(load_delta),
                )
                outcome = "late" if arrival > task.deadline_minute else "on_time"
                yield *stop_key, *task_fields, load, leg, arrival, task.deadline_minute, outcome

    def _timetable(self) -> tuple[np.ndarray, np.ndarray]:
        coords = np.array([stop.place for stop in self.stops])
        legs = np.append(0, great_circle_metres(coords[:-1], coords[1:]))
        service_minutes = np.arange(len(legs)) * self.driving.minutes_per_stop
        travel_minutes = legs.cumsum() / self.driving.metres_per_minute
        return legs, self.van.start_minute + travel_minutes + service_minutes

    def _insert(self, visit: _Stop) -> bool:
        """Insert a visit at the feasible position that minimizes lateness, then added distance.

        A position is feasible if the van stays within capacity, returns by the end of its shift,
        and meets every other stop's `due` time. Returns False if there is no such position.
        """
        speed = self.driving.metres_per_minute
        service_minutes = self.driving.minutes_per_stop
        legs, arrivals = self._timetable()
        deadlines = [stop.due for stop in self.stops[:-1]] + [self.van.end_minute]
        slack = np.minimum.accumulate((deadlines - arrivals)[::-1])[::-1]
        distances = great_circle_metres(
            np.array(visit.place), np.array([stop.place for stop in self.stops])
        )
        visit_arrivals = arrivals + service_minutes + distances / speed
        lateness = np.ceil(
            np.maximum(visit_arrivals - visit.due, 0) / _LATE_STEP_MINUTES
        )

        detours = [
            (added_metres, i, [])
            for i, added_metres in enumerate(distances[:-1] + distances[1:] - legs[1:])
        ]
        depot_indices = [i for i, stop in enumerate(self.stops) if stop.task is None]
        round_trips = [(2 * distances[i], i, [self.depot]) for i in depot_indices]
        options = sorted(
            detours + round_trips, key=lambda option: (lateness[option[1]], option[0])
        )
        for added_metres, i, return_stops in options:
            if (
                added_metres / speed + (1 + len(return_stops)) * service_minutes
                <= slack[min(i + 1, len(slack) - 1)]
            ):
                new_stop = visit._replace(
                    due=visit.due + lateness[i] * _LATE_STEP_MINUTES
                )
                stops = [
                    *self.stops[: i + 1],
                    new_stop,
                    *return_stops,
                    *self.stops[i + 1 :],
                ]
                if max(_compute_van_loads(stops)) <= self.van.capacity:
                    self.stops = stops
                    return True
        return False


def _compute_van_loads(stops: list[_Stop]) -> list[int]:
    """Return the van's load after each stop, starting each trip with the minimum load it needs."""
    loads = []
    for is_depot, trip in groupby(stops, lambda stop: stop.task is None):
        if not is_depot:
            cumulative_deltas = list(
                accumulate((stop.loaded for stop in trip), initial=0)
            )
            initial_load = -min(cumulative_deltas)
            loads += [initial_load + delta for delta in cumulative_deltas]
    return [*loads, 0]


def route_vans(tasks: Iterable[Any], config: RoutingConfig) -> Iterator[tuple]:
    """Route each van's tasks and yield `ROUTE_SCHEMA` rows.

    Tasks must include their van's columns and be grouped by van, most urgent first. They are
    streamed, so only one shift is held in memory regardless of the number of tasks.
    """
    for _, van_tasks in groupby(tasks, lambda task: task.van_id):
        first_task = next(van_tasks)
        shift = _Shift(first_task, config)
        for task in chain([first_task], van_tasks):
            if remaining := shift.take(task):
                task_fields = task.task_id, task.station_id, task.action, remaining
                unassigned_key = (task.depot_id, None, None)
                null_metrics = (None, None, None)
                yield *unassigned_key, *task_fields, *null_metrics, task.deadline_minute, "no_time"
        yield from shift.rows()

"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import json
from collections import Counter

import numpy as np

from kickstand.schemas import STATION_ATTRIBUTES
from tests.builders import metres


def solve_stationary_distribution(edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute PageRank over (source, target, weight) edges by solving the linear system."""
    nodes = sorted({node for *endpoints, _ in edges for node in endpoints})
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    probabilities = np.linalg.solve(
        np.eye(num_nodes) - damping * transition_matrix.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, probabilities))


def plan_greedy_moves(pairs: list[tuple]) -> list[tuple]:
    """Return sorted greedy moves for (metres, priority, donor, receiver, deficit, surplus) pairs."""
    received, sent, moves = Counter(), Counter(), []
    for distance, _, donor, receiver, deficit, surplus in sorted(pairs):
        amount = min(deficit - received[receiver], surplus - sent[donor])
        if amount > 0:
            received[receiver] += amount
            sent[donor] += amount
            moves.append((receiver, donor, distance, amount))
    return sorted(moves)


def plan_nearest_neighbour_tour(stops: list[tuple]) -> list[tuple]:
    """Route (station, location) stops, given most urgent first, by nearest neighbour.

    Return (stop_no, station, leg distance, cumulative distance) for each stop.
    """
    unvisited = list(stops)
    tour = []
    total_distance = 0
    current_location = unvisited[0][1]
    while unvisited:
        distances = [metres(current_location, location) for _, location in unvisited]
        station, current_location = unvisited.pop(distances.index(min(distances)))
        total_distance += min(distances)
        tour.append((len(tour) + 1, station, min(distances), total_distance))
    return tour


def apply_fetches(
    stations: list[dict], fetches: list[dict]
) -> tuple[list[dict], list[tuple]]:
    """Apply fetches in order as SCD Type 2 updates; return the dimension and sorted fetch stats."""
    versions = [dict(row) for row in sorted(stations, key=lambda row: row["id"])]
    fetch_stats = []
    open_rows = {row["station_id"]: row for row in versions if row["valid_to"] is None}
    for fetch in sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    ):
        records = _parse_station_list(fetch["body"])
        fetched_at = fetch["fetched_at"]
        num_opened = num_closed = 0
        for record in records or []:
            if current := open_rows.get(record["station_id"]):
                if (
                    fetched_at <= current["valid_from"]
                    or record.items() <= current.items()
                ):
                    continue
                for row in versions:
                    if row["station_id"] == record["station_id"]:
                        row["valid_to"] = row["valid_to"] or fetched_at
                num_closed += 1
            versions.append(
                {**record, "id": None, "valid_from": fetched_at, "valid_to": None}
            )
            open_rows[record["station_id"]] = versions[-1]
            num_opened += 1
        fetch_stats.append(
            (
                fetch["fetch_id"],
                fetch["feed_id"],
                records is not None,
                len(records or []),
                num_opened,
                num_closed,
            )
        )
    return versions, sorted(fetch_stats)


def _parse_station_list(body: str | None) -> list[dict] | None:
    try:
        raw_records = json.loads(body)["data"]["stations"]
        records = [
            {
                name: _normalize_attribute(name, record.get(name))
                for name in ("station_id", *STATION_ATTRIBUTES)
            }
            for record in raw_records
        ]
    except (TypeError, ValueError, KeyError):
        return None
    valid_ids = {
        record["station_id"]
        for record in records
        if record["station_id"] and record["name"]
    }
    return records if len(valid_ids) == len(records) else None


def _normalize_attribute(name: str, value: object) -> object:
    if value is None or value == "":
        return None
    allowed_types = (int, float) if name in ("lat", "lon", "capacity") else (str,)
    if type(value) not in allowed_types or (name == "capacity" and value % 1):
        raise TypeError(name)
    return value


def replay_events(events: list[tuple], capacity: int, bikes: int) -> tuple:
    """Replay (timestamp, is_departure) events in order against a station's capacity.

    Return the departure and arrival counts, the rejected count of each, the time of the first
    rejection and the final number of bikes.
    """
    rejected = []
    for timestamp, is_departure in events:
        if bikes == (0 if is_departure else capacity):
            rejected.append((timestamp, is_departure))
        else:
            bikes += -1 if is_departure else 1
    counts = [
        sum(flag == direction for _, flag in group)
        for group in (events, rejected)
        for direction in (1, 0)
    ]
    return *counts, rejected[0][0] if rejected else None, bikes

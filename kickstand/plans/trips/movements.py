"""Convert trips into station-level departure and arrival events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit


def to_movements(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into a departure row and an arrival row, dropping rows with no station.

    Columns: `station_id` (the number used in trips), `station_name`, the wall-clock `moved_at`,
    and `departures` and `arrivals`, of which one is 1 and the other 0.
    """

    def select_endpoint(prefix: str, time_column: str, departures: int) -> DataFrame:
        return trips.select(
            col(f"{prefix}_station_id").alias("station_id"),
            col(f"{prefix}_station_name").alias("station_name"),
            col(time_column).alias("moved_at"),
            lit(departures).alias("departures"),
            lit(1 - departures).alias("arrivals"),
        ).filter(isnotnull("station_id"))

    return select_endpoint("start", "started_at", 1).union(
        select_endpoint("end", "ended_at", 0)
    )


def flow_aggregates() -> list[Column]:
    """Return aggregate expressions that sum `departures` and `arrivals`."""
    return [F.sum(name).alias(name) for name in ("departures", "arrivals")]


def net_flow() -> Column:
    """Return the net inflow of bikes: arrivals minus departures."""
    return (col("arrivals") - col("departures")).alias("net_flow")

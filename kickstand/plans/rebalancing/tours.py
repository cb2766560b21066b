"""One tour per region through its stations at risk: most urgent first, then ever the nearest."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, inline, lit

from kickstand.functions.geo import distance_metres, place, position
from kickstand.operators.ranking import (
    first_per_key,
    with_global_row_number,
    top_n_per_key,
)
from kickstand.operators.skew import lookup_join
from kickstand.plans.rebalancing.driving import extend_tour
from kickstand.plans.rebalancing.risk import URGENCY_ORDER
from kickstand.plans.stations.dimension import region_label
from kickstand.scratch import materialize

_TOUR_STATE_SCHEMA = """
    region_id string, position bigint, station_id string, risk string, lat double, lon double,
    stop_no int, leg_metres bigint, total_metres bigint"""


def plan_crew_tours(assessed: DataFrame, reach: int = 20_000) -> DataFrame:
    """Number the located stations at risk along their region's tour.

    A tour is sequential, yet no task holds a whole region. Each pass hands a task only the `reach`
    unvisited stops nearest to the tour's head, and the task walks as far as these determine the
    way. Regions smaller than that finish in one pass; the result never depends on `reach`.
    """
    at_risk = with_global_row_number(
        assessed.dropna(subset=["risk", "place"]), URGENCY_ORDER
    )
    unvisited = at_risk.select(
        region_label(), "position", "station_id", "risk", "place.*"
    )
    heads = first_per_key(unvisited, ["region_id"], ["position"]).withColumns(
        {"stop_no": lit(0), "total_metres": lit(0).cast("bigint")}
    )
    stretches = []
    while True:
        walked = materialize(_walk_on(heads, unvisited, reach))
        stretches.append(walked)
        unvisited = materialize(unvisited.join(walked, "position", "left_anti"))
        if unvisited.isEmpty():
            tours = reduce(DataFrame.union, stretches)
            return tours.select(
                "region_id",
                "stop_no",
                "station_id",
                "risk",
                "leg_metres",
                "total_metres",
            )
        heads = first_per_key(walked, ["region_id"], [desc("stop_no")])


def _walk_on(heads: DataFrame, unvisited: DataFrame, reach: int) -> DataFrame:
    ends = heads.select("region_id", place().alias("head"), "stop_no", "total_metres")
    measured = lookup_join(unvisited, ends, ["region_id"]).withColumns(
        {
            "from_head": distance_metres(col("head"), place()),
            "at_head": col("head") == place(),
        }
    )
    candidates = top_n_per_key(
        measured, ["region_id"], ["from_head", "position"], reach, "nth"
    )
    located = candidates.drop("head", "nth").select(
        "*", inline(array(position(place())))
    )
    by_region = located.groupBy("region_id")
    return by_region.applyInPandas(
        lambda stops: extend_tour(stops, reach), _TOUR_STATE_SCHEMA
    )

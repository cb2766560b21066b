"""Replay rides to simulate station stock without rebalancing.

Stock is a running total clamped between zero and capacity, which is a sequential computation. To
avoid skew from busy stations, it is computed as a parallel prefix scan. Any chunk of events adds a
fixed amount to the stock and then clamps it between two bounds. Chunks are therefore summarized in
parallel, a scan of the summaries gives each chunk's opening stock, and the chunks are then replayed
in parallel.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from kickstand.functions.clock import floor_div
from kickstand.operators.ranking import with_global_row_number
from kickstand.operators.skew import lookup_join
from kickstand.plans.stations.dimension import build_short_name_lookup
from kickstand.plans.trips.movements import flow_aggregates, to_movements, net_flow
from kickstand.scratch import materialize_as_parquet

TIMESTAMPS_PER_CHUNK = 50_000


def replay_without_rebalancing(
    trips_df: DataFrame,
    stations_df: DataFrame,
    moments_per_stretch: int = TIMESTAMPS_PER_CHUNK,
) -> DataFrame:
    """Return event counts, refusal counts and final stock per station short name with capacity > 0.

    Stations start half full. Arrivals are applied before departures with the same timestamp. An
    empty station refuses departures and a full one refuses arrivals; a refusal does not affect the
    other end of the ride.
    """
    flows_df = (
        to_movements(trips_df).groupBy("station_id", "moved_at").agg(*flow_aggregates())
    )
    sorted_flows = sort_array(
        collect_list(struct("moved_at", "arrivals", "departures"))
    )
    chunks_df = (
        with_global_row_number(flows_df, ["station_id", "moved_at"])
        .groupBy(
            "station_id", floor_div("position", moments_per_stretch).alias("stretch")
        )
        .agg(sorted_flows.alias("moments"), *flow_aggregates())
    )
    capacity_df = build_short_name_lookup(stations_df, "capacity").filter(
        col("capacity") > 0
    )
    capacity_df = capacity_df.select(col("short_name").alias("station_id"), "capacity")
    chunks_df = materialize_as_parquet(
        lookup_join(chunks_df, capacity_df, ["station_id"])
    )

    initialized_df = chunks_df.join(
        _compute_opening_stock(chunks_df), ["station_id", "stretch"]
    )
    replayed_df = initialized_df.withColumn("end", _replay_chunk(col("opening")))
    return replayed_df.groupBy("station_id", "capacity").agg(
        *flow_aggregates(),
        F.sum("end.refused_departures").alias("refused_departures"),
        F.sum("end.refused_arrivals").alias("refused_arrivals"),
        F.min("end.first_refused_at").alias("first_refused_at"),
        max_by("end.bikes", "stretch").cast("int").alias("final_bikes"),
    )


def _compute_opening_stock(chunks_df: DataFrame) -> DataFrame:
    """Return the `opening` stock for each station and chunk (`stretch`)."""

    @arrow_udf("array<bigint>")
    def scan_summaries(summaries: pa.Array, initial_stocks: pa.Array) -> pa.Array:
        def apply_chunk(bikes: int, chunk: dict) -> int:
            return min(max(bikes + chunk["net_flow"], chunk["least"]), chunk["most"])

        stations = zip(summaries.to_pylist(), initial_stocks.to_pylist())
        return pa.array(
            [
                list(accumulate(chunks[:-1], apply_chunk, initial=stock))
                for chunks, stock in stations
            ]
        )

    summary = struct(
        "stretch",
        net_flow(),
        _replay_chunk(lit(0))["bikes"].alias("least"),
        _replay_chunk(col("capacity"))["bikes"].alias("most"),
    )
    summaries_df = chunks_df.groupBy("station_id", "capacity").agg(
        sort_array(collect_list(summary)).alias("summaries")
    )
    opening_stock_df = summaries_df.select(
        "station_id",
        "summaries.stretch",
        scan_summaries("summaries", floor_div("capacity", 2)).alias("opening"),
    )
    return opening_stock_df.select(
        "station_id", inline(arrays_zip("stretch", "opening"))
    )


def _replay_chunk(opening_stock: Column) -> Column:
    """Fold a chunk's `moments` into a struct of closing `bikes`, refusal counts and first refusal time."""

    def build_state(
        bikes: Column,
        refused_departures: Column,
        refused_arrivals: Column,
        first_refused_at: Column,
    ) -> Column:
        return struct(
            bikes.cast("bigint").alias("bikes"),
            refused_departures.cast("bigint").alias("refused_departures"),
            refused_arrivals.cast("bigint").alias("refused_arrivals"),
            first_refused_at.cast("timestamp_ntz").alias("first_refused_at"),
        )

    def apply_flow(acc: Column, flow: Column) -> Column:
        after_arrivals = acc["bikes"] + flow["arrivals"]
        overflow = greatest(after_arrivals - col("capacity"), lit(0))
        after_departures = least(after_arrivals, col("capacity")) - flow["departures"]
        refused_at = when((overflow > 0) | (after_departures < 0), flow["moved_at"])
        return build_state(
            greatest(after_departures, lit(0)),
            acc["refused_departures"] + greatest(-after_departures, lit(0)),
            acc["refused_arrivals"] + overflow,
            coalesce(acc["first_refused_at"], refused_at),
        )

    return aggregate(
        "moments", build_state(opening_stock, lit(0), lit(0), lit(None)), apply_flow
    )

"""Overnight stock targets: the opening bike count that lets a station avoid rebalancing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    col,
    collect_list,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from kickstand.functions.clock import floor_div, is_weekend
from kickstand.plans.stations.dimension import build_short_name_lookup

# Percentage of a station's days that its opening stock should cover.
COVERED_DAYS_PERCENT = 90


def compute_stock_targets(
    imbalance: DataFrame,
    stations: DataFrame,
    min_coverage_percent: int = COVERED_DAYS_PERCENT,
) -> DataFrame:
    """Compute the optimal weekday and weekend `opening_bikes` for each current station.

    A stock level covers a day if it provides the bikes and free docks needed that day. The target
    is the lowest level that covers the most days, plus half of its spare docks. A station is
    `self_sufficient` if the target covers at least `min_coverage_percent` of its active days.
    The target is null if the capacity is unknown.
    """
    daily_needs = imbalance.groupBy(
        col("station_id").alias("short_name"), is_weekend("ride_date").alias("weekend")
    ).agg(collect_list(struct("bikes_needed", "docks_needed")).alias("days"))
    capacity = col("capacity").cast("bigint")

    def score_stock_level(stock: Column) -> Column:
        def is_covered(day: Column) -> Column:
            return stock.between(day["bikes_needed"], capacity - day["docks_needed"])

        covered_days = F.filter("days", is_covered)
        spare_docks = (
            capacity - stock - zeroifnull(array_max(covered_days["docks_needed"]))
        )
        return struct(
            size(covered_days).alias("days"),
            (-stock).alias("lowness"),
            (stock + floor_div(spare_docks, 2)).alias("opening"),
        )

    # Coverage only increases at a `bikes_needed` value, and there is at most one per calendar day.
    candidates = array_union(col("days.bikes_needed"), array(lit(0).cast("bigint")))
    best_candidate = when(
        capacity >= 0, array_max(transform(candidates, score_stock_level))
    )
    day_count = size("days").cast("bigint")
    with_capacity = daily_needs.join(
        build_short_name_lookup(stations, "capacity"), "short_name"
    )
    return with_capacity.withColumn("best", best_candidate).select(
        "station_id",
        "weekend",
        day_count.alias("day_count"),
        "capacity",
        col("best.opening").alias("opening_bikes"),
        (col("best.days") / day_count).alias("covered_share"),
        (100 * col("best.days") >= min_coverage_percent * day_count).alias(
            "self_sufficient"
        ),
    )

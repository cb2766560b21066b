"""Match stations that are running out of bikes with nearby donor stations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, isnotnull, struct, unix_micros

from kickstand.operators.allocation import allocate_nearest_first
from kickstand.operators.spatial import knn_join
from kickstand.plans.rebalancing.risk import URGENCY_ORDER
from kickstand.plans.status.timeline import MAX_REPORT_GAP
from kickstand.scratch import materialize

MAX_TRANSFER_METRES = 1000


def find_receivers_and_donors(
    risk_df: DataFrame, now: int
) -> tuple[DataFrame, DataFrame]:
    """Return the receiver and donor stations, excluding those without coordinates.

    Receivers are at risk of running empty. Donors are other stations that recently reported being
    over half full. `need` and `spare` are the bikes to add or remove to leave a station half full.
    """
    located_df = materialize(risk_df.filter(isnotnull("place")))
    is_running_empty = col("risk").eqNullSafe("empty")
    surplus = col("bikes_now").cast("bigint") - col("docks_now")
    is_fresh = unix_micros("observed_at") >= now - MAX_REPORT_GAP
    receivers_df = located_df.filter(is_running_empty).select(
        col("station_id").alias("receiver_id"),
        "place",
        struct(*URGENCY_ORDER).alias("priority"),
        floor(-surplus / 2).alias("need"),
    )
    donors_df = located_df.filter(~is_running_empty & is_fresh & (surplus > 0)).select(
        col("station_id").alias("donor_id"),
        col("place").alias("other_place"),
        ceil(surplus / 2).alias("spare"),
    )
    return receivers_df, donors_df


def find_nearest_donors(
    receivers_df: DataFrame, donors_df: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each receiver's nearest donors. A donor may match multiple receivers."""
    query_points_df = receivers_df.select("receiver_id", "place")
    return knn_join(
        query_points_df, donors_df, "donor_id", limit, MAX_TRANSFER_METRES
    ).select(
        col("receiver_id").alias("station_id"),
        col("nearness").alias("donor_rank"),
        "donor_id",
        "metres",
        col("spare").try_cast("int").alias("spare_bikes"),
    )


def plan_transfers(receivers_df: DataFrame, donors_df: DataFrame) -> DataFrame:
    """Allocate spare bikes to receivers, nearest pairs first, without over-allocating any donor."""
    allocations_df = allocate_nearest_first(
        receivers_df, donors_df, MAX_TRANSFER_METRES
    )
    return allocations_df.select(
        "receiver_id", "donor_id", "metres", col("amount").cast("int").alias("bikes")
    )

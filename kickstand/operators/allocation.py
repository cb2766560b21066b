"""Distributed greedy allocation of supply to demand by distance.

The result is equivalent to sorting the pairs within the search radius by distance, receiver
priority and donor id, then sequentially allocating to each pair the minimum of its remaining supply
and demand.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    xxhash64,
    zeroifnull,
)

from kickstand.functions.clock import floor_div
from kickstand.operators.frames import max_or_default
from kickstand.operators.graph import connected_components
from kickstand.operators.ranking import with_global_running_total
from kickstand.operators.sequences import preceding_frame
from kickstand.operators.skew import lookup_join, get_rows_per_salt
from kickstand.operators.spatial import (
    prune_dense_regions,
    max_rows_per_cell,
    distance_join,
    search_radii,
)
from kickstand.scratch import keeping_last_step, materialize, materialize_as_parquet

# Above this many members at one location, match them as queues instead of pairwise.
MAX_PER_PLACE = 32
# Above this many members in a grid cell as wide as the radius, allocate short distances first.
MAX_PER_CELL = 1000

_ITERATIONS_PER_CHECK = 3
_CHECKS_BEFORE_SPLITTING = 2
_UNITS_PER_BLOCK = 256


def allocate_nearest_first(
    receivers: DataFrame,
    donors: DataFrame,
    metres: int,
    max_per_place: int = MAX_PER_PLACE,
    max_per_cell: int = MAX_PER_CELL,
) -> DataFrame:
    """Return the nonzero `amount` each donor gives each receiver, with their distance in `metres`.

    Receivers have `receiver_id`, `place`, a unique `priority` and their demand in `need`. Donors
    have `donor_id`, `other_place` and their supply in `spare`.

    In a dense area, most members are fully allocated by their nearest pairs. If such an area
    exists, the search radius grows incrementally and only members with remaining supply or demand
    are joined again. Two separate clusters are processed starting from their facing edges. Every
    iteration increases the radius, so the iteration count is bounded by `metres` regardless of
    cluster size.
    """
    receivers = receivers.filter(col("need") > 0)
    donors = donors.filter(col("spare") > 0)
    if max_rows_per_cell(_union_places(receivers, donors), metres) <= max_per_cell:
        return _allocate_within_radius(receivers, donors, metres, max_per_place)
    moves, radii = [], search_radii(metres)
    while radii:
        with keeping_last_step(receivers.sparkSession):
            active_receivers, active_donors, radius = prune_dense_regions(
                receivers, donors, radii[-1], max_per_cell
            )
            moves.append(
                materialize_as_parquet(
                    _allocate_within_radius(
                        active_receivers, active_donors, radius, max_per_place
                    )
                )
            )
        receivers = _subtract_allocated(receivers, moves[-1], "receiver_id", "need")
        donors = _subtract_allocated(donors, moves[-1], "donor_id", "spare")
        if radius == radii[-1]:
            radii.pop()
    return reduce(DataFrame.union, moves)


def _allocate_within_radius(
    receivers: DataFrame, donors: DataFrame, metres: int, max_per_place: int
) -> DataFrame:
    if (
        max_or_default(
            _union_places(receivers, donors).groupBy("place").count(), "count"
        )
        > max_per_place
    ):
        moves = _allocate_by_queue(receivers, donors, metres)
    else:
        moves = _settle(distance_join(receivers, donors, metres))
    return moves.select("receiver_id", "donor_id", "metres", "amount")


def _union_places(receivers: DataFrame, donors: DataFrame) -> DataFrame:
    return receivers.select("place").union(donors.select("other_place"))


def _subtract_allocated(
    members: DataFrame, moves: DataFrame, key: str, remaining_col: str
) -> DataFrame:
    """Subtract allocated amounts from `remaining_col` and drop fully allocated members."""
    allocated = moves.groupBy(key).agg(F.sum("amount").alias("moved"))
    updated = members.join(allocated, key, "left").withColumn(
        remaining_col, col(remaining_col) - zeroifnull("moved")
    )
    return materialize_as_parquet(updated.filter(col(remaining_col) > 0).drop("moved"))


def _receiver_window() -> WindowSpec:
    return Window.partitionBy("receiver_id").orderBy("metres", "donor_id")


def _donor_window() -> WindowSpec:
    return Window.partitionBy("donor_id").orderBy("metres", "priority")


def _sum_preceding(amount: str, view: WindowSpec) -> Column:
    return zeroifnull(F.sum(amount).over(preceding_frame(view)))


def _settle(pairs: DataFrame) -> DataFrame:
    """Solve the allocation for candidate pairs and return those with a positive `amount`.

    Most graphs converge within a few sweeps. A chain of rejections needs one sweep per link, so an
    unconverged graph is split into connected components, and each component that fits in one task
    is allocated in a single sequential pass.
    """
    pairs = pairs.drop("place", "other_place").withColumn("asked", col("need"))
    for _ in range(_CHECKS_BEFORE_SPLITTING):
        pairs = _sweep(pairs)
        if _has_converged(pairs):
            return _extract_moves(pairs)

    labelled_pairs = _with_components(pairs.filter(col("asked") > 0))
    fits_in_task = col("count") <= get_rows_per_salt(pairs.sparkSession)
    pairs = labelled_pairs.filter(~fits_in_task)
    while not _has_converged(pairs):
        pairs = _sweep(pairs)
    return _extract_moves(pairs).unionByName(
        _allocate_sequentially(labelled_pairs.filter(fits_in_task))
    )


def _sweep(pairs: DataFrame) -> DataFrame:
    """Run `_ITERATIONS_PER_CHECK` iterations of deferred acceptance.

    For each pair, the donor offers the supply not requested by its preceding pairs, and the
    receiver requests the demand not covered by its preceding offers. Requests never increase, and
    once none of them changes, the result equals the sequential greedy allocation.
    """
    offered = greatest(col("spare") - _sum_preceding("asked", _donor_window()), lit(0))
    requested = greatest(
        col("need") - _sum_preceding("offered", _receiver_window()), lit(0)
    )
    for _ in range(_ITERATIONS_PER_CHECK):
        pairs = (
            pairs.filter(col("asked") > 0)
            .withColumns({"asked_before": col("asked"), "offered": offered})
            .withColumn("asked", requested)
        )
    return materialize(pairs)


def _has_converged(pairs: DataFrame) -> bool:
    return pairs.filter(col("asked") != col("asked_before")).isEmpty()


def _extract_moves(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("amount", least("asked", "offered")).filter(
        col("amount") > 0
    )


def _with_components(pairs: DataFrame) -> DataFrame:
    """Add each pair's connected `component` and the `count` of pairs in it."""
    node_cols = {
        "a": xxhash64(lit(0), "receiver_id"),
        "b": xxhash64(lit(1), "donor_id"),
    }
    edges = pairs.withColumns(node_cols)
    components = connected_components(edges.select(*node_cols)).withColumnRenamed(
        "node", "a"
    )
    labelled_pairs = materialize_as_parquet(
        lookup_join(edges, components, ["a"]).drop(*node_cols)
    )
    return materialize_as_parquet(
        lookup_join(
            labelled_pairs, labelled_pairs.groupBy("component").count(), ["component"]
        )
    )


def _allocate_sequentially(pairs: DataFrame) -> DataFrame:
    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_component = None
        remaining_demand = {}
        remaining_supply = {}
        for batch in batches:
            amounts = []
            inputs = batch.select(
                ["component", "receiver_id", "need", "donor_id", "spare"]
            )
            for component, receiver, demand, donor, supply in zip(
                *inputs.to_pydict().values()
            ):
                if component != current_component:
                    current_component = component
                    remaining_demand = {}
                    remaining_supply = {}
                amounts.append(
                    min(
                        remaining_demand.setdefault(receiver, demand),
                        remaining_supply.setdefault(donor, supply),
                    )
                )
                remaining_demand[receiver] -= amounts[-1]
                remaining_supply[donor] -= amounts[-1]
            yield batch.append_column("amount", pa.array(amounts, pa.int64()))

    sort_cols = ["component", "metres", "priority", "donor_id"]
    sorted_pairs = pairs.repartition("component").sortWithinPartitions(*sort_cols)
    schema = sorted_pairs.withColumn("amount", lit(None).cast("bigint")).schema
    return sorted_pairs.mapInArrow(allocate_partition, schema).filter(col("amount") > 0)


def _allocate_by_queue(
    receivers: DataFrame, donors: DataFrame, metres: int
) -> DataFrame:
    """Compute the same allocation for dense locations with linear rather than quadratic work.

    Members at the same location are served strictly in order, so a segment of their queue can be
    aggregated into a single receiver or donor. The amounts allocated between segments are then
    distributed to the individual members.
    """
    locations = (
        receivers.select("place").distinct(),
        donors.select("other_place").distinct(),
    )
    location_pairs = materialize(distance_join(*locations, metres))
    receiver_queues = _build_queues(
        receivers.select("place", "priority", "receiver_id", "need"),
        location_pairs.select("place", "other_place", "metres"),
    )
    donor_queues = _build_queues(
        donors.select("other_place", "donor_id", "donor_id", "spare"),
        location_pairs.select("other_place", "place", "metres"),
    )
    receiver_segments = _aggregate_queue_segments(receiver_queues).toDF(
        "place", "priority", "need", "taken_from"
    )
    donor_segments = _aggregate_queue_segments(donor_queues).toDF(
        "other_place", "donor_id", "spare", "given_from"
    )
    pairs = location_pairs.join(receiver_segments, "place").join(
        donor_segments, "other_place"
    )

    segment_moves = _settle(pairs.withColumn("receiver_id", col("taken_from"))).select(
        "metres",
        "amount",
        (col("taken_from") + _sum_preceding("amount", _receiver_window())).alias(
            "taken_from"
        ),
        (col("given_from") + _sum_preceding("amount", _donor_window())).alias(
            "given_from"
        ),
    )
    moves = _distribute_moves(
        _distribute_moves(segment_moves, receiver_queues, "taken_from", "receiver_id"),
        donor_queues,
        "given_from",
        "donor_id",
    )
    return moves.groupBy("receiver_id", "donor_id", "metres").agg(
        F.sum("amount").alias("amount")
    )


def _build_queues(members: DataFrame, location_pairs: DataFrame) -> DataFrame:
    """Order one side's members by location and rank, giving each a unit range [`start`, `end`).

    When two locations are equidistant from a location on the other side, rank breaks the tie. A new
    segment (`stretch`) therefore starts wherever a member of a tied location falls in rank order.
    """
    members = members.toDF("spot", "rank", "member", "units")
    location_pairs = location_pairs.toDF("spot", "partner", "metres")
    shared_locations = members.groupBy("spot").count().filter(col("count") > 1)
    segment_boundaries = (
        location_pairs.join(shared_locations, "spot", "left_semi")
        .join(location_pairs.withColumnRenamed("spot", "rival"), ["partner", "metres"])
        .filter(col("spot") != col("rival"))
        .select("spot", "rival")
        .distinct()
        .join(members.select(col("spot").alias("rival"), "rank"), "rival")
        .select("spot", "rank", lit(0).alias("units"))
    )
    queues = members.unionByName(segment_boundaries, allowMissingColumns=True)
    sort_cols = ["spot", "rank"]
    queues = with_global_running_total(
        queues, sort_cols, isnull("member").cast("int"), "stretch"
    )
    queues = with_global_running_total(
        queues.dropna(subset="member"), sort_cols, col("units"), "end"
    )
    return queues.withColumn("start", col("end") - col("units"))


def _aggregate_queue_segments(queues: DataFrame) -> DataFrame:
    totals = queues.groupBy("spot", "stretch").agg(
        F.min("rank"), F.sum("units"), F.min("start")
    )
    return totals.drop("stretch")


def _distribute_moves(
    moves: DataFrame, queues: DataFrame, offset_col: str, name: str
) -> DataFrame:
    """Split each move among the members whose unit ranges overlap it, using a binned range join.

    A move's range starts at `offset_col`. The member id is returned in the column given by `name`.
    """

    def explode_blocks(start: Column, end: Column) -> Column:
        first_block = floor_div(start, _UNITS_PER_BLOCK)
        last_block = floor_div(end - 1, _UNITS_PER_BLOCK)
        return explode(sequence(first_block, last_block)).alias("block")

    move_start = col(offset_col)
    move_end = col(offset_col) + col("amount")
    member_ranges = queues.select(
        col("member").alias(name),
        "start",
        "end",
        explode_blocks(col("start"), col("end")),
    )
    block_start = col("block") * _UNITS_PER_BLOCK
    overlap_start = greatest(move_start, "start", block_start)
    overlap_end = least(move_end, "end", block_start + _UNITS_PER_BLOCK)
    shifted_offsets = {
        col_name: col(col_name) + overlap_start - move_start
        for col_name in ("taken_from", "given_from")
    }
    return (
        moves.select("*", explode_blocks(move_start, move_end))
        .repartition("block")
        .join(member_ranges, "block")
        .filter(overlap_start < overlap_end)
        .withColumns({**shifted_offsets, "amount": overlap_end - overlap_start})
        .select(*moves.columns, name)
    )

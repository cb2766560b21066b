"""Grid-based spatial joins that only compare points in adjacent cells.

The left side of a join must have a non-null `place` column and the right side an `other_place`
column. Distances are rounded to whole metres.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kickstand.functions.geo import distance_metres, position
from kickstand.operators.frames import max_or_default
from kickstand.operators.graph import connected_components
from kickstand.operators.ranking import top_n_per_key
from kickstand.operators.skew import join_many_to_many, lookup_join
from kickstand.scratch import materialize_as_parquet

_AXES = ("x", "y", "z")
_CELL_COLUMNS = [f"cell_{axis}" for axis in _AXES]

# Cells with more points than this are subdivided before searching, down to the minimum edge length.
CROWD = 256
_MIN_CELL_EDGE_METRES = 0.1
# Points whose Euclidean distances differ by this much can still tie after rounding to whole metres.
_ROUNDING_MARGIN_METRES = 1.5


def search_radii(max_metres: int) -> list[int]:
    """Return radii from `max_metres` down to a few metres, each a quarter of the previous one."""
    return (
        [max_metres, *search_radii(max_metres // 4)]
        if max_metres >= 8
        else [max_metres]
    )


def max_rows_per_cell(rows: DataFrame, edge_metres: int) -> int:
    """Return the row count of the densest cell when `place` is binned into `edge_metres` cells."""
    return max_or_default(
        _with_cell_coordinates(rows, "place", lit(edge_metres))
        .groupBy(*_CELL_COLUMNS)
        .count(),
        "count",
    )


def distance_join(left: DataFrame, right: DataFrame, max_metres: int) -> DataFrame:
    """Return all pairs of left and right rows at most `max_metres` apart, with their distance."""
    radius = lit(max_metres)
    left_cells, right_cells = _assign_grid_cells(
        left.withColumn("radius", radius), right.withColumn("radius", radius)
    )
    return _filter_within_radius(join_many_to_many(left_cells, right_cells, ["cell"]))


def knn_join(
    left: DataFrame, right: DataFrame, tie_break_col: str, limit: int, max_metres: int
) -> DataFrame:
    """Join each left row to its `limit` nearest right rows within `max_metres`.

    The rank is returned in `nearness`. Rows with the same location are searched once. To avoid
    generating every pair in dense areas, the search radius shrinks to one guaranteed to contain
    enough right rows, and only the near edge of a more distant dense cluster is searched.
    """
    exploded_radii = explode(lit(search_radii(max_metres)))
    half_radius = col("radius") / 2
    eligible = top_n_per_key(
        right, ["other_place"], [tie_break_col], limit, "_nth"
    ).drop("_nth")
    targets = materialize_as_parquet(eligible.withColumn("radius", exploded_radii))
    # Any two points in a cube with an edge of half the radius are within the radius of each other.
    cell_counts = (
        _with_cell_coordinates(targets, "other_place", half_radius)
        .groupBy("radius", *_CELL_COLUMNS)
        .count()
    )
    query_points = left.select("place").distinct().withColumn("radius", exploded_radii)
    sufficient_radius = when(col("count") >= limit, col("radius")).otherwise(max_metres)
    searches = (
        _with_cell_coordinates(query_points, "place", half_radius)
        .join(cell_counts, ["radius", *_CELL_COLUMNS], "left")
        .groupBy("place")
        .agg(F.min(sufficient_radius).alias("radius"))
    )
    candidates = _filter_within_radius(
        _contenders(*_assign_grid_cells(searches, targets), limit, 2 * max_metres)
    )
    nearest = top_n_per_key(
        candidates, ["place"], ["metres", tie_break_col], limit, "nearness"
    )
    return lookup_join(left, nearest, ["place"])


def prune_dense_regions(
    left: DataFrame, right: DataFrame, max_metres: int, size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return both sides, pruned, and a radius up to `max_metres` within which no pair is lost.

    Pruning applies only if each side has more than `size` points around some cell. The radius is
    then cut off where the parts of those dense regions nearest the other side reach that size.
    """
    left_points = left.select("place").distinct()
    right_points = right.select(col("other_place").alias("place")).distinct()
    nearby_cells = (
        _explode_nearby_cells(side.withColumn("radius", lit(max_metres)))
        for side in (left_points, right_points)
    )
    if any(
        max_or_default(side.groupBy("cell").count(), "count") <= size
        for side in nearby_cells
    ):
        return left, right, max_metres
    distances = _nearest_distances(
        left_points, right_points, max_metres
    ), _nearest_distances(right_points, left_points, max_metres)
    radius = max(_find_dense_radius(side, max_metres, size) for side in distances)
    left_points, right_points = (
        side.filter(col("metres") <= radius).select("place") for side in distances
    )
    return (
        lookup_join(left, left_points, ["place"], "left_semi"),
        lookup_join(
            right, right_points.toDF("other_place"), ["other_place"], "left_semi"
        ),
        radius,
    )


def cluster_by_distance(rows: DataFrame, max_metres: int) -> DataFrame:
    """Add a `group` label using single-linkage clustering with a threshold of `max_metres`.

    Cells are small enough that all points in a cell are linked. The graph therefore has one node
    per cell and a bounded degree, regardless of row density.
    """
    edge = max_metres / 2
    with_nodes = _with_cell_coordinates(rows, "place", lit(edge)).select(
        *rows.columns, struct(*_CELL_COLUMNS).alias("node")
    )
    points = materialize_as_parquet(with_nodes.select("node", "place").distinct())
    components = connected_components(_find_linked_cells(points, max_metres))
    labelled = lookup_join(with_nodes, components, ["node"], "left")
    return labelled.select(*rows.columns, coalesce("component", "node").alias("group"))


def _nearest_distances(
    points: DataFrame, other_points: DataFrame, max_metres: int
) -> DataFrame:
    """Return each `place` with the distance to its nearest other point, if within `max_metres`."""
    nearest = knn_join(
        points, other_points.toDF("other_place"), "other_place", 1, max_metres
    )
    return materialize_as_parquet(nearest.select("place", "metres"))


def _find_dense_radius(distances: DataFrame, max_metres: int, size: int) -> int:
    """Return the smallest distance cutoff that leaves more than `size` points around some cell.

    Falls back to `max_metres` if no cell is that dense.
    """
    nearby_cells = _explode_nearby_cells(
        distances.withColumn("radius", lit(max_metres))
    )
    ranked = top_n_per_key(nearby_cells, ["cell"], ["metres"], size + 1)
    min_distance = ranked.filter(col("position") > size).agg(F.min("metres")).first()[0]
    return max_metres if min_distance is None else min_distance


def _find_linked_cells(points: DataFrame, max_metres: int) -> DataFrame:
    """Return the cell pairs (`a`, `b`) that contain two points within `max_metres` of each other.

    Comparing one `anchor` point per cell resolves most pairs. A nearest-neighbour search into the
    other cell runs only if the anchors are too far apart but the cells' `spread` around them still
    allows a link.
    """
    anchors = points.groupBy("node").agg(F.min("place").alias("anchor"))
    spread = F.max(distance_metres(col("place"), col("anchor"))).alias("spread")
    cells = materialize_as_parquet(
        lookup_join(points, anchors, ["node"]).groupBy("node", "anchor").agg(spread)
    )
    sides = cells.toDF("a", "place", "spread"), cells.toDF(
        "b", "other_place", "other_spread"
    )
    candidate_pairs = distance_join(*sides, 3 * max_metres).filter(col("a") < col("b"))
    anchor_links = candidate_pairs.filter(col("metres") <= max_metres).select("a", "b")

    # Allow for a rounding error of up to half a metre in each distance.
    max_anchor_distance = max_metres + col("other_spread") + 2
    anchor_distance = distance_metres(col("place"), col("other_place"))
    searches = (
        candidate_pairs.filter(
            col("metres").between(max_metres + 1, max_anchor_distance + col("spread"))
        )
        .drop("place")
        .join(points.toDF("a", "place"), "a")
        .filter(anchor_distance <= max_anchor_distance)
        .select(
            "a", "place", xxhash64("b").alias("cell"), lit(max_metres).alias("radius")
        )
    )
    targets = points.toDF("b", "other_place").withColumn("cell", xxhash64("b"))
    point_links = _filter_within_radius(
        _contenders(searches, targets, 1, max_metres / 2)
    )
    return anchor_links.union(point_links.select("a", "b").distinct())


def _with_cell_coordinates(rows: DataFrame, point_col: str, edge: Column) -> DataFrame:
    coordinates = position(col(point_col))
    return rows.withColumns(
        {
            name: floor(coordinates[axis] / edge)
            for name, axis in zip(_CELL_COLUMNS, _AXES)
        }
    )


def _assign_grid_cells(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a `cell` join key to both sides, shared by rows with equal `radius` and within it."""
    _, edge, cell_key = _grid_expressions()
    right_cells = _with_cell_coordinates(right, "other_place", edge).select(
        *right.drop("radius").columns, cell_key
    )
    return _explode_nearby_cells(left), right_cells


def _grid_expressions() -> tuple[Column, Column, Column]:
    """Return the row's `radius` padded for rounding, the cell edge length and the cell key."""
    padded_radius = col("radius") + 1
    return (
        padded_radius,
        2 * padded_radius,
        xxhash64("radius", *_CELL_COLUMNS).alias("cell"),
    )


def _explode_nearby_cells(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per `cell` within its `radius`, at most two per axis."""
    padded_radius, edge, cell_key = _grid_expressions()
    exploded = rows.withColumn("_centre", position(col("place")))
    for name, axis in zip(_CELL_COLUMNS, _AXES):
        low, high = (
            floor((col("_centre")[axis] + sign * padded_radius) / edge)
            for sign in (-1, 1)
        )
        exploded = exploded.withColumn(name, explode(sequence(low, high)))
    return exploded.select(*rows.columns, cell_key)


def _filter_within_radius(pairs: DataFrame) -> DataFrame:
    with_distance = pairs.withColumn(
        "metres", distance_metres(col("place"), col("other_place"))
    )
    return with_distance.filter(col("metres") <= col("radius")).drop("radius", "cell")


def _contenders(
    searches: DataFrame, targets: DataFrame, limit: int, edge: float
) -> DataFrame:
    """Join on `cell`, keeping at least each search's `limit` nearest targets within its `radius`.

    Dense cells are subdivided iteratively. A search skips any subcell whose bounding box is clearly
    farther away than another subcell that contains enough targets.
    """
    search_columns = searches.columns
    candidate_dfs = []
    while edge > _MIN_CELL_EDGE_METRES:
        dense_cells = targets.groupBy("cell").count().filter(col("count") > CROWD)
        if dense_cells.isEmpty():
            break
        if not candidate_dfs:
            searches = materialize_as_parquet(
                searches.withColumn("_search", monotonically_increasing_id())
            )
        sparse_targets = lookup_join(targets, dense_cells, ["cell"], "left_anti")
        candidate_dfs.append(
            lookup_join(searches.select(*search_columns), sparse_targets, ["cell"])
        )

        edge /= 4
        searched_cells = dense_cells.join(
            searches.select("cell").distinct(), "cell", "left_semi"
        )
        subdivided = _with_cell_coordinates(
            lookup_join(targets, searched_cells, ["cell"], "left_semi"),
            "other_place",
            lit(edge),
        )
        subdivided = materialize_as_parquet(
            subdivided.withColumn("_part", xxhash64("cell", *_CELL_COLUMNS))
        )
        searches = materialize_as_parquet(
            _route_to_subcells(searches, subdivided, limit)
        )
        targets = subdivided.withColumn("cell", col("_part")).select(*targets.columns)
    candidate_dfs.append(searches.select(*search_columns).join(targets, "cell"))
    return reduce(DataFrame.unionByName, candidate_dfs)


def _route_to_subcells(
    searches: DataFrame, targets: DataFrame, limit: int
) -> DataFrame:
    """Route each `_search` to every subcell (`_part`) that may contain a nearest target."""
    target_xyz = position(col("other_place"))
    search_xyz = position(col("place"))
    box = col("_box")
    corners = [
        struct(*(agg_func(target_xyz[axis]).alias(axis) for axis in _AXES)).alias(
            corner
        )
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    box_stats = struct(count("*").alias("targets"), *corners).alias("_box")
    bounding_boxes = targets.groupBy("cell", "_part").agg(box_stats)

    axis_offsets = [
        (box["low"][axis] - search_xyz[axis], search_xyz[axis] - box["high"][axis])
        for axis in _AXES
    ]
    min_distance = sqrt(
        sum(greatest(*offsets, lit(0.0)) ** 2 for offsets in axis_offsets)
    )
    max_distance = sqrt(sum(least(*offsets) ** 2 for offsets in axis_offsets))
    sufficient_radius = when(box["targets"] >= limit, max_distance)
    upper_bound = least(
        "radius", F.min(sufficient_radius).over(Window.partitionBy("_search"))
    )
    search_boxes = lookup_join(searches, bounding_boxes, ["cell"]).withColumn(
        "_enough", upper_bound
    )
    candidates = search_boxes.filter(
        min_distance <= col("_enough") + _ROUNDING_MARGIN_METRES
    )
    return candidates.withColumn("cell", col("_part")).select(*searches.columns)

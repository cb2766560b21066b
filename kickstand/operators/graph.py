"""Iterative graph algorithms that truncate lineage using the shared checkpoint directory."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from kickstand.operators.skew import SALT_COLUMN, salt_hot_keys
from kickstand.scratch import cached, keeping_last_step, materialize_as_parquet

# A node's starting score and its score after each iteration between two convergence checks.
_SCORE_HISTORY_COLUMNS = [f"score_{step}" for step in range(7)]

_MIN_EDGES_PER_TASK = 20_000
_MAX_EDGES_PER_TASK = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` of every `node` that has an edge (`a`, `b`) to another node.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours.
    This shrinks the graph by a constant factor, so even a long chain needs only O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Components can
    be any size, but one task processes all edges of a node, so degrees should be bounded.
    """
    with keeping_last_step(edges_df.sparkSession):
        return materialize_as_parquet(
            _compute_components(edges_df), edges_df.sparkSession
        )


def _compute_components(edges_df: DataFrame) -> DataFrame:
    loop_session = _create_non_adaptive_session(edges_df.sparkSession)
    edges_df = materialize_as_parquet(
        edges_df.filter(col("a") != col("b")), loop_session
    )
    leader_dfs = []
    total_edges = remaining_edges = edges_df.count()
    while remaining_edges:
        _tune_shuffle_partitions(loop_session, remaining_edges)
        leader_dfs.append(
            materialize_as_parquet(_select_leaders(edges_df, seed=str(len(leader_dfs))))
        )
        edges_df = materialize_as_parquet(_contract_edges(edges_df, leader_dfs[-1]))
        remaining_edges = edges_df.count()

    _tune_shuffle_partitions(loop_session, total_edges)
    labels_df = edges_df.toDF("node", "component")
    for leaders_df in reversed(leader_dfs):
        joined_df = leaders_df.join(
            labels_df.toDF("leader", "component"), "leader", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels_df


def _select_leaders(edges_df: DataFrame, seed: str) -> DataFrame:
    """Return the `leader` that each `node` is contracted into."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates_df.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    return (
        edges_df.join(leaders_df.toDF("a", "new_a"), "a")
        .join(leaders_df.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def stationary_distribution(
    edges_df: DataFrame, damping: float, tolerance: float = 0.001
) -> DataFrame:
    """Return each `node`'s PageRank `probability` over edges (`source`, `target`, `weight`).

    With probability `damping`, the random walk follows an edge chosen by weight. Otherwise, and at
    dangling nodes, it teleports to a random node. The relative error is at most `tolerance`.

    Teleportation is uniform, so the result is proportional to the solution of
    `score = 1 + damping * inflow(score)`. Once all residuals of an iteration lie in an interval
    containing zero, its width bounds the relative error of every normalized score.
    """
    with keeping_last_step(edges_df.sparkSession):
        return materialize_as_parquet(
            _run_power_iteration(edges_df, damping, tolerance), edges_df.sparkSession
        )


def _run_power_iteration(
    edges_df: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    loop_session = _create_non_adaptive_session(edges_df.sparkSession)
    transitions_df = materialize_as_parquet(
        _build_transition_edges(edges_df, damping), loop_session
    )
    transition_count = transitions_df.count()
    _tune_shuffle_partitions(loop_session, transition_count)
    scores_df = transitions_df.filter("stays").select(
        col("target").alias("node"), "lanes", lit(1 / (1 - damping)).alias("score")
    )
    error = math.inf if transition_count else 0.0
    # Partition and cache the edges once so that each iteration shuffles only the scores.
    with cached(transitions_df.repartition("source", SALT_COLUMN)) as partitioned_df:
        while error > tolerance / (1 + tolerance):
            history_df = scores_df.withColumnRenamed("score", _SCORE_HISTORY_COLUMNS[0])
            for iteration in range(1, len(_SCORE_HISTORY_COLUMNS)):
                history_df = _step(partitioned_df, history_df, iteration)
            scores_df, error = _extrapolate(materialize_as_parquet(history_df))
    probability = col("score") / lit(scores_df.agg(F.sum("score")).first()[0])
    return scores_df.select("node", probability.alias("probability"))


def _build_transition_edges(edges_df: DataFrame, damping: float) -> DataFrame:
    """Return edges with their damped transition probability (`share`), salted for hot sources.

    Every node also gets a zero-weight self-loop, flagged by `stays`, so that it is never dropped
    from the scores. The self-loop stores the node's number of salt buckets in `lanes`.
    """
    endpoints_df = edges_df.select("source", "weight").union(
        edges_df.select("target", lit(0))
    )
    nodes_df = endpoints_df.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edges_df, nodes_df = salt_hot_keys(edges_df, nodes_df, ["source"])
    transition_prob = damping * col("weight") / col("outgoing")
    transitions_df = edges_df.join(nodes_df, ["source", SALT_COLUMN]).select(
        "source",
        SALT_COLUMN,
        "target",
        transition_prob.alias("share"),
        lit(False).alias("stays"),
    )
    self_loops_df = (
        nodes_df.groupBy("source")
        .agg(F.min(SALT_COLUMN).alias(SALT_COLUMN), count("*").alias("lanes"))
        .withColumns({"target": col("source"), "share": lit(0.0), "stays": lit(True)})
    )
    return transitions_df.unionByName(self_loops_df, allowMissingColumns=True)


def _step(
    transitions_df: DataFrame, history_df: DataFrame, iteration: int
) -> DataFrame:
    """Run one power iteration, appending a score column to the `iteration` existing ones."""
    exploded_salt = explode(sequence(lit(0), col("lanes") - 1)).alias(SALT_COLUMN)
    sources_df = history_df.select(
        col("node").alias("source"), exploded_salt, *_SCORE_HISTORY_COLUMNS[:iteration]
    )
    inflow = F.sum(col("share") * col(_SCORE_HISTORY_COLUMNS[iteration - 1]))
    prior_scores = [
        F.max(when(col("stays"), col(name))).alias(name)
        for name in _SCORE_HISTORY_COLUMNS[:iteration]
    ]
    return (
        transitions_df.join(sources_df.hint("shuffle_hash"), ["source", SALT_COLUMN])
        .groupBy(col("target").alias("node"))
        .agg(
            F.max("lanes").alias("lanes"),
            *prior_scores,
            (1 + inflow).alias(_SCORE_HISTORY_COLUMNS[iteration]),
        )
    )


def _extrapolate(history_df: DataFrame) -> tuple[DataFrame, float]:
    """Extrapolate scores from their history and return them with the range of their residuals.

    Reduced rank extrapolation combines the iterates to minimize the residual, which saves more than
    half of the iterations. Falls back to the last iterate if the combination is no better.
    """
    iterates = [col(name) for name in _SCORE_HISTORY_COLUMNS[1:]]
    residuals = [
        col(curr) - col(prev) for prev, curr in pairwise(_SCORE_HISTORY_COLUMNS)
    ]
    dot_products = history_df.agg(
        *[F.sum(x * y) for x in residuals for y in residuals]
    ).first()
    gram = np.reshape(dot_products, (len(residuals), len(residuals)))
    ridge = 1e-12 * (1e-12 + gram.trace()) * np.eye(len(residuals))
    weights = np.linalg.solve(gram + ridge, np.ones(len(residuals)))

    def weighted_sum(values: list[Column]) -> Column:
        return sum(
            float(weight) * value
            for weight, value in zip(weights / weights.sum(), values)
        )

    def summarize_residual(residual: Column) -> Column:
        spread = greatest(F.max(residual), lit(0)) - least(F.min(residual), lit(0))
        return struct(F.sum(F.abs(residual)).alias("total"), spread.alias("spread"))

    combined_stats, last_stats = history_df.agg(
        summarize_residual(weighted_sum(residuals)), summarize_residual(residuals[-1])
    ).first()
    score, stats = (
        (weighted_sum(iterates), combined_stats)
        if combined_stats.total < last_stats.total
        else (iterates[-1], last_stats)
    )
    return history_df.select("node", "lanes", score.alias("score")), stats.spread


def _create_non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Create a session without adaptive query execution, leaving the caller's config unchanged.

    AQE replans after every shuffle. The iterations repeat shuffles of known size, so replanning
    would only add overhead.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.constraintPropagation.enabled", "false")
    return session


def _tune_shuffle_partitions(spark: SparkSession, edge_count: int) -> None:
    """Scale shuffle partitions with the edge count, exceeding the cores only to cap task size."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, edge_count // _MIN_EDGES_PER_TASK
    )
    num_partitions = max(useful_parallelism, edge_count // _MAX_EDGES_PER_TASK + 1)
    spark.conf.set("spark.sql.shuffle.partitions", num_partitions)

"""Connected components of a document graph whose nodes may have arbitrarily high degree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from kickstand.llm.steps import materialize, materialize_with_metrics, aggregate_groups


def find_min_id_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to its `component`, the smallest reachable id.

    The smallest id of each component is omitted. Large-star and small-star steps alternate until
    every component is a star centred on its smallest id, which takes O(log^2 n) steps in the worst
    case (Kiveris et al., "Connected components in MapReduce and beyond", 2014). Each step is an
    aggregation and a salted join, so a node's neighbours are never collected in a single task.
    """
    src_col, dst_col = pairs_df.columns
    oriented_df = pairs_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("end")
    )
    edges_df, metrics = materialize_with_metrics(
        oriented_df.filter("node > end").distinct()
    )
    while metrics["rows"]:
        reversed_df = edges_df.select(
            col("end").alias("node"), col("node").alias("end")
        )
        # In a star, any node with a smaller neighbour has degree 1.
        unconverged_nodes = aggregate_groups(
            edges_df.union(reversed_df),
            "node",
            least=F.min("end"),
            having="least < node AND members > 1",
        )
        if not unconverged_nodes.count:
            break
        edges_df = _small_star(
            _large_star(unconverged_nodes.attach(reversed_df, "left"))
        )
    return edges_df.toDF("doc_id", "component")


def _large_star(reversed_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    relinked_df = reversed_df.select(
        col("end").alias("node"), coalesce("least", "node").alias("end")
    )
    return materialize(relinked_df.distinct())


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    multi_parent_nodes = aggregate_groups(
        edges_df, "node", least=F.min("end"), having="members > 1"
    )
    if not multi_parent_nodes.count:
        return edges_df
    child = when(col("end") > col("least"), col("end")).otherwise(col("node"))
    relinked_df = multi_parent_nodes.attach(edges_df, "left").select(
        child.alias("node"), coalesce("least", "end").alias("end")
    )
    return materialize(relinked_df.distinct())


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add each row's `component`, defaulting to its own `doc_id` if it has no match."""
    joined_df = df.join(components_df, "doc_id", "left")
    return joined_df.withColumn("component", coalesce("component", "doc_id"))

"""Helpers for materializing intermediate tables and joining to skewed groups.

The corpus operators write each step to the shared checkpoint directory. Losing an executor then
recomputes at most part of one step, and the next step is planned with accurate size statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, min_by, struct, to_json

from kickstand.operators import skew
from kickstand.scratch import materialize_as_parquet

# A broadcast up to this size is worthwhile to avoid shuffling the document texts.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ID = 32

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, with immediate cleanup of the shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_as_parquet(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize`, collecting the row count (as "rows") and `metrics` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(
        rows.observe(observation, F.count(lit(1)).alias("rows"), *metric_cols)
    )
    return materialized_df, observation.get


@dataclass(frozen=True)
class MaterializedGroups:
    """A materialized `table` with one row per group: `keys`, size (`members`) and aggregates."""

    table: DataFrame
    keys: Sequence[str]
    count: int
    largest: int

    def attach(
        self, rows: DataFrame, how: str = "inner", partners: DataFrame | None = None
    ) -> DataFrame:
        """Join `rows` on the group keys to the group table, or to `partners` if given.

        Group sizes are already known, so hot keys are salted without another count.
        """
        partners = self.table if partners is None else partners
        if self.largest <= skew.get_rows_per_salt(rows.sparkSession):
            return rows.join(partners, list(self.keys), how)
        hot_keys = skew.find_hot_keys(self.table, self.keys, "members")
        rows, partners = skew.apply_salt(rows, partners, self.keys, hot_keys)
        return rows.join(partners, [*self.keys, skew.SALT_COLUMN], how).drop(
            skew.SALT_COLUMN
        )


def aggregate_groups(
    rows: DataFrame, *keys: str, having: Column | str = "true", **aggregates: Column
) -> MaterializedGroups:
    """Aggregate rows by key and materialize the groups that satisfy `having`."""
    agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = rows.groupBy(*keys).agg(F.count(lit(1)).alias("members"), *agg_cols)
    return materialize_groups(groups.filter(having), *keys)


def materialize_groups(groups: DataFrame, *keys: str) -> MaterializedGroups:
    """Materialize a pre-aggregated table with one row per key and its group size in `members`."""
    table, metrics = materialize_with_metrics(groups, largest=F.max("members"))
    return MaterializedGroups(table, keys, metrics["rows"], metrics["largest"] or 0)


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    return broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table


def filter_documents_by_id(
    docs: DataFrame, ids: DataFrame, id_count: int, how: str
) -> DataFrame:
    """Keep (`how="semi"`) or drop (`how="anti"`) the documents whose `doc_id` is in `ids`.

    `id_count` is an upper bound on the number of ids. Texts are shuffled only if there are too
    many ids to broadcast.
    """
    lookup_ids = broadcast_if_small(
        ids.select("doc_id").alias("wanted"), id_count * _BYTES_PER_ID
    )
    return docs.alias("docs").join(
        lookup_ids, col("docs.doc_id") == col("wanted.doc_id"), how
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept` in `decisions`, with all their columns.

    `decisions` has one row per row of `docs`. Rows with a null id are always retained. A duplicate
    id is retained if any of its rows is kept, and is deduplicated on (`doc_id`, `text`) by choosing
    the row whose JSON representation sorts first.
    """
    keyed_decisions = decisions.filter(col("doc_id").isNotNull())
    affected_ids = aggregate_groups(
        keyed_decisions, "doc_id", kept=F.max("kept"), having="NOT kept OR members > 1"
    )
    unaffected_docs = filter_documents_by_id(
        docs, affected_ids.table, affected_ids.count, "anti"
    )
    if affected_ids.largest <= 1:
        return unaffected_docs
    duplicate_docs = filter_documents_by_id(
        docs, affected_ids.table.filter("kept"), affected_ids.count, "semi"
    )
    duplicate_groups = duplicate_docs.select(
        "doc_id", "text", struct("*").alias("row")
    ).groupBy("doc_id", "text")
    deduplicated_docs = duplicate_groups.agg(min_by("row", to_json("row")).alias("row"))
    return unaffected_docs.union(deduplicated_docs.select("row.*"))

"""Idempotent merges of staged rows into a target table.

Unless documented otherwise, `staged_df` must have at most one row per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from kickstand.operators.ranking import top_n_per_key
from kickstand.operators.sequences import cumulative_frame


def find_new_rows(
    target_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return staged rows whose key is not in the target, for first-write-wins appends."""
    # An anti-join cannot broadcast its left side. Semi-joining the target to the staged keys first
    # lets a small batch filter a large table without shuffling it.
    existing_keys_df = target_df.select(*keys).join(staged_df, list(keys), "left_semi")
    return staged_df.join(existing_keys_df, list(keys), "left_anti").select(
        *staged_df.columns
    )


def replace_by_key(
    target_df: DataFrame, staged_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace target rows with the staged rows that match by key, and insert the rest."""
    return target_df.join(staged_df, list(keys), "left_anti").unionByName(staged_df)


def upsert(
    target_df: DataFrame,
    staged_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert staged rows into the target, applying any number of rows per key in `order`.

    `update_columns` take their values from the key's last write, including nulls. All other
    columns keep the values from its first write.
    """
    writes_df = target_df.unionByName(
        staged_df.select(*target_df.columns, struct(*order).alias("_order")),
        allowMissingColumns=True,
    )
    write_order = struct(isnotnull("_order"), "_order")
    agg_exprs = [
        (max_by if name in update_columns else min_by)(name, write_order).alias(name)
        for name in target_df.columns
        if name not in keys
    ]
    return writes_df.groupBy(*keys).agg(*agg_exprs).select(*target_df.columns)


def build_scd2_versions(
    current_df: DataFrame,
    records_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build the new SCD Type 2 versions for a backlog of fetched records.

    `current_df` holds each key's current version and its `valid_from`. `records_df` is applied in
    order of `fetched_at` and `fetch_id`. A record opens a new version if its `tracked_columns`
    differ from the previous version and it was fetched after that version's `valid_from`.

    Returns the key, the tracked columns, `valid_from`, `valid_to`, the `fetch_id` that opened the
    version, and whether it `closes` an earlier one. The backlog is processed in one pass, with one
    row per fetch timestamp in each key's window.
    """
    tracked_values = struct(*tracked_columns).alias("values")
    current_start_df = current_df.select(key, col("valid_from").alias("since"))
    incoming_df = (
        records_df.groupBy(key, col("fetched_at").alias("valid_from"), tracked_values)
        .agg(F.min("fetch_id").alias("fetch_id"))
        .join(current_start_df, key, "left")
        .filter(col("since").isNull() | (col("valid_from") > col("since")))
        .drop("since")
    )
    existing_df = current_df.select(key, "valid_from", tracked_values)
    states_df = _resolve_simultaneous_records(
        incoming_df.unionByName(existing_df, allowMissingColumns=True), key
    )

    key_window = Window.partitionBy(key).orderBy("valid_from")
    changes_df = states_df.withColumn("former", lag("values").over(key_window)).filter(
        col("fetch_id").isNotNull() & ~col("values").eqNullSafe(col("former"))
    )
    return changes_df.select(
        key,
        "values.*",
        "valid_from",
        lead("valid_from").over(key_window).alias("valid_to"),
        "fetch_id",
        col("former").isNotNull().alias("closes"),
    )


def _resolve_simultaneous_records(records_df: DataFrame, key: str) -> DataFrame:
    """Return the effective record for each key and fetch timestamp.

    A key can change only once per timestamp. If simultaneous records conflict, the first is used
    unless it repeats the previous state, in which case the second (`rival`) is used. Each choice is
    therefore either independent of the previous one (`fixed`) or carries it over, inverting it
    (`flips`) when both timestamps have the same first values. The parity of the flips since the
    last fixed choice resolves all timestamps without iteration.
    """
    record = struct("fetch_id", "values")
    top_two_df = top_n_per_key(records_df, [key, "valid_from"], ["fetch_id"], 2)
    candidates_df = top_two_df.groupBy(key, "valid_from").agg(
        F.min(record).alias("first"), F.max(record).alias("rival")
    )
    key_window = Window.partitionBy(key).orderBy("valid_from")
    matches_prev_first = col("first.values").eqNullSafe(
        lag("first.values").over(key_window)
    )
    matches_prev_second = col("first.values").eqNullSafe(
        lag("rival.values").over(key_window)
    )
    flagged_df = candidates_df.withColumns(
        {
            "flips": matches_prev_first,
            "fixed": matches_prev_first == matches_prev_second,
        }
    )
    chained_df = flagged_df.withColumn(
        "chain", count_if("fixed").over(cumulative_frame(key_window))
    )
    flip_count = count_if("flips").over(
        cumulative_frame(Window.partitionBy(key, "chain").orderBy("valid_from"))
    )
    effective_record = when(flip_count % 2 == 1, col("rival")).otherwise(col("first"))
    return chained_df.withColumn("winner", effective_record).select(
        key, "valid_from", "winner.*"
    )

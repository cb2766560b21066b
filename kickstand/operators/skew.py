"""Joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kickstand.scratch import materialize

SALT_COLUMN = "_lane"

# Session config for the target number of rows of one key per task.
ROWS_PER_SALT_SETTING = "spark.kickstand.rowsPerLane"
DEFAULT_ROWS_PER_SALT = 1_000_000

# At two longs per key, a million hot keys take 16 MB.
_MAX_BROADCAST_KEYS = 1_000_000


def get_rows_per_salt(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large `df` to a lookup table with few rows per key (inner, left, semi or anti).

    A small lookup table is broadcast. A larger one is shuffled, with the hot keys of `df` salted.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    df, lookup_df = salt_hot_keys(df, lookup_df, keys)
    return df.join(lookup_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_many_to_many(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join, salting keys that produce many output rows even if both sides have few."""
    keys = list(keys)
    if is_broadcastable(left_df) and is_broadcastable(right_df):
        return left_df.join(right_df, keys)
    # Cap the fan-out so that a key never gets more salt buckets than it has left-side rows.
    fan_out = least(count("*"), lit(get_rows_per_salt(left_df.sparkSession))).alias(
        "copies"
    )
    key_counts_df = (
        left_df.groupBy(*keys).count().join(right_df.groupBy(*keys).agg(fan_out), keys)
    )
    hot_keys_df = find_hot_keys(
        key_counts_df.withColumn("pairs", col("count") * col("copies")), keys, "pairs"
    )
    left_df, right_df = apply_salt(left_df, right_df, keys, hot_keys_df)
    return left_df.join(right_df, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def salt_hot_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Find the hot keys of `left_df` by row count, then salt both sides with `apply_salt`."""
    hot_keys_df = (
        None
        if is_broadcastable(left_df)
        else find_hot_keys(left_df.groupBy(*keys).count(), keys, "count")
    )
    return apply_salt(left_df, right_df, keys, hot_keys_df)


def find_hot_keys(
    key_counts_df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame | None:
    """Return the hash and salt bucket count of each key needing multiple buckets, or None."""
    num_salts = ceil(col(count_col) / get_rows_per_salt(key_counts_df.sparkSession))
    grouped_by_hash = key_counts_df.filter(num_salts > 1).groupBy(
        xxhash64(*keys).alias("_key")
    )
    hot_keys_df = materialize(grouped_by_hash.agg(F.max(num_salts).alias("_lanes")))
    hot_key_count = hot_keys_df.count()
    if not hot_key_count:
        return None
    return (
        broadcast(hot_keys_df) if hot_key_count <= _MAX_BROADCAST_KEYS else hot_keys_df
    )


def apply_salt(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides to limit the rows of `left_df` per key and salt.

    A hot key's left-side rows are distributed across its salt buckets, and its right-side rows are
    replicated to each bucket. All other keys use a single bucket. The salt is a hash of the row,
    so it is deterministic across task retries.
    """
    if hot_keys_df is None:
        default_salt = lit(0).cast("bigint")
        return left_df.withColumn(SALT_COLUMN, default_salt), right_df.withColumn(
            SALT_COLUMN, default_salt
        )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key", xxhash64(*keys))
        return hashed_df.join(hot_keys_df, "_key", "left").fillna({"_lanes": 1})

    row_salt = pmod(xxhash64(*left_df.columns), col("_lanes"))
    exploded_salt = explode(sequence(lit(0), col("_lanes") - 1))
    return (
        with_salt_count(left_df).select(*left_df.columns, row_salt.alias(SALT_COLUMN)),
        with_salt_count(right_df).select(
            *right_df.columns, exploded_salt.alias(SALT_COLUMN)
        ),
    )

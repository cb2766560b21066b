"""Exact Jaccard similarity joins on documents' `shingles`, given as arrays of distinct values."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from kickstand.llm.steps import materialize, materialize_groups, aggregate_groups
from kickstand.operators.skew import get_rows_per_salt

# A bitmap of 64-bit words. Each bit is the parity of a set's shingle count in one hash bucket.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(8)]


def confirmed(candidates_df: DataFrame, sets_df: DataFrame, percent: int) -> DataFrame:
    """Return distinct candidate pairs (`doc_id`, `other_id`) with Jaccard similarity >= `percent`%."""
    pairs_df = materialize(candidates_df.select("doc_id", "other_id").distinct())
    other_sets_df = sets_df.select(
        col("doc_id").alias("other_id"), col("shingles").alias("others")
    )
    joined_df = aggregate_groups(pairs_df, "other_id").attach(
        pairs_df.join(sets_df, "doc_id"), partners=other_sets_df
    )
    overlap = F.size(array_intersect("shingles", "others"))
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles"), F.size("others"), percent
    )
    return joined_df.filter(is_similar).select("doc_id", "other_id")


def find_cross_component_candidates(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return candidates (`doc_id`, `other_id`) covering all similar pairs across components.

    Uses prefix and positional filtering (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008). With each set ordered from rare to common, the overlap of two sets
    is bounded by `left`, the number of shingles from their first common one onward. A set therefore
    only needs to be joined on its rarest shingles, and documents that share nothing but a
    boilerplate passage are never compared.

    Members of a shingle's largest component are not joined to each other. Joined sets differ in at
    least their unshared shingles plus one per differing parity bit (Sandes et al., "Bitmap filter",
    2020). This bound is evaluated in the join condition, so near misses are never emitted as rows.
    """
    prefixes_df = _select_prefix_shingles(sets_df, percent)
    cross_component_shingles = aggregate_groups(
        prefixes_df,
        "shingle",
        smallest=F.min("size"),
        across=_spans_multiple_components(),
        having="across",
    )
    filtered_df = materialize(
        cross_component_shingles.attach(prefixes_df)
        .filter(
            _meets_jaccard_threshold(col("left"), col("size"), col("smallest"), percent)
        )
        .select(*prefixes_df.columns)
    )
    hamming_distance = sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in _PARITY_COLUMNS
    )
    bitmap_bound = shiftright(col("shared") + col("other_shared") - hamming_distance, 1)
    max_overlap = least("left", "other_left", bitmap_bound)
    is_candidate = _meets_jaccard_threshold(
        max_overlap, col("size"), col("other_size"), percent
    )
    candidates_df = _self_join_across_components(filtered_df).filter(is_candidate)
    id_cols = "doc_id", "other_doc_id"
    return candidates_df.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("other_id")
    )


def _self_join_across_components(df: DataFrame) -> DataFrame:
    """Self-join on `shingle` across different components, prefixing right columns with `other_`.

    To handle skew, each shingle's rows are hashed into blocks on both sides, and each pair of
    blocks is a separate join key.
    """
    component_counts_df = df.groupBy("shingle", "component").count()
    shingle_stats_df = component_counts_df.groupBy("shingle").agg(
        max_by("component", "count").alias("main"),
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    with_stats_df = materialize_groups(
        shingle_stats_df.filter("outsiders > 0"), "shingle"
    ).attach(df)
    spark = df.sparkSession
    block_size = math.isqrt(get_rows_per_salt(spark))

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), ceil(col(count_col) / block_size)).alias(
            f"of_{count_col}"
        )

    def explode_blocks(count_col: str) -> Column:
        block_ids = sequence(lit(0), ceil(col(count_col) / block_size) - 1)
        return explode(block_ids).alias(f"of_{count_col}")

    join_keys = ["shingle", "of_members", "of_outsiders"]
    left_df = with_stats_df.select(
        *df.columns, "main", assign_block("members"), explode_blocks("outsiders")
    )
    right_df = with_stats_df.filter("component != main").select(
        "shingle",
        explode_blocks("members"),
        assign_block("outsiders"),
        *(col(name).alias(f"other_{name}") for name in df.columns),
    )
    # Block pairs are small but slow to join, so fix the partition count to prevent AQE coalescing.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = left_df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *join_keys
    )
    return repartitioned_df.join(right_df, join_keys).filter(
        "component = main OR component > other_component"
    )


def _select_prefix_shingles(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the rarest of the shingles it shares with other components."""
    exploded_df = sets_df.select(
        explode("shingles").alias("shingle"),
        "doc_id",
        "component",
        F.size("shingles").alias("size"),
    )
    shared_shingles = aggregate_groups(
        exploded_df, "shingle", across=_spans_multiple_components(), having="across"
    )
    doc_window = Window.partitionBy("doc_id", "size")
    frequency_window = doc_window.orderBy(desc("members"), "shingle")
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    word_index = pmod(shiftright("shingle", 6), lit(len(_PARITY_COLUMNS)))
    parity_exprs = [
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        .over(doc_window)
        .alias(name)
        for i, name in enumerate(_PARITY_COLUMNS)
    ]
    ranked_df = shared_shingles.attach(exploded_df).select(
        *exploded_df.columns,
        row_number().over(frequency_window).cast("long").alias("left"),
        count("*").over(doc_window).alias("shared"),
        *parity_exprs,
    )
    return materialize(
        ranked_df.filter(100 * col("left") >= percent * col("size").cast("long"))
    )


def _spans_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether sets with these sizes and `overlap` have Jaccard similarity >= `percent`%."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        size.cast("long") + other_size
    )

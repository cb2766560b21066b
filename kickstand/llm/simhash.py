"""SimHash fingerprints and near-duplicate search by Hamming distance.

The search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007.
When the bits are split into radius + 1 blocks, two fingerprints within the radius match on at least
one block. Each block is the bucket key of one hash table. Oversized buckets are recursively split
on their remaining bits rather than truncated, so extra tables are added only for skewed keys.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_set,
    inline,
    lit,
    size,
    struct,
)

from kickstand.llm import texts as T
from kickstand.llm.components import find_min_id_components, with_component
from kickstand.llm.steps import MaterializedGroups, materialize, aggregate_groups
from kickstand.operators.frames import create_literal_df
from kickstand.scratch import keeping_last_step

FINGERPRINT_BITS = 64

# Common words tend to be short, so word length, capped at this many bytes, is a proxy for rarity.
_MAX_WORD_WEIGHT = 12
_PAIRS_SCHEMA = "array<struct<doc_id:long, other_id:long, distance:int>>"
_LINKS_SCHEMA = "array<struct<doc_id:long, other_id:long>>"


def fingerprint(text: Column | str) -> Column:
    """Compute the 64-bit SimHash of a text, or 0 if it is null or has no words.

    Each distinct lowercased word adds its weight to the bits set in its hash and subtracts it from
    the rest. The weight is length * (1 + log(count)), and a tie gives a 0 bit. Weights are integers
    that depend only on the text, so the fingerprint is the same in every corpus.
    """
    return T.sliced_udf(_compute_fingerprints, "long")(T.sanitize_text(text))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Return `doc_id`, `other_id` and `distance` for distinct fingerprints within `radius` bits.

    The input must have `doc_id` and `fingerprint`; rows where either is null are ignored. Each
    fingerprint is represented by its minimum id, and `doc_id` is the smaller id of each pair.
    """
    buckets_df = _build_buckets(
        _group_by_fingerprint(fingerprints_df).table, radius, bucket_size
    )
    pairs_udf = T.sliced_udf(
        partial(_find_bucket_pairs, radius=radius), _PAIRS_SCHEMA, 1 << 14
    )
    return (
        buckets_df.select(pairs_udf("bucket").alias("pairs"))
        .select(inline("pairs"))
        .distinct()
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame, radius: int = 3, bucket_size: int = 256
) -> DataFrame:
    """Add or replace `class_id` on rows with `doc_id` and `fingerprint`, keeping all other columns.

    `class_id` is the minimum id in the row's connected component, where edges link fingerprints
    within `radius` bits. Duplicate rows get the same result. A row with a null id or fingerprint is
    a singleton cluster labeled with its own id. Empty input returns no rows.
    """
    groups = _group_by_fingerprint(fingerprints_df)
    edges_udf = T.sliced_udf(
        partial(_find_spanning_links, radius=radius), _LINKS_SCHEMA, 1 << 14
    )
    with keeping_last_step(fingerprints_df.sparkSession):
        edges_df = _build_buckets(groups.table, radius, bucket_size).select(
            edges_udf("bucket").alias("links")
        )
        labeled_df = with_component(
            groups.table, find_min_id_components(edges_df.select(inline("links")))
        )
        components_df = materialize(labeled_df.select("fingerprint", "component"))

    rows_df = fingerprints_df.drop("class_id").select(
        "doc_id", "fingerprint", struct("*").alias("row")
    )
    clustered_df = groups.attach(
        rows_df.filter(_has_id_and_fingerprint()), partners=components_df
    )
    singletons_df = rows_df.filter(~_has_id_and_fingerprint()).withColumn(
        "component", col("doc_id")
    )
    return clustered_df.unionByName(singletons_df).select(
        "row.*", col("component").alias("class_id")
    )


def _has_id_and_fingerprint() -> Column:
    return col("doc_id").isNotNull() & col("fingerprint").isNotNull()


def _group_by_fingerprint(fingerprints_df: DataFrame) -> MaterializedGroups:
    min_id = F.min("doc_id").cast("long")
    return aggregate_groups(
        fingerprints_df.filter(_has_id_and_fingerprint()), "fingerprint", doc_id=min_id
    )


def _build_buckets(distinct_df: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Build buckets of 2 to `bucket_size` fingerprints that cover every pair within `radius`."""
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError(
            "the radius must not be negative, and a bucket must hold 2 ** radius"
        )
    pending_df = distinct_df.select(
        "doc_id", "fingerprint", lit(0).cast("long").alias("mask")
    )
    masks, completed_dfs = {0}, []
    while True:
        # Each mask selects one table's key blocks. The mask count depends only on radius and depth.
        mask_pairs = [
            (mask, extended_mask)
            for mask in masks
            for extended_mask in _extend_mask(mask, radius)
        ]
        masks_df = broadcast(
            create_literal_df(
                distinct_df.sparkSession, mask_pairs, "mask long, longer long"
            )
        )
        entries_df = pending_df.join(masks_df, "mask").select(
            "doc_id",
            "fingerprint",
            col("longer").alias("mask"),
            col("fingerprint").bitwiseAND(col("longer")).alias("key"),
        )
        if completed_dfs:
            entries_df = entries_df.distinct()
        oversized = aggregate_groups(
            entries_df, "mask", "key", having=col("members") > bucket_size
        )
        completed_dfs.append(
            oversized.attach(entries_df, "anti") if oversized.count else entries_df
        )
        if not oversized.count:
            break
        pending_df, masks = materialize(oversized.attach(entries_df, "semi")), {
            mask for _, mask in mask_pairs
        }
    members = collect_set(struct("doc_id", "fingerprint")).alias("bucket")
    buckets_df = (
        reduce(DataFrame.unionByName, completed_dfs).groupBy("mask", "key").agg(members)
    )
    return buckets_df.filter(size("bucket") > 1)


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits into radius + 1 blocks and return `mask | block` for each, signed."""
    unset_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    blocks = np.array_split(np.array(unset_bits, np.int64), radius + 1)
    return [mask | int(np.bitwise_or.reduce(np.int64(1) << block)) for block in blocks]


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    words = T.split_words(pc.utf8_lower(texts))
    occurrences = np.sort(T.parent_indices(words.bounds) << 32 | words.codes)
    run_starts = np.flatnonzero(T.is_run_start(occurrences))
    row_indices = occurrences[run_starts] >> 32
    term_ids = occurrences[run_starts] & 0xFFFFFFFF
    lengths = np.minimum(
        pc.binary_length(words.vocabulary).to_numpy(), _MAX_WORD_WEIGHT
    )
    weights = np.rint(
        lengths[term_ids] * (1 + np.log(np.diff(run_starts, append=len(occurrences))))
    )

    # Sum the weights by value for each hash byte first, then expand them to per-bit sums.
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    hash_bytes = (
        T.hash_strings(words.vocabulary)[term_ids]
        .view(np.uint8)
        .reshape(-1, FINGERPRINT_BITS // 8)
    )
    bit_sums = [
        np.bincount(row_indices * 256 + byte_values, weights, len(texts) * 256).reshape(
            -1, 256
        )
        @ signs
        for byte_values in hash_bytes.T
    ]
    return pa.array(np.packbits(np.hstack(bit_sums) > 0, axis=1).view(np.int64).ravel())


def _compare_within_buckets(buckets: pa.Array, radius: int) -> tuple[np.ndarray, ...]:
    """Return the flattened member indices and distance of each same-bucket pair within `radius`."""
    fingerprints = buckets.flatten().field("fingerprint").to_numpy().view(np.uint64)
    bounds = T.sizes_to_bounds(buckets.value_lengths())
    indices = np.arange(len(fingerprints))
    n_following = bounds[1:][T.parent_indices(bounds)] - indices - 1
    left = np.repeat(indices, n_following)
    right = T.concat_ranges(indices + 1, n_following)
    distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
    within_radius = distance <= radius
    return (
        left[within_radius],
        right[within_radius],
        distance[within_radius].astype(np.int32),
    )


def _find_bucket_pairs(buckets: pa.Array, radius: int) -> pa.Array:
    left, right, distance = _compare_within_buckets(buckets, radius)
    return _group_pairs_by_bucket(buckets, left, right, distance=distance)


def _find_spanning_links(buckets: pa.Array, radius: int) -> pa.Array:
    """Reduce each bucket's near pairs to one edge per non-root member, preserving connectivity."""
    left, right, _ = _compare_within_buckets(buckets, radius)
    indices = np.arange(len(buckets.flatten()))
    roots = indices.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != indices)
    return _group_pairs_by_bucket(buckets, non_roots, roots[non_roots])


def _group_pairs_by_bucket(
    buckets: pa.Array, left: np.ndarray, right: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    ids = buckets.flatten().field("doc_id").to_numpy()
    min_ids, max_ids = np.sort([ids[left], ids[right]], axis=0)
    pairs = T.to_struct_array(doc_id=min_ids, other_id=max_ids, **fields)
    return T.to_list_array(
        pairs, np.searchsorted(left, T.sizes_to_bounds(buckets.value_lengths()))
    )

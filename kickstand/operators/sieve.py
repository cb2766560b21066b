"""Bloom filter pre-filtering to avoid shuffling rows that cannot match in a join."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kickstand.operators.skew import is_broadcastable
from kickstand.scratch import materialize_as_parquet

# Split block Bloom filter with four 64-bit words per block; a key sets one bit in each word.
_BLOOM_WORD_COLUMNS = ("_word0", "_word1", "_word2", "_word3")
_KEYS_PER_BLOCK = 16
# Caps the broadcast bitset at 32 MB. Additional keys only raise the false positive rate.
_MAX_BLOCKS = 1_000_000


def split_by_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    wanted_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into definite non-matches and candidate matches for the keys in `wanted`.

    `rows` is not shuffled. The candidates include every match but may contain false positives, so
    an exact join must follow. Pass `wanted_count` to skip the count that sizes the filter.
    """
    keys, wanted = list(keys), wanted.select(*keys)
    if is_broadcastable(wanted):
        splits = [
            rows.join(broadcast(wanted), keys, how)
            for how in ("left_anti", "left_semi")
        ]
    else:
        probed_df, might_match = _probe_bloom_filter(
            rows, wanted, wanted.count() if wanted_count is None else wanted_count
        )
        splits = [probed_df.filter(~might_match), probed_df.filter(might_match)]
    unmatched_df, candidates_df = (
        split_df.select(*rows.columns) for split_df in splits
    )
    return unmatched_df, candidates_df


def _probe_bloom_filter(
    rows: DataFrame, wanted: DataFrame, wanted_count: int
) -> tuple[DataFrame, Column]:
    """Return `rows` joined to a Bloom filter of the `wanted` keys, and the membership predicate."""
    # Cast keys to a common type, since equal values of different types can hash differently.
    key_schema = rows.select(*wanted.columns).union(wanted).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    num_blocks = min(wanted_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    block_id = pmod(shiftright("_hash", 6 * len(_BLOOM_WORD_COLUMNS)), lit(num_blocks))
    bit_masks = {
        word: expr(f"shiftleft(1L, int(shiftright(_hash, {6 * index}) & 63))")
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    # Repartition before aggregating: raw hashes are smaller to shuffle than partial blocks.
    hashes_df = wanted.select(key_hash.alias("_hash")).repartition(block_id)
    word_aggs = [bit_or(mask).alias(word) for word, mask in bit_masks.items()]
    bloom_df = materialize_as_parquet(
        hashes_df.groupBy(block_id.alias("_block")).agg(*word_aggs)
    )
    probe_df = rows.withColumn("_hash", key_hash).withColumn("_block", block_id)
    bit_checks = [
        coalesce(word, lit(0)).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()
    ]
    return probe_df.join(broadcast(bloom_df), "_block", "left"), reduce(
        and_, bit_checks
    )

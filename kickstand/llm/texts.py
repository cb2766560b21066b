"""Vectorized word splitting and hashing of text batches, for use inside Arrow UDFs."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

# Bytes of text per kernel call. Intermediate arrays can use up to 50 times as much memory.
SLICE_BYTES = 1 << 19

# The executor and its Python worker each hold several off-heap copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Odd multipliers with good bit dispersion, taken from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string, as all operators expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel` on slices of each input batch.

    The UDF's first argument (strings or lists) determines the slice boundaries; rows are never
    split. Each task gets its own copy of the kernel, so it may keep a cache. If the session has no
    explicit Arrow batch size limit, this sets one suitable for long texts.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(columns[0], slice_bytes):
                yield kernel(*(column[row_slice] for column in columns))
        # Release memory explicitly because the Python worker is reused across tasks.
        pa.default_memory_pool().release_unused()

    # Marked nondeterministic only so the optimizer won't inline it into every filter that uses it.
    return arrow_udf(run, return_type).asNondeterministic()


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices of about `target_size` bytes (strings) or items (lists)."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_bounds(length_fn(values).fill_null(0).to_numpy())[:-1]
    split_points = [
        *np.flatnonzero(is_run_start(offsets // target_size)).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in pairwise(split_points)]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch. Text `i` has `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), sizes_to_bounds(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> EncodedWords:
    words, bounds = split_on_whitespace(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two unsigned integer arrays elementwise into order-sensitive 64-bit hashes."""
    mixed = first * _HASH_MULTIPLIER + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` items by combining two possibly overlapping halves."""
    if width == 1:
        return hashes
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    return combine_hashes(half_hashes[: -(width // 2)], half_hashes[width // 2 :])


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert list sizes to Arrow-style offsets: each list's start, then the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened item."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))

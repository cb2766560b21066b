"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. At each level, groups of `fan_in` adjacent nodes shuffle
their runs: each node splits its run by the next base-`fan_in` digit of the digest, then merges the
parts for one digit. Every digest range therefore has its own binomial tree of that radix, and a
root node holds no more data than an input partition. Duplicates collapse to one entry at every
merge, so even a text with a billion copies shuffles only one entry per node.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    shiftright,
    spark_partition_id,
    substring,
)

from kickstand.llm.steps import (
    MaterializedGroups,
    filter_kept_documents,
    materialize,
    materialize_groups,
)
from kickstand.llm.texts import sliced_udf, is_run_start, sanitize_text

KeepPolicy = Literal["smallest", "largest"]

# A key is the text's SHA-256, plus an independent checksum and the length as collision checks.
_DIGEST_BYTES, _KEY_BYTES = 32, 44
_ENTRY_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("rank", "<i8"), ("members", "<i8")]
)
_RUNS_SCHEMA = "node long, prefix long, run binary"


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fold_case: bool = True,
    fan_in: int = 4,
) -> DataFrame:
    """Group documents with identical text and choose one to keep from each group.

    Returns one row per input row with `doc_id`, `keep_id`, `group_size`, `kept` and the text's
    `sha256`. With `fold_case`, A-Z is lower-cased before comparing. Null text is treated as empty.
    `keep` selects the smallest or largest id in each group. At every level, two entries merge only
    if their digests, lengths and independent checksums all match.

    Duplicate rows each count towards `group_size` and get the same result. A row with a null id
    cannot represent other rows, so it is kept as a singleton group with a null `keep_id`.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "keep the 'smallest' or 'largest' id, and fan in by a power of two"
        )

    def apply_keep_order(col_name: str) -> Column:
        """Map an id to a rank, where the lowest rank is kept. The mapping is its own inverse."""
        return col(col_name) if keep == "smallest" else bitwise_not(col_name)

    key = sliced_udf(partial(_compute_dedup_keys, fold_case=fold_case), "binary")(
        sanitize_text()
    )
    keyed_docs = materialize(docs.select(col("doc_id").cast("long"), key.alias("key")))
    docs_with_id = keyed_docs.filter(col("doc_id").isNotNull())
    duplicate_groups = _find_duplicate_groups(
        docs_with_id.select("key", apply_keep_order("doc_id").alias("rank")), fan_in
    )
    docs_with_group = duplicate_groups.attach(docs_with_id, "left").unionByName(
        keyed_docs.filter(col("doc_id").isNull()), allowMissingColumns=True
    )
    keep_id = coalesce(apply_keep_order("rank"), "doc_id")
    return docs_with_group.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        substring("key", 1, _DIGEST_BYTES).alias("sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Keep one document per `find_exact_duplicates` group, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, keep))


def _compute_dedup_keys(texts: pa.Array, fold_case: bool) -> pa.Array:
    texts = pc.ascii_lower(texts) if fold_case else texts
    keys = [
        hashlib.sha256(text).digest()
        + xxhash.xxh3_64_digest(text)
        + len(text).to_bytes(4)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(keys, pa.binary())


def _find_duplicate_groups(entries: DataFrame, fan_in: int) -> MaterializedGroups:
    """Return the minimum `rank` and row count (`members`) of each duplicated `key`."""
    digit_bits = fan_in.bit_length() - 1
    runs = entries.withColumn("node", spark_partition_id()).mapInArrow(
        partial(_build_initial_runs, prefix_bits=digit_bits), _RUNS_SCHEMA
    )
    num_partitions = entries.rdd.getNumPartitions()
    level = 1
    while True:
        parent_runs = runs.withColumn("node", shiftright("node", digit_bits))
        grouped_runs = parent_runs.groupBy("node", "prefix")
        if fan_in**level >= num_partitions:
            break
        level += 1
        runs = grouped_runs.applyInArrow(
            _make_run_merger(level * digit_bits), _RUNS_SCHEMA
        )
    duplicate_keys = grouped_runs.applyInArrow(
        _extract_duplicate_keys, "key binary, rank long, members long"
    )
    return materialize_groups(duplicate_keys, "key")


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], prefix_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        entries["key"], entries["rank"] = batch["key"].to_pylist(), batch["rank"]
        yield from _split_run_by_prefix(
            _merge_runs(entries), batch["node"][0].as_py(), prefix_bits
        ).to_batches()


def _make_run_merger(prefix_bits: int):
    def merge_and_split(runs: pa.Table) -> pa.Table:
        return _split_run_by_prefix(
            _merge_runs(_entries(runs)), runs["node"][0].as_py(), prefix_bits
        )

    return merge_and_split


def _extract_duplicate_keys(runs: pa.Table) -> pa.Table:
    run = _merge_runs(_entries(runs))
    run = run[run["members"] > 1]
    # NumPy strips trailing null bytes from byte strings, so pad the keys back to full length.
    keys = pa.array(
        [key.ljust(_KEY_BYTES, b"\0") for key in run["key"].tolist()], pa.binary()
    )
    return pa.table(
        {"key": keys, "rank": run["rank"].copy(), "members": run["members"].copy()}
    )


def _entries(runs: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge entries into one sorted run with one entry per key.

    The stable sort takes advantage of any presorted runs in the input.
    """
    entries = entries[np.argsort(entries["key"], kind="stable")]
    group_starts = np.flatnonzero(is_run_start(entries["key"]))
    run = entries[group_starts]
    run["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    run["members"] = np.add.reduceat(entries["members"], group_starts)
    return run


def _split_run_by_prefix(run: np.ndarray, node: int, prefix_bits: int) -> pa.Table:
    """Partition a sorted run by the first `prefix_bits` bits of each digest."""
    prefixes = (run["key"].astype("S8").view(">u8") >> (64 - prefix_bits)).astype(
        np.int64
    )
    part_starts = np.flatnonzero(is_run_start(prefixes))
    parts = [
        run[start:stop].tobytes() for start, stop in pairwise([*part_starts, len(run)])
    ]
    return pa.table(
        {"node": [node] * len(parts), "prefix": prefixes[part_starts], "run": parts}
    )

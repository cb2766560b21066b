"""Near-duplicate detection by min-max hashing.

Two sets have the same minimum under a random permutation with probability equal to their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations, and
their negative correlation reduces the variance of the estimate (Ji et al., "Min-max hash for
Jaccard similarity", 2013).

Documents whose signatures match on a whole band share an LSH bucket. Buckets are never expanded
into all pairs. Instead, each member is compared with one representative, which resolves duplicate
clusters of any size. Members of buckets that still span several connected components then go
through an exact prefix filter.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, explode, first, max_by, struct

from kickstand.llm import texts as T
from kickstand.llm.components import find_min_id_components, with_component
from kickstand.llm.set_similarity import confirmed, find_cross_component_candidates
from kickstand.llm.steps import (
    filter_kept_documents,
    filter_documents_by_id,
    materialize,
    materialize_with_metrics,
    aggregate_groups,
)
from kickstand.scratch import keeping_last_step

# Each permutation contributes two values to a band: its minimum and its maximum.
PERMUTATIONS_PER_BAND = 3


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicate documents and choose one to keep from each cluster.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Each text is represented by the set of 64-bit hashes of its `shingle_words`-word shingles, after
    lower-casing A-Z; a shorter text forms a single shingle. Documents are linked if their full sets
    have a Jaccard similarity of at least `percent` %. `component_id` is the smallest id in the
    connected component, and that document is kept. The number of bands is chosen so that a pair
    exactly at the threshold is missed with a probability of about `false_negative_rate`; more
    similar pairs are missed far less often.

    Rows with no words or a null id are never linked and are kept. Duplicate rows get the same
    result; different texts that share an id can be linked through that id.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    if not 0 < percent <= 100 or shingle_words < 1 or not 0 < false_negative_rate < 1:
        raise ValueError("need 0 < percent <= 100, shingle_words >= 1 and 0 < miss < 1")
    texts = docs.select(col("doc_id").cast("long"), T.sanitize_text().alias("text"))
    sketch_udf = T.sliced_udf(
        partial(
            _compute_sketches,
            width=shingle_words,
            bands=band_count(percent / 100, false_negative_rate),
        ),
        "n_shingles long, digest binary, buckets array<long>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("s")).select("doc_id", "s.*")
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)

    # Deduplicate identical shingle sets first, representing each by its smallest id.
    distinct_sketches = aggregate_groups(
        sketches.filter(is_eligible),
        "digest",
        doc_id=F.min("doc_id"),
        buckets=first("buckets"),
    )
    with keeping_last_step(docs.sparkSession):
        collisions = _find_bucket_collisions(distinct_sketches.table)
        components = _cluster_candidates(
            collisions,
            _build_candidate_shingle_sets(texts, collisions, shingle_words),
            percent,
        )
        digest_components = materialize(
            with_component(distinct_sketches.table, components).select(
                "digest", "component"
            )
        )
    clustered_docs = distinct_sketches.attach(
        sketches.filter(is_eligible), partners=digest_components
    )
    ineligible_docs = sketches.filter(~is_eligible).withColumn(
        "component", col("doc_id")
    )
    return clustered_docs.unionByName(ineligible_docs).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one document per `find_near_duplicates` component, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, percent))


def band_count(similarity: float, false_negative_rate: float) -> int:
    """Return the minimum number of bands that achieves `false_negative_rate` at `similarity`."""
    band_match_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        1
        if band_match_prob == 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-band_match_prob))
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of every bucket that holds more than one document.

    The `company` column is the total size of a document's shared buckets.
    """
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    collisions = aggregate_groups(members, "bucket", having="members > 1").attach(
        members
    )
    return materialize(
        collisions.withColumn(
            "company", F.sum("members").over(Window.partitionBy("doc_id"))
        )
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, collisions: DataFrame, width: int
) -> DataFrame:
    """Compute `shingles` for colliding documents only.

    Storing the shingles of every document would take more space than the corpus itself.
    """
    candidate_ids, metrics = materialize_with_metrics(
        collisions.select("doc_id").distinct()
    )
    candidate_texts = filter_documents_by_id(
        texts, candidate_ids, metrics["rows"], "semi"
    ).distinct()
    shingle_udf = T.sliced_udf(
        partial(_compute_shingle_lists, width=width), "array<long>"
    )
    return materialize(
        candidate_texts.select("doc_id", shingle_udf("text").alias("shingles"))
    )


def _cluster_candidates(
    collisions: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the connected components formed by verified near-duplicate pairs within buckets."""
    # Pick the document with the most collisions as representative: it is the most central one.
    priority = struct("company", bitwise_not("doc_id"))
    representative_pairs = aggregate_groups(
        collisions, "bucket", other_id=max_by("doc_id", priority)
    ).attach(collisions)
    components = find_min_id_components(
        confirmed(
            representative_pairs.filter("doc_id != other_id"), shingle_sets, percent
        )
    )

    large_bucket_members = collisions.filter("members > 2").select("bucket", "doc_id")
    member_components = with_component(large_bucket_members, components)
    split_buckets = aggregate_groups(
        member_components,
        "bucket",
        divided=F.min("component") < F.max("component"),
        having="divided",
    )
    if not split_buckets.count:
        return components
    unresolved_docs = (
        split_buckets.attach(member_components, "semi")
        .select("doc_id", "component")
        .distinct()
    )
    candidates = find_cross_component_candidates(
        materialize(unresolved_docs.join(shingle_sets, "doc_id")), percent
    )
    cross_component_edges, metrics = materialize_with_metrics(
        confirmed(candidates, shingle_sets, percent)
    )
    return (
        find_min_id_components(components.union(cross_component_edges))
        if metrics["rows"]
        else components
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = T.split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Pad each text so that one with fewer than `width` words still produces a full shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    text_starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = T.window_hashes(padded, width)[
        T.concat_ranges(text_starts, shingle_counts)
    ]
    bounds = T.sizes_to_bounds(shingle_counts)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    distinct_mask = T.is_run_start(shingles)
    distinct_mask[bounds[:-1][shingle_counts > 0]] = True
    return shingles[distinct_mask], T.sizes_to_bounds(distinct_mask)[bounds]


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, permutations: int
) -> np.ndarray:
    """Return each set's minimum and maximum under each permutation, or zeros for an empty set."""
    signatures = np.zeros((len(bounds) - 1, permutations, 2), np.uint32)
    nonempty_indices = np.flatnonzero(np.diff(bounds))
    starts = bounds[nonempty_indices]
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(permutations):
        # An affine map with an odd multiplier is a permutation of the 32-bit integers.
        multiplier, increment = divmod(xxhash.xxh3_64_intdigest(i.to_bytes(4)), 1 << 32)
        permuted = values * np.uint32(multiplier | 1)
        permuted += np.uint32(increment)
        signatures[nonempty_indices, i, 0] = np.minimum.reduceat(permuted, starts)
        signatures[nonempty_indices, i, 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def _compute_sketches(texts: pa.Array, width: int, bands: int) -> pa.Array:
    shingles, bounds = compute_shingle_sets(texts, width)
    signatures = compute_signatures(
        shingles, bounds, bands * PERMUTATIONS_PER_BAND
    ).view(np.uint64)
    buckets = np.tile(np.arange(bands, dtype=np.uint64), len(texts))
    for values in signatures.reshape(-1, PERMUTATIONS_PER_BAND).T:
        buckets = T.combine_hashes(buckets, values)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(bounds)
    ]
    return T.to_struct_array(
        n_shingles=np.diff(bounds),
        digest=pa.array(digests, pa.binary()),
        buckets=T.to_list_array(
            buckets.view(np.int64), np.arange(len(texts) + 1) * bands
        ),
    )


def _compute_shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    shingles, bounds = compute_shingle_sets(texts, width)
    return T.to_list_array(shingles.view(np.int64), bounds)

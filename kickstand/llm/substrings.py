"""Exact substring deduplication across documents, using a compacted De Bruijn graph.

Every window of k words (a k-mer) is an edge, and a document is a walk through the graph.

1. Find candidate regions with minimizers. A k-mer can repeat only if its minimizer (the half-length
   window with the smallest hash) does, and adjacent k-mers usually share a minimizer. Scanning the
   corpus therefore produces one row per k/4 words, and only candidate regions become edges.
2. Join edges that occur in multiple documents to their successors. If every occurrence of an edge
   has the same successor and no other walk enters that successor, both lie on one nonbranching
   path.
3. Any walk through a path's first edge traverses the whole path. Each later occurrence of a first
   edge is therefore a duplicate span, whose source is the path's earliest occurrence.
4. Remove a span only after verifying that its words match those at the source position.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lead,
    sort_array,
    struct,
    when,
)

from kickstand.llm import texts as T
from kickstand.llm.steps import (
    MaterializedGroups,
    filter_documents_by_id,
    materialize,
    materialize_with_metrics,
    aggregate_groups,
)
from kickstand.scratch import keeping_last_step

_SPAN_SCHEMA = "struct<start:int, length:int, source_id:long, source_start:int>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Returns one row per input row, with `doc_id`, `n_words`, `n_removed`, the removed `spans` and
    the remaining `text`.

    A word is removed if it is part of `window` consecutive words that also occur in a document with
    a smaller id. Matching uses the original input, and repeats within a single document are kept.
    Words are split on ASCII whitespace, and the remaining words are joined by single spaces. Spans
    (`start`, `length`, `source_id`, `source_start`) use zero-based word offsets and may overlap.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other,
    and duplicate rows get identical results. Rows with a null id are excluded from matching and
    keep all their words. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(col("doc_id").cast("long"), T.sanitize_text().alias("text"))
    with keeping_last_step(docs.sparkSession):
        candidate_spans = materialize(
            _find_candidate_spans(texts.filter(col("doc_id").isNotNull()), window)
        )
    remove_spans_udf = T.sliced_udf(
        _remove_verified_spans,
        f"n_words long, n_removed long, spans array<{_SPAN_SCHEMA}>, text string",
    )
    result = remove_spans_udf("text", coalesce("claims", array())).alias("result")
    texts_with_spans = texts.join(candidate_spans, "doc_id", "left")
    return texts_with_spans.select("doc_id", result).select("doc_id", "result.*")


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the candidate duplicate spans per `doc_id`, each with the `digest` of its source."""
    candidate_texts = _find_candidate_texts(texts, window)
    occurrences = candidate_texts.mapInArrow(
        partial(_emit_kmer_edges, window=window),
        "edge long, follower long, doc_id long, start int",
    )
    edges = _find_repeated_edges(occurrences)
    paths = materialize(
        _with_source_digests(_compact_paths(edges.table, window), candidate_texts)
    )
    duplicates = edges.attach(occurrences.drop("follower"), partners=paths).filter(
        "doc_id > source_id"
    )
    span = struct("start", "length", "source_id", "source_start", "digest")
    return duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("claims")
    )


def _find_candidate_texts(texts: DataFrame, window: int) -> DataFrame:
    """Return texts that may share a k-mer, with their candidate `regions` (`start`, `count`)."""
    segment_udf = T.sliced_udf(
        partial(_segment_by_minimizer, window=window),
        "array<struct<minimizer:long, start:int, count:int>>",
    )
    segmented = texts.select("doc_id", segment_udf("text").alias("segments"))
    segments = materialize(segmented.select("doc_id", inline("segments")))
    shared_minimizers = aggregate_groups(
        segments, "minimizer", shared=F.min("doc_id") < F.max("doc_id"), having="shared"
    )
    segments_by_doc = shared_minimizers.attach(segments, "semi").groupBy("doc_id")
    regions, metrics = materialize_with_metrics(
        segments_by_doc.agg(collect_set(struct("start", "count")).alias("regions"))
    )
    candidate_texts = filter_documents_by_id(
        texts, regions, metrics["rows"], "semi"
    ).distinct()
    return materialize(candidate_texts.join(regions, "doc_id"))


def _find_repeated_edges(occurrences: DataFrame) -> MaterializedGroups:
    """Return edges in multiple documents, with the `first` occurrence and any common `follower`."""
    return aggregate_groups(
        occurrences,
        "edge",
        first=F.min(struct(col("doc_id").alias("source_id"), "start")),
        last_id=F.max("doc_id"),
        follower=when(F.min("follower") == F.max("follower"), F.min("follower")),
        having="first.source_id < last_id",
    )


def _compact_paths(edges: DataFrame, window: int) -> DataFrame:
    """Compact edges into maximal nonbranching paths.

    Returns each path's first `edge`, `source_id`, `source_start` and `length` in words.

    An edge is merged with its successor if both have the same occurrence count. The unmatched rows
    of the full outer join are the paths' first and last edges, which alternate in the source
    document.
    """
    sentinel_edge = bitwise_not("edge")
    entries = edges.select("edge", "members", col("first").alias("opens"))
    exits = edges.select(
        coalesce("follower", sentinel_edge).alias("edge"),
        "members",
        col("first").alias("closes"),
    )
    joined = entries.join(exits, ["edge", "members"], "full")
    unmatched = joined.filter("opens IS NULL OR closes IS NULL")
    endpoints = unmatched.select(
        "edge", "closes", inline(array(coalesce("opens", "closes")))
    )
    source_window = Window.partitionBy("source_id").orderBy(
        "start", col("closes").isNotNull()
    )
    length = lead("start").over(source_window) - col("start") + window
    return (
        endpoints.withColumn("length", length)
        .filter("closes IS NULL AND length IS NOT NULL")
        .select("edge", "source_id", col("start").alias("source_start"), "length")
    )


def _with_source_digests(paths: DataFrame, candidate_texts: DataFrame) -> DataFrame:
    """Add a `digest` of the words in each path's source span."""
    path = struct("edge", col("source_start").alias("start"), "length")
    paths_by_source = paths.groupBy(col("source_id").alias("doc_id")).agg(
        collect_list(path).alias("paths")
    )
    digests = T.sliced_udf(_compute_source_digests, "array<binary>")("text", "paths")
    return (
        candidate_texts.join(paths_by_source, "doc_id")
        .select("doc_id", "paths", digests.alias("digest"))
        .select(col("doc_id").alias("source_id"), inline(arrays_zip("paths", "digest")))
        .select("source_id", "digest", "paths.*")
        .withColumnRenamed("start", "source_start")
    )


def _segment_by_minimizer(texts: pa.Array, window: int) -> pa.Array:
    """Group each text's k-mers into consecutive runs that share a minimizer."""
    words = T.split_words(texts)
    half_window = (window + 1) // 2
    min_hashes = _sliding_minima(
        T.window_hashes(words.hashes(), half_window), window - half_window + 1
    )
    kmer_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    minimizers = min_hashes[T.concat_ranges(words.bounds[:-1], kmer_counts)]
    starts = T.concat_ranges(np.zeros_like(kmer_counts), kmer_counts)
    run_starts = np.flatnonzero(T.is_run_start(minimizers) | (starts == 0))
    segments = T.to_struct_array(
        minimizer=minimizers[run_starts].view(np.int64),
        start=starts[run_starts].astype(np.int32),
        count=np.diff(run_starts, append=len(starts)).astype(np.int32),
    )
    return T.to_list_array(
        segments, np.searchsorted(run_starts, T.sizes_to_bounds(kmer_counts))
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_minima = _sliding_minima(values, (width + 1) // 2)
    return np.minimum(half_minima[: -(width // 2)], half_minima[width // 2 :])


def _emit_kmer_edges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per k-mer in a candidate region.

    At the end of a walk, `follower` is a sentinel that matches no edge.
    """
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in T.slice_by_size(batch["text"])
    ):
        words = T.split_words(chunk["text"])
        edges = np.append(T.window_hashes(words.hashes(), window).view(np.int64), 0)
        starts, counts, text_ends = _locate_spans(
            chunk["regions"], "count", words.bounds
        )
        in_bounds = starts + counts + window - 1 <= text_ends
        in_region = _coverage_mask(starts[in_bounds], counts[in_bounds], len(edges))
        positions = np.flatnonzero(in_region)
        row_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        has_successor = in_region[positions + 1] & (
            positions + window < words.bounds[row_indices + 1]
        )
        yield pa.record_batch(
            {
                "edge": edges[positions],
                "follower": np.where(
                    has_successor, edges[positions + 1], ~edges[positions]
                ),
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": (positions - words.bounds[row_indices]).astype(np.int32),
            }
        )


def _compute_source_digests(texts: pa.Array, paths: pa.Array) -> pa.Array:
    words, bounds = T.split_on_whitespace(texts)
    digests = _hash_spans(words, *_locate_spans(paths, "length", bounds))
    return T.to_list_array(digests, T.sizes_to_bounds(paths.value_lengths()))


def _remove_verified_spans(texts: pa.Array, claims: pa.Array) -> pa.Array:
    """Remove the candidate spans in `claims` whose digest matches their source's digest."""
    words, bounds = T.split_on_whitespace(texts)
    starts, lengths, text_ends = _locate_spans(claims, "length", bounds)
    candidate_spans = claims.flatten()
    digest_matches = pc.equal(
        _hash_spans(words, starts, lengths, text_ends), candidate_spans.field("digest")
    )
    is_verified = digest_matches.fill_null(False).to_numpy(zero_copy_only=False)
    keep_mask = ~_coverage_mask(starts[is_verified], lengths[is_verified], len(words))
    output_bounds = T.sizes_to_bounds(keep_mask)[bounds]
    fields = ("start", "length", "source_id", "source_start")
    spans = T.to_struct_array(
        **{name: candidate_spans.field(name).filter(is_verified) for name in fields}
    )
    return T.to_struct_array(
        n_words=np.diff(bounds),
        n_removed=np.diff(bounds - output_bounds),
        spans=T.to_list_array(
            spans,
            T.sizes_to_bounds(is_verified)[T.sizes_to_bounds(claims.value_lengths())],
        ),
        text=pc.binary_join(
            T.to_list_array(words.filter(keep_mask), output_bounds), " "
        ),
    )


def _locate_spans(
    spans: pa.Array, size_field: str, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each span's start, its size and the end of its text in the flattened word array."""
    row_indices = T.parent_indices(T.sizes_to_bounds(spans.value_lengths()))
    flat_spans = spans.flatten()
    starts = bounds[row_indices] + flat_spans.field("start").to_numpy()
    return starts, flat_spans.field(size_field).to_numpy(), bounds[row_indices + 1]


def _hash_spans(
    words: pa.Array, starts: np.ndarray, sizes: np.ndarray, text_ends: np.ndarray
) -> pa.Array:
    """Return a 128-bit digest of each span's bytes, or null if it extends past its text."""
    joined = pc.binary_join(T.to_list_array(words, np.array([0, len(words)])), " ")[
        0
    ].as_buffer()
    content = memoryview(joined)
    offsets = T.sizes_to_bounds(pc.binary_length(words).to_numpy() + 1)
    byte_starts = offsets[np.minimum(starts, text_ends)]
    byte_ends = offsets[np.minimum(starts + sizes, text_ends)] - 1
    digests = [
        xxhash.xxh3_128_digest(content[start:end])
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    return pa.array(digests, pa.binary(), mask=starts + sizes > text_ends)


def _coverage_mask(starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of `length` positions, true where at least one span covers them."""
    start_counts = np.bincount(starts, minlength=length + 1)
    end_counts = np.bincount(starts + sizes, minlength=length + 1)
    return np.cumsum(start_counts - end_counts)[:length] > 0

"""Deduplication of lines and runs of lines by winnowing, using only built-in Spark functions.

The minimum hash in each window of `min_run` consecutive lines is selected as a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical runs select the same line, so the
join on fingerprints finds every duplicate. With a `min_run` of 1, every line is a fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kickstand.llm.steps import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    aggregate_groups,
)
from kickstand.llm.texts import sanitize_text
from kickstand.operators.frames import evaluate_once
from kickstand.scratch import keeping_last_step

_WHITESPACE_CHARS = " \t\v\f\r"
_BYTES_PER_ROW = 128


def remove_repeated_lines(docs: DataFrame, min_run: int = 1) -> DataFrame:
    """Remove repeated runs of lines within and across documents, keeping the first occurrence.

    Returns one row per input row with `doc_id`, `n_lines`, the `removed` line numbers and the
    remaining `text`.

    A line is removed if it belongs to a run of at least `min_run` lines that also starts at an
    earlier position, either in a document with a smaller id or earlier in the same document. By
    default, only the first occurrence of each line is kept, regardless of its length. Runs are
    matched against the original input. Lines are split on line feeds, numbered from 0, and compared
    by two 64-bit hashes after trimming whitespace. Blank lines are always kept, and neither count
    towards a run nor break one.

    Null text is treated as one blank line. Duplicate rows share a position and get the same result.
    Rows with a null id have no position, so they are excluded from matching and keep all lines.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    if min_run < 1:
        raise ValueError("a run has at least one line")
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    # The content hash distinguishes different texts that share an id.
    texts = texts.withColumn("version", xxhash64("text"))
    with keeping_last_step(docs.sparkSession):
        lines_to_remove = _find_lines_to_remove(
            texts.filter(col("doc_id").isNotNull()), min_run
        )
        estimated_bytes = F.sum(_BYTES_PER_ROW + 4 * size("removed"))
        removals, metrics = materialize_with_metrics(
            lines_to_remove, size=estimated_bytes
        )
    removals = broadcast_if_small(removals, metrics["size"] or 0)
    return _delete_lines(texts.join(removals, ["doc_id", "version"], "left"))


def _find_lines_to_remove(texts: DataFrame, min_run: int) -> DataFrame:
    fingerprints = materialize(_winnow(texts, min_run))
    matches = aggregate_groups(
        fingerprints, "fingerprint", having="members > 1"
    ).attach(fingerprints, "semi")
    duplicate_lines = _find_duplicate_run_lines(
        materialize(_extend_matches(matches, min_run))
    )
    return duplicate_lines.groupBy("doc_id", "version").agg(
        collect_set("number").alias("removed")
    )


def _winnow(texts: DataFrame, window: int) -> DataFrame:
    """Return each selected `fingerprint` and its `context`, the lines sharing a window with it."""

    def hash_line(line: Column, line_number: Column) -> Column:
        content = btrim(line, lit(_WHITESPACE_CHARS))
        # A single-line match has no neighbours to confirm it, so a second hash detects collisions.
        checksum = xxhash64(lit(1), content).alias("check")
        hashed_line = struct(
            xxhash64(content).alias("hash"), checksum, line_number.alias("number")
        )
        return when(content != "", hashed_line)

    def find_window_argmin(start: Column) -> Column:
        lines = F.slice("lines", start, window)
        return (start - 1 + array_position(lines, array_min(lines))).cast("int")

    def build_fingerprint(position: Column) -> Column:
        start = greatest(position - window + 1, lit(1))
        return struct(
            element_at("lines", position)["hash"].alias("fingerprint"),
            F.slice("lines", start, position + window - start).alias("context"),
        )

    lines = array_compact(transform(split("text", "\n"), hash_line))
    positions = array_distinct(
        transform(_window_starts("lines", window), find_window_argmin)
    )
    return (
        evaluate_once(texts, lines=lines)
        .filter(size("lines") >= window)
        .select("doc_id", "version", inline(transform(positions, build_fingerprint)))
    )


def _extend_matches(matches: DataFrame, run_length: int) -> DataFrame:
    """Expand each matched line into every run of `run_length` lines that contains it.

    Identical runs get the same `run` key, so they can be grouped instead of compared pairwise.
    Longer duplicates are covered by a sequence of such runs.
    """

    def build_run(start: Column) -> Column:
        lines = F.slice("context", start, run_length)
        run_key = concat(lines["hash"], lines["check"])
        return struct(run_key.alias("run"), lines["number"].alias("numbers"))

    runs = transform(_window_starts("context", run_length), build_run)
    return matches.select("doc_id", "version", inline(runs))


def _find_duplicate_run_lines(runs: DataFrame) -> DataFrame:
    """Return the `number` of every line in a run that also occurs at an earlier position."""
    position = struct("doc_id", "version", col("numbers")[0].alias("number"))
    duplicate_groups = aggregate_groups(
        runs, "run", first=F.min(position), last=F.max(position), having="first < last"
    )
    later_occurrences = duplicate_groups.attach(runs).filter(position > col("first"))
    return later_occurrences.select(
        "doc_id", "version", explode("numbers").alias("number")
    )


def _delete_lines(texts: DataFrame) -> DataFrame:
    removed = coalesce(sort_array("removed"), array())
    kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "removed")
    return evaluate_once(texts, lines=split("text", "\n"), removed=removed).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        "removed",
        array_join(transform(kept_line_numbers, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
    )


def _window_starts(lines_col: str, window: int) -> Column:
    return sequence(lit(1), size(lines_col) - window + 1)

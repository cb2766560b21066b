"""SparkSession setup with configuration tuned for this project's jobs."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a month or two of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    # Long-running streams would otherwise accumulate checkpoints from completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches repeat the same plans, whose generated code exceeds the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_SORTABLE_SPLIT_BYTES = 32 << 20
_split_lock = Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_previous_split_sizes: dict[SparkSession, str] = {}


def build_session(
    app_name: str = "kickstand",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort its split in memory.

    Rows take about ten times their Parquet size in a sort, so the default 128 MB would spill.
    The previous setting is restored when the session's last active context exits.
    """
    with _split_lock:
        if not _split_ref_counts[spark]:
            _previous_split_sizes[spark] = spark.conf.get(_SPLIT_SIZE_KEY)
            current_bytes = (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            spark.conf.set(_SPLIT_SIZE_KEY, min(current_bytes, _SORTABLE_SPLIT_BYTES))
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _split_ref_counts[spark] -= 1
            if not _split_ref_counts[spark]:
                del _split_ref_counts[spark]
                spark.conf.set(_SPLIT_SIZE_KEY, _previous_split_sizes.pop(spark))

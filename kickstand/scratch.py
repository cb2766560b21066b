"""Working space that outlives any executor: the folder named in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Directories written by `materialize_as_parquet` within the innermost `keeping_last_step` block.
_STEP_PATHS: ContextVar[list[str]] = ContextVar("steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kickstand-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, read_session: SparkSession | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read it back, using `read_session` if given.

    Prefer this to `materialize` for iterative joins, so the next iteration is planned with the
    actual data size. A checkpoint propagates its size estimate, which compounds with every join.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    _STEP_PATHS.get([]).append(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def keeping_last_step(spark: SparkSession) -> Iterator[None]:
    """On normal exit, delete all but the last of this block's `materialize_as_parquet` outputs."""
    step_paths: list[str] = []
    token = _STEP_PATHS.set(step_paths)
    try:
        yield
    finally:
        _STEP_PATHS.reset(token)
    _STEP_PATHS.get([]).extend(step_paths[-1:])
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, step_paths[:-1]):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

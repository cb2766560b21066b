"""Warehouse tables: plain Parquet under `<table>/<partition>=<value>/`, readable by any engine."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampType

from kickstand.operators.frames import create_literal_df
from kickstand.operators.merge import find_new_rows, replace_by_key
from kickstand.operators.skew import is_broadcastable, get_rows_per_salt
from kickstand.session import sortable_splits
from kickstand.storage import staging
from kickstand.storage.files import PARQUET_CODEC, Folder

_PROPERTIES_FILE = "_notes.json"
_SMALL_FILE_BYTES = 32 << 20
# Shuffle before writing if one task's worth of rows would otherwise span more files than this.
_MAX_FILES_PER_BUCKET = 40
# Approximate compressed row size. Only used to distinguish small files from large ones.
_ESTIMATED_ROW_BYTES = 32


class PartitionSpec(NamedTuple):
    """The name and type of a table's partition column, and the expression that computes it.

    `lanes` is the number of salt values per partition, which spreads a write over more tasks when
    it touches only a few large partitions.
    """

    name: str
    value: Callable[[], Column]
    lanes: int = 1
    type: str = "string"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and unique key.

    Files are sorted by the key. In a `clustered` table they also cover disjoint key ranges, which
    costs a sampling pass per write and lets a lookup skip all but one file per partition. The
    maximum of each `tracked` column is recorded at write time, so reading it requires no scan.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    partitioning: PartitionSpec | None = None
    clustered: bool = False
    tracked: tuple[str, ...] = ()

    def partition_value(self) -> Column:
        return self.partitioning.value().cast("string")


class StagedWrite(NamedTuple):
    """Rows written to a staging directory but not yet committed to the table."""

    folder: str
    row_count: int
    greatest: Mapping[str, int]


class Table:
    """A Parquet table described by a `TableSpec`. Reads as empty until it is first written."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.layout = spec
        self.root = root
        self.path = f"{root}/{spec.name}"
        self.folder = Folder(spark, root)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.layout.schema)

    def exists(self) -> bool:
        staging.recover_pending_commits(self.folder, self.layout.name)
        return self.folder.exists(self.layout.name)

    def partitions(self) -> list[str]:
        """Return the sorted partition values that have a directory. A partition may be empty."""
        names = self.folder.names(self.layout.name) if self.exists() else []
        return [name.partition("=")[2] for name in names if "=" in name]

    def partitions_of(self, rows: DataFrame) -> list[str] | None:
        """Return the distinct partition values of `rows`, or None if the table is unpartitioned."""
        if not self.layout.partitioning:
            return None
        values_df = rows.select(self.layout.partition_value()).distinct()
        return sorted(value for (value,) in values_df.collect())

    def partition_folder(self, value: str) -> str:
        return f"{self.layout.name}/{self.layout.partitioning.name}={value}"

    def scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column.

        Files are listed only for the requested partitions.
        """
        if not self.exists():
            return self._load([])
        if partitions is None:
            return self._load([self.path])
        folders = filter(
            self.folder.exists, map(self.partition_folder, sorted(set(partitions)))
        )
        return self._load([f"{self.root}/{folder}" for folder in folders])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Like `scan`, but select only the columns in the table schema."""
        return self.scan(partitions).select(*self.schema.names)

    def read_files_with(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the files that contain a match for `keys_df`.

        The columns of `keys_df` must determine the partition. If the table is clustered by those
        columns, the result is little more than the matching rows.
        """
        existing_df = self.scan(self.partitions_of(keys_df))
        if not existing_df.inputFiles():
            return self.read([])
        file_keys_df = existing_df.select(
            *keys_df.columns, "_metadata.file_path"
        ).distinct()
        return self._read_files(
            file_keys_df.join(keys_df, keys_df.columns, "left_semi")
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        path = f"{self.root}/{staged.folder}"
        return self._load([path], path).select(*self.schema.names)

    def notes(self) -> dict[str, Any]:
        """Return the table properties: progress metadata that jobs commit along with their rows."""
        path = f"{self.layout.name}/{_PROPERTIES_FILE}"
        # A concurrent commit may briefly remove the file; checking again completes that commit.
        has_properties = any(
            self.exists() and self.folder.exists(path) for _ in range(2)
        )
        return json.loads(self.folder.read_bytes(path)) if has_properties else {}

    def greatest(self, column: str) -> int:
        """Return a tracked column's high-water mark, or 0. Timestamps are in epoch microseconds."""
        return self.notes().get(f"greatest_{column}", 0)

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write `rows` to a staging directory, in evenly sized files sorted by the key."""
        return self.stage_distributed(self.distribute(self._conformed(rows)))

    def stage_scanned(
        self,
        scanned_df: DataFrame,
        extra_df: DataFrame | None = None,
        own_partitions: Sequence[str] | None = None,
    ) -> StagedWrite:
        """Stage rows read directly from files, together with any rows in `extra_df`.

        The scanned rows are written without a shuffle, unless that would produce small files. If
        they come from this table's `own_partitions`, file sizes decide that without an extra scan.
        """
        scanned_df = self._conformed(scanned_df)
        extra_df = (
            scanned_df.limit(0) if extra_df is None else self._conformed(extra_df)
        )
        with sortable_splits(self.spark):
            always_shuffle = self.layout.clustered or is_broadcastable(scanned_df)
            if always_shuffle or not self._fills_files(scanned_df, own_partitions):
                return self.stage(scanned_df.union(extra_df))
            unshuffled_df = self._with_partition(scanned_df)
            return self.stage_distributed(
                unshuffled_df.union(self.distribute(extra_df))
            )

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and shuffle each partition to few tasks, splitting big ones."""
        spec = self.layout
        partition_cols = self._split_by
        rows = self._with_partition(rows)
        if spec.clustered:
            return rows.repartitionByRange(*partition_cols, *spec.key)
        if not partition_cols:
            return rows.hint("rebalance")
        salt = pmod(xxhash64(*spec.key), lit(spec.partitioning.lanes))
        return (
            rows.withColumn("_lane", salt)
            .hint("rebalance", *partition_cols, "_lane")
            .drop("_lane")
        )

    def stage_distributed(self, rows: DataFrame) -> StagedWrite:
        """Stage rows that already have the partition column and are distributed for writing."""
        spec = self.layout
        staging_dir = staging.new_staging_dir(self.layout.name)
        partition_cols = self._split_by
        observation = Observation()
        max_exprs = [F.max(self._as_number(name)).alias(name) for name in spec.tracked]
        rows = rows.select(*self.schema.names, *partition_cols)
        rows = rows.observe(observation, count("*").alias("rows"), *max_exprs)
        writer = rows.sortWithinPartitions(
            *partition_cols, *spec.key
        ).write.partitionBy(*partition_cols)
        writer.parquet(f"{self.root}/{staging_dir}", compression=PARQUET_CODEC)
        metrics = {
            name: value for name, value in observation.get.items() if value is not None
        }
        return StagedWrite(staging_dir, metrics.pop("rows"), metrics)

    def publish(
        self,
        staged: StagedWrite | None,
        replacing: DataFrame | None = None,
        **properties: Any,
    ) -> None:
        """Commit staged rows and table properties, removing the input files of `replacing`.

        Files added by another job since that read are kept, so appends never conflict.
        """
        current = self.notes()
        path_depth = 2 if self.layout.partitioning else 1
        for column, value in staged.greatest.items() if staged else ():
            properties[f"greatest_{column}"] = max(
                value, current.get(f"greatest_{column}", value)
            )
        use_staged = staged and (staged.row_count or not self.exists())
        staging_dir = (
            staged.folder if use_staged else staging.new_staging_dir(self.layout.name)
        )
        input_files = [] if replacing is None else replacing.inputFiles()
        replaced_files = [
            unquote("/".join(file.split("/")[-path_depth:])) for file in input_files
        ]
        if current | properties != current:
            self.folder.create_text(
                f"{staging_dir}/{_PROPERTIES_FILE}", json.dumps(current | properties)
            )
            replaced_files += [_PROPERTIES_FILE] if current else []
        staging.commit_staged_files(
            self.folder, self.layout.name, staging_dir, replaced_files
        )

    def write(
        self, rows: DataFrame, replacing: DataFrame | None = None, **properties: Any
    ) -> int:
        """Stage and commit `rows`, and return the number of rows written."""
        staged = self.stage(rows)
        self.publish(staged, replacing, **properties)
        return staged.row_count

    def overwrite(self, rows: DataFrame, **properties: Any) -> int:
        """Overwrite the whole table and return its new row count."""
        return self.write(rows, self.read(), **properties)

    def insert_absent(self, rows: DataFrame) -> int:
        """Insert rows with new keys and return the count. The key must determine the partition."""
        if rows.isEmpty():
            return 0
        if not self.exists():
            return self.write(rows)
        partitions = self.partitions_of(rows)
        inserted_count = self.write(
            find_new_rows(self.read(partitions), rows, self.layout.key)
        )
        self.merge_small_files(partitions)
        return inserted_count

    def update(self, rows: DataFrame) -> None:
        """Update existing rows by key, rewriting only the files that contain a matching key."""
        key_cols = list(self.layout.key)
        file_keys_df = self.scan().select(*key_cols, "_metadata.file_path")
        affected_df = self._read_files(file_keys_df.join(rows, key_cols, "left_semi"))
        self.write(replace_by_key(affected_df, rows, key_cols), affected_df)

    def merge_small_files(
        self, partitions: Iterable[str] | None = None, tolerated: int = 32
    ) -> None:
        """Compact the small files in each partition that has more than `tolerated` of them."""
        files_to_compact = []
        table_folders = [self.layout.name]
        for folder in (
            table_folders
            if partitions is None
            else map(self.partition_folder, partitions)
        ):
            small_files = [
                f"{self.root}/{folder}/{name}"
                for name, size in self.folder.sizes(folder).items()
                if name.endswith(".parquet") and size < _SMALL_FILE_BYTES
            ]
            files_to_compact += small_files if len(small_files) > tolerated else []
        if files_to_compact:
            df = self._load(files_to_compact)
            self.write(df, df)

    def _read_files(self, matches_df: DataFrame) -> DataFrame:
        files = matches_df.select("file_path").distinct().collect()
        return self._load([unquote(file) for (file,) in files]).select(
            *self.schema.names
        )

    def _load(self, paths: Sequence[str], base_path: str | None = None) -> DataFrame:
        schema = self.layout.schema
        partitioning = self.layout.partitioning
        if partitioning:
            schema = f"{schema}, {partitioning.name} {partitioning.type}"
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path or self.path)
            .parquet(*paths)
        )

    def _as_number(self, column: str) -> Column:
        is_timestamp = self.schema[column].dataType == TimestampType()
        return unix_micros(column) if is_timestamp else col(column)

    @property
    def _split_by(self) -> list[str]:
        return [self.layout.partitioning.name] if self.layout.partitioning else []

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        partitioning = self.layout.partitioning
        return (
            rows.withColumn(partitioning.name, self.layout.partition_value())
            if partitioning
            else rows
        )

    def _fills_files(
        self, rows: DataFrame, own_partitions: Sequence[str] | None
    ) -> bool:
        """Return whether one file per task and partition would be large enough on average."""
        if own_partitions is None:
            files_df = self._with_partition(rows).select(
                spark_partition_id(), *self._split_by
            )
            (avg_rows,) = (
                files_df.groupBy(*files_df.columns).count().agg(avg("count")).first()
            )
        else:
            file_sizes = [
                size
                for folder in map(self.partition_folder, own_partitions)
                for name, size in self.folder.sizes(folder).items()
                if name.endswith(".parquet")
            ]
            avg_rows = sum(file_sizes) / max(len(file_sizes), 1) / _ESTIMATED_ROW_BYTES
        return (avg_rows or 0) * _MAX_FILES_PER_BUCKET >= get_rows_per_salt(self.spark)

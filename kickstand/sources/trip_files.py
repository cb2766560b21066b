"""Read monthly trip archives from landed CSV files or from a table of raw CSV lines.

Both sources produce the same typed rows. Fields are mapped by position, regardless of the header.
An unparseable field becomes null without affecting the others, so bad rows can still be inspected.
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    lit,
    octet_length,
    regexp_extract,
    when,
)

from kickstand.functions.clock import parse_local_time
from kickstand.months import Month, collect_distinct_months
from kickstand.operators.frames import (
    evaluate_once,
    create_literal_df,
    ensure_parallelism,
)
from kickstand.storage.files import Folder

# Trip CSV columns, in file order.
CSV_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
FILE_COLUMNS = ("file_name", "file_year", "file_month")

_TIMESTAMP_COLUMNS = ("started_at", "ended_at")
_COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,3}"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_RAW_CSV_SCHEMA = ", ".join(f"{name} string" for name in CSV_COLUMNS)
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_HEADER_PATTERN = ",".join(f'(?:{name}|"{name}")' for name in CSV_COLUMNS)
_MAX_HEADER_BYTES = 512

# Spark's CSV parser fails on lines with more fields than this, so longer lines are truncated to
# the expected fields before parsing.
_MAX_PARSED_FIELDS = 20_000
_LEADING_FIELDS_PATTERN = (
    rf'\A(?:(?:"(?:[^"]++|"")*+"?+)?+[^,]*+,?+){{{len(CSV_COLUMNS)}}}'
)
# With a delimiter that never occurs in text, the CSV reader skips headers and returns whole lines.
_RAW_LINE_OPTIONS = {"header": "true", "sep": "\uffff", "quote": "\ufffe"}


class TripArchives(Protocol):
    """Storage-independent interface through which trip jobs read the archives."""

    def months(self) -> list[Month]:
        """Return the months that have an archive, in ascending order."""

    def rides(self, months: Sequence[Month] | None = None) -> DataFrame:
        """Return one row per data line, with `FILE_COLUMNS` and the typed `CSV_COLUMNS`."""

    def headers(self, months: Sequence[Month] | None = None) -> DataFrame:
        """Return each `file_name` with `header_ok`, true if its header matches `CSV_COLUMNS`."""


class ArchiveLines:
    """Trip archives stored in a table with one row per file and line."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def months(self) -> list[Month]:
        return collect_distinct_months(self.lines, "file_year", "file_month")

    def rides(self, months: Sequence[Month] | None = None) -> DataFrame:
        data_lines = self._csv_lines(months).filter(
            (col("line_no") != 1) & (col("line_text") != "")
        )
        repartitioned = ensure_parallelism(data_lines, "file_name", "line_no")
        return _to_typed_rides(repartitioned)

    def headers(self, months: Sequence[Month] | None = None) -> DataFrame:
        lines = self._csv_lines(months)
        first_lines = lines.filter(col("line_no") == 1)
        header_checks = first_lines.select("file_name", _is_header().alias("header_ok"))
        files = header_checks.union(lines.select("file_name", lit(False)))
        return files.groupBy("file_name").agg(F.max("header_ok").alias("header_ok"))

    def _csv_lines(self, months: Sequence[Month] | None) -> DataFrame:
        lines = self.lines.filter(col("file_name").endswith(".csv"))
        if months is None:
            return lines
        month_filters = (month.matches("file_year", "file_month") for month in months)
        return lines.filter(
            reduce(lambda left, right: left | right, month_filters, lit(False))
        )


class LandedFiles:
    """Extracted trip archives in a directory, as files or subdirectories prefixed with yyyymm."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.paths: dict[Month, list[str]] = {}
        for name in self.folder.names():
            if month_match := re.match(r"(\d{4})(\d\d)(?!\d)", name):
                month = Month(int(month_match[1]), int(month_match[2]))
                self.paths.setdefault(month, []).append(f"{folder.rstrip('/')}/{name}")

    def months(self) -> list[Month]:
        return sorted(self.paths)

    def rides(self, months: Sequence[Month] | None = None) -> DataFrame:
        line_schema = (
            "file_name string, file_year int, file_month int, line_text string"
        )
        monthly_lines = [
            scan.select(
                "_metadata.file_path", lit(month.year), lit(month.month), "line_text"
            )
            for month, scan in self._scans(months).items()
        ]
        return _to_typed_rides(
            reduce(
                DataFrame.union,
                monthly_lines,
                create_literal_df(self.spark, [], line_schema),
            )
        )

    def headers(self, months: Sequence[Month] | None = None) -> DataFrame:
        files = [
            file for scan in self._scans(months).values() for file in scan.inputFiles()
        ]
        with ThreadPoolExecutor() as pool:
            first_lines = zip(files, pool.map(self._first_line, files))
        lines = create_literal_df(
            self.spark, first_lines, "file_name string, line_text string"
        )
        return lines.select("file_name", _is_header().alias("header_ok"))

    def _first_line(self, file_uri: str) -> str:
        leading_bytes = self.folder.read_bytes(unquote(file_uri), _MAX_HEADER_BYTES)
        return re.split(r"[\r\n]", leading_bytes.decode("utf-8-sig", "replace"))[0]

    def _scans(self, months: Sequence[Month] | None) -> dict[Month, DataFrame]:
        reader = self.spark.read.schema("line_text string").options(**_RAW_LINE_OPTIONS)
        return {
            month: reader.csv(paths, pathGlobFilter="*.csv", recursiveFileLookup=True)
            for month, paths in self.paths.items()
            if months is None or month in months
        }


def _parse_csv_line() -> Column:
    may_exceed_field_limit = octet_length("line_text") > _MAX_PARSED_FIELDS
    truncated_line = when(
        may_exceed_field_limit, regexp_extract("line_text", _LEADING_FIELDS_PATTERN, 0)
    )
    return from_csv(
        truncated_line.otherwise(col("line_text")), _RAW_CSV_SCHEMA, _CSV_OPTIONS
    )


def _is_header() -> Column:
    return coalesce(col("line_text").rlike(rf"\A{_HEADER_PATTERN}\z"), lit(False))


def _to_typed_rides(lines: DataFrame) -> DataFrame:
    def parse_column(name: str) -> Column:
        raw_value = col(name)
        if name in _TIMESTAMP_COLUMNS:
            return parse_local_time(raw_value, _TIMESTAMP_PATTERN)
        if name in _COORDINATE_COLUMNS:
            return when(raw_value.rlike(_NUMBER_PATTERN), raw_value.try_cast("double"))
        return when(raw_value != "", raw_value)

    raw_rides = lines.select(*FILE_COLUMNS, inline(array(_parse_csv_line())))
    rides = evaluate_once(
        raw_rides, **{name: parse_column(name) for name in CSV_COLUMNS}
    )
    return rides.select(*FILE_COLUMNS, *CSV_COLUMNS)

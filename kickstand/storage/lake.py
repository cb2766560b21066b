"""The trip lake: cleaned rides stored as plain Parquet under `trips/year=YYYY/month=MM`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, format_string, greatest, lit

from kickstand import schemas
from kickstand.months import Month
from kickstand.operators.frames import create_literal_df
from kickstand.session import sortable_splits
from kickstand.storage import staging
from kickstand.storage.files import PARQUET_CODEC, Folder

_TRIPS = "trips"


class TripLake:
    """Cleaned trip archives, partitioned by month and readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/{_TRIPS}"
        self.folder = Folder(spark, root)

    def publish(self, rides: DataFrame, months: Sequence[Month]) -> dict[Month, int]:
        """Overwrite the partitions for `months` in one pass and return the row count per month."""
        if not months:
            return {}
        staging.recover_pending_commits(self.folder, _TRIPS)
        observation = Observation()
        month_filters = [month.matches("file_year", "file_month") for month in months]
        observed_rides = rides.filter(greatest(lit(False), *month_filters)).observe(
            observation,
            *[
                count_if(condition).alias(str(month))
                for month, condition in zip(months, month_filters)
            ],
        )
        with_partition_columns = observed_rides.select(
            *schemas.TRIP_COLUMNS,
            col("file_year").alias("year"),
            format_string("%02d", "file_month").alias("month"),
        )
        staging_dir = staging.new_staging_dir(_TRIPS)
        with sortable_splits(self.spark):
            writer = with_partition_columns.write.partitionBy("year", "month")
            writer.parquet(f"{self.root}/{staging_dir}", compression=PARQUET_CODEC)

        row_counts = {month: observation.get[str(month)] for month in months}
        for month in months:
            # Write an empty partition to distinguish a month without rides from an unpublished one.
            if not row_counts[month]:
                empty_df = create_literal_df(self.spark, [], schemas.TRIP_SCHEMA)
                empty_df.write.parquet(
                    f"{self.root}/{staging_dir}/{_month_partition_path(month)}"
                )
        replaced_files = [
            f"{partition_dir}/{file}"
            for partition_dir in map(_month_partition_path, months)
            for file in self.folder.names(f"{_TRIPS}/{partition_dir}")
        ]
        staging.commit_staged_files(self.folder, _TRIPS, staging_dir, replaced_files)
        return row_counts

    def read(self, months: Sequence[Month]) -> DataFrame:
        """Read the rides for the given published months, with `file_year` and `file_month`."""
        schema = f"{schemas.TRIP_SCHEMA}, year int, month int"
        if months:
            staging.recover_pending_commits(self.folder, _TRIPS)
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            rides = reader.parquet(
                *(f"{self.path}/{_month_partition_path(month)}" for month in months)
            )
        else:
            rides = create_literal_df(self.spark, [], schema)
        return rides.withColumnsRenamed({"year": "file_year", "month": "file_month"})


def _month_partition_path(month: Month) -> str:
    return f"year={month.year}/month={month.month:02d}"

"""Readers for the corpus tables in a data directory, and the default training mix targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kickstand.llm.mixing import MixTargets

# Mostly clean prose. Some junk and toxic text is kept so that a model learns to recognise it.
DEFAULT_MIX_TARGETS = MixTargets(domains={"prose": 0.90, "junk": 0.06, "toxic": 0.04})


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `domain` of each labelled `doc_id`; null where the labels are inconclusive."""
    domain = (
        when(col("toxic") == 1, "toxic")
        .when(col("quality") == 0, "junk")
        .when((col("quality") == 1) & (col("toxic") == 0), "prose")
    )
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", domain.alias("domain")
    )

import pytest
from pyspark.sql import DataFrame, SparkSession

from kickstand.llm.corpus import read_documents


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, sample_dir: str) -> DataFrame:
    """Load 1,000 documents in four languages, with duplicates, low-quality text, PII and secrets."""
    return read_documents(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_texts(sample_docs: DataFrame) -> dict[int, str]:
    return dict(sample_docs.select("doc_id", "text").collect())

"""Helpers for building small synthetic test corpora and checking results."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kickstand import plain_sql
from kickstand.operators.frames import create_literal_df
from tests.comparison import assert_same_rows

# Column names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_lane component copies digest edge fingerprint kept key label lines members posterior "
    "probability rank rate result row s slot spans tokens verdict version"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\0",
    "É",
    "é",
    "😀    İ ß",
    "12 34",
    "a\x1cb",
]


def make_documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that provoke name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return create_literal_df(spark, rows, schema).withColumns(extra_columns)


def generate_unique_words(seed: int, length: int) -> list[str]:
    """Generate random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(length)]


def replace_words(
    words: Sequence[str], *positions: int, mark: object = ""
) -> list[str]:
    """Return a copy of `words` with new words substituted at the given positions."""
    return [
        f"new{i}-{mark}" if i in positions else word for i, word in enumerate(words)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count each distinct row of `columns` (default: all), for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def find_connected_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in ids}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def assert_matches_reference_sql(query, spark: SparkSession, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        expected = connection.sql(
            plain_sql.load_statement(query.__name__)
        ).to_arrow_table()
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

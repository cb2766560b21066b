"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    octet_length,
    regexp_replace,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

# Spark's JSON parser rejects field names longer than this, and the limit is not configurable.
_MAX_JSON_KEY_LENGTH = 50_000
_JSON_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Matches through the end of the next string. The two groups omit only a long field name's tail.
_NEXT_JSON_STRING = (
    rf'\G([^"]*+"{_JSON_CHARACTER}{{0,10000}}+)'
    rf'(?:{_JSON_CHARACTER}++(?="\s*+:)|({_JSON_CHARACTER}*+))"'
)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values.

    Passing the values through Arrow embeds them in the query plan, so the optimizer knows the row
    count and no Python worker has to start.
    """
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown inlines a projected expression once per reference in the filter. The
    optimizer cannot do that with the output of a generator.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )


def with_parsed_json(rows: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Parse `json_col` into the variant `output_col`; null unless it is exactly one JSON value.

    For duplicate keys, the last value is kept. Spark supports this only through a session setting,
    which this function enables. If a field name exceeds Spark's length limit, the document is
    parsed with its field names truncated to 10,000 characters. Values are never truncated.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an
    # array followed by a sentinel. The sentinel is the text's hash, so the input cannot spoof it.
    sentinel = xxhash64(json_col)
    wrapped = concat(
        lit("["), col(json_col), lit(","), sentinel.cast("string"), lit("]")
    )
    truncated = regexp_replace(wrapped, _NEXT_JSON_STRING, '$1$2"')
    fallback = when(
        octet_length(json_col) > _MAX_JSON_KEY_LENGTH, try_parse_json(truncated)
    )
    parsed = coalesce(try_parse_json(wrapped), fallback)
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    value = when(is_single_value, try_variant_get(output_col, "$[0]", "variant"))
    return evaluate_once(rows, **{output_col: parsed}).withColumn(output_col, value)


def ensure_parallelism(rows: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a batch scan ahead of heavy parsing if it has fewer partitions than cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= num_cores:
        return rows
    return rows.repartition(num_cores, *partition_keys)


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric, available as `observation.get["rows"]` after an action runs."""
    observation = Observation()
    return rows.observe(observation, count(lit(1)).alias("rows")), observation


def max_or_default(rows: DataFrame, column: Column | str, default: int = 0) -> int:
    """Return the maximum of an integer column, or `default` if it has no non-null values."""
    max_value = rows.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value

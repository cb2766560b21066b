"""Strictly typed access to loosely typed JSON.

Feeds send counts as `5`, `5.0`, `"5"` or `null`, or omit them, and each means something
different. Spark's variant type preserves these distinctions, whereas `from_json` would coerce the
values. Every `as_*` function returns null on a type mismatch.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

# JSON values treated as false in a flag, as serialized by Spark.
_FALSY = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")


def field(value: Column | str, path: str) -> Column:
    """Extract the value at a dotted path. A missing field is SQL null; a JSON null is preserved."""
    return try_variant_get(value, f"$.{path}", "variant")


def extract_fields(value: Column | str, field_names: Iterable[str]) -> Column:
    """Extract several fields of an object as one struct, which is cheaper than separate lookups."""
    return try_variant_get(value, "$", _variant_struct_schema(field_names))


def extract_array(value: Column | str, path: str) -> Column:
    """Extract the array at a dotted path; null if it is missing or not an array."""
    return try_variant_get(value, f"$.{path}", "array<variant>")


def extract_records(
    value: Column | str, path: str, field_names: Iterable[str]
) -> Column:
    """Like `extract_array`, but select `field_names` from each element; non-objects become null."""
    return try_variant_get(
        value, f"$.{path}", f"array<{_variant_struct_schema(field_names)}>"
    )


def _variant_struct_schema(field_names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"


def as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    return to_json(value).try_cast("double")


def as_long(value: Column) -> Column:
    """Parse a 64-bit integer in any numeric notation: `5`, `5.0` and `5e0` all return 5."""
    double_value = value.try_cast("double")
    has_exponent = schema_of_variant(value) == "DOUBLE"
    return coalesce(
        to_json(value).try_cast("bigint"),
        when(has_exponent & (double_value % 1 == 0), double_value.try_cast("bigint")),
    )


def as_int(value: Column) -> Column:
    """Parse a 32-bit integer; null on overflow."""
    return as_long(value).try_cast("int")


def is_truthy(value: Column) -> Column:
    """Return true unless the value is missing, null, false, zero, or an empty container/string."""
    return coalesce(~to_json(value).isin(*_FALSY), lit(False))


def is_blank(value: Column) -> Column:
    """Return true if the value is missing, null or an empty string."""
    return coalesce(to_json(value).isin("null", '""'), lit(True))

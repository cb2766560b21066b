"""Declarative data quality checks for constraints that file-based tables do not enforce."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when

from kickstand.operators.frames import create_literal_df

_CHECK_KEY_COLUMNS = ["model", "column_name", "test_name"]


@dataclass(frozen=True)
class Check:
    """A data quality check on one column of a model. Create it with a factory function below.

    Rows matching the `suspect` predicate are grouped by value. A value is a violation if it occurs
    more than `allowed` times and, when a `parent` (model, column) is given, is missing from that
    column. Failures are counted per distinct value if `per_value` is set, otherwise per row.
    """

    model: str
    column: str
    name: str
    suspect: Callable[[Column], Column]
    allowed: int = 0
    per_value: bool = False
    parent: tuple[str, str] | None = None


def not_null(model: str, column: str) -> Check:
    """Check that the column contains no nulls."""
    return Check(model, column, "not_null", lambda value: value.isNull())


def unique(model: str, column: str, name: str = "unique") -> Check:
    """Check that the column contains no duplicates, ignoring nulls."""
    return Check(
        model, column, name, lambda value: value.isNotNull(), allowed=1, per_value=True
    )


def accepted_values(model: str, column: str, values: Sequence[str]) -> Check:
    """Check that every non-null value is in `values`."""
    return Check(
        model,
        column,
        "accepted_values",
        lambda value: ~value.isin(*values),
        per_value=True,
    )


def satisfies(
    model: str, column: str, name: str, condition: Callable[[Column], Column]
) -> Check:
    """Check that every value satisfies `condition`. As in SQL, a null result passes."""
    return Check(model, column, name, lambda value: ~condition(value))


def relationship(model: str, column: str, name: str, parent: tuple[str, str]) -> Check:
    """Check referential integrity: every non-null value must exist in the `parent` column."""
    return Check(model, column, name, lambda value: value.isNotNull(), parent=parent)


def find_violations(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per failed check and violating `value`, with its `row_count`."""
    checks_by_scan: dict[tuple, dict[int, Check]] = {}
    for check_id, check in enumerate(checks):
        checks_by_scan.setdefault((check.model, check.parent), {})[check_id] = check

    violation_dfs = []
    for (model, parent), checks_by_id in checks_by_scan.items():
        violations_df = _run_frequency_checks(models[model], checks_by_id)
        if parent:
            parent_df = models[parent[0]].select(
                col(parent[1]).cast("string").alias("value")
            )
            violations_df = violations_df.join(
                parent_df.distinct(), "value", "left_anti"
            )
        violation_dfs.append(violations_df)
    violations_df = reduce(DataFrame.unionByName, violation_dfs)
    labeled_df = violations_df.join(_checks_to_df(violations_df, checks), "check")
    return labeled_df.select(*_CHECK_KEY_COLUMNS, "value", "row_count")


def summarize_checks(violations_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return `failures`, `failing_rows` and `passed` for every check, including passing ones."""
    totals_df = violations_df.groupBy(*_CHECK_KEY_COLUMNS).agg(
        count(lit(1)).alias("failing_values"), F.sum("row_count").alias("failing_rows")
    )
    results_df = (
        _checks_to_df(violations_df, checks)
        .join(totals_df, _CHECK_KEY_COLUMNS, "left")
        .fillna(0)
    )
    failures = when(col("per_value"), col("failing_values")).otherwise(
        col("failing_rows")
    )
    return results_df.select(
        *_CHECK_KEY_COLUMNS,
        failures.alias("failures"),
        "failing_rows",
        (failures == 0).alias("passed")
    )


def _run_frequency_checks(
    df: DataFrame, checks_by_id: Mapping[int, Check]
) -> DataFrame:
    """Run several checks on one model in a single scan."""
    findings = [
        struct(
            lit(check_id).alias("check"),
            lit(check.allowed).alias("allowed"),
            col(check.column).cast("string").alias("value"),
        )
        for check_id, check in checks_by_id.items()
    ]
    predicates = [check.suspect(col(check.column)) for check in checks_by_id.values()]
    exploded_df = df.select(
        explode(array(*map(when, predicates, findings))).alias("finding")
    )
    matched_df = exploded_df.filter(col("finding").isNotNull()).select("finding.*")
    counts_df = matched_df.groupBy("check", "allowed", "value").agg(
        count(lit(1)).alias("row_count")
    )
    return counts_df.filter(col("row_count") > col("allowed")).drop("allowed")


def _checks_to_df(reference_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    rows = [
        (check_id, check.model, check.column, check.name, check.per_value)
        for check_id, check in enumerate(checks)
    ]
    schema = "`check` int, model string, column_name string, test_name string, per_value boolean"
    return create_literal_df(reference_df.sparkSession, rows, schema)

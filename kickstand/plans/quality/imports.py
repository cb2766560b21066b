"""Import rows while enforcing database-style not-null, check and unique constraints."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from kickstand import schemas
from kickstand.operators.frames import with_parsed_json
from kickstand.operators.sieve import split_by_bloom_filter
from kickstand.operators.skew import lookup_join
from kickstand.parallel import run_concurrently
from kickstand.scratch import materialize_as_parquet
from kickstand.session import sortable_splits
from kickstand.storage.snapshots import StoredSnapshots
from kickstand.storage.table import TableSpec, PartitionSpec
from kickstand.storage.warehouse import (
    OUTBOX,
    SNAPSHOTS,
    STATIONS,
    TASKS,
    TRIPS,
    WEATHER,
    Warehouse,
    build_import_properties,
)

log = logging.getLogger(__name__)


class UniqueConstraint(NamedTuple):
    """A unique key over the rows matching `among`; the row with the highest `preferring` is kept."""

    columns: Sequence[str]
    among: str = "true"
    preferring: str = "0"


@dataclass(frozen=True)
class Constraints:
    """A table's constraints, in evaluation order. As in SQL, a null passes a check constraint."""

    not_null: Sequence[str]
    unique: Mapping[str, UniqueConstraint]
    checks: Mapping[str, str] = field(default_factory=dict)
    json: Sequence[str] = ()


CONSTRAINTS = {
    TRIPS: Constraints(
        not_null=(
            "ride_id",
            "rideable_type",
            "started_at",
            "ended_at",
            "member_casual",
        ),
        unique={"ride_id": UniqueConstraint(["ride_id"])},
    ),
    STATIONS: Constraints(
        not_null=("id", "station_id", "name", "valid_from"),
        checks={"version_range": "valid_to > valid_from"},
        unique={
            "id": UniqueConstraint(["id"]),
            "one_open_row": UniqueConstraint(
                ["station_id"], among="valid_to IS NULL", preferring="id"
            ),
        },
    ),
    SNAPSHOTS: Constraints(
        not_null=(*schemas.REPORT_COLUMNS, "ingested_at"),
        unique={"report": UniqueConstraint(SNAPSHOTS.key)},
    ),
    WEATHER: Constraints(
        not_null=("observed_at",), unique={"hour": UniqueConstraint(["observed_at"])}
    ),
    TASKS: Constraints(
        not_null=(
            "id",
            "idempotency_key",
            "station_id",
            "action",
            "bike_count",
            "status",
        ),
        checks={
            "task_action": f"action IN {schemas.TASK_ACTIONS}",
            "task_bike_count": "bike_count > 0",
            "task_status": f"status IN {schemas.TASK_STATUSES}",
        },
        unique={
            "id": UniqueConstraint(["id"]),
            "idempotency_key": UniqueConstraint(TASKS.key, preferring="~id"),
        },
    ),
    OUTBOX: Constraints(
        not_null=(
            "id",
            "aggregate_type",
            "aggregate_id",
            "event_type",
            "payload",
            "created_at",
        ),
        json=("payload",),
        unique={"id": UniqueConstraint(["id"])},
    ),
}


class ImportReport(NamedTuple):
    stored: int = 0
    refused: int = 0


def get_quarantine_layout(layout: TableSpec) -> TableSpec:
    """Return the quarantine table spec: rejected rows with their `outcome` and `broken` constraint."""
    schema = f"{layout.schema}, outcome string, broken string, import_name string"
    partition_spec = PartitionSpec("import", lambda: col("import_name"))
    return TableSpec(f"refused_{layout.name}", schema, layout.key, partition_spec)


def import_checked(
    warehouse: Warehouse, layout: TableSpec, rows: DataFrame, name: str
) -> ImportReport:
    """Write the rows that satisfy the table's constraints and quarantine the rest.

    Uniqueness is checked within the batch and against existing rows, which always take precedence.
    The import's `name` is committed together with its rows, so rerunning it is a no-op.
    """
    if not re.fullmatch(r"[\w-]+", name, re.ASCII):
        raise ValueError(
            f"an import's name may hold letters, digits, _ and -, unlike {name!r}"
        )
    table = warehouse.table(layout)
    quarantine = warehouse.table(get_quarantine_layout(layout))
    completed_imports = table.notes().get("imports", [])
    if name in completed_imports:
        return ImportReport()
    existing_df = (
        StoredSnapshots(warehouse).between() if layout is SNAPSHOTS else table.read()
    )
    incoming_df = existing_df.limit(0).unionByName(rows, allowMissingColumns=True)
    with sortable_splits(warehouse.spark):
        conflict_free_df, suspect_df = _validate_rows(
            incoming_df.select(*existing_df.columns), existing_df, CONSTRAINTS[layout]
        )

    validated_df = conflict_free_df.union(suspect_df)
    is_valid = isnull("verdict")
    rejected_df = validated_df.dropna(subset="verdict").select(
        "*", "verdict.*", lit(name).alias("import_name")
    )
    staged, rejected_count = run_concurrently(
        warehouse.spark,
        lambda: table.stage_scanned(
            conflict_free_df.filter(is_valid), suspect_df.filter(is_valid)
        ),
        lambda: quarantine.write(rejected_df, quarantine.read([name])),
    )
    table.publish(
        staged, imports=[*completed_imports, name], **build_import_properties(table)
    )
    report = ImportReport(staged.row_count, rejected_count)
    log.info("imported %s into %s: %s", name, layout.name, report)
    return report


def count_import_outcomes(warehouse: Warehouse, layout: TableSpec) -> DataFrame:
    """Count a table's stored rows, and its quarantined rows by rejection reason."""
    stored_df = warehouse.read(layout).select(lit("stored").alias("outcome"))
    outcomes_df = stored_df.union(
        warehouse.read(get_quarantine_layout(layout)).select("outcome")
    )
    by_outcome = outcomes_df.groupBy(lit(layout.name).alias("table_name"), "outcome")
    return by_outcome.agg(count("*").alias("row_count"))


def _rejection_struct(condition: Column, outcome: str, constraint_name: str) -> Column:
    return when(
        condition,
        struct(lit(outcome).alias("outcome"), lit(constraint_name).alias("broken")),
    )


def _validate_rows(
    df: DataFrame, existing_df: DataFrame, constraints: Constraints
) -> tuple[DataFrame, DataFrame]:
    """Add a `verdict` and return (conflict-free rows, suspected duplicates).

    Only the suspected duplicates are shuffled.
    """
    conflict_free_df = _apply_row_constraints(df, constraints)
    suspect_df = conflict_free_df.limit(0)
    for name, constraint in constraints.unique.items():
        duplicate_keys_df = _find_duplicate_keys(
            conflict_free_df.union(suspect_df), existing_df, constraint
        )
        if not duplicate_keys_df.isEmpty():
            conflict_free_df, candidates_df = split_by_bloom_filter(
                conflict_free_df, duplicate_keys_df, constraint.columns
            )
            suspect_df = _apply_unique_constraint(
                suspect_df.union(candidates_df), duplicate_keys_df, name, constraint
            )
    return conflict_free_df, suspect_df


def _apply_row_constraints(rows: DataFrame, constraints: Constraints) -> DataFrame:
    """Add a `row_no`, and a `verdict` that is null unless a row-level constraint is violated."""
    rejections = [
        _rejection_struct(isnull(column), "not_null", column)
        for column in constraints.not_null
    ]
    rejections += [
        _rejection_struct(~expr(check), "check", name)
        for name, check in constraints.checks.items()
    ]
    parsed_df = rows
    for column in constraints.json:
        parsed_df = with_parsed_json(parsed_df, column, f"{column}_json")
        is_malformed = isnotnull(column) & isnull(f"{column}_json")
        rejections.append(_rejection_struct(is_malformed, "check", f"{column}_json"))
    row_no = monotonically_increasing_id().alias("row_no")
    return materialize_as_parquet(
        parsed_df.select(*rows.columns, row_no, coalesce(*rejections).alias("verdict"))
    )


def _is_key_candidate(constraint: UniqueConstraint) -> Column:
    return isnull("verdict") & expr(constraint.among)


def _find_duplicate_keys(
    validated_df: DataFrame, existing_df: DataFrame, constraint: UniqueConstraint
) -> DataFrame:
    """Return duplicate keys with their row count (`rivals`) and the `row_no` to keep (`winner`).

    `winner` is null if the key already exists in the table.
    """
    key_columns = list(constraint.columns)
    priority = struct(expr(constraint.preferring).alias("preference"), "row_no").alias(
        "claim"
    )
    incoming_keys_df = validated_df.filter(_is_key_candidate(constraint)).select(
        *key_columns, priority
    )
    existing_keys_df = (
        existing_df.filter(constraint.among)
        .select(*key_columns)
        .join(incoming_keys_df, key_columns, "left_semi")
    )
    return materialize_as_parquet(
        incoming_keys_df.unionByName(existing_keys_df, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("rivals"),
            when(every(isnotnull("claim")), F.max("claim")["row_no"]).alias("winner"),
        )
        .filter(col("rivals") > 1)
    )


def _apply_unique_constraint(
    validated_df: DataFrame,
    duplicate_keys_df: DataFrame,
    name: str,
    constraint: UniqueConstraint,
) -> DataFrame:
    """Reject otherwise valid rows whose key matches an existing or higher-priority incoming row."""
    is_duplicate = (
        _is_key_candidate(constraint)
        & isnotnull("rivals")
        & ~col("row_no").eqNullSafe(col("winner"))
    )
    verdict = coalesce("verdict", _rejection_struct(is_duplicate, "unique", name))
    flagged_df = lookup_join(
        validated_df, duplicate_keys_df, constraint.columns, "left"
    ).withColumn("verdict", verdict)
    return flagged_df.select(*validated_df.columns)

"""Mark tasks as completed once station status reports confirm them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from kickstand.schemas import OPEN_TASK_STATUSES, TASK_CREATED
from kickstand.scratch import materialize_as_parquet
from kickstand.storage.warehouse import TASKS, Warehouse

log = logging.getLogger(__name__)


def complete_tasks(warehouse: Warehouse, confirmations: DataFrame) -> int:
    """Mark open tasks 'completed' as of their earliest confirmation and return how many.

    Their stations then become eligible for new proposals. A late-arriving confirmation with an
    earlier timestamp backdates `completed_at`. Tasks are never reopened, and tasks closed for other
    reasons are left unchanged.
    """
    tasks = warehouse.table(TASKS)
    first_confirmations = (
        confirmations.filter(
            (col("event_type") == TASK_CREATED) & isnotnull("confirmed_at")
        )
        .groupBy(col("aggregate_id").alias("id"))
        .agg(F.min("confirmed_at").alias("confirmed_at"))
    )
    is_open = col("status").isin(*OPEN_TASK_STATUSES)
    is_confirmed_earlier = col("confirmed_at") < col("completed_at")
    to_update = materialize_as_parquet(
        tasks.read()
        .join(first_confirmations, "id")
        .filter(is_open | is_confirmed_earlier)
    )
    update_count, completed_count = to_update.agg(count("*"), count_if(is_open)).first()
    if update_count:
        completion_cols = {
            "status": lit("completed"),
            "completed_at": col("confirmed_at"),
        }
        tasks.update(to_update.withColumns(completion_cols).drop("confirmed_at"))
    log.info("completed %d tasks", completed_count)
    return completed_count

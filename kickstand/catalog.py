"""Query registry that maps names to the public functions of each `queries` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kickstand.plans.batch import queries as batch
from kickstand.plans.demand import queries as demand
from kickstand.plans.feeds import queries as feeds
from kickstand.plans.learning import queries as learning
from kickstand.plans.quality import queries as quality
from kickstand.plans.rebalancing import queries as rebalancing
from kickstand.plans.stations import queries as stations
from kickstand.plans.status import queries as status
from kickstand.plans.tasks import queries as tasks
from kickstand.plans.trips import queries as trips
from kickstand.plans.weather import queries as weather
from kickstand.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    trips,
    weather,
    batch,
    demand,
    quality,
    stations,
    status,
    feeds,
    streaming,
    tasks,
    rebalancing,
    learning,
)

QUERIES: dict[str, Query] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

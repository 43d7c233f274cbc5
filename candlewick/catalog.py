"""Query registry: maps names to the public `(spark, data_dir)` functions in the query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlewick.analytics import queries as analytics
from candlewick.audits import queries as audits
from candlewick.learning import queries as learning
from candlewick.plans import operations, replays
from candlewick.plans import queries as layers
from candlewick.steps import cleaning, measures, storage
from candlewick.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    layers,
    replays,
    operations,
    audits,
    analytics,
    streams,
    learning,
    storage,
    cleaning,
    measures,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}

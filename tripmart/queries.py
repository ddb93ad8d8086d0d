"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import queries as analytics
from tripmart.learning import queries as learning
from tripmart.models import queries as models
from tripmart.plans import queries as plans
from tripmart.quality import queries as quality
from tripmart.sources import queries as sources
from tripmart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (sources, models, plans, quality, analytics, learning, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}

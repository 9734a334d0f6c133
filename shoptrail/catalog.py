"""The named queries: functions of a session and a folder of input tables that return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import queries as jobs
from shoptrail.mining import queries as mining
from shoptrail.models import queries as models
from shoptrail.plans import queries as plans
from shoptrail.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, streaming, plans, mining, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelab.plans.backtests import episodes, evaluations, scenarios, traces
from quotelab.plans.experiments import records, results
from quotelab.plans.fills import calibration, orders
from quotelab.plans.market import (
    books,
    candles,
    feeds,
    health,
    replay,
    serving,
    sessions,
)
from quotelab.plans.traces import performance, risk, what_if
from quotelab.plans.training import buffers, collection, offline, online

Query = Callable[[SparkSession, str], DataFrame]

MODULES_BY_DOMAIN = {
    "market": (feeds, books, health, replay, sessions, candles, serving),
    "fills": (calibration, orders),
    "backtests": (episodes, traces, evaluations, scenarios),
    "traces": (performance, risk, what_if),
    "experiments": (results, records),
    "training": (buffers, collection, offline, online),
}

# Register every function defined in these modules that has a `data_dir` parameter.
QUERIES: dict[str, Query] = {
    name: function
    for modules in MODULES_BY_DOMAIN.values()
    for module in modules
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "data_dir" in inspect.signature(function).parameters
}

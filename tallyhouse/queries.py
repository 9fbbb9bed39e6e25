"""Registry of built-in queries. Each takes a SparkSession and a directory of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.catalog import queries as catalog
from tallyhouse.plans.customers import queries as customers
from tallyhouse.plans.devices import queries as devices
from tallyhouse.plans.events import queries as events
from tallyhouse.plans.ledger import queries as ledger
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.shop import queries as shop
from tallyhouse.plans.texts import queries as texts
from tallyhouse.plans.weather import queries as weather
from tallyhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    shop,
    catalog,
    customers,
    devices,
    weather,
    ledger,
    events,
    streaming,
    texts,
    quality,
)


def discover_queries() -> dict[str, Query]:
    """Collect the public DataFrame-returning functions of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }

"""Registry of the queries that run on a folder of named input tables, keyed by query name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarnflow.catalog import queries as catalog
from tarnflow.energy import queries as energy
from tarnflow.games import queries as games
from tarnflow.plans import queries as plans
from tarnflow.plans import steps
from tarnflow.streaming import queries as streaming

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, streaming, catalog, energy, games, steps)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

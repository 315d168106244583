"""Registry of queries by name. Each takes a SparkSession and the sales data path, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import queries as audits
from tillhouse.deliveries import queries as deliveries
from tillhouse.dimensions import queries as dimensions
from tillhouse.estimates import queries as estimates
from tillhouse.incremental import queries as incremental
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.products import queries as products
from tillhouse.quality import queries as quality
from tillhouse.refresh import queries as refresh
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_WAREHOUSE_JOBS = (
    plans,
    refresh,
    deliveries,
    incremental,
    streaming,
    quality,
    dimensions,
)
_ANALYSES = (audits, reports, estimates, products, models)

QUERIES: dict[str, Query] = {
    name: function
    for module in _WAREHOUSE_JOBS + _ANALYSES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

"""Registry of all snapshot queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.models import queries as models
from skyledger.monitoring import queries as monitoring
from skyledger.plans import queries as plans
from skyledger.quality import queries as quality
from skyledger.reports import queries as reports
from skyledger.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (plans, reports, quality, monitoring, streaming, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

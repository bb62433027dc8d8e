"""Registry of named queries for the CLI and other tools that run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobquarry.plans.crawl import queries as crawl
from jobquarry.plans.log import queries as log
from jobquarry.plans.postings import queries as postings
from jobquarry.plans.ranking import queries as ranking
from jobquarry.plans.text import queries as text
from jobquarry.plans.trends import queries as trends

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (crawl, log, postings, text, ranking, trends)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

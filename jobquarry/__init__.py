"""Job-board analytics on Spark: from crawled pages to ranked postings and trends."""

from jobquarry.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

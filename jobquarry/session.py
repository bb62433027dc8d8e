"""SparkSession configuration for these jobs. The library also works with your own session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job generates more classes than the default codegen cache holds; streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Java's built-in case mappings are sufficient, and ICU's take seconds to load in every JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, files are cheap to open and list, and small inputs should still use every core.
_LOCAL_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("jobquarry").config(map=_CONFIG)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_CONFIG)
    return builder.config(map=dict(config or {})).getOrCreate()

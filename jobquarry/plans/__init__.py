"""Named queries, each a function ``(spark, data_dir, run) -> DataFrame``.

``data_dir`` holds the input tables in ``jobquarry.schemas.TABLE_SCHEMAS`` as ``<name>.parquet``.
Queries that write data read it back and return it. Each query group has accompanying ``.sql`` files
with independent DuckDB reference implementations; the tests compare the results.
"""

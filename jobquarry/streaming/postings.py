"""Incrementally update postings and trends from the sightings stream.

A posting must retain its first-seen date however long it is inactive, so its state cannot expire.
That state is kept in a ``PostingStore`` on shared storage rather than in the executors' state
store, so it can grow to the size of the table and be queried directly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.operators.postings import relevant_postings, with_city_and_state
from jobquarry.operators.trends import cross_tabulate, smooth
from jobquarry.schemas import TREND_SCHEMA
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.posting_store import PostingStore
from jobquarry.streaming.inbox import process_available


def stream_postings(sightings: DataFrame, state_dir: str) -> DataFrame:
    """Upsert available sightings into the store in ``state_dir`` and return all postings."""
    store = PostingStore(sightings.sparkSession, f"{state_dir}/postings")
    process_available(sightings, f"{state_dir}/checkpoint", store.merge)
    return store.read()


def stream_region_trends(
    sightings: DataFrame, state_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update and return the smoothed daily counts per region stored in ``state_dir``.

    For each affected posting, a batch decrements the count for its old first-seen date and
    increments the count for its new one, so late sightings correct history without a full
    recompute. The trend table is committed atomically with the first-seen dates it reflects.
    """
    store = PostingStore(
        sightings.sparkSession, f"{state_dir}/first_dates", with_content=False
    )

    def build_count_deltas(postings: DataFrame, delta: int) -> DataFrame:
        return relevant_postings(postings, settings).select(
            "date", "region", F.lit(delta)
        )

    def update_trends(batch_name: str, batch_df: DataFrame) -> None:
        if store.commits.has(batch_name):
            return
        previous_counts = store.commits.read("trends", TREND_SCHEMA).select(
            "date", "series", "n"
        )
        with store.merging(
            batch_name, relevant_postings(with_city_and_state(batch_df), settings)
        ) as merge:
            counts = (
                previous_counts.union(build_count_deltas(merge.before, -1))
                .union(build_count_deltas(merge.after, 1))
                .groupBy("date", "series")
                .agg(F.sum("n").alias("n"))
                .filter(F.col("n") > 0)
            )
            pivoted_df = cross_tabulate(
                counts, F.col("series"), list(settings.regions), F.col("n")
            )
            smooth(pivoted_df, settings.span).write.parquet(f"{merge.folder}/trends")

    process_available(sightings, f"{state_dir}/checkpoint", update_trends)
    return store.commits.read("trends", TREND_SCHEMA)

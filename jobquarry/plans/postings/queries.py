"""Queries that deduplicate sightings into postings, persist them and analyze them."""

from pyspark.sql import DataFrame, SparkSession

from jobquarry.jobs import exports
from jobquarry.jobs.increments import merge_deliveries
from jobquarry.operators import history, links, postings, search, summaries
from jobquarry.plans.inputs import Inputs
from jobquarry.plans.run import DEFAULT_RUN, RunContext
from jobquarry.sources.posting_store import PostingStore
from jobquarry.streaming import postings as streaming
from jobquarry.streaming.inbox import replay_table

# Batch size, in days, for merging a backlog of deliveries.
_CATCH_UP_DAYS = 21


def dedup_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Deduplicate by posting key, keeping the first-seen date and the latest link and text."""
    return Inputs(spark, data_dir).texts()


def first_seen(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the date each posting was first seen."""
    return postings.first_seen(Inputs(spark, data_dir).sightings)


def latest_sighting(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the log record that supplied each posting's link and text, for lineage tracing."""
    return postings.latest_sighting(Inputs(spark, data_dir).sightings)


def fresh_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return relevant postings first seen within the freshness window, with their region."""
    postings_with_links = Inputs(spark, data_dir).postings(["link"])
    listed = postings.listed_postings(postings_with_links, run.day, run.settings)
    return listed.select("region", "title", "company", "city", "state", "date", "link")


def fresh_counts_by_region(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Count the postings listed on each region's page."""
    listed = postings.listed_postings(
        Inputs(spark, data_dir).postings(), run.day, run.settings
    )
    return summaries.count_by_region(listed, run.settings.regions)


def listing_funnel(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Count the records remaining after each stage from the raw log to the published listings."""
    return summaries.listing_funnel(
        Inputs(spark, data_dir).postings(), run.day, run.settings
    )


def posting_cube(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Build a cube of posting, employer and sighting counts over region, title class and month."""
    return summaries.posting_cube(Inputs(spark, data_dir).postings(), run.settings)


def top_employers(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the top ten employers in each region by number of relevant postings."""
    return summaries.top_employers(
        Inputs(spark, data_dir).postings(), run.day, run.settings
    )


def listing_spells(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Sessionize each posting's sightings into active periods to show time open and reposts."""
    return history.listing_spells(
        Inputs(spark, data_dir).sightings, run.settings.max_age_days
    )


def search_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the top 20 keyword matches for each configured role across all postings."""
    inputs = Inputs(spark, data_dir)
    roles = inputs.searches.withColumnRenamed("role", "query")
    return search.search_postings(inputs.texts(), roles).withColumnRenamed(
        "query", "role"
    )


def resolve_final_urls(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Resolve each posting's job board link to the final URL in its redirect chain."""
    inputs = Inputs(spark, data_dir)
    redirects = inputs.table("link_redirects")
    return links.resolve_final_urls(
        inputs.postings(["link"]), redirects, run.settings.base_url
    )


def group_postings_by_link(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Group postings that share links into a single job, with that job's first-seen date."""
    return links.group_postings_by_link(Inputs(spark, data_dir).sightings)


def export_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Export the eight-column postings table, each row with the ID of its latest sighting."""
    return exports.export_postings(
        Inputs(spark, data_dir).sightings, run.folder(spark, "export")
    )


def split_posting_tables(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Write the postings as four tables in third normal form and return their join."""
    path = run.folder(spark, "normal_form")
    exports.split_posting_tables(Inputs(spark, data_dir).texts(), path)
    return exports.read_posting_tables(spark, path)


def upsert_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Load the log's postings into the store, then upsert newly delivered lines in batches."""
    inputs = Inputs(spark, data_dir)
    store = PostingStore(spark, run.folder(spark, "postings"))
    store.merge("sightings", inputs.sightings)
    merge_deliveries(inputs.lines, store, _CATCH_UP_DAYS)
    return store.read().drop("n_sightings")


def stream_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Replay the sightings through the streaming upsert job and return the postings table."""
    root = run.folder(spark, "posting_stream")
    for sightings in replay_table(
        spark, data_dir, "sightings", f"{root}/inbox", "delivered_at"
    ):
        current_postings = streaming.stream_postings(sightings, root)
    return current_postings

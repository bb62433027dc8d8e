"""Crawl queries, from search URLs and raw pages to sightings, as single stages and full jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.addresses import search_url
from jobquarry.functions.markup import html_to_text
from jobquarry.jobs import ingest
from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.ledger import CrawlLedger
from jobquarry.operators import crawl
from jobquarry.operators.audit import audit_log
from jobquarry.operators.descriptions import (
    extract_descriptions,
    detect_boilerplate,
    extract_page_blocks,
)
from jobquarry.plans.inputs import Inputs
from jobquarry.plans.run import DEFAULT_RUN, RunContext
from jobquarry.sources import page_archive
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.loose_pages import scan_page_files, write_page_files
from jobquarry.sources.scratch import materialize
from jobquarry.sources.tables import write_and_reload
from jobquarry.streaming.crawl import CrawlStream
from jobquarry.streaming.inbox import replay_table


def search_urls(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Build the URL that the crawler requests for each configured search."""
    url = search_url(F.col("role"), F.col("location"), run.settings.base_url)
    return Inputs(spark, data_dir).searches.distinct().withColumn("url", url)


def page_anchors(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Extract each page's anchors in document order and flag the job links."""
    return crawl.extract_anchors(Inputs(spark, data_dir).pages)


def search_cards(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Extract the title, company and location of each result card on the search pages."""
    return crawl.extract_cards(Inputs(spark, data_dir).pages).drop("day")


def card_links(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Match each card to its job link by title, handling duplicate and truncated titles."""
    cards = crawl.extract_linked_cards(Inputs(spark, data_dir).pages, run.settings)
    return cards.select("page_id", "pos", "title", "anchor_pos", "href")


def card_outcomes(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return each card's detail page and outcome: accepted as a sighting, or a reject reason."""
    outcomes = crawl.card_outcomes(Inputs(spark, data_dir).pages, run.settings)
    return outcomes.select("page_id", "pos", "detail_page_id", "outcome")


def detail_page_text(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Convert each detail page to the single-line text stored in a sighting."""
    detail_pages = crawl.filter_pages_by_kind(Inputs(spark, data_dir).pages, "detail")
    return detail_pages.select("page_id", html_to_text(F.col("html")).alias("text"))


def extract_job_description(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Extract the job description from each detail page, removing menus, notices and footers.

    The first run detects the job board's boilerplate across all pages and saves it for later runs.
    """
    blocks = materialize(extract_page_blocks(Inputs(spark, data_dir).pages), "blocks")
    commit_log = CommitLog(spark, run.folder(spark, "notices"))
    if not commit_log.newest():
        with commit_log.commit("notices") as commit_dir:
            detect_boilerplate(blocks).write.parquet(f"{commit_dir}/notices")
    return extract_descriptions(blocks, commit_log.read("notices", "wording string"))


def crawl_rejects(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Count rejected cards by search page and reason."""
    return crawl.count_rejects(
        crawl.card_outcomes(Inputs(spark, data_dir).pages, run.settings)
    )


def crawl_health(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Count pages, cards and failures per search and day to detect outages and markup changes."""
    inputs = Inputs(spark, data_dir)
    outcomes = crawl.card_outcomes(inputs.pages, run.settings)
    report = crawl.page_report(
        crawl.select_page_metadata(inputs.pages).filter("kind = 'search'"), outcomes
    )
    return crawl.crawl_health(inputs.searches, report)


def search_yield(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Measure the results unique to each configured search to show which are worth crawling."""
    inputs = Inputs(spark, data_dir)
    sightings = crawl.ingest_pages(inputs.pages, run.settings)
    return crawl.search_yield(
        inputs.searches, crawl.filter_pages_by_kind(inputs.pages, "search"), sightings
    )


def ingest_crawl(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Archive the pages, log their sightings, record rejected cards and return the sightings."""
    paths = StoragePaths.under(run.folder(spark, "crawl"))
    ingest.ingest_crawl(Inputs(spark, data_dir).pages, paths, run.settings)
    return CrawlLedger(spark, paths).accepted()


def stream_crawl_ingest(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Replay the pages through the streaming ingestion job and return the logged sightings."""
    root = run.folder(spark, "crawl_stream")
    job = CrawlStream(spark, StoragePaths.under(root), f"{root}/waiting", run.settings)
    for pages in replay_table(
        spark, data_dir, "crawl_pages", f"{root}/inbox", "fetched_at"
    ):
        job.process(pages)
    job.settle()
    return CrawlLedger(spark, StoragePaths.under(root)).accepted()


def archive_pages(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Archive the raw pages and return the key, size and checksum of each archived page."""
    archive_dir = run.folder(spark, "archive")
    page_archive.archive_pages(
        Inputs(spark, data_dir).table("crawl_pages"), archive_dir, run.settings
    )
    return page_archive.scan_pages(spark, archive_dir).select(
        "page_id",
        "kind",
        "archive_key",
        F.octet_length("html").cast("long").alias("n_bytes"),
        F.sha2("html", 256).alias("sha256"),
    )


def load_loose_pages(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Export the pages as one HTML file per archive key, then load the files into a table."""
    root = run.folder(spark, "loose_pages")
    write_page_files(
        Inputs(spark, data_dir).table("crawl_pages"), f"{root}/files", run.settings
    )
    with CommitLog(spark, f"{root}/table").commit("load") as commit_dir:
        return write_and_reload(
            scan_page_files(spark, f"{root}/files"), f"{commit_dir}/pages"
        )


def recover_log_from_archive(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Rebuild sightings from the page archive and append those missing from the log."""
    inputs = Inputs(spark, data_dir)
    paths = StoragePaths.under(run.folder(spark, "recovery"))
    ingest.import_sightings(inputs.sightings, paths, "sightings")
    page_archive.archive_pages(inputs.table("crawl_pages"), paths.archive, run.settings)
    return ingest.recover_log(spark, paths, run.settings)


def audit_log_against_archive(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Reconcile each log record against the page archive and identify its source pages."""
    inputs = Inputs(spark, data_dir)
    archive_dir = run.folder(spark, "archive")
    page_archive.archive_pages(inputs.table("crawl_pages"), archive_dir, run.settings)
    return audit_log(
        inputs.sightings, page_archive.scan_pages(spark, archive_dir), run.settings
    )

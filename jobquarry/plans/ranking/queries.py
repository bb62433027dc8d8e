"""Queries that score and rank fresh postings and publish the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.addresses import title_link
from jobquarry.functions.titles import classify_title
from jobquarry.jobs.daily import run_daily
from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.increments import rank_stored_postings
from jobquarry.jobs.ingest import (
    append_raw_lines,
    import_sightings,
    ingest_crawl,
    recover_log,
)
from jobquarry.jobs.ledger import CrawlLedger
from jobquarry.jobs.site import publish_pages, refresh_site
from jobquarry.operators import (
    described_ranking,
    evaluation,
    explanations,
    ranking,
    scoring,
)
from jobquarry.operators.joins import broadcast_if_small, join_null_safe
from jobquarry.operators.ordering import number_rows
from jobquarry.operators.postings import listed_postings, with_city_and_state
from jobquarry.plans.inputs import Inputs
from jobquarry.plans.run import DEFAULT_RUN, RunContext
from jobquarry.schemas import POSTING_KEY
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.region_pages import read_reports
from jobquarry.sources.scoring_model import ScoringModel
from jobquarry.sources.sighting_log import scan_by_writer
from jobquarry.streaming.inbox import replay_table
from jobquarry.streaming.landing import stream_sightings
from jobquarry.streaming.scoring import stream_scores

_SHORT_LIST = 20

# Maps each writer of the shared log to its sighting count column.
_WRITER_COUNT_COLUMNS = {
    "import": "n_initial",
    "stream": "n_streamed",
    "crawl": "n_crawled",
    "recovery": "n_recovered",
}


def resolve_ideal_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Resolve each ideal (title, company, state) key to a posting, keeping unmatched keys."""
    inputs = Inputs(spark, data_dir)
    return scoring.resolve_picks(
        inputs.postings(["link"]), inputs.ideals, ["date", "link"]
    )


def score_pairs(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compute the cosine similarity and integer score of each (listed, ideal) posting pair."""
    inputs = Inputs(spark, data_dir)
    features = inputs.features(run.settings)
    listed = listed_postings(features, run.day, run.settings).select(
        *POSTING_KEY, "hashed"
    )
    pairs = scoring.compare_with_ideals(listed, features, inputs.ideals, run.settings)
    return pairs.filter(F.col("score").isNotNull())


def rank_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Rank each region's fresh, relevant postings newest first, scored by similarity to ideals."""
    inputs = Inputs(spark, data_dir)
    return ranking.rank_postings(
        inputs.sightings, inputs.ideals, run.day, inputs.stop_words, run.settings
    )


def rank_from_stored_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Merge new log lines into the stored postings and IDF weights, then rank without refitting."""
    inputs = Inputs(spark, data_dir)
    store = inputs.weighted_store(run.folder(spark, "weights"), run.settings)
    return rank_stored_postings(
        store, inputs.ideals, run.day, inputs.stop_words, run.settings
    )


def top_postings_per_region(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the top 20 ranked postings per region, with titles as Markdown links."""
    inputs = Inputs(spark, data_dir)
    ranked = ranking.rank_postings(
        inputs.sightings,
        inputs.ideals,
        run.day,
        inputs.stop_words,
        run.settings,
        _SHORT_LIST,
    )
    link = title_link(F.col("title"), F.col("link"), run.settings.base_url)
    return ranked.select(
        "region",
        "rank",
        link.alias("title_link"),
        "company",
        "date",
        "city",
        "state",
        "score",
    )


def best_matches(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Rank each region's listed postings by score alone, highest first."""
    inputs = Inputs(spark, data_dir)
    scored = ranking.score_listing(
        inputs.features(run.settings), inputs.ideals, run.day, run.settings
    )
    ranked = number_rows(
        scored.drop("link"), ["region"], ranking.order_by_score(), "position"
    )
    return ranked.select("region", "position", *POSTING_KEY, "date", "score")


def ranking_changes(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compare the ranking with the previous day's to find added, removed and moved postings."""
    inputs = Inputs(spark, data_dir)
    return ranking.ranking_changes(
        inputs.sightings, inputs.ideals, run.day, inputs.stop_words, run.settings
    )


def rank_for_seekers(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return each job seeker's top postings per region, scored against their weighted picks."""
    inputs = Inputs(spark, data_dir)
    features = inputs.features(run.settings)
    picks = inputs.table("seeker_picks")
    return ranking.rank_for_seekers(features, picks, run.day, run.settings, _SHORT_LIST)


def rank_without_page_junk(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Rank postings without menus, footers and boilerplate phrases, alongside baseline scores."""
    inputs = Inputs(spark, data_dir)
    return ranking.rank_without_boilerplate(
        inputs.texts(), inputs.ideals, run.day, inputs.stop_words, run.settings
    )


def rank_by_description(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Rank crawled postings by job description, alongside their ranks by full page text."""
    inputs = Inputs(spark, data_dir)
    crawls = [inputs.pages, inputs.table("ideal_pages")]
    postings = described_ranking.build_postings_with_descriptions(crawls, run.settings)
    return described_ranking.rank_by_description(
        postings, inputs.ideals, run.day, inputs.stop_words, run.settings
    )


def explain_scores(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Break each score down into contributions from shared bigrams and hash collisions."""
    inputs = Inputs(spark, data_dir)
    breakdown = explanations.explain_scores(
        inputs.texts(), inputs.ideals, run.day, inputs.stop_words, run.settings
    )
    return breakdown.withColumnRenamed("top_grams", "top_bigrams")


def evaluate_score(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Evaluate how well the score separates postings that users liked from those they did not."""
    inputs = Inputs(spark, data_dir)
    features = inputs.features(run.settings)
    ratings = inputs.table("posting_ratings")
    return evaluation.evaluate_score(features, inputs.ideals, ratings, run.settings)


def stream_score_new_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Save a scoring model fit on the log, replay raw lines and score each new relevant posting."""
    inputs = Inputs(spark, data_dir)
    root = run.folder(spark, "score_stream")
    commit_log = CommitLog(spark, f"{root}/model")
    if not commit_log.newest():
        with commit_log.commit("model") as commit_dir:
            ScoringModel.fit(
                inputs.features(run.settings), inputs.ideals, commit_dir, run.settings
            )
    model = ScoringModel(spark, commit_log.current())
    for lines in replay_table(
        spark, data_dir, "log_lines", f"{root}/inbox", "delivered_at"
    ):
        scored = stream_scores(lines, model, root, inputs.stop_words, run.settings)
    return scored


def publish_region_reports(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Publish one HTML page per region and return the table rows as rendered."""
    ranked = rank_postings(spark, data_dir, run)
    release = publish_pages(ranked, run.folder(spark, "site"), run.time, run.settings)
    return read_reports(spark, release.pages)


def refresh_site_from_log(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Append raw log lines to hourly partitions and run the nightly analysis on them.

    Returns the published ranking, joined with the region and title class EWMA for each row's date.
    """
    inputs = Inputs(spark, data_dir)
    paths = StoragePaths.under(run.folder(spark, "nightly"))
    append_raw_lines(inputs.lines, paths.log)
    release = refresh_site(
        spark,
        paths.log,
        paths.site,
        run.time,
        inputs.ideals,
        inputs.stop_words,
        run.settings,
    )

    title_class = classify_title(F.col("title"), run.settings.title_rules)
    ranked = release.ranking().withColumn("title_class", title_class)
    for dimension, ewma_column in (
        ("region", "region_ewma"),
        ("title_class", "class_ewma"),
    ):
        trend = (
            release.trends(dimension)
            .select("date", "series", "ewma")
            .toDF("date", dimension, ewma_column)
        )
        ranked = ranked.join(broadcast_if_small(trend), ["date", dimension])
    return ranked.select(*ranking.RANKING_COLUMNS, "region_ewma", "class_ewma")


def daily_crawl_and_refresh(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Run the daily pipeline on a log seeded from the ``sightings`` table.

    Returns the published ranking; ``crawled`` flags the postings found by the crawl.
    """
    inputs = Inputs(spark, data_dir)
    paths = StoragePaths.under(run.folder(spark, "daily"))
    import_sightings(inputs.sightings, paths, "sightings")
    release = run_daily(
        inputs.pages,
        inputs.searches,
        paths,
        run.time,
        inputs.ideals,
        inputs.stop_words,
        run.settings,
    )

    accepted = with_city_and_state(CrawlLedger(spark, paths).accepted())
    crawled = accepted.select(*POSTING_KEY, F.lit(True).alias("crawled")).distinct()
    flagged = join_null_safe(release.ranking(), crawled, POSTING_KEY, "left")
    return flagged.fillna({"crawled": False})


def refresh_from_shared_log(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Run the streaming, crawl and recovery jobs on a shared log, then publish the site from it.

    Returns the published ranking with the resolved ``url`` that each title links to and each
    posting's sighting count per writer.
    """
    inputs = Inputs(spark, data_dir)
    root = run.folder(spark, "shared")
    paths = StoragePaths.under(root)
    import_sightings(inputs.sightings, paths, "sightings")
    for lines in replay_table(
        spark, data_dir, "log_lines", f"{root}/inbox", "delivered_at"
    ):
        stream_sightings(lines, paths)
    ingest_crawl(inputs.pages, paths, run.settings, inputs.searches, run.day)
    recover_log(spark, paths, run.settings)
    refresh_args = (
        inputs.ideals,
        inputs.stop_words,
        run.settings,
        inputs.table("link_redirects"),
    )
    release = refresh_site(spark, paths.log, paths.site, run.time, *refresh_args)

    counts = (
        with_city_and_state(scan_by_writer(spark, paths.log))
        .groupBy(*POSTING_KEY)
        .agg(
            *(
                F.count_if(F.col("writer") == writer).alias(name)
                for writer, name in _WRITER_COUNT_COLUMNS.items()
            )
        )
    )
    return join_null_safe(release.ranking(with_urls=True), counts, POSTING_KEY)

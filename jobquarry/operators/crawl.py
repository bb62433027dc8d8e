"""Parses crawled search and detail pages into sightings and tracks every rejected card."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobquarry.functions.addresses import absolute_url
from jobquarry.functions.arrays import let
from jobquarry.functions.cards import (
    JOB_ATTRIBUTE,
    JOB_MARKER,
    card_fields,
    card_markup,
)
from jobquarry.functions.dates import day_stamp
from jobquarry.functions.entities import decode_entities
from jobquarry.functions.markup import (
    extract_anchor_tags,
    html_to_text,
    extract_raw_attribute,
)
from jobquarry.functions.strings import strip
from jobquarry.operators.joins import (
    broadcast_if_small,
    lookup,
    materialize_and_check_size,
)
from jobquarry.operators.postings import with_city_and_state
from jobquarry.schemas import POSTING_KEY, SEARCH_KEY, SIGHTING_FIELDS
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import materialize

OK = "ok"


def filter_pages_by_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Filter to ``search`` or ``detail`` pages and add the fetch date as ``day``."""
    return pages.filter(F.col("kind") == kind).withColumn("day", _fetch_day())


def _fetch_day() -> Column:
    return F.col("fetched_at").cast("date")


def select_page_metadata(pages: DataFrame) -> DataFrame:
    """Select the page metadata columns: ``page_id, kind, role, location, day``."""
    return pages.select("page_id", "kind", *SEARCH_KEY, _fetch_day().alias("day"))


def extract_anchors(pages: DataFrame) -> DataFrame:
    """Extract ``page_id, pos, title, href, is_job`` per link, indexed from 0 in document order."""

    def extract_attributes(tag: Column) -> Column:
        return F.struct(
            extract_raw_attribute(tag, "title").alias("title"),
            extract_raw_attribute(tag, "href").alias("href"),
            extract_raw_attribute(tag, JOB_ATTRIBUTE)
            .eqNullSafe(JOB_MARKER)
            .alias("is_job"),
        )

    tags = F.transform(extract_anchor_tags(F.col("html")), extract_attributes)
    links = F.filter(tags, lambda tag: tag["href"].isNotNull())
    decoded_attributes = let(
        F.transform(
            F.array("tag.title", "tag.href"),
            lambda value: strip(decode_entities(value, in_attribute=True)),
        ),
        lambda decoded: F.array(
            F.struct(decoded[0].alias("title"), decoded[1].alias("href"))
        ),
    )
    return pages.select("page_id", F.posexplode(links).alias("pos", "tag")).select(
        "page_id", "pos", F.inline(decoded_attributes), "tag.is_job"
    )


def filter_job_anchors(anchors: DataFrame) -> DataFrame:
    """Keep only links to job postings."""
    return anchors.filter("is_job")


def extract_cards(pages: DataFrame) -> DataFrame:
    """Extract ``page_id, day, pos, title, company, location`` for each card on the search pages."""
    cards = filter_pages_by_kind(pages, "search").select(
        "page_id", "day", F.posexplode(card_markup(F.col("html"))).alias("pos", "card")
    )
    return cards.select(
        "page_id", "day", "pos", F.inline(F.array(card_fields(F.col("card"))))
    )


def match_cards_to_links(
    cards: DataFrame, anchors: DataFrame, prefix_len: int = DEFAULTS.prefix_len
) -> DataFrame:
    """Add ``anchor_pos`` and ``href`` to each card; both are null if no link matches.

    Cards truncate long titles, so titles are compared on their first ``prefix_len`` characters.
    Within a page, the k-th card with a given title is matched to the k-th link with that title.
    Each aggregation group is bounded by the size of a single page.
    """
    fields = [
        "pos",
        *(name for name in cards.columns if name not in ("page_id", "pos")),
    ]
    prefix = F.substring("title", 1, prefix_len).alias("prefix")
    titled_anchor = F.when(F.col("prefix").isNotNull(), F.col("anchor"))
    title_groups = (
        cards.select("page_id", prefix, F.struct(*fields).alias("card"))
        .unionByName(
            anchors.select("page_id", prefix, F.struct("pos", "href").alias("anchor")),
            allowMissingColumns=True,
        )
        .groupBy("page_id", "prefix")
        .agg(
            F.sort_array(F.collect_list("card")).alias("card"),
            F.sort_array(F.collect_list(titled_anchor)).alias("anchor"),
        )
    )
    return (
        title_groups.select("page_id", F.inline(F.arrays_zip("card", "anchor")))
        .filter(F.col("card").isNotNull())
        .select(
            "page_id", "card.*", F.col("anchor.pos").alias("anchor_pos"), "anchor.href"
        )
    )


def extract_linked_cards(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extract cards from the search pages and match them to their links."""
    anchors = filter_job_anchors(extract_anchors(filter_pages_by_kind(pages, "search")))
    return match_cards_to_links(extract_cards(pages), anchors, settings.prefix_len)


def extract_detail_texts(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, day, fetched_at, text`` for each successfully fetched detail page."""
    fetched = filter_pages_by_kind(pages, "detail").filter(F.col("html").isNotNull())
    text = html_to_text(F.col("html"))
    return fetched.select("page_id", "url", "day", "fetched_at", text.alias("text"))


def prefilter_detail_pages(
    details: DataFrame, cards: DataFrame, base_url: str
) -> DataFrame:
    """Drop detail pages that no card links to, if the card URLs are small enough to broadcast.

    This skips unnecessary text extraction without a shuffle, which helps for a few late-arriving
    cards. A full crawl has too many links to broadcast and needs nearly every page anyway.
    """
    urls, can_broadcast = materialize_and_check_size(
        cards.select(absolute_url(F.col("href"), base_url).alias("url"))
    )
    return (
        details.join(F.broadcast(urls), "url", "left_semi")
        if can_broadcast
        else details
    )


def attach_details(
    cards: DataFrame, details: DataFrame, base_url: str = DEFAULTS.base_url
) -> DataFrame:
    """Add ``detail_page_id``, ``text`` and ``outcome`` to each card.

    ``cards`` is the materialized output of :func:`extract_linked_cards`. Each card is joined to the
    latest fetch of its link on the same day. Fetches are deduplicated before the join, and skewed
    keys, such as a sponsored job that appears on every page, are salted.
    """
    fetch_order = F.struct("fetched_at", "page_id")
    latest_details = details.groupBy("url", "day").agg(
        F.max_by("page_id", fetch_order).alias("detail_page_id"),
        F.max_by("text", fetch_order).alias("text"),
    )
    outcome = (
        F.when(F.col("title").isNull(), "no_title")
        .when(F.col("company").isNull(), "no_company")
        .when(F.col("href").isNull(), "no_link")
        .when(F.col("detail_page_id").isNull(), "no_detail")
        .otherwise(OK)
    )
    cards_with_url = cards.withColumn("url", absolute_url(F.col("href"), base_url))
    return (
        lookup(cards_with_url, latest_details, ["url", "day"])
        .drop("url")
        .withColumn("outcome", outcome)
    )


def card_outcomes(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every card on the search pages with its detail page text and ``outcome``."""
    cards = materialize(extract_linked_cards(pages, settings), "cards")
    return attach_details(cards, extract_detail_texts(pages), settings.base_url)


def assemble_sightings(
    outcomes: DataFrame, link_len: int = DEFAULTS.link_len, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a sighting from each valid card, using the crawl day as its date.

    Returns ``page_id, pos``, the ``SIGHTING_FIELDS`` and any columns listed in ``keep``.
    """
    derived_columns = {
        "link": F.substring("href", 1, link_len),
        "date": day_stamp(F.col("day")),
    }
    valid_cards = outcomes.filter(F.col("outcome") == OK)
    return valid_cards.withColumns(derived_columns).select(
        "page_id", "pos", *SIGHTING_FIELDS, *keep
    )


def ingest_pages(
    pages: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw pages into sightings.

    ``keep`` lists additional columns to retain from :func:`card_outcomes`.
    """
    return assemble_sightings(card_outcomes(pages, settings), settings.link_len, keep)


def filter_rejected_cards(outcomes: DataFrame) -> DataFrame:
    """Return the rejected cards, each with its first failed check as ``reason``."""
    rejected = outcomes.filter(F.col("outcome") != OK)
    return rejected.withColumnRenamed("outcome", "reason").drop("text")


def count_rejects(outcomes: DataFrame) -> DataFrame:
    """Count rejected cards by page and reason, returning ``page_id, reason, n``."""
    return (
        filter_rejected_cards(outcomes)
        .groupBy("page_id", "reason")
        .agg(F.count("*").alias("n"))
    )


def page_report(page_metadata: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``n_cards`` and ``n_failed`` to the output of :func:`select_page_metadata`.

    Both are 0 for pages without cards.
    """
    counts = outcomes.groupBy("page_id").agg(
        F.count("*").alias("n_cards"),
        F.count_if(F.col("outcome") != OK).alias("n_failed"),
    )
    return page_metadata.join(counts, "page_id", "left").fillna(
        0, ["n_cards", "n_failed"]
    )


def crawl_health(searches: DataFrame, report: DataFrame) -> DataFrame:
    """Return page, card and failure counts and a ``status`` per configured search and day.

    Covers the date range of the page report. ``missing`` suggests a crawler problem; ``empty`` and
    ``broken`` suggest that the markup has changed.
    """
    days = report.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    expected = (
        searches.select(*SEARCH_KEY).distinct().withColumn("day", F.explode(days))
    )
    actual = report.groupBy(*SEARCH_KEY, "day").agg(
        F.count("*").alias("n_pages"),
        F.sum("n_cards").alias("n_cards"),
        F.sum("n_failed").alias("n_failed"),
    )
    status = (
        F.when(F.col("n_pages") == 0, "missing")
        .when(F.col("n_cards") == 0, "empty")
        .when(F.col("n_failed") * 2 > F.col("n_cards"), "broken")
        .otherwise(OK)
    )
    return (
        expected.join(actual, [*SEARCH_KEY, "day"], "left")
        .fillna(0)
        .withColumn("status", status)
    )


def search_yield(
    searches: DataFrame, search_pages: DataFrame, sightings: DataFrame
) -> DataFrame:
    """Count each configured search's sightings, distinct postings and postings exclusive to it."""
    configured = searches.select(*SEARCH_KEY).distinct()
    pages = search_pages.select("page_id", *SEARCH_KEY).join(
        broadcast_if_small(configured), list(SEARCH_KEY)
    )
    search_sightings = (
        with_city_and_state(sightings)
        .select("page_id", *POSTING_KEY)
        .join(pages, "page_id")
    )
    # After aggregation, a posting has at most one row per search.
    n_searches = F.count("*").over(Window.partitionBy(*POSTING_KEY))
    search_stats = (
        search_sightings.groupBy(*POSTING_KEY, *SEARCH_KEY)
        .count()
        .withColumn("is_exclusive", n_searches == 1)
        .groupBy(*SEARCH_KEY)
        .agg(
            F.sum("count").alias("n_sightings"),
            F.count("*").alias("n_postings"),
            F.count_if("is_exclusive").alias("n_exclusive"),
        )
    )
    return configured.join(search_stats, list(SEARCH_KEY), "left").fillna(0)


def find_missing_sightings(rebuilt: DataFrame, logged: DataFrame) -> DataFrame:
    """Return rebuilt sightings missing from the log, keeping the last card per ``(link, date)``."""
    fields = F.struct("title", "company", "location", "text", "page_id")
    deduplicated = rebuilt.groupBy("link", "date").agg(
        F.max_by(fields, F.struct("page_id", "pos")).alias("card"),
        F.count("*").alias("n_cards"),
    )
    missing = deduplicated.join(
        logged.select("link", "date").distinct(), ["link", "date"], "left_anti"
    )
    return missing.select("link", "date", "card.*", "n_cards")

"""Explicit schemas. Readers never use schema inference.

A *card* is one result on a search page, a *sighting* is one crawled record of a job, and a
*posting* is the deduplicated record built from all sightings of one job.
"""

POSTING_KEY = ("title", "company", "city", "state")

# Users omit the city when they pick a posting as an example.
PICK_KEY = ("title", "company", "state")

SEARCH_KEY = ("role", "location")

SIGHTING_FIELDS = ("title", "company", "location", "link", "date", "text")
SIGHTING_SCHEMA = ", ".join(f"{name} string" for name in SIGHTING_FIELDS)

POSTING_KEY_SCHEMA = ", ".join(f"{name} string" for name in POSTING_KEY)
EXPORTED_POSTING_SCHEMA = (
    "job_id bigint, title string, company string, state string, city string, "
    "date date, link string, text string"
)

RANKING_SCHEMA = (
    "region string, rank bigint, title string, company string, date date, "
    "city string, state string, link string, score double"
)

_CARD_SCHEMA = "page_id bigint, pos int, title string, company string, location string"
LINKED_CARD_SCHEMA = f"{_CARD_SCHEMA}, day date, anchor_pos int, href string"
ACCEPTED_CARD_SCHEMA = f"page_id bigint, pos int, {SIGHTING_SCHEMA}"
REJECTED_CARD_SCHEMA = f"{LINKED_CARD_SCHEMA}, reason string"
PAGE_METADATA_SCHEMA = (
    "page_id bigint, kind string, role string, location string, day date"
)
PAGE_REPORT_SCHEMA = f"{PAGE_METADATA_SCHEMA}, n_cards bigint, n_failed bigint"
DETAIL_TEXT_SCHEMA = (
    "page_id bigint, url string, day date, fetched_at timestamp_ntz, text string"
)

IDF_SCHEMA = "bucket int, df bigint, n_postings bigint, idf double"
VECTOR_TYPE = "struct<buckets: array<int>, weights: array<double>>"
TREND_SCHEMA = "date date, series string, n bigint, ewma double"

_PAGE_SCHEMA = (
    "page_id bigint, kind string, url string, role string, location string, "
    "fetched_at timestamp_ntz, html string"
)

# Input table schemas, keyed by table name.
TABLE_SCHEMAS = {
    "sightings": f"{SIGHTING_SCHEMA}, delivered_at timestamp_ntz",
    "log_lines": "line_id bigint, delivered_at timestamp_ntz, line string",
    "crawl_pages": _PAGE_SCHEMA,
    "ideal_pages": _PAGE_SCHEMA,
    "link_redirects": "url string, target string, seen_at timestamp_ntz",
    "posting_ratings": f"rating_id bigint, {POSTING_KEY_SCHEMA}, rated_at timestamp_ntz, liked boolean",
    "searches": "role string, location string",
    "ideal_postings": "title string, company string, state string",
    "seeker_picks": "seeker_id bigint, title string, company string, state string, weight int",
    "stop_words": "word string",
}

# Hourly partition columns are strings to preserve leading zeros.
HOURLY_PARTITION_SCHEMA = "year string, month string, day string, hour string"

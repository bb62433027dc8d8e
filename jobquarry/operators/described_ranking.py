"""Ranks crawled postings by job description instead of full page text."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.operators.crawl import ingest_pages
from jobquarry.operators.descriptions import (
    extract_descriptions,
    detect_boilerplate,
    extract_page_blocks,
)
from jobquarry.operators.features import featurize
from jobquarry.operators.joins import join_null_safe, lookup
from jobquarry.operators.postings import CONTENT_COLUMNS, dedup_postings
from jobquarry.operators.ranking import rank_in_region, score_listing
from jobquarry.schemas import POSTING_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import materialize


def build_postings_with_descriptions(
    crawls: Sequence[DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Build postings from multiple crawls, adding the ``description`` from each one's detail page.

    Each crawl is ingested separately, so page IDs need not be unique across crawls.
    """
    sightings, blocks = [], []
    for crawl_index, pages in enumerate(crawls):
        crawl_sightings = ingest_pages(pages, settings, keep=["detail_page_id"])
        sightings.append(
            crawl_sightings.withColumn(
                "page_id", F.array(F.lit(crawl_index), "detail_page_id")
            )
        )
        blocks.append(
            extract_page_blocks(pages).withColumn(
                "page_id", F.array(F.lit(crawl_index), "page_id")
            )
        )
    all_blocks = materialize(reduce(DataFrame.unionByName, blocks), "blocks")
    descriptions = extract_descriptions(all_blocks, detect_boilerplate(all_blocks))
    postings = dedup_postings(
        reduce(DataFrame.unionByName, sightings), [*CONTENT_COLUMNS, "page_id"]
    )
    return lookup(materialize(postings, "postings"), descriptions, ["page_id"]).select(
        *POSTING_KEY, "date", *CONTENT_COLUMNS, "description"
    )


def rank_by_description(
    postings_with_descriptions: DataFrame,
    ideals: DataFrame,
    as_of: dt.date,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the output of :func:`build_postings_with_descriptions`, keeping every posting.

    ``rank`` and ``score`` are based on the description; ``page_rank`` and ``page_score`` on the
    full page text. These four columns and ``region`` are null for unlisted postings.
    """
    postings = materialize(postings_with_descriptions, "described")

    def rank_by(text_col: str, prefix: str) -> DataFrame:
        texts = postings.select(
            *POSTING_KEY, "date", "link", F.col(text_col).alias("text")
        )
        scored = score_listing(
            featurize(texts, stop_words, settings), ideals, as_of, settings
        )
        prefixed_columns = (
            F.col(name).alias(prefix + name) for name in ("rank", "score")
        )
        return rank_in_region(scored).select(*POSTING_KEY, "region", *prefixed_columns)

    join_keys = [*POSTING_KEY, "region"]
    rankings = join_null_safe(
        rank_by("description", ""), rank_by("text", "page_"), join_keys
    )
    return join_null_safe(postings.drop("text"), rankings, POSTING_KEY, "left")

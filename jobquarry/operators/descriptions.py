"""Extract job descriptions from detail pages, removing the surrounding boilerplate.

Menus, banners and footers are identified by their markup. Boilerplate that looks like ordinary
paragraphs is detected once over a full archive. Given that table, each description depends only on
its own page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.blocks import extract_text_blocks
from jobquarry.operators.crawl import filter_pages_by_kind
from jobquarry.operators.features import remove_terms

# Matches the placeholder message that job boards show for a closed job.
_CLOSED_JOB_PATTERN = r"(?i)\b(?:has been (?:filled|withdrawn|removed)|has expired|is no longer (?:available|open))\b"


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, source, blocks`` for every detail page.

    ``source`` is the page title, falling back to the URL if there is none.
    """
    page_title = F.regexp_extract("html", r"(?i)<title[^<>]*+>\s*+([^<]++)", 1)
    return filter_pages_by_kind(pages, "detail").select(
        "page_id",
        "url",
        F.when(page_title != "", page_title).otherwise(F.col("url")).alias("source"),
        extract_text_blocks(F.col("html")).alias("blocks"),
    )


def detect_boilerplate(
    blocks: DataFrame, min_fraction: float = 0.02, min_sources: int = 3
) -> DataFrame:
    """Return ``wording, n_sources`` for the job board's boilerplate paragraphs.

    A paragraph is boilerplate if, after normalizing digits, it occurs in at least ``min_fraction``
    of all sources and in at least ``min_sources``. Counting distinct sources prevents refetches and
    reposts from flagging a job's own text. Headings and list items are never flagged, since
    different jobs legitimately share benefits and duties.
    """
    n_sources = F.col("n_sources")
    return (
        blocks.select(
            "source",
            F.explode(F.transform("blocks", _normalize_paragraph)).alias("wording"),
        )
        .filter(F.col("wording") != "")
        .groupBy("wording")
        .agg(F.count_distinct("source").alias("n_sources"))
        .filter(n_sources >= min_sources)
        .filter(
            n_sources >= min_fraction * blocks.agg(F.count_distinct("source")).scalar()
        )
    )


def extract_descriptions(blocks: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Build ``page_id, url, description, n_notices`` from :func:`extract_page_blocks` output.

    The description has one line per block. It is '' if no blocks remain and null if the fetch
    failed.
    """
    with_counts = blocks.withColumn("n_blocks", F.array_size("blocks"))
    filtered = remove_terms(
        with_counts, "blocks", boilerplate.select("wording"), _normalize_paragraph
    )
    is_closed = (F.size("blocks") == 1) & F.get("blocks", 0)["text"].rlike(
        _CLOSED_JOB_PATTERN
    )
    lines = F.when(is_closed, F.array()).otherwise(F.col("blocks.text"))
    return filtered.select(
        "page_id",
        "url",
        F.array_join(lines, "\n").alias("description"),
        (F.col("n_blocks") - F.array_size(lines)).alias("n_notices"),
    )


def _normalize_paragraph(block: Column) -> Column:
    """Replace each run of digits in a paragraph with 0; return '' for headings and list items."""
    return F.when(block["in_outline"], "").otherwise(
        F.regexp_replace(block["text"], r"\d+", "0")
    )

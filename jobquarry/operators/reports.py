"""Render the region pages as HTML."""

from __future__ import annotations

import datetime as dt
import html

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.entities import escape_html
from jobquarry.settings import DEFAULTS

_HTML_HEADER = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>Fresh jobs: {region}</title>
<style>
body { font-family: sans-serif; margin: 2em; }
th, td { padding: 0.3em 0.8em; text-align: left; }
tr:nth-child(even) { background: whitesmoke; }
</style>
</head>
<body>
<h1>Fresh jobs: {region}</h1>
<table>
<tr><th>Rank</th><th>Title</th><th>Company</th><th>Date</th>\
<th>City</th><th>State</th><th>Score</th></tr>"""

_HTML_FOOTER = """</table>
<footer>postings last updated {updated_at:%Y-%m-%d %H:%M}</footer>
</body>
</html>"""


def render_region_reports(
    ranked: DataFrame, updated_at: dt.datetime, base_url: str = DEFAULTS.base_url
) -> DataFrame:
    """Render each region's page as HTML fragments: ``region, rank, markup``.

    The header has rank 0, each posting is a table row, and the footer comes last. Titles link to
    the posting's ``url`` if that column exists, and otherwise to its ``link`` on the job board.
    Crawled text is HTML-escaped.
    """
    title, company, city, state, link = (
        escape_html(F.col(name))
        for name in ("title", "company", "city", "state", "link")
    )
    rank, date, score = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("rank", "date", "score")
    )
    board_url = F.concat(F.lit(html.escape(base_url)), link)
    href = escape_html(F.col("url")) if "url" in ranked.columns else board_url
    anchor = F.concat(F.lit('<a href="'), href, F.lit('">'), title, F.lit("</a>"))
    cells = F.concat_ws("</td><td>", rank, anchor, company, date, city, state, score)
    row = F.concat(F.lit("<tr><td>"), cells, F.lit("</td></tr>"))

    header = F.replace(
        F.lit(_HTML_HEADER), F.lit("{region}"), escape_html(F.col("region"))
    )
    footer = F.lit(_HTML_FOOTER.format(updated_at=updated_at))
    footer_ranks = ranked.groupBy("region").agg((F.max("rank") + 1).alias("end"))
    header_footer = footer_ranks.select(
        "region", F.stack(F.lit(2), F.lit(0).cast("long"), header, "end", footer)
    )
    return ranked.select("region", "rank", row.alias("markup")).union(header_footer)

"""Resolve posting redirects and group duplicate postings by their shared links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.addresses import absolute_url
from jobquarry.operators.graphs import connected_components, follow_chains
from jobquarry.operators.joins import plan_skew_salts, join_null_safe, lookup
from jobquarry.operators.postings import clean_sightings
from jobquarry.schemas import POSTING_KEY
from jobquarry.settings import DEFAULTS
from jobquarry.sources.scratch import checkpoint


def resolve_final_urls(
    postings: DataFrame, redirects: DataFrame, base_url: str = DEFAULTS.base_url
) -> DataFrame:
    """Return ``status, final_url, hops`` per posting after following the latest known redirects.

    Job board links expire, whereas the employer's URL at the end of the chain is stable.
    """
    latest_redirects = (
        redirects.filter(F.col("target").isNotNull())
        .groupBy(F.col("url").alias("node"))
        .agg(F.max(F.struct("seen_at", "target"))["target"].alias("target"))
    )
    chains = follow_chains(latest_redirects).withColumn("redirected", F.lit(True))
    start_url = absolute_url(F.col("link"), base_url)
    posting_urls = checkpoint(postings.select(*POSTING_KEY, start_url.alias("node")))
    status = (
        F.when(F.col("node").isNull(), "no_link")
        .when(F.col("redirected").isNull(), "direct")
        .when(F.col("end").isNull(), "loop")
        .otherwise("resolved")
    )
    is_direct = status == "direct"
    return lookup(posting_urls, chains, ["node"]).select(
        *POSTING_KEY,
        status.alias("status"),
        F.when(is_direct, F.col("node")).otherwise(F.col("end")).alias("final_url"),
        F.when(is_direct, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
    )


def with_lasting_urls(
    postings: DataFrame, redirects: DataFrame, base_url: str = DEFAULTS.base_url
) -> DataFrame:
    """Add the resolved ``url``, falling back to the job board's URL on a redirect loop."""
    resolved = resolve_final_urls(postings, redirects, base_url)
    url = F.coalesce("final_url", absolute_url(F.col("link"), base_url)).alias("url")
    return join_null_safe(postings, resolved, POSTING_KEY).select(
        *postings.columns, url
    )


def group_postings_by_link(sightings: DataFrame) -> DataFrame:
    """Return ``group_link, n_postings, group_date`` for each posting.

    Postings that ever shared a link, directly or transitively, are treated as the same job. Each
    posting is represented in the graph by its smallest link, with an edge to each of its other
    shared links. Most postings therefore add no edges, and a link shared by millions of postings
    is still a single node.
    """
    posting_links = checkpoint(
        clean_sightings(sightings)
        .groupBy(*POSTING_KEY, F.nullif("link", F.lit("")).alias("link"))
        .agg(F.min("date").alias("date"))
    )
    postings = checkpoint(
        posting_links.groupBy(*POSTING_KEY).agg(
            F.min("link").alias("node"),
            F.count("link").alias("n_links"),
            F.min("date").alias("date"),
        )
    )
    multi_link_postings = postings.filter(F.col("n_links") > 1).select(
        *POSTING_KEY, "node"
    )
    edges = lookup(posting_links, multi_link_postings, POSTING_KEY, "inner").select(
        "link", "node"
    )
    shared_links = (
        posting_links.groupBy("link").count().filter(F.col("count") > 1).select("link")
    )
    roots = connected_components(
        lookup(
            edges,
            shared_links,
            ["link"],
            "inner",
            plan_skew_salts(posting_links, ["link"]),
        )
    )
    members = checkpoint(
        lookup(postings, roots, ["node"]).select(
            *POSTING_KEY, "date", F.coalesce("root", "node").alias("group_link")
        )
    )
    groups = (
        members.filter(F.col("group_link").isNotNull())
        .groupBy("group_link")
        .agg(F.count("*").alias("n_postings"), F.min("date").alias("group_date"))
    )
    return lookup(members, groups, ["group_link"]).select(
        *POSTING_KEY,
        "group_link",
        F.coalesce("n_postings", F.lit(1)).alias("n_postings"),
        F.coalesce("group_date", "date").alias("group_date"),
    )

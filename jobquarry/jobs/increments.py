"""Incrementally update stored postings and IDF weights without rescanning the history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.operators.features import (
    idf_weights,
    revise_idf,
    with_hashed_grams,
    with_vectors,
)
from jobquarry.operators.joins import broadcast_if_small
from jobquarry.operators.postings import listed_postings
from jobquarry.operators.ranking import rank_in_region
from jobquarry.operators.scoring import ideal_vectors, mean_score, score_pairs
from jobquarry.schemas import IDF_SCHEMA, PICK_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.posting_store import PendingMerge, PostingStore
from jobquarry.sources.scratch import materialize, scratch_scope
from jobquarry.sources.sighting_log import (
    filter_corrupt_lines,
    filter_valid_lines,
    parse_lines,
)
from jobquarry.sources.tables import empty_table


def merge_deliveries(
    lines: DataFrame,
    store: PostingStore,
    days_per_batch: int | None = 1,
    on_merge: Callable[[PendingMerge], None] = lambda merge: None,
) -> list[str]:
    """Merge delivered lines into the store in batches of whole delivery days, oldest first.

    Batch names are derived from the date range and line ids, so a rerun skips committed batches
    without parsing them. Each commit includes the ``line_ids`` and ``quarantine`` tables, plus
    anything ``on_merge`` writes. If late data arrives or batch boundaries change, only uncommitted
    lines are merged. If ``days_per_batch`` is None, all lines form a single batch. Returns the
    names of the batches merged by this call.
    """
    day = F.col("delivered_at").cast("date")
    batch_key = (
        F.floor(F.unix_date(day) / days_per_batch) if days_per_batch else F.lit("all")
    )
    batches = lines.groupBy(batch_key).agg(
        F.min(day), F.max(day), _fingerprint("line_id")
    )
    merged_batches = []
    for _, first_day, last_day, fingerprint in sorted(batches.collect()):
        batch_name = f"{first_day}_{last_day}_{fingerprint}"
        if store.commits.has(batch_name):
            continue
        merged_ids = _read_merged_line_ids(store, first_day, last_day)
        new_lines = lines.filter(day.between(first_day, last_day)).join(
            merged_ids, "line_id", "left_anti"
        )
        with scratch_scope(lines.sparkSession):
            parsed = materialize(parse_lines(new_lines), "parsed")
            with store.merging(batch_name, filter_valid_lines(parsed)) as merge:
                parsed.select("line_id").write.parquet(f"{merge.folder}/line_ids")
                filter_corrupt_lines(parsed).write.parquet(f"{merge.folder}/quarantine")
                on_merge(merge)
        merged_batches.append(batch_name)
    return merged_batches


def _fingerprint(*columns: str) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38)")).cast("string")


def _read_merged_line_ids(
    store: PostingStore, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Read the line ids of the merged batches that overlap the given date range."""
    label_parts = {label: label.split("_") for label in store.commits.labels()}
    overlapping_commits = (
        store.commits.find(label)
        for label, parts in label_parts.items()
        if len(parts) == 3 and parts[0] <= str(last_day) and str(first_day) <= parts[1]
    )
    paths = [f"{commit.path}/line_ids" for commit in overlapping_commits if commit]
    spark = store.commits.spark
    schema = "line_id bigint"
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def revise_weights(
    store: PostingStore,
    stop_words: DataFrame | None,
    settings: Settings,
    merge: PendingMerge,
) -> None:
    """Write updated IDF weights as part of a merge. Must be called for every merge into the store.

    Only added or removed texts are fetched and tokenized.
    """
    changes = (
        merge.after.select("address", F.lit(1).alias("sign"))
        .union(merge.before.select("address", F.lit(-1)))
        .groupBy("address.digest")
        .agg(F.sum("sign").alias("sign"), F.max("address").alias("address"))
        .filter(F.col("sign") != 0)
    )
    hashed = with_hashed_grams(store.with_texts(changes), stop_words, settings)
    updated_idf = revise_idf(store.commits.read("idf", IDF_SCHEMA), hashed, settings)
    updated_idf.write.parquet(f"{merge.folder}/idf")


def update_idf(
    sightings: DataFrame,
    store: PostingStore,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    batch_name: str | None = None,
) -> DataFrame:
    """Merge sightings into the store, then update and return its IDF weights.

    Idempotent per batch. ``batch_name`` defaults to a fingerprint of the rows.
    """
    batch_name = (
        batch_name
        or f"rows{sightings.agg(_fingerprint(*sightings.columns)).first()[0]}"
    )
    if not store.commits.has(batch_name):
        with store.merging(batch_name, sightings) as merge:
            revise_weights(store, stop_words, settings, merge)
    return store.commits.read("idf", IDF_SCHEMA)


def rank_stored_postings(
    store: PostingStore,
    ideals: DataFrame,
    as_of: dt.date,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank the postings in a store maintained by :func:`update_idf`.

    The result matches a full recompute from the log, but reusing the stored IDF weights means
    that only the listed and ideal postings are fetched and tokenized.
    """
    postings = store.index()
    idf = idf_weights(store.commits.read("idf", IDF_SCHEMA))
    listed = store.with_texts(listed_postings(postings, as_of, settings))
    ideal_matches = postings.join(
        broadcast_if_small(ideals), list(PICK_KEY), "left_semi"
    )
    ideal_postings = store.with_texts(ideal_matches)
    pair_scores = score_pairs(
        with_vectors(with_hashed_grams(listed, stop_words, settings), idf),
        ideal_vectors(
            with_hashed_grams(ideal_postings, stop_words, settings), ideals, idf
        ),
    )
    return rank_in_region(mean_score(pair_scores))

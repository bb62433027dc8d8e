"""Reconciliation of logged records against archived raw pages."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import let
from jobquarry.functions.text import words
from jobquarry.operators.crawl import ingest_pages
from jobquarry.operators.joins import lookup
from jobquarry.schemas import SIGHTING_FIELDS
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import materialize

_VISIT_KEY = ("link", "date")
_COMPARED_COLUMNS = ("title", "company", "location")


def audit_log(
    logged: DataFrame, archive: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each distinct record with its closest archived card and assign a ``status``.

    Candidate cards share the record's link and date. The closest has the fewest mismatches in
    title, company and location, with ties going to the last card. ``differing`` lists the
    mismatched fields, ``text_overlap`` is the Jaccard similarity of the two texts' word sets, and
    ``search_key`` and ``detail_key`` identify the raw pages. All four are null for an
    ``unarchived`` record.
    """
    records = materialize(logged.select(*SIGHTING_FIELDS).distinct(), "records")
    cards = materialize(
        ingest_pages(archive, settings, keep=["detail_page_id"]), "cards"
    )
    matches = materialize(_closest_cards(records, cards), "matches")
    for id_col, key_col in (
        ("page_id", "search_key"),
        ("detail_page_id", "detail_key"),
    ):
        archive_keys = archive.select("page_id", "archive_key").toDF(id_col, key_col)
        matches = materialize(lookup(matches, archive_keys, [id_col]), "matches")
    card_contents = cards.select(
        "page_id", "pos", F.struct(*_COMPARED_COLUMNS, "text").alias("card")
    )
    audited = lookup(
        records,
        lookup(matches, card_contents, ["page_id", "pos"]),
        [*_VISIT_KEY, *_COMPARED_COLUMNS],
    )

    card = F.col("card")
    mismatches = (
        F.when(~card[name].eqNullSafe(F.col(name)), name) for name in _COMPARED_COLUMNS
    )
    differing = F.when(card.isNotNull(), F.array_compact(F.array(*mismatches)))
    status = F.when(card.isNull(), "unarchived").when(F.size(differing) > 0, "differs")
    return audited.select(
        *SIGHTING_FIELDS,
        status.otherwise("agrees").alias("status"),
        differing.alias("differing"),
        F.when(
            card.isNotNull(), _word_overlap_ratio(F.col("text"), card["text"])
        ).alias("text_overlap"),
        "search_key",
        "detail_key",
    )


def _closest_cards(records: DataFrame, cards: DataFrame) -> DataFrame:
    """Find the closest card for each ``(link, date, title, company, location)`` in ``records``.

    Returns those columns plus the card's ``page_id, pos, detail_page_id``.

    A sponsored job has many records and cards per day. To avoid a many-to-many join, cards are
    deduplicated to the last one for each subset of the compared columns, and each record takes the
    card that matches on the largest subset.
    """
    subsets = [
        names
        for n in range(len(_COMPARED_COLUMNS) + 1)
        for names in combinations(_COMPARED_COLUMNS, n)
    ]
    subset_keys = (
        F.to_json(F.struct(F.lit(i).alias("i"), *names))
        for i, names in enumerate(subsets)
    )
    exploded_keys = F.inline(
        F.array(
            *(
                F.struct(F.lit(len(names)).alias("n_equal"), key.alias("part"))
                for names, key in zip(subsets, subset_keys)
            )
        )
    )
    last_cards = (
        cards.select(
            *_VISIT_KEY,
            F.struct("page_id", "pos", "detail_page_id").alias("card"),
            exploded_keys,
        )
        .groupBy(*_VISIT_KEY, "part")
        .agg(F.max("card").alias("card"))
    )
    record_keys = records.select(*_VISIT_KEY, *_COMPARED_COLUMNS, exploded_keys)
    return (
        lookup(record_keys, last_cards, [*_VISIT_KEY, "part"], "inner")
        .groupBy(*_VISIT_KEY, *_COMPARED_COLUMNS)
        .agg(F.max(F.struct("n_equal", "card")).alias("best"))
        .select(*_VISIT_KEY, *_COMPARED_COLUMNS, "best.card.*")
    )


def _word_overlap_ratio(a: Column, b: Column) -> Column:
    def jaccard_similarity(pair: Column) -> Column:
        intersection = F.array_intersect(pair[0], pair[1])
        union = F.array_union(pair[0], pair[1])
        return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))

    return let(
        F.array(*(words(F.coalesce(text, F.lit(""))) for text in (a, b))),
        jaccard_similarity,
    )

"""Score new postings as they arrive between nightly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.operators.features import with_hashed_grams
from jobquarry.operators.joins import join_null_safe, bloom_semi_join
from jobquarry.operators.postings import clean_sightings, relevant_postings
from jobquarry.schemas import POSTING_KEY, POSTING_KEY_SCHEMA
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.commits import Journal
from jobquarry.sources.scoring_model import ScoringModel
from jobquarry.sources.scratch import materialize
from jobquarry.sources.sighting_log import (
    filter_corrupt_lines,
    filter_valid_lines,
    parse_lines,
)
from jobquarry.sources.tables import read_or_empty
from jobquarry.streaming.inbox import process_available

_SCORED_SCHEMA = (
    f"{POSTING_KEY_SCHEMA}, region string, line_id bigint, link string, score double"
)


def stream_scores(
    lines: DataFrame,
    model: ScoringModel,
    output_dir: str,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score new, relevant postings from a stream of log lines and return all scores to date.

    A posting is new if it is in neither the model nor ``output_dir/scored``, and it is scored using
    its earliest line. Corrupt lines are written to ``output_dir/quarantine``. ``stop_words`` and
    ``settings`` must match those used to fit the model.
    """
    spark = lines.sparkSession
    target_dirs = {name: f"{output_dir}/{name}" for name in ("scored", "quarantine")}
    journal = Journal(spark, f"{output_dir}/journal", target_dirs)
    journal.recover()

    def read_scores() -> DataFrame:
        return read_or_empty(spark, target_dirs["scored"], _SCORED_SCHEMA)

    def score_batch(batch_name: str, batch_df: DataFrame) -> None:
        if journal.has(batch_name):
            return
        parsed_df = parse_lines(batch_df)
        incoming_df = materialize(
            _first_line_per_posting(filter_valid_lines(parsed_df), settings), "arrived"
        )
        existing_keys = model.postings.select(*POSTING_KEY).union(
            read_scores().select(*POSTING_KEY)
        )
        # Prefilter existing keys against this batch to keep unrelated postings out of the shuffle.
        matched_keys = bloom_semi_join(existing_keys, incoming_df, POSTING_KEY)
        new_df = join_null_safe(incoming_df, matched_keys, POSTING_KEY, "left_anti")
        with journal.append(batch_name) as staging_paths:
            model.score(with_hashed_grams(new_df, stop_words, settings)).write.parquet(
                staging_paths["scored"]
            )
            filter_corrupt_lines(parsed_df).write.parquet(staging_paths["quarantine"])

    process_available(lines, f"{output_dir}/checkpoint", score_batch)
    return read_scores()


def _first_line_per_posting(sightings: DataFrame, settings: Settings) -> DataFrame:
    first_line = F.min_by(
        F.struct("line_id", "link", "text"), F.struct("delivered_at", "line_id")
    )
    relevant_df = relevant_postings(clean_sightings(sightings), settings)
    return (
        relevant_df.groupBy(*POSTING_KEY, "region")
        .agg(first_line.alias("first"))
        .select(*POSTING_KEY, "region", "first.*")
    )

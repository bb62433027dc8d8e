"""Streaming tests for micro-batch boundaries, late-arriving data and mid-batch failures."""

import datetime as dt
import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.ingest import ingest_crawl, recover_log
from jobquarry.jobs.ledger import CrawlLedger
from jobquarry.operators.features import featurize
from jobquarry.operators.postings import dedup_postings
from jobquarry.plans.sql import render_sql
from jobquarry.sources.files import Files
from jobquarry.sources.scoring_model import ScoringModel
from jobquarry.sources.sighting_log import scan_by_writer, scan_sightings
from jobquarry.streaming import inbox
from jobquarry.streaming.crawl import CrawlStream
from jobquarry.streaming.inbox import read_inbox
from jobquarry.streaming.landing import scan_landed, stream_sightings
from jobquarry.streaming.postings import stream_postings, stream_region_trends
from jobquarry.streaming.scoring import stream_scores
from tests.builders import (
    arrow_table,
    card,
    detail_page,
    log_line,
    search_page,
    sighting,
    table,
)
from tests.compare import assert_same_rows, rows
from tests.faults import stop_at


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes records to the inbox and returns its streaming DataFrame."""
    inbox_dir = tmp_path / "inbox"
    file_ids = itertools.count()
    inbox_dir.mkdir()

    def write_batch(table_name: str, *records):
        pq.write_table(
            arrow_table(table_name, records), inbox_dir / f"{next(file_ids)}.parquet"
        )
        return read_inbox(spark, str(inbox_dir), table_name, max_files_per_batch=1)

    return write_batch


def remove_last_commit(checkpoint_dir) -> None:
    """Delete the latest commit to simulate a crash between processing and committing a batch."""
    last_commit = max((checkpoint_dir / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_lands_lines_exactly_once_by_hour_and_quarantines_corrupt_lines(
    spark, deliver, tmp_path
):
    paths = StoragePaths.under(str(tmp_path))
    stream = deliver(
        "log_lines",
        log_line(1, sighting()),
        log_line(2, "made-up garbage"),
        log_line(3, " "),
    )
    with stop_at(Files, "move", call=2), pytest.raises(StreamingQueryException):
        stream_sightings(stream, paths)
    stream_sightings(stream, paths)
    remove_last_commit(tmp_path / "landing")
    stream_sightings(
        deliver("log_lines", log_line(4, sighting(), "2023-03-12T02:30")), paths
    )

    assert rows(scan_landed(spark, paths.log).select("line_id", "folder")) == [
        (1, "2024/01/26/08"),
        (4, "2023/03/12/02"),
    ]
    quarantined_df = spark.read.parquet(paths.quarantine).select("line_id", "raw")
    assert rows(quarantined_df) == [(2, "made-up garbage")]
    assert scan_sightings(spark, paths.log).count() == 2


def test_stream_crawl_and_recovery_write_to_same_log(spark, deliver, tmp_path):
    paths = StoragePaths.under(str(tmp_path))
    missed_cards = card("Streamed", "/s") + card("Lost", "/l")
    pages = [
        search_page(1, card("Crawled", "/c")),
        search_page(2, missed_cards, role="other"),
    ]
    pages += [
        detail_page(3 + i, link, "text") for i, link in enumerate(["/c", "/s", "/l"])
    ]
    searches_df = table(spark, "searches", [("data_science", "Vela,_WA")])

    ingest_crawl(table(spark, "crawl_pages", pages), paths, searches=searches_df)
    stream = deliver(
        "log_lines", log_line(1, sighting("Streamed", link="/s", date="2024-01-28"))
    )
    with stop_at(Files, "move"), pytest.raises(StreamingQueryException):
        stream_sightings(stream, paths)
    recover_log(spark, paths)
    stream_sightings(deliver("log_lines", log_line(2, sighting("Later"))), paths)
    assert rows(scan_by_writer(spark, paths.log).select("title", "writer")) == [
        ("Crawled", "crawl"),
        ("Later", "stream"),
        ("Lost", "recovery"),
        ("Streamed", "stream"),
    ]


# (streaming query, SQL statement, source table, timestamp column used for replay)
REPLAY_CASES = [
    ("land_sighting_stream", "land_sighting_stream", "log_lines", "delivered_at"),
    ("stream_postings", "stream_postings", "sightings", "delivered_at"),
    ("stream_region_trends", "region_trends", "sightings", "delivered_at"),
    ("stream_crawl_ingest", "ingest_crawl", "crawl_pages", "fetched_at"),
    (
        "stream_score_new_postings",
        "stream_score_new_postings",
        "log_lines",
        "delivered_at",
    ),
]


def test_replay_delivers_late_rows_for_replayed_hour_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "sightings.parquet"
    inbox_dir = str(tmp_path / "inbox")
    source_dir.mkdir()
    for file_id, records in enumerate(
        [[sighting()] * 2, [sighting(), sighting("Late")], []]
    ):
        pq.write_table(
            arrow_table("sightings", records), source_dir / f"{file_id}.parquet"
        )
        list(
            inbox.replay_table(
                spark, str(tmp_path), "sightings", inbox_dir, "delivered_at"
            )
        )
    assert_same_rows(
        spark.read.parquet(inbox_dir, recursiveFileLookup=True),
        spark.read.parquet(str(source_dir)),
    )


def test_postings_merge_late_sightings_without_double_counting_after_crashes(
    deliver, tmp_path
):
    def run_postings_stream(stream) -> list[tuple]:
        return rows(
            stream_postings(stream, str(tmp_path)).select("date", "link", "n_sightings")
        )

    assert run_postings_stream(deliver("sightings", sighting(), sighting())) == [
        (dt.date(2024, 1, 25), "/job/1", 2)
    ]
    stream = deliver("sightings", sighting(date="2020-01-01", link="/old"))
    with stop_at(Files, "write_text"), pytest.raises(StreamingQueryException):
        run_postings_stream(stream)
    assert run_postings_stream(stream) == [(dt.date(2020, 1, 1), "/job/1", 3)]
    remove_last_commit(tmp_path / "checkpoint")
    assert run_postings_stream(stream) == [(dt.date(2020, 1, 1), "/job/1", 3)]


def test_late_sighting_backdates_posting_and_drops_empty_date_from_trends(
    deliver, tmp_path
):
    def run_trends_stream(stream) -> list[tuple]:
        trend_rows = (
            stream_region_trends(stream, str(tmp_path))
            .filter("series = 'WA'")
            .orderBy("date")
            .collect()
        )
        return [(row.date.day, row.n, round(row.ewma, 6)) for row in trend_rows]

    stream = deliver("sightings", sighting(), sighting(company="B", date="2024-01-20"))
    assert run_trends_stream(stream) == [(20, 1, 1), (25, 1, 1)]
    stream = deliver(
        "sightings",
        sighting(date="2024-01-20"),
        sighting(location="Dune, NJ", date="2024-01-27"),
    )
    assert run_trends_stream(stream) == [(20, 2, 2), (27, 0, round(6 / 7, 6))]
    remove_last_commit(tmp_path / "checkpoint")
    assert run_trends_stream(stream) == [(20, 2, 2), (27, 0, round(6 / 7, 6))]


def test_scores_new_posting_once_using_earliest_log_line(spark, deliver, tmp_path):
    known_postings_df = dedup_postings(
        table(
            spark, "sightings", [sighting(), sighting(company=None, text="drive vans")]
        )
    )
    ideal_postings_df = table(
        spark, "ideal_postings", [("Data Scientist", "Acme", "WA")]
    )
    ScoringModel.fit(
        featurize(known_postings_df), ideal_postings_df, str(tmp_path / "model")
    )

    def run_scoring_stream(stream) -> list[tuple]:
        model = ScoringModel(spark, str(tmp_path / "model"))
        return rows(
            stream_scores(stream, model, str(tmp_path)).select(
                "company", "line_id", "score"
            )
        )

    stream = deliver(
        "log_lines",
        log_line(1, sighting(company="New", text="later words"), "2024-01-26T09:00"),
        log_line(2, sighting(company="New")),
        log_line(3, sighting(company=None)),
        log_line(4, "made-up garbage"),
    )
    with stop_at(Files, "move", call=2), pytest.raises(StreamingQueryException):
        run_scoring_stream(stream)
    deliver(
        "log_lines",
        log_line(5, sighting(company="New")),
        log_line(6, sighting(company="Mute", text=None)),
    )
    assert run_scoring_stream(stream) == [("Mute", 6, 0.0), ("New", 2, 100.0)]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_buffers_cards_until_last_fetch_of_same_day(spark, deliver, tmp_path):
    paths = StoragePaths.under(str(tmp_path))

    def create_job() -> CrawlStream:
        return CrawlStream(spark, paths, str(tmp_path / "state"))

    cards = (
        card("Before", "/before")
        + card("After", "/after")
        + card("Tomorrow", "/tomorrow")
    )
    deliver(
        "crawl_pages",
        detail_page(1, "/before", "early", "2024-01-28T05:00"),
        search_page(2, cards),
    )
    assert (
        create_job()
        .process(deliver("crawl_pages", detail_page(3, "/after", "first")))
        .isEmpty()
    )

    stream = deliver(
        "crawl_pages",
        detail_page(4, "/after", "last", "2024-01-28T23:59"),
        detail_page(5, "/tomorrow", "next day", "2024-01-29T00:01"),
        search_page(6, card("Tomorrow", "/tomorrow"), "2024-01-29T06:00"),
    )
    with stop_at(Files, "move", call=2), pytest.raises(StreamingQueryException):
        create_job().process(stream)
    assert rows(create_job().process(stream).select("title", "text")) == [
        ("After", "last"),
        ("Before", "early"),
    ]
    assert rows(create_job().settle().select("page_id", "text")) == [(6, "next day")]
    assert create_job().settle().isEmpty()
    assert scan_sightings(spark, paths.log).count() == 3
    rejects_df = CrawlLedger(spark, paths).rejects().select("page_id", "pos", "reason")
    assert rows(rejects_df) == [(2, 2, "no_detail")]

"""Test job outputs, failure recovery and idempotency end to end."""

import datetime as dt
import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobquarry import cli
from jobquarry.jobs import daily, exports, increments, ingest, site
from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.ledger import WRITERS, CrawlLedger
from jobquarry.operators.features import fit_idf, with_hashed_grams
from jobquarry.operators.postings import dedup_postings
from jobquarry.plans.catalog import QUERIES
from jobquarry.plans.run import RunContext
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.files import Files
from jobquarry.sources.page_archive import archive_pages, scan_pages
from jobquarry.sources.posting_store import PostingStore
from jobquarry.sources.sighting_log import scan_sightings
from tests.awkward import build_edge_case_tables
from tests.builders import (
    BASE_URL,
    NOON,
    arrow_table,
    card,
    detail_page,
    log_line,
    search_page,
    sighting,
    table,
)
from tests.compare import assert_same_rows, rows
from tests.faults import InjectedFailure, stop_at

INPUTS = {
    "crawl_pages": [
        search_page(1, card("ML Lead", "/job/1") * 2 + card("AI Lead", "/gone")),
        search_page(
            2, card("Statistician", "/job/2", location="Dune, NJ"), "2024-01-16T06:00"
        ),
        search_page(3, card("Programmer", "/job/1"), role="not_configured"),
        detail_page(4, "/job/1", "build churn models"),
        detail_page(5, "/job/2", "weigh poll answers", "2024-01-16T07:00"),
    ],
    "searches": [("data_science", "Vela,_WA")] * 2 + [("never", "crawled")],
    "ideal_postings": [("ML Lead", "Acme", "WA")],
    "stop_words": [("the",)],
}
EXPECTED_SIGHTINGS = [
    ("ML Lead", "2024-01-28"),
    ("ML Lead", "2024-01-28"),
    ("Statistician", "2024-01-16"),
]


@pytest.fixture
def folders(tmp_path) -> StoragePaths:
    return StoragePaths.under(str(tmp_path))


def run_daily(
    spark, folders: StoragePaths, run_time: dt.datetime = NOON
) -> site.Release:
    pages, searches, ideals, stop_words = (
        table(spark, *entry) for entry in INPUTS.items()
    )
    return daily.run_daily(pages, searches, folders, run_time, ideals, stop_words)


def read_logged_sightings(spark, folders: StoragePaths) -> list[tuple]:
    return rows(scan_sightings(spark, folders.log).select("title", "date"))


def list_page_names(release: site.Release) -> list[str]:
    return sorted(path.name for path in Path(release.pages).glob("*.html"))


def test_daily_run_recovers_after_repeated_failures(spark, folders):
    # Fail the archive write, then the log write, after files are committed but before they are moved.
    with (
        stop_at(
            Files, "move", when=lambda fs, source, target: folders.archive in target
        ),
        stop_at(
            Files,
            "move",
            when=lambda fs, source, target: "crawl/day=2024-01-28" in target,
        ),
        pytest.raises(InjectedFailure),
    ):
        run_daily(spark, folders)
    assert read_logged_sightings(spark, folders) == EXPECTED_SIGHTINGS[-1:]
    assert CommitLog(spark, folders.site).history() == []

    release = run_daily(spark, folders)
    ledger = CrawlLedger(spark, folders)
    assert read_logged_sightings(spark, folders) == EXPECTED_SIGHTINGS
    assert scan_pages(spark, folders.archive).count() == 5
    assert rows(ledger.rejects().select("page_id", "pos", "reason")) == [
        (1, 2, "no_detail")
    ]
    assert rows(ledger.report().select("page_id", "n_cards", "n_failed")) == [
        (1, 3, 1),
        (2, 1, 0),
    ]
    assert rows(release.ranking().select("region", "score")) == [
        ("NY", 0.0),
        ("WA", 100.0),
    ]


def test_rerun_appends_no_duplicates_and_removes_stale_pages(spark, folders):
    # In each run, one stage also fails once and succeeds on retry.
    with stop_at(
        Files, "write_text", when=lambda fs, path, text: folders.journal in path
    ):
        assert list_page_names(run_daily(spark, folders)) == ["NY.html", "WA.html"]
    with stop_at(Files, "concatenate"):
        run_daily(spark, folders, NOON + dt.timedelta(days=1))
    release = site.Release.current(spark, folders.site)
    assert release.pages == f"{folders.site}/pages" and list_page_names(release) == [
        "WA.html"
    ]
    assert read_logged_sightings(spark, folders) == EXPECTED_SIGHTINGS


def test_ingest_matches_cards_to_detail_pages_across_runs(spark, folders):
    runs = [
        [detail_page(1, "/early", "before")],
        [
            search_page(
                2,
                card("Early", "/early") + card("Late", "/late") + card("Never", "/no"),
            )
        ],
        [detail_page(3, "/late", "after")],
        [detail_page(3, "/late", "after"), detail_page(4, "/late", "fetched again")],
    ]
    ingested = [
        ingest.ingest_crawl(table(spark, "crawl_pages", pages), folders)
        for pages in runs
    ]
    assert [rows(df.select("text")) for df in ingested] == [
        [],
        [("before",)],
        [("after",)],
        [],
    ]
    ledger = CrawlLedger(spark, folders)
    assert read_logged_sightings(spark, folders) == [
        ("Early", "2024-01-28"),
        ("Late", "2024-01-28"),
    ]
    assert rows(ledger.rejects().select("title", "reason")) == [("Never", "no_detail")]
    assert rows(ledger.report().select("page_id", "n_cards", "n_failed")) == [(2, 3, 1)]


def test_ingest_rebalances_text_once_and_writes_zstd_parquet(spark, folders):
    pages = table(spark, "crawl_pages", INPUTS["crawl_pages"])
    with mock.patch.object(
        type(pages), "hint", autospec=True, side_effect=type(pages).hint
    ) as spy:
        ingest.ingest_crawl(pages, folders)
    rebalanced = [
        call.args[0].columns
        for call in spy.call_args_list
        if call.args[1] == "rebalance"
    ]
    assert [
        name for columns in rebalanced for name in columns if name in ("html", "text")
    ] == ["text"]
    for folder in (folders.archive, folders.accepted):
        file_metadata = map(pq.read_metadata, Path(folder).rglob("*.parquet"))
        assert {meta.row_group(0).column(0).compression for meta in file_metadata} == {
            "ZSTD"
        }
    assert_same_rows(scan_pages(spark, folders.archive).select(pages.columns), pages)


def test_ingest_skips_already_processed_date_partitions(spark, folders):
    ingest.ingest_crawl(table(spark, "crawl_pages", INPUTS["crawl_pages"]), folders)
    for folder in (folders.archive, folders.accepted, folders.rejects, folders.report):
        for file in Path(folder).rglob("*.parquet"):
            file.write_text("made unreadable for this test")
    pages = [
        search_page(8, card("New", "/new"), "2024-01-29T06:00"),
        detail_page(9, "/new", "text", "2024-01-29T07:00"),
    ]
    assert ingest.ingest_crawl(table(spark, "crawl_pages", pages), folders).count() == 1


def test_run_aborts_before_analysis_when_stage_fails_twice(spark, folders):
    with stop_at(daily, "ingest_crawl"), stop_at(daily, "ingest_crawl"), pytest.raises(
        InjectedFailure
    ):
        run_daily(spark, folders)
    assert CommitLog(spark, folders.site).history() == []


def test_refresh_site_quarantines_corrupt_lines_and_writes_full_trends(spark, folders):
    # The two truncated lines are synthetic.
    payloads = [
        sighting(),
        sighting("ML Lead", date="2023-05-01"),
        '{"title": "ML',
        '{"title": "ML',
        "",
    ]
    lines = [log_line(*pair) for pair in enumerate(payloads)]
    for batch in (lines[1:], lines):
        ingest.append_raw_lines(table(spark, "log_lines", batch), folders.log)
    ideals = table(spark, "ideal_postings", INPUTS["ideal_postings"])
    release = site.refresh_site(spark, folders.log, folders.site, NOON, ideals)
    assert rows(release.quarantine().drop("file")) == [('{"title": "ML', 2)]
    assert (
        release.trends("region").count(),
        release.trends("title_class").count(),
    ) == (8, 14)
    actual = spark.read.parquet(f"{release.model}/idf").select("n_postings").distinct()
    assert rows(actual) == [(2,)]


def test_recover_log_backfills_only_missing_sightings_after_failure(spark, folders):
    existing = sighting("Logged", link="/job/2", date="2024-01-16")
    ingest.import_sightings(table(spark, "sightings", [existing]), folders, "old")
    archive_pages(table(spark, "crawl_pages", INPUTS["crawl_pages"]), folders.archive)
    with stop_at(Files, "move"), pytest.raises(InjectedFailure):
        ingest.recover_log(spark, folders)
    assert ingest.recover_log(spark, folders).isEmpty()
    assert read_logged_sightings(spark, folders) == [
        ("Logged", "2024-01-16"),
        ("Programmer", "2024-01-28"),
    ]


def test_all_shared_log_writers_use_gzip(spark, tmp_path):
    inputs = {
        **INPUTS,
        "crawl_pages": [
            *INPUTS["crawl_pages"],
            search_page(6, card("ML Lead", "/job/1"), "2024-01-30T06:00"),
            detail_page(7, "/job/1", "build churn models", "2024-01-30T07:00"),
        ],
        "sightings": [sighting()],
        "log_lines": [log_line(1, sighting())],
        "link_redirects": [],
    }
    for name, records in inputs.items():
        pq.write_table(arrow_table(name, records), tmp_path / f"{name}.parquet")
    QUERIES["refresh_from_shared_log"](
        spark, str(tmp_path), RunContext(output_dir=str(tmp_path))
    )
    for writer in WRITERS:
        files = (tmp_path / f"shared/log/writer={writer}").rglob("part-*")
        assert {file.suffix for file in files} == {".gz"}, writer


def test_merge_deliveries_resumes_and_picks_up_late_arriving_lines(spark, tmp_path):
    days = ["2024-01-26", "2024-01-27", "2024-01-28", "2024-01-28"]
    lines = [
        log_line(i, sighting(company=str(i)), f"{day}T08:00")
        for i, day in enumerate(days)
    ]
    lines.insert(0, log_line(9, "made-up garbage", "2024-01-26T09:00"))
    store = PostingStore(spark, str(tmp_path))
    with stop_at(Files, "write_text", call=2), pytest.raises(InjectedFailure):
        increments.merge_deliveries(table(spark, "log_lines", lines[:-1]), store)
    assert rows(store.read().select("company")) == [("0",)]
    quarantined = store.commits.read("quarantine", "line_id bigint, raw string")
    assert rows(quarantined) == [(9, "made-up garbage")]

    for batch, expected_days in (
        (lines[:-1], days[1:3]),
        (lines, days[3:]),
        (lines, []),
    ):
        merged = increments.merge_deliveries(table(spark, "log_lines", batch), store)
        assert [name[:10] for name in merged] == expected_days
    increments.merge_deliveries(
        table(spark, "log_lines", lines), store, days_per_batch=None
    )
    assert rows(store.read().select("n_sightings")) == [(1,)] * 4


def test_update_idf_is_idempotent_and_matches_full_refit(spark, tmp_path):
    initial_df = table(
        spark,
        "sightings",
        [sighting(), sighting(company="Kept", text="drive delivery vans")],
    )
    updates = [
        sighting(date="2024-01-26", text="weigh poll answers"),
        sighting(company="Kept", date="2024-01-01", text="an older text"),
        sighting(company="New", text=None),
    ]
    updates_df = table(spark, "sightings", updates)
    store = PostingStore(spark, str(tmp_path))
    increments.update_idf(initial_df, store)
    expected = rows(
        fit_idf(with_hashed_grams(dedup_postings(initial_df.union(updates_df))))
    )
    for _ in range(2):
        assert_same_rows(increments.update_idf(updates_df, store), expected)
        assert_same_rows(store.read(), dedup_postings(initial_df.union(updates_df)))


def test_compaction_with_data_loss_does_not_overwrite_table(
    spark, tmp_path, monkeypatch
):
    log = table(spark, "sightings", [sighting(), sighting(), sighting(date=None)])
    expected = rows(exports.compact_log(log, str(tmp_path)))
    assert rows(exports.compact_log(log, str(tmp_path))) == expected
    monkeypatch.setattr(
        exports,
        "partitioned_writer",
        lambda df, day_col: df.dropna().write.partitionBy(day_col),
    )
    with pytest.raises(exports.IntegrityError, match="2 of 3"):
        exports.compact_log(log, str(tmp_path))
    assert (
        CommitLog(spark, str(tmp_path))
        .read("sightings", exports.COMPACT_LOG_SCHEMA)
        .count()
        == 2
    )


def test_dimension_ids_map_one_to_one_and_are_null_only_for_null_names(spark, tmp_path):
    postings = dedup_postings(
        table(spark, "sightings", build_edge_case_tables()["sightings"])
    )
    exports.split_posting_tables(postings, str(tmp_path))
    joined = exports.read_posting_tables(spark, str(tmp_path)).collect()
    for _, id_column, columns in exports.DIMENSIONS:
        pairs = {
            (row[id_column], tuple(row[name] for name in columns)) for row in joined
        }
        ids, values = map(set, zip(*pairs))
        assert len(pairs) == len(ids) == len(values)
        assert all((key is None) == (value == (None,)) for key, value in pairs)


def test_id_collision_prevents_commit(spark, tmp_path, monkeypatch):
    postings = dedup_postings(
        table(spark, "sightings", [sighting(company="A"), sighting(company="B")])
    )
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1).cast("long"))
    with pytest.raises(exports.IntegrityError, match="company_id 1 has 2 rows"):
        exports.split_posting_tables(postings, str(tmp_path))
    assert CommitLog(spark, str(tmp_path)).history() == []


def test_cli_runs_jobs_and_queries(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    for name, records in INPUTS.items():
        pq.write_table(arrow_table(name, records), tmp_path / f"{name}.parquet")
    redirect = (f"{BASE_URL}/job/1", "https://acme.example.com/lead", NOON)
    pq.write_table(
        arrow_table("link_redirects", [redirect]), tmp_path / "link_redirects.parquet"
    )
    (tmp_path / "settings.json").write_text(
        json.dumps({"regions": {"Northwest": ["WA", "OR"]}})
    )
    options = [
        f"--data={tmp_path}",
        f"--settings={tmp_path}/settings.json",
        "--now=2024-01-30T06:15",
    ]

    cli.main(["daily", f"--root={tmp_path}/lake", "--final-urls", *options])
    (page,) = Path(capsys.readouterr().out.strip()).glob("*.html")
    assert (
        page.name == "Northwest.html"
        and "last updated 2024-01-30 06:15" in page.read_text()
    )
    assert '<a href="https://acme.example.com/lead">ML Lead</a>' in page.read_text()

    cli.main(["query", "crawl_rejects", f"--save={tmp_path}/result", *options])
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [(1, "no_detail", 1)]

    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )

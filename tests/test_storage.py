"""Test round trips, failure recovery and idempotency for logs, archives, pages and tables."""

import datetime as dt
import gzip
import json
import random
import re
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from jobquarry.operators.postings import dedup_postings
from jobquarry.schemas import RANKING_SCHEMA, SIGHTING_FIELDS
from jobquarry.sources import (
    loose_pages,
    page_archive,
    region_pages,
    scratch,
    sighting_log,
    tables,
    text_files,
)
from jobquarry.sources.commits import CommitLog, Journal
from jobquarry.sources.files import Files
from jobquarry.sources.posting_store import PostingStore
from jobquarry.sources.tables import split_by_time
from tests.awkward import build_edge_case_tables
from tests.builders import (
    NOON,
    TODAY,
    detail_page,
    log_line,
    search_page,
    sighting,
    table,
)
from tests.compare import assert_same_rows, rows
from tests.faults import InjectedFailure, stop_at


def parse_record_strictly(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        record = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def test_corrupt_line_detection_matches_strict_json_parser(spark):
    # Simulate corruption with random deletions and insertions in one valid line.
    valid_line = '{"title": "ML \\"Lead\\" \\u00e9", "n": [1.5, {"a": null}], "date": "2024-01-05"}'
    rng = random.Random(10)
    inserts = [
        "",
        "",
        " ",
        "\t",
        *"{}[]\",:\\'0",
        "NaN",
        "/**/",
        valid_line,
        "," + valid_line,
        "]}",
    ]
    deletions = [
        (rng.randrange(len(valid_line) + 1), rng.choice([0, 0, 1, 5, 200]))
        for _ in range(3000)
    ]
    lines = [
        valid_line[:pos] + rng.choice(inserts) + valid_line[pos + length :]
        for pos, length in deletions
    ]
    lines = [
        line
        for line in lines + [valid_line + insert for insert in inserts]
        if line.strip()
    ]

    parsed = sighting_log.parse_lines(
        table(spark, "id int, line string", enumerate(lines))
    )
    expected = [
        (
            (i, "corrupt", None, line)
            if record is None
            else (i, "ok", record.get("title"), None)
        )
        for i, line in enumerate(lines)
        for record in [parse_record_strictly(line)]
    ]
    assert_same_rows(parsed.select("id", "status", "title", "raw"), expected)


def test_parsing_preserves_numeric_literals_and_rejects_json_injection(spark):
    values = ["1.50", "1e3", "1E400", "-0", "20240115", "true"]
    lines = [f'{{"n": {{"title": 2.0}}, "title" : {value}}}' for value in values]
    # The last line is corrupted on purpose.
    lines += [
        '{"title": "1.5"}',
        '{"title":"a"}],"records":[{"title":"b"},{"title":"c"}',
    ]
    parsed = sighting_log.parse_lines(
        table(spark, "id int, line string", enumerate(lines))
    )
    assert_same_rows(parsed.select("id", "title"), enumerate([*values, "1.5", None]))


def test_log_is_written_as_utf8_json_partitioned_by_day(spark, tmp_path):
    first = sighting("Données \N{ROCKET}", None, text="")
    second = sighting(date="someday")
    for record in (first, second):
        sighting_log.write_sightings(table(spark, "sightings", [record]), str(tmp_path))
    (file,) = tmp_path.glob("day=2024-01-25/*.json")
    assert "Données \N{ROCKET}" in file.read_text(encoding="utf-8")
    assert json.loads(file.read_bytes()) == {
        name: first[name] for name in SIGHTING_FIELDS
    }
    expected = [
        tuple(record[name] for name in SIGHTING_FIELDS) for record in (first, second)
    ]
    assert_same_rows(sighting_log.scan_sightings(spark, str(tmp_path)), expected)


def build_numbered_sightings(spark, n_rows: int, date_expr: str, n_tasks: int):
    fields = {name: F.col("id").cast("string") for name in SIGHTING_FIELDS}
    return spark.range(n_rows, numPartitions=n_tasks).withColumns(
        {**fields, "date": F.expr(date_expr)}
    )


def test_gzipped_and_uncompressed_files_match_and_are_read_together(spark, tmp_path):
    record = table(spark, "sightings", [sighting("Données \N{ROCKET}", None, text="")])
    for compress in (False, True):
        sighting_log.write_sightings(record, str(tmp_path), compress)
    (json_file,), (gzip_file,) = tmp_path.glob("*/*.json"), tmp_path.glob("*/*.json.gz")
    assert gzip.decompress(gzip_file.read_bytes()) == json_file.read_bytes()
    expected = rows(record.select(*SIGHTING_FIELDS)) * 2
    assert_same_rows(sighting_log.scan_sightings(spark, str(tmp_path)), expected)
    assert_same_rows(
        sighting_log.scan_daily_log(spark, str(tmp_path)).drop("day"), expected
    )


def test_large_day_partition_is_split_into_multiple_gzip_files(spark, tmp_path):
    records = build_numbered_sightings(spark, 45_000, "'2024-01-25'", n_tasks=1)
    sighting_log.write_sightings(records, str(tmp_path), compress=True)
    line_counts = [
        gzip.decompress(file.read_bytes()).count(b"\n")
        for file in tmp_path.glob("*/*.gz")
    ]
    assert sorted(line_counts) == [5_000, 20_000, 20_000]


@pytest.mark.parametrize("day, n_shuffles", [("id div 10", 0), ("id % 8", 1)])
def test_write_shuffles_only_when_days_span_many_partitions(
    spark, tmp_path, day, n_shuffles
):
    records = build_numbered_sightings(
        spark, 80, f"concat('2024-01-0', {day})", n_tasks=8
    )
    with mock.patch.object(
        tables, "partitioned_writer", wraps=tables.partitioned_writer
    ) as spy:
        sighting_log.write_sightings(records, str(tmp_path))
    assert spy.call_count == n_shuffles and len(list(tmp_path.glob("*/*.json"))) == 8
    assert_same_rows(
        sighting_log.scan_sightings(spark, str(tmp_path)), records.drop("id")
    )


def test_hourly_logs_are_read_from_hive_style_and_plain_directories(spark, tmp_path):
    line = log_line(1, sighting(), "2024-01-26T08:30")
    sighting_log.write_hourly_lines(
        table(spark, "log_lines", [line, log_line(2, None)]), str(tmp_path)
    )
    (file,) = tmp_path.glob("year=2024/month=01/day=26/hour=08/*.txt")
    assert sorted(file.read_text().splitlines()) == ["", line[2]]
    (tmp_path / "2023/12/01/06").mkdir(parents=True)
    (tmp_path / "2023/12/01/06/delivery").write_text(line[2] + "\r\n")
    assert sighting_log.scan_sightings(spark, str(tmp_path)).count() == 2


def test_archiving_overlapping_batches_creates_no_duplicates(spark, tmp_path):
    pages = table(spark, "crawl_pages", build_edge_case_tables()["crawl_pages"])
    for batch in (pages.filter("page_id < 14"), pages, pages):
        page_archive.archive_pages(batch, str(tmp_path))
    assert_same_rows(
        page_archive.scan_pages(spark, str(tmp_path)).select(pages.columns), pages
    )
    assert (tmp_path / "year=2024/month=03/day=10/hour=02").is_dir()


def test_scan_page_files_parses_path_metadata_and_skips_unrelated_files(
    spark, tmp_path
):
    key = "html/2024/01/30/06/.net/velawa/-job?id=1/job-posting2024-01-30-06-05-09.html"
    root = tmp_path / "old archive é"
    for name in (key, "html/2024/notes.txt"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("é\r\n".encode())
    assert rows(loose_pages.scan_page_files(spark, str(root))) == [
        (
            key,
            "detail",
            ".net",
            "velawa",
            "-job?id=1",
            dt.datetime(2024, 1, 30, 6, 5, 9),
            "é\r\n",
        )
    ]


def test_path_unsafe_keys_stay_inside_archive_and_round_trip(spark, tmp_path):
    links = ["..", "", "/" + "é" * 200, "/nul\0"]
    records = [detail_page(i, link, link + "!") for i, link in enumerate(links)]
    pages = table(
        spark, "crawl_pages", [*records, search_page(9, "x", role="..", location="_")]
    )
    assert loose_pages.write_page_files(pages, str(tmp_path)) == 5
    assert [path.name for path in tmp_path.iterdir()] == ["encoded"]
    assert_same_rows(
        loose_pages.scan_page_files(spark, str(tmp_path)).select("archive_key", "html"),
        page_archive.with_archive_keys(pages).select("archive_key", "html"),
    )


def test_concatenate_uses_native_filesystem_concat_when_supported(spark, tmp_path):
    fs = Files(spark, str(tmp_path))
    # Without its checksum layer, the local file system supports native concat, as HDFS does.
    fs._fs = fs._fs.getRawFileSystem()
    for name in "abc":
        fs.write_text(f"{tmp_path}/parts/{name}", name)
    fs.concatenate([f"{tmp_path}/parts/{name}" for name in "cab"], f"{tmp_path}/whole")
    assert (tmp_path / "whole").read_text() == "cab"
    assert fs.names(f"{tmp_path}/parts") == []


def test_multipart_report_is_one_document_in_rank_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(region_pages, "ROWS_PER_PART", 10)
    ranks = random.Random(11).sample(range(1, 121), 120)
    listing = [
        ("Bay + Coast", rank, "<script>é", None, TODAY, "Vela", "CA", '"x', None)
        for rank in ranks
    ]
    region_pages.write_reports(
        table(spark, RANKING_SCHEMA, listing), str(tmp_path), NOON
    )

    page = (tmp_path / "Bay + Coast.html").read_text(encoding="utf-8")
    assert page.startswith("<!DOCTYPE html>") and page.endswith("</html>\n")
    assert "<script>" not in page
    assert list(map(int, re.findall(r"<tr><td>(\d+)", page))) == list(range(1, 121))
    reports = region_pages.read_reports(spark, str(tmp_path))
    assert rows(reports.select("region", "title_cell", "footer").distinct()) == [
        (
            "Bay + Coast",
            '<a href="https://jobs.example.com&quot;x">&lt;script&gt;é</a>',
            "postings last updated 2024-01-30 12:00",
        )
    ]


def test_failed_commit_is_not_visible(spark, tmp_path):
    commits = CommitLog(spark, str(tmp_path))
    with commits.commit("a/b.c: d") as first_dir:
        spark.range(1).write.parquet(f"{first_dir}/table")
    with pytest.raises(InjectedFailure), commits.commit("second") as second_dir:
        spark.range(5).write.parquet(f"{second_dir}/table")
        raise InjectedFailure
    assert commits.history() == [(1, "a/b.c: d", first_dir)]
    assert rows(commits.read("table", "id bigint")) == [(0,)]


def test_label_without_commit_marker_does_not_resolve_to_next_commit(spark, tmp_path):
    commits = CommitLog(spark, str(tmp_path))
    with stop_at(Files, "write_text"), pytest.raises(InjectedFailure), commits.commit(
        "stopped"
    ):
        pass
    assert commits.newest() is None
    with commits.commit("..") as commit_dir:
        pass
    assert commits.find("..") == (1, "..", commit_dir) and not commits.has("stopped")


def test_append_does_not_list_full_commit_history(spark, tmp_path, monkeypatch):
    commits = CommitLog(spark, str(tmp_path))
    journal = Journal(spark, str(tmp_path), {})
    for batch_id in range(1, 101):
        with commits.commit(f"batch {batch_id}") as commit_dir:
            pass
        assert commits.newest() == (batch_id, f"batch {batch_id}", commit_dir)
    listed, list_names = [], Files.names
    monkeypatch.setattr(
        Files,
        "names",
        lambda *args: listed.extend(list_names(*args)) or list_names(*args),
    )
    assert journal.has("batch 7") and not journal.has("new")
    with journal.append("new"):
        pass
    assert len(listed) < 50


def test_unsupported_commit_marker_layout_raises(spark, tmp_path):
    Files(spark, str(tmp_path)).write_text(
        f"{tmp_path}/_commits/00000001-abc.batch", ""
    )
    with pytest.raises(OSError, match="no numbered folder"):
        CommitLog(spark, str(tmp_path)).newest()


def test_recovery_completes_interrupted_append_exactly_once(spark, tmp_path):
    targets = {name: str(tmp_path / name) for name in ("left", "right")}
    journal = Journal(spark, str(tmp_path / "journal"), targets)
    with stop_at(Files, "move", call=3), pytest.raises(InjectedFailure), journal.append(
        "batch"
    ) as paths:
        for path in paths.values():
            spark.range(8, numPartitions=4).write.parquet(path)
    assert journal.has("batch")
    journal.recover()
    journal.recover()
    for target in targets.values():
        assert_same_rows(spark.read.parquet(target), spark.range(8))


def test_store_handles_out_of_order_batches_failures_and_compaction(spark, tmp_path):
    log = table(spark, "sightings", build_edge_case_tables()["sightings"])
    batches = list(enumerate(split_by_time(log, "delivered_at", 5)))[::-1]
    store = PostingStore(spark, str(tmp_path), max_changes=2)
    store.merge("first", batches[0][1])
    with stop_at(Files, "write_text"), pytest.raises(InjectedFailure):
        store.merge("stopped", log)
    assert_same_rows(store.read(), dedup_postings(batches[0][1]))
    for batch_id, batch in batches[1:] * 2:
        store.merge(str(batch_id), batch)
    assert_same_rows(store.read(), dedup_postings(log))
    assert len(list(tmp_path.glob("*/full"))) == 2


def test_merge_writes_only_upserted_postings(spark, tmp_path):
    store = PostingStore(spark, str(tmp_path))
    store.merge(
        "history",
        table(spark, "sightings", [sighting(company=str(i)) for i in range(50)]),
    )
    with store.merging(
        "news", table(spark, "sightings", [sighting(company="7"), sighting()])
    ) as merge:
        assert (merge.before.count(), merge.after.count()) == (1, 2)
    assert store.read().count() == 51


def test_merge_reads_stored_text_only_to_break_ties(spark, tmp_path):
    store = PostingStore(spark, str(tmp_path))
    store.merge("old", table(spark, "sightings", [sighting(text="old")]))
    for file in tmp_path.glob("*/texts/*.parquet"):
        file.write_text("made unreadable for this test")
    for text in ("b", "c", "a"):
        store.merge(
            text, table(spark, "sightings", [sighting(date="2024-01-26", text=text)])
        )
    assert rows(store.read().select("text", "n_sightings")) == [("c", 4)]


def test_small_deltas_are_compacted_without_rewriting_index(spark, tmp_path):
    store = PostingStore(spark, str(tmp_path), with_content=False, max_changes=1)
    batches = [[sighting(company=str(i)) for i in range(n)] for n in (20, 1, 2, 3)]
    for batch_id, batch in enumerate(batches):
        store.merge(str(batch_id), table(spark, "sightings", batch))
    assert_same_rows(
        store.read(), dedup_postings(table(spark, "sightings", sum(batches, [])), [])
    )
    assert len(list(tmp_path.glob("*/full"))) == 1


def test_texts_are_fetched_from_many_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "ROW_GROUP_BYTES", 1000)
    texts = spark.range(2000, numPartitions=2).withColumn(
        "text", F.sha2(F.hex("id"), 256)
    )
    addresses = text_files.store_texts(texts, str(tmp_path), "texts").filter(
        "id % 7 = 0"
    )
    fetched = text_files.fetch_texts(addresses, str(tmp_path)).drop("address")
    assert_same_rows(fetched, texts.filter("id % 7 = 0"))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outside = scratch.materialize(spark.range(1), "outside")
    with scratch.scratch_scope(spark):
        (file,) = scratch.materialize(
            spark.range(1, numPartitions=1), "inside"
        ).inputFiles()
    assert not Files(spark, file).exists(file) and outside.count() == 1


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in file


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

"""Test location, title, date, string and URL column functions, and settings validation."""

import datetime as dt
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from jobquarry import Settings
from jobquarry.functions import addresses, dates, places, strings, titles
from tests.builders import BASE_URL, evaluate


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn(F.col("x")), cases, data_type)))
        == cases
    )


def test_split_location_requires_exactly_one_comma_and_removes_digits(spark):
    cases = {
        "Vela, WA 98101": "Vela,WA",
        "\N{NO-BREAK SPACE}Vela\t,WA \N{FULLWIDTH DIGIT NINE}": "Vela,WA",
        "Vela, WA 98101-1200": "Vela,WA -",
        "Vela, CA 94103 (Old Town)": "Vela,CA  (Old Town)",
        "Vela,": "Vela,",
        "Ash, Elm, NY": "NA,NA",
        "Remote": "NA,NA",
        None: "NA,NA",
    }
    assert_column_results(
        spark,
        lambda location: F.concat_ws(",", *places.split_location(location)),
        cases,
    )


def test_regions_match_states_exactly(spark):
    assert_column_results(
        spark,
        places.region_of,
        {"NJ": "NY", "NY": "NY", "OR": "OR", "wa": None, None: None},
    )
    assert_column_results(
        spark,
        lambda state: places.region_of(state, {"South": ["TX"]}),
        {"TX": "South", "WA": None},
    )


def test_classify_title_uses_first_matching_rule_and_is_case_sensitive(spark):
    cases = {
        "Machine Learning Statistician": "ML",
        "HTML Developer": "ML",
        "RETAIL Associate": "AI",
        "Statistical Programmer": "STAT",
        "Data Scientist, Analytics": "ANA",
        "Senior Data Scientist": "DS",
        "SAS Programmer": "PRG",
        "Data Engineering Lead": "DE",
        "data scientist": "NA",
        None: "NA",
    }
    assert_column_results(spark, titles.classify_title, cases)
    assert_column_results(
        spark,
        titles.is_relevant,
        {title: label != "NA" for title, label in cases.items()},
    )


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 06:00",
        "2024-01-05\n",
        "0000-01-01",
        "",
        None,
    ]
    assert_column_results(
        spark,
        dates.parse_day,
        {"2024-02-29": dt.date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_timestamps_in_session_timezone_dst_gap_are_preserved(spark):
    ts = dt.datetime(2024, 3, 10, 2, 30, 9, 500)
    assert_column_results(spark, dates.day_stamp, {ts: "2024-03-10"}, "timestamp_ntz")
    assert_column_results(
        spark, dates.hour_folder, {ts: "2024/03/10/02"}, "timestamp_ntz"
    )
    assert_column_results(
        spark, dates.file_stamp, {ts: "2024-03-10-02-30-09"}, "timestamp_ntz"
    )
    cases = {
        "2024-03-10-02-30-09": ts.replace(microsecond=0),
        "2024-13-10-02-30-09": None,
    }
    assert_column_results(spark, dates.parse_file_stamp, cases)


def test_strip_handles_all_unicode_spaces(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    spaces = "\t\n\r" + "".join(
        c for c in characters if unicodedata.category(c).startswith("Z")
    )
    assert_column_results(
        spark, strings.strip, {f"{spaces}a b{spaces}": "a b", spaces: "", None: None}
    )


def test_flatten_whitespace_does_not_collapse_consecutive_spaces(spark):
    assert_column_results(spark, strings.flatten_whitespace, {" a\r\n\tb ": " a   b "})


def test_search_url_encodes_only_spaces_and_commas(spark):
    (url,) = evaluate(
        spark,
        addresses.search_url(F.lit("data_science"), F.col("x"), BASE_URL),
        ["El_Río,_WA"],
    )
    assert url.startswith(f"{BASE_URL}/jobs?as_and=data+science&")
    assert "&l=El+Río%2C+WA&" in url


def test_title_link_is_null_without_a_link(spark):
    cases = {"/job/1": f"[A [b]]({BASE_URL}/job/1)", None: None}
    assert_column_results(
        spark, lambda link: addresses.title_link(F.lit("A [b]"), link, BASE_URL), cases
    )


def test_archive_key_format_for_search_and_detail_pages(spark):
    ts = F.lit("2024-01-30 06:05:09").cast("timestamp_ntz")
    key_parts = [
        F.lit(text)
        for text in ("Data_Science", "Port+Vela,_WA", f"{BASE_URL}/a/{'b' * 300}")
    ]
    prefix = "html/2024/01/30/06/datascience/portvelawa"
    cases = {
        "search": f"{prefix}/search-posting2024-01-30-06-05-09.html",
        "detail": f"{prefix}/-a-{'b' * 247}/job-posting2024-01-30-06-05-09.html",
    }
    assert_column_results(
        spark, lambda kind: addresses.archive_key(kind, *key_parts, ts), cases
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"span": 0},
        {"num_features": 0},
        {"max_age_days": -1},
        {"title_rules": {}},
        {"title_rules": {"DS": "Data Scientist"}},
        {"regions": {"North": ["WA"], "West": ["WA"]}},
    ],
)
def test_invalid_settings_raise_value_error(changes):
    with pytest.raises(ValueError):
        Settings(**changes)

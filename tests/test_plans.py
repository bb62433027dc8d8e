"""Test the physical plan properties that determine how the queries scale."""

import re

import pytest

from jobquarry.operators import ranking
from jobquarry.operators.features import with_hashed_grams
from jobquarry.plans.catalog import QUERIES
from jobquarry.plans.inputs import Inputs
from tests.builders import TODAY

FORBIDDEN_OPERATOR_PATTERN = re.compile(
    "EvalPython|InPandas|InArrow|Cartesian|NestedLoop"
)


@pytest.fixture
def plan(spark, small_dir, capsys):
    def explain(query) -> str:
        (QUERIES[query](spark, small_dir) if isinstance(query, str) else query).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def count(node: str, plan_text: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "region_trends",
        "fresh_postings",
        "posting_cube",
        "resolve_ideal_postings",
        "backfill_listing_sizes",
    ],
)
def test_unused_text_column_is_pruned(plan, name):
    schemas = re.findall("ReadSchema: (.*)", plan(name))
    assert schemas and not any("text" in schema for schema in schemas)


def test_title_filters_are_pushed_down(plan):
    assert re.search(
        r"PushedFilters: .*StringContains\(title,Machine Learn\)", plan("region_trends")
    )


def test_features_use_one_shuffle_with_map_side_deduplication(plan):
    plan_text = plan("hashed_bigram_counts")
    assert count("Exchange", plan_text) == 1 and "partial_max(struct" in plan_text
    assert plan_text.count("Alpha}(?:") == 1, "the text must be cleaned once"


def test_scoring_avoids_python_udfs_joins_and_windows(spark, small_dir, plan):
    inputs = Inputs(spark, small_dir)
    features = with_hashed_grams(inputs.texts(), inputs.stop_words)
    plan_text = plan(ranking.score_listing(features, inputs.ideals, TODAY))
    assert not FORBIDDEN_OPERATOR_PATTERN.search(plan_text) and "Join" not in plan_text
    assert count("Window", plan_text + plan("rank_postings")) == 0


@pytest.mark.parametrize("name", ["top_postings_per_region", "class_phrases"])
def test_top_n_applies_partial_limit_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), 20, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["card_links", "detail_page_text", "crawl_health", "title_class_trends"]
)
def test_extraction_and_trends_stay_in_the_jvm(plan, name):
    assert not FORBIDDEN_OPERATOR_PATTERN.search(plan(name))


def test_card_outcomes_skips_detail_page_text_extraction(plan):
    assert "regexp_replace" not in plan("card_outcomes")


def test_store_read_does_not_scan_or_shuffle_text_column(plan):
    nodes = re.findall(
        r"(?m)^\(\d+\) (?:Exchange|Scan)\b.*\n(.*)", plan("upsert_postings")
    )
    assert nodes and not any("text#" in columns for columns in nodes)


def test_json_is_parsed_once_when_filtering_on_status(spark, small_dir, plan):
    valid_df = QUERIES["read_sighting_log"](spark, small_dir).where(
        "status = 'ok' AND title <> ''"
    )
    assert plan(valid_df).count("from_json(") == 1

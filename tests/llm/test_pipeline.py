"""Each pipeline stage removes exactly the records it targets. All texts are synthetic."""

import random
import re
from functools import partial

import pytest

import corpus_pipeline
from jobquarry.llm.tables import TABLE_SCHEMAS
from jobquarry.sources.scratch import checkpoint
from tests.compare import assert_same_rows
from tests.llm.corpus import edge_case_rows, random_prose, table

_RNG = random.Random(5)
QUESTION = random_prose(_RNG, 1, 15)
FOOTER = random_prose(_RNG, 1, 12)
ORIGINAL = random_prose(_RNG, 1, 200)
CLEAN_TEXTS = [random_prose(_RNG) for _ in range(24)]


def make_full_documents(spark, rows):
    full_rows = [
        (doc_id, text, None, doc_id and "web", len(text) if text else None)
        for doc_id, text in rows
    ]
    return table(spark, full_rows, TABLE_SCHEMAS["documents"])


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark = table(spark, [(1, QUESTION)], TABLE_SCHEMAS["benchmark"])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_targeted_records(spark, data_dir, monkeypatch):
    texts = dict(enumerate(CLEAN_TEXTS[:20], 1)) | {
        21: ORIGINAL,
        22: f"{CLEAN_TEXTS[20]}\n{FOOTER}",
        23: f"{CLEAN_TEXTS[21]}\n{FOOTER}",
        31: CLEAN_TEXTS[22].replace(" ", "$$$ "),
        32: CLEAN_TEXTS[0],
        33: f"Fresh start. {ORIGINAL} And a new end.",
        34: f"{CLEAN_TEXTS[23]} {QUESTION}",
    }
    docs = make_full_documents(spark, list(texts.items()))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    stage_inputs = []

    def capture_input(stage, spark, docs, sf_dir):
        stage_inputs.append(checkpoint(docs))
        return stage(spark, docs, sf_dir)

    stages = [
        (name, partial(capture_input, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, data_dir)
    results = stage_inputs[1:]
    for result, removed_id in zip(results, (31, 32, 33, 34)):
        del texts[removed_id]
        assert result.columns == docs.columns
        assert sorted(row.doc_id for row in result.collect()) == list(texts)
    texts[23] = CLEAN_TEXTS[21]
    assert_same_rows(results[3], make_full_documents(spark, list(texts.items())))
    assert sorted(row.doc_id for row in packed.filter("bin_id >= 0").collect()) == list(
        texts
    )


def test_near_duplicate_removal_shuffles_texts_once(
    spark, data_dir, like_a_cluster, capsys
):
    docs = make_full_documents(
        spark, [(1, ORIGINAL), (2, f"{ORIGINAL} And more."), (3, FOOTER)]
    )
    deduped = corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir)
    deduped.explain("formatted")
    exchange_inputs = re.findall(
        r"(?m)^\(\d+\) Exchange.*\n(.*)", capsys.readouterr().out
    )
    assert sum("[key#" in columns for columns in exchange_inputs) == 1
    assert_same_rows(deduped, docs.filter("doc_id <> 2"))


# Number of edge-case rows each stage retains, according to the rules in its docstring.
EXPECTED_RETAINED_COUNTS = {
    "quality_rules": 8,
    "line_dedup": 14,
    "jaccard_join": 12,
    "decontamination": 16,
    "best_fit_packing": 16,
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, name, stage):
    rows = [
        (doc_id, f"{text}\nmore" if doc_id == 9007 else text)
        for doc_id, text in edge_case_rows()
    ]
    result = stage(spark, make_full_documents(spark, rows), data_dir)
    per_document = result.filter("start = 0") if "bin_id" in result.columns else result
    assert per_document.count() == EXPECTED_RETAINED_COUNTS[name]
    assert stage(spark, make_full_documents(spark, []), data_dir).collect() == []

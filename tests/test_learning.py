"""Clustering and classification tests: holdout quality, saved models and degenerate inputs."""

import datetime as dt
import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from jobquarry.learning import classifiers, clusters
from jobquarry.operators.postings import dedup_postings
from jobquarry.plans.inputs import Inputs
from jobquarry.plans.run import RunContext
from jobquarry.plans.sql import render_sql
from jobquarry.plans.text import queries
from jobquarry.schemas import POSTING_KEY_SCHEMA
from jobquarry.settings import DEFAULTS
from jobquarry.sources.commits import CommitLog
from tests.builders import sighting, table
from tests.compare import assert_same_rows, rows, run_sql, unit_vectors

CUTOFF_DATE = dt.date(2024, 1, 16)


def load_model_and_metrics(spark, model_dir: Path) -> tuple[PipelineModel, dict]:
    commit_dir = CommitLog(spark, str(model_dir)).current()
    return PipelineModel.load(f"{commit_dir}/model"), json.loads(
        Path(commit_dir, "metrics.json").read_text()
    )


def test_clusters_converge_to_stored_centroids(spark, medium_dir, tmp_path):
    vectors = unit_vectors(medium_dir)
    result = queries.cluster_postings(
        spark, medium_dir, RunContext(output_dir=str(tmp_path))
    ).collect()
    assert all(
        (row.cluster is None) == (row.distance is None) == (row[:4] not in vectors)
        for row in result
    )

    members = [row for row in result if row.cluster is not None]
    points = np.array([vectors[row[:4]] for row in members])
    labels = np.array([row.cluster for row in members])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert [row.distance for row in members] == pytest.approx(
        distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert sum(row.distance for row in members) <= 0.95 * total_sum_of_squares

    stored = CommitLog(spark, str(tmp_path / "clusters")).read(
        "centres", clusters.CENTROID_SCHEMA
    )
    assert np.allclose([centroid for _, centroid in rows(stored)], centroids)


def test_clustering_is_independent_of_input_order_and_partitioning(
    spark, small_dir, tmp_path
):
    features = Inputs(spark, small_dir).features(DEFAULTS)
    shuffled = features.repartition(3).sortWithinPartitions(F.desc("link"))
    assert_same_rows(
        *(clusters.cluster_postings(df, str(tmp_path)) for df in (features, shuffled))
    )


def test_no_cluster_is_empty_when_duplicates_dominate(spark, tmp_path):
    texts = (
        [[0] * (1 + i % 60) for i in range(600)]
        + [[0] * 50 + [i] for i in range(1, 8)]
        + [[]] * 300
    )
    postings = [(str(i), None, "Vela", "WA", text) for i, text in enumerate(texts)]
    result = clusters.cluster_postings(
        table(spark, f"{POSTING_KEY_SCHEMA}, hashed array<int>", postings),
        str(tmp_path),
    )
    sizes = dict(result.groupBy("cluster").count().collect())
    assert sizes.pop(None) == 300
    assert sorted(sizes) == list(range(8)) and sorted(sizes.values()) == [1] * 7 + [600]


def test_title_classifier_generalizes_to_holdout_postings(spark, medium_dir, tmp_path):
    result = queries.learn_title_class(
        spark, medium_dir, RunContext(output_dir=str(tmp_path))
    ).collect()
    accuracy = np.mean(
        [row.predicted == row.title_class for row in result if row.split == "test"]
    )
    model, metrics = load_model_and_metrics(spark, tmp_path / "title_class_model")
    assert metrics["test_accuracy"] == pytest.approx(accuracy) and accuracy >= 0.75
    assert metrics["converged"] and metrics["iterations"] > 0
    assert model.stages[-1].numClasses == len(metrics["classes"]) == 7
    assert all(
        row.predicted in metrics["classes"] and 1 / 7 <= row.confidence <= 1
        for row in result
    )


def test_single_training_class_is_predicted_for_all_postings(spark, tmp_path):
    log = [
        sighting(date="2024-01-15"),
        sighting("ML Lead", date="2024-01-16"),
        sighting("AI Lead", date=None),
    ]
    postings = dedup_postings(
        table(spark, "sightings", [*log, sighting("Clerk", text=None)])
    )
    result = classifiers.train_title_classifier(postings, CUTOFF_DATE, str(tmp_path))
    assert rows(result.select("title", "split", "predicted", "confidence")) == [
        ("AI Lead", "test", "DS", 1.0),
        ("Clerk", "unlabelled", "DS", 1.0),
        ("Data Scientist", "train", "DS", 1.0),
        ("ML Lead", "test", "DS", 1.0),
    ]


def test_relevance_classifier_generalizes_to_holdout_ratings(
    spark, medium_dir, tmp_path
):
    result = queries.learn_relevance(
        spark, medium_dir, RunContext(output_dir=str(tmp_path))
    ).collect()
    rated = run_sql(render_sql("rated_postings"), medium_dir)[1]
    assert_same_rows(
        [row[:5] for row in result if row.split != "unlabelled"],
        [(*row[:4], row[-1]) for row in rated],
    )

    liked_probs, disliked_probs = (
        np.array(
            [
                row.probability
                for row in result
                if row.split == "test" and row.liked is label
            ]
        )
        for label in (True, False)
    )
    auc = (np.sign(liked_probs[:, None] - disliked_probs).mean() + 1) / 2
    assert (
        load_model_and_metrics(spark, tmp_path / "relevance_model")[1]["test_auc"]
        == pytest.approx(auc)
        and auc >= 0.7
    )
    assert all(0 <= row.probability <= 1 for row in result)


def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    postings = inputs.texts()
    ratings = inputs.table("posting_ratings")
    stop_words = inputs.stop_words
    is_holdout = F.col("rated_at").cast("date") >= F.lit(CUTOFF_DATE)

    def train_and_predict(label):
        relabelled = ratings.withColumn("liked", label)
        result = classifiers.train_relevance_classifier(
            postings, relabelled, CUTOFF_DATE, str(tmp_path), stop_words
        )
        return result.drop("liked")

    assert_same_rows(
        train_and_predict(F.col("liked")),
        train_and_predict(F.col("liked") != is_holdout),
    )
    assert rows(train_and_predict(is_holdout).select("probability").distinct()) == [
        (None,)
    ]

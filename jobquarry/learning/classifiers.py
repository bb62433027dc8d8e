"""Bag-of-words logistic regression models for a posting's title class and relevance to readers.

Both models are evaluated with a time-based train/test split to reflect production use. Each is
committed to its directory as a Spark ML ``PipelineModel`` named ``model``, with ``metrics.json``.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.text import words
from jobquarry.functions.titles import classify_title
from jobquarry.operators.evaluation import get_latest_ratings
from jobquarry.operators.features import with_tokens
from jobquarry.schemas import POSTING_KEY
from jobquarry.settings import DEFAULTS, UNKNOWN, Settings
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Feature hashing keeps the model size independent of the vocabulary size.
WORD_FEATURES = 1 << 15
MAX_ITERATIONS = 100


def train_title_classifier(
    postings: DataFrame,
    test_start_date: dt.date,
    model_dir: str,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train a text classifier and return each posting's ``title_class``, ``split`` and prediction.

    Labels come from the title rules, so ``predicted`` and ``confidence`` on unlabelled postings
    help find relevant jobs that the rules miss. Both are null if the training set is empty.
    """
    title_class = classify_title(F.col("title"), settings.title_rules)
    split = (
        F.when(title_class == UNKNOWN, "unlabelled")
        .when(F.col("date") < F.lit(test_start_date), "train")
        .otherwise("test")
    )
    examples = _featurize(
        with_tokens(postings, stop_words).select(
            *POSTING_KEY,
            title_class.alias("title_class"),
            split.alias("split"),
            F.col("tokens").alias("terms"),
        )
    )
    train = examples.filter(F.col("split") == "train")
    class_counts = dict(train.groupBy("title_class").count().collect())
    if not class_counts:
        return examples.drop("features").withColumns(
            {
                "predicted": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )

    classes = F.lit(sorted(class_counts))
    label = F.array_position(classes, F.col("title_class")) - 1
    model = _fit_logistic_regression(
        train.withColumn("label", label), sum(class_counts.values()), max_iterations
    )
    predictions = model.transform(examples).select(
        *POSTING_KEY,
        "title_class",
        "split",
        classes[F.col("prediction").cast("int")].alias("predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    is_correct = (F.col("predicted") == F.col("title_class")).cast("int")
    test = predictions.filter(F.col("split") == "test")
    n_test, accuracy = test.agg(F.count("*"), F.avg(is_correct)).first()
    metrics = {
        "classes": sorted(class_counts),
        "n_train": sum(class_counts.values()),
        "n_test": n_test,
        "test_accuracy": accuracy,
    }
    _save(postings.sparkSession, model, metrics, model_dir)
    return predictions


def train_relevance_classifier(
    postings: DataFrame,
    ratings: DataFrame,
    test_start_date: dt.date,
    model_dir: str,
    stop_words: DataFrame | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on ratings and return each posting's ``liked`` label, ``split`` and ``probability``.

    The predicted probability of a like is null unless the training set contains both classes.
    """
    split = (
        F.when(F.col("liked").isNull(), "unlabelled")
        .when(F.col("rated_at").cast("date") < F.lit(test_start_date), "train")
        .otherwise("test")
    )
    title_tokens = F.transform(
        words(F.coalesce("title", F.lit(""))),
        lambda word: F.concat(F.lit("title:"), word),
    )
    terms = F.concat("tokens", title_tokens)
    examples = _featurize(
        with_tokens(postings, stop_words)
        .select(*POSTING_KEY, terms.alias("terms"))
        .join(get_latest_ratings(ratings), list(POSTING_KEY), "left")
        .select(*POSTING_KEY, "liked", split.alias("split"), "terms")
    )
    labelled = examples.withColumn("label", F.col("liked").cast("double"))
    train = labelled.filter(F.col("split") == "train")
    class_counts = dict(train.groupBy("liked").count().collect())
    if len(class_counts) < 2:
        return examples.drop("features").withColumn(
            "probability", F.lit(None).cast("double")
        )

    model = _fit_logistic_regression(train, sum(class_counts.values()), max_iterations)
    like_probability = vector_to_array(F.col("probability"))[1]
    predictions = model.transform(labelled).withColumn("probability", like_probability)
    test = predictions.filter(F.col("split") == "test")
    test_class_counts = dict(test.groupBy("liked").count().collect())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    metrics = {
        "n_train": sum(class_counts.values()),
        "n_test": sum(test_class_counts.values()),
        "test_auc": evaluator.evaluate(test) if len(test_class_counts) == 2 else None,
    }
    _save(postings.sparkSession, model, metrics, model_dir)
    return predictions.select(*POSTING_KEY, "liked", "split", "probability")


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=WORD_FEATURES, binary=True
    )


def _featurize(postings: DataFrame) -> DataFrame:
    """Replace ``terms`` with a binary hashed ``features`` vector and materialize the result."""
    return materialize(
        _build_hashing_tf().transform(postings).drop("terms"), "examples"
    )


def _fit_logistic_regression(
    train: DataFrame, n_rows: int, max_iterations: int
) -> LogisticRegressionModel:
    """Fit ``label`` on ``features``. Regularization decreases as the training set grows."""
    estimator = LogisticRegression(
        regParam=2 / math.sqrt(n_rows),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
        aggregationDepth=3,
    )
    return estimator.fit(train)


def _save(
    spark: SparkSession, model: LogisticRegressionModel, metrics: dict, model_dir: str
) -> None:
    iterations = model.summary.totalIterations
    metrics = {
        **metrics,
        "iterations": iterations,
        "converged": iterations < model.getMaxIter(),
    }
    if not metrics["converged"]:
        logger.warning(
            "training ended after %d iterations without converging", iterations
        )
    commits = CommitLog(spark, model_dir)
    with commits.commit("model") as commit_dir:
        PipelineModel([_build_hashing_tf(), model]).save(f"{commit_dir}/model")
        commits.files.write_text(f"{commit_dir}/metrics.json", json.dumps(metrics))
    logger.info("saved a model to %s: %s", commit_dir, metrics)

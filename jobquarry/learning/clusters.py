"""Cluster postings into job types using k-means on their TF-IDF vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import typed_lit, let
from jobquarry.functions.vectors import dot, sparse_vector
from jobquarry.operators.features import distinct_texts, fit_weights, with_text_ids
from jobquarry.operators.joins import lookup
from jobquarry.schemas import POSTING_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.scratch import checkpoint
from jobquarry.sources.tables import empty_table, literal_table

CENTROID_SCHEMA = "cluster int, centre array<double>"

# Clustering has converged when at most this fraction of the postings would be reassigned.
MAX_REASSIGNED_FRACTION = 0.01
MAX_ITERATIONS = 100

# Tolerance for comparing squared distances.
_EPSILON = 1e-12

_TEXTS_PER_PARTITION = 50_000
_MIN_PARTITIONS = 8
_SEED = 42


def cluster_postings(
    features: DataFrame, model_dir: str, settings: Settings = DEFAULTS, k: int = 8
) -> DataFrame:
    """Return each posting's ``cluster`` and its squared ``distance`` to the cluster centroid.

    Both are null for postings without usable text. Duplicate texts are clustered as a single
    weighted point. The centroids are committed to ``model_dir`` as the ``centres`` table.
    """
    spark = features.sparkSession
    points = checkpoint(_build_unit_vectors(features, fit_weights(features, settings)))
    if points.isEmpty():
        assignments, centroids = (
            empty_table(spark, "text_id binary, cluster int, distance double"),
            [],
        )
    else:
        assignments, centroids = _refine_clusters(
            _build_kmeans(k).fit(points).transform(points), k
        )

    with CommitLog(spark, model_dir).commit("clusters") as commit_dir:
        rows = [
            {"cluster": i, "centre": centroid.tolist()}
            for i, centroid in enumerate(centroids)
        ]
        literal_table(spark, rows, CENTROID_SCHEMA).write.parquet(
            f"{commit_dir}/centres"
        )
    postings = with_text_ids(features).select(*POSTING_KEY, "text_id")
    return lookup(checkpoint(postings), assignments, ["text_id"]).drop("text_id")


def _build_kmeans(k: int) -> KMeans:
    """Build the k-means estimator.

    Initialization is random because k-means|| wastes clusters on outliers such as error pages.
    Unlike the default solver, the row solver handles fewer distinct points than clusters.
    """
    return KMeans(
        k=k,
        initMode="random",
        solver="row",
        weightCol="n_copies",
        predictionCol="cluster",
        seed=_SEED,
        maxIter=MAX_ITERATIONS,
        tol=0.005,
    )


def _build_unit_vectors(features: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Return a unit TF-IDF vector per distinct text as ``text_id, n_copies, features``.

    Partitioning and row order depend only on the data, so sampling is reproducible.
    """
    n_partitions = max(
        _MIN_PARTITIONS, math.ceil(features.count() / _TEXTS_PER_PARTITION)
    )
    texts = (
        distinct_texts(features, idf)
        .repartition(n_partitions, "text_id")
        .sortWithinPartitions("text_id")
        .withColumn("buckets", F.col("hashed").cast("array<string>"))
    )
    tfidf = PipelineModel(
        [
            CountVectorizerModel.from_vocabulary(
                list(map(str, range(len(idf)))), "buckets", "counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="weights"
            ),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    )
    return tfidf.transform(texts).select("text_id", "n_copies", "features")


def _refine_clusters(points: DataFrame, k: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Return the refined assignments (``text_id, cluster, distance``) and their exact centroids.

    Spark's k-means stops based on centroid movement and may leave a cluster empty. This iterates
    until few postings would be reassigned, and reseeds an empty cluster with the point farthest
    from its assigned centroid.
    """
    for _ in range(MAX_ITERATIONS):
        weighted_mean = Summarizer.mean(
            F.col("features"), F.col("n_copies").cast("double")
        )
        means = dict(points.groupBy("cluster").agg(weighted_mean).collect())
        centroids = [means[cluster].toArray() for cluster in sorted(means)]
        cluster_index = (
            F.array_position(F.lit(sorted(means)), F.col("cluster")).cast("int") - 1
        )
        assignments = checkpoint(
            points.withColumns(
                {"cluster": cluster_index, "each": _squared_distances(centroids)}
            ).select(
                "text_id",
                "n_copies",
                "cluster",
                F.get("each", "cluster").alias("distance"),
                F.array_min("each").alias("least"),
            )
        )
        needs_reassignment = F.col("distance") > F.col("least") + _EPSILON
        reassigned_fraction, farthest = assignments.agg(
            F.sum(F.when(needs_reassignment, F.col("n_copies")).otherwise(0))
            / F.sum("n_copies"),
            F.max(F.struct("distance", "text_id")),
        ).first()
        if len(centroids) < k and farthest.distance > _EPSILON:
            outlier = points.filter(F.col("text_id") == farthest.text_id).first()
            centroids.append(outlier.features.toArray())
        elif reassigned_fraction <= MAX_REASSIGNED_FRACTION:
            return assignments.select("text_id", "cluster", "distance"), centroids
        nearest = let(
            _squared_distances(centroids),
            lambda dists: F.array_position(dists, F.array_min(dists)),
        )
        points = points.withColumn("cluster", nearest.cast("int"))
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")


def _squared_distances(centroids: Sequence[np.ndarray]) -> Column:
    """Return the squared distance from the sparse unit vector ``features`` to each centroid."""
    point = F.unwrap_udt("features")
    vector = sparse_vector(point["indices"], point["values"])
    centroid_structs = [
        {"at": centroid.tolist(), "square": float(centroid @ centroid)}
        for centroid in centroids
    ]
    return F.transform(
        typed_lit(centroid_structs, "array<struct<at: array<double>, square: double>>"),
        lambda centroid: F.greatest(
            1 + centroid["square"] - 2 * dot(vector, centroid["at"]), F.lit(0.0)
        ),
    )

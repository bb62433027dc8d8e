"""A scoring model fitted on a run's postings and persisted for scoring new postings later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobquarry.operators.features import fit_idf, idf_weights, with_vectors
from jobquarry.operators.scoring import (
    IDEAL_KEY,
    ideal_vectors,
    mean_score,
    score_pairs,
)
from jobquarry.schemas import IDF_SCHEMA, POSTING_KEY, POSTING_KEY_SCHEMA, VECTOR_TYPE
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.tables import write_and_reload

_IDEALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in IDEAL_KEY), f"vector {VECTOR_TYPE}"]
)
_POSTINGS_SCHEMA = f"{POSTING_KEY_SCHEMA}, date date, link string"


class ScoringModel:
    """A model stored as the ``idf``, ``ideals`` and ``postings`` tables in a directory."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(
            f"{model_dir}/postings"
        )
        self._ideals = spark.read.schema(_IDEALS_SCHEMA).parquet(f"{model_dir}/ideals")
        self._weights = idf_weights(
            spark.read.schema(IDF_SCHEMA).parquet(f"{model_dir}/idf")
        )

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        ideals: DataFrame,
        model_dir: str,
        settings: Settings = DEFAULTS,
    ) -> ScoringModel:
        """Fit IDF weights, vectorize the ideal postings, and save both with the known postings."""
        weights = idf_weights(
            write_and_reload(fit_idf(features, settings), f"{model_dir}/idf")
        )
        ideal_vectors(features, ideals, weights).write.parquet(f"{model_dir}/ideals")
        features.select(*POSTING_KEY, "date", "link").write.parquet(
            f"{model_dir}/postings"
        )
        return cls(features.sparkSession, model_dir)

    def score(self, features: DataFrame) -> DataFrame:
        """Replace ``hashed`` with the mean ``score`` against the ideal postings."""
        return mean_score(
            score_pairs(with_vectors(features, self._weights), self._ideals)
        )

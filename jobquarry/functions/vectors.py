"""Sparse text vectors: ``struct<buckets, weights>`` with the buckets in ascending order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobquarry.functions.arrays import let, value_counts


def sparse_vector(buckets: Column, weights: Column) -> Column:
    """Build a sparse vector from bucket indices and their weights; all other buckets are 0."""
    return F.struct(buckets.alias("buckets"), weights.alias("weights"))


def tfidf(hashed_ngrams: Column, idf: Column) -> Column:
    """Count hashed n-grams per bucket and multiply each count by the bucket's ``idf`` weight."""
    return let(
        value_counts(hashed_ngrams),
        lambda tf: sparse_vector(
            tf["values"],
            F.zip_with(tf["values"], tf["counts"], lambda bucket, n: n * idf[bucket]),
        ),
    )


def l2_norm(vector: Column) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return F.sqrt(
        F.aggregate(vector["weights"], F.lit(0.0), lambda acc, w: acc + w * w)
    )


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length. Return null for a zero vector, which cannot be normalized."""

    def scale(v: Column) -> Column:
        return let(
            l2_norm(v),
            lambda norm: F.when(
                norm > 0,
                sparse_vector(
                    v["buckets"], F.transform(v["weights"], lambda w: w / norm)
                ),
            ),
        )

    return let(vector, scale)


def to_dense(vector: Column) -> Column:
    """Convert a sparse vector to a dense array indexed by bucket, up to its last stored bucket."""

    def fill_gaps(v: Column) -> Column:
        def pad_with_zeros(bucket: Column, i: Column) -> Column:
            prev_bucket = F.coalesce(F.get(v["buckets"], i - 1), F.lit(-1))
            zeros = F.array_repeat(F.lit(0.0), bucket - prev_bucket - 1)
            return F.concat(zeros, F.array(v["weights"][i]))

        return F.flatten(F.transform(v["buckets"], pad_with_zeros))

    return let(vector, fill_gaps)


def dot(vector: Column, dense_vector: Column) -> Column:
    """Compute the dot product of a sparse and a :func:`to_dense` vector; null if either is null.

    For vectors scaled by :func:`l2_normalize`, this is their cosine similarity. Pass plain column
    references: ``dense_vector`` is evaluated once per bucket of ``vector``.
    """
    products = F.zip_with(
        vector["buckets"],
        vector["weights"],
        lambda bucket, weight: weight
        * F.coalesce(F.get(dense_vector, bucket), F.lit(0.0)),
    )
    return F.when(
        dense_vector.isNotNull(),
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x),
    )


def percent_score(similarity: Column) -> Column:
    """Convert a cosine similarity to a truncated integer percentage; null becomes 0.

    Rounding to nine places first keeps floating-point error from turning a perfect match into 99.
    """
    return F.coalesce(F.round(similarity * 100, 9).cast("long"), F.lit(0))

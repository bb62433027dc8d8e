"""Tokenize page text and convert it to hashed word n-grams."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobquarry.functions.arrays import let

# Matches a run of characters other than ASCII letters. A single space needs no replacement and is
# by far the most common case, so it is skipped.
_NON_ALPHA_PATTERN = r"\P{Alpha}(?:\P{Alpha}++|(?<! ))"


def clean_text(text: Column) -> Column:
    """Lowercase ASCII letters and collapse each run of other characters to a space; no trimming."""
    return F.lower(F.regexp_replace(text, _NON_ALPHA_PATTERN, " "))


def tokenize(cleaned_text: Column) -> Column:
    """Split cleaned text the way Spark ML's ``Tokenizer`` does.

    A leading space produces an empty first token, a trailing space is ignored, and a text that is
    just one space produces no tokens.
    """
    return let(
        cleaned_text,
        lambda text: F.when(text == " ", F.array()).otherwise(
            F.split(F.rtrim(text), " ")
        ),
    )


def words(text: Column) -> Column:
    """Extract the lowercased runs of ASCII letters from a text."""
    return F.array_remove(F.split(clean_text(text), " "), "")


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words, preserving order and duplicates in the remaining tokens."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def ngrams(tokens: Column, n: int = 2) -> Column:
    """Return the space-joined n-grams of the tokens, preserving order and duplicates."""

    def build_ngrams(token_array: Column) -> Column:
        def build_ngram(last_token: Column, start: Column) -> Column:
            prefix_tokens = (token_array[start + offset] for offset in range(n - 1))
            return F.concat(
                *(part for token in prefix_tokens for part in (token, F.lit(" "))),
                last_token
            )

        return F.transform(F.slice(token_array, n, F.size(token_array)), build_ngram)

    return let(tokens, build_ngrams)


def hash_of(gram: Column) -> Column:
    """Return the raw hash of an n-gram, which :func:`hash_bucket` reduces with ``pmod``."""
    return F.hash(gram)


def hash_bucket(gram: Column, n_features: int | Column) -> Column:
    """Map an n-gram to a bucket in ``[0, n_features)``. Feature hashing needs no vocabulary."""
    return F.pmod(hash_of(gram), F.lit(n_features))


def hash_ngrams(grams: Column, n_features: int | Column) -> Column:
    """Map each n-gram to its hash bucket, preserving duplicates."""
    return F.transform(grams, lambda gram: hash_bucket(gram, n_features))

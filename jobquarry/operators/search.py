"""Keyword search over all postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.text import words
from jobquarry.operators.joins import lookup_small
from jobquarry.operators.ordering import top_n_per_group
from jobquarry.schemas import POSTING_KEY
from jobquarry.sources.scratch import checkpoint


def search_postings(
    postings: DataFrame, queries: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return postings with all of a ``query``'s words in their title or text, ranked by hit count.

    All queries are evaluated in a single pass over the text. ``n_matches`` is a query's total
    match count before the ``top_n`` limit is applied.
    """
    query_words = F.array_distinct(words(F.col("query")))
    terms = (
        queries.select("query")
        .distinct()
        .select(
            "query",
            F.size(query_words).alias("n_words"),
            F.explode(query_words).alias("word"),
        )
    )
    posting_cols = (*POSTING_KEY, "date")
    posting_words = F.explode(words(F.concat_ws(" ", "title", "text")))
    matches = checkpoint(
        lookup_small(
            postings.select(*posting_cols, posting_words.alias("word")), terms, ["word"]
        )
        .groupBy(*posting_cols, "query", "n_words", "word")
        .count()
        .groupBy(*posting_cols, "query", "n_words")
        .agg(F.count("*").alias("n_found"), F.sum("count").alias("hits"))
        .filter(F.col("n_found") == F.col("n_words"))
    )
    totals = matches.groupBy("query").agg(F.count("*").alias("n_matches"))
    ranked = top_n_per_group(
        matches, ["query"], [F.desc("hits"), F.desc("date"), *POSTING_KEY], top_n
    )
    return ranked.join(totals, "query").select(
        "query", "rank", *posting_cols, "hits", "n_matches"
    )

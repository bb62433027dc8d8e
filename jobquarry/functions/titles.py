"""Rule-based job title classification."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobquarry.settings import TITLE_RULES, UNKNOWN, TitleRules


def classify_title(title: Column, rules: TitleRules = TITLE_RULES) -> Column:
    """Return the first class with a keyword that occurs in the title, or ``NA`` if none matches.

    Matching is case-sensitive and ignores word boundaries, so ``HTML Developer`` matches ``ML``.
    """
    matches = [
        F.when(reduce(operator.or_, map(title.contains, keywords)), label)
        for label, keywords in rules.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))


def is_relevant(title: Column, rules: TitleRules = TITLE_RULES) -> Column:
    """Check if a title matches any rule, using substring predicates that push down to Parquet."""
    keywords = [keyword for group in rules.values() for keyword in group]
    return title.isNotNull() & reduce(operator.or_, map(title.contains, keywords))

"""Daily counts of new postings and their exponential smoothing.

After the first aggregation a series has one row per calendar day, so window partitions stay small
regardless of the number of postings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from jobquarry.functions.titles import classify_title
from jobquarry.operators.postings import relevant_postings
from jobquarry.settings import DEFAULTS, Settings

Breakdown = Literal["region", "title_class"]

# Values whose weight has decayed below this have no effect at double precision and are excluded.
_NEGLIGIBLE_WEIGHT = 1e-20

# Spans whose errors are within this relative tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


def cross_tabulate(
    df: DataFrame, series: Column, names: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Pivot to one row per ``date`` and one count column per series, filling gaps with 0."""
    counts = [
        F.sum(F.when(series == name, weight).otherwise(0)).alias(name) for name in names
    ]
    return df.filter(F.col("date").isNotNull()).groupBy("date").agg(*counts)


def daily_by_region(postings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count new relevant postings per day, with one column per region."""
    relevant = relevant_postings(postings, settings)
    return cross_tabulate(relevant, F.col("region"), list(settings.regions))


def daily_by_class(postings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count new relevant postings per day across all regions, with one column per title class."""
    title_class = classify_title(F.col("title"), settings.title_rules)
    relevant = relevant_postings(postings, settings)
    return cross_tabulate(relevant, title_class, sorted(settings.title_rules))


def unpivot_series(crosstab: DataFrame) -> DataFrame:
    """Unpivot a crosstab to long format: ``date, series, n``."""
    return crosstab.unpivot("date", None, "series", "n")


def ewma(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    value_col: str,
    span: int = DEFAULTS.span,
) -> DataFrame:
    """Add ``ewma``, the exponentially weighted moving average up to and including each row.

    Weights decay by a factor of ``1 - 2 / (span + 1)`` per row, not per day. The average uses a
    sliding window frame because a cumulative-sum formulation would overflow on a long series.
    """
    history = _trailing_values(
        value_col, Window.partitionBy(*group_by).orderBy(order_by), span
    )
    smoothed = _weighted_mean(F.col("_history"), F.lit(_decay(span)))
    return (
        df.withColumn("_history", history).withColumn("ewma", smoothed).drop("_history")
    )


def smooth(crosstab: DataFrame, span: int = DEFAULTS.span) -> DataFrame:
    """Unpivot and smooth a crosstab for charting: ``date, series, n, ewma``."""
    return ewma(unpivot_series(crosstab), ["series"], "date", "n", span)


def posting_trends(
    postings: DataFrame, by: Breakdown, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return smoothed daily counts of new relevant postings, omitting days with none."""
    count_daily = {"region": daily_by_region, "title_class": daily_by_class}[by]
    return smooth(count_daily(postings, settings), settings.span)


def compare_spans(series: DataFrame, spans: Sequence[int] = range(2, 29)) -> DataFrame:
    """Evaluate each span's one-step-ahead forecast of ``n`` on :func:`unpivot_series` output.

    Returns ``series, span, mse, forecast, best``, where ``forecast`` is the last smoothed value and
    ``best`` flags the span with the lowest mean squared error, preferring the smallest on ties.
    """
    date_window = Window.partitionBy("series").orderBy("date")
    with_history = series.select(
        "series",
        "date",
        _trailing_values("n", date_window, max(spans)).alias("history"),
        F.lead("n").over(date_window).alias("next_n"),
    )
    forecasts = with_history.withColumn(
        "span", F.explode(F.lit(list(spans)))
    ).withColumn("level", _weighted_mean(F.col("history"), _decay(F.col("span"))))
    errors = forecasts.groupBy("series", "span").agg(
        F.avg((F.col("next_n") - F.col("level")) ** 2).alias("mse"),
        F.max_by("level", "date").alias("forecast"),
    )
    series_window = Window.partitionBy("series")
    within_tolerance = F.col("mse") <= F.col("lowest") * (1 + _TIE_TOLERANCE)
    best_span = F.min(F.when(within_tolerance, F.col("span"))).over(series_window)
    return (
        errors.filter(F.col("mse").isNotNull())
        .withColumn("lowest", F.min("mse").over(series_window))
        .withColumn("best", F.col("span") == best_span)
        .drop("lowest")
    )


def _decay(span: int | Column) -> float | Column:
    return 1 - 2 / (span + 1)


def _trailing_values(value_col: str, window: WindowSpec, span: int) -> Column:
    """Collect the values with non-negligible weight up to the current row, oldest first."""
    lookback = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, _decay(span))) if span > 1 else 0
    return F.collect_list(value_col).over(window.rowsBetween(-lookback, 0))


def _weighted_mean(history: Column, decay: Column) -> Column:
    """Compute the weighted mean via offsets from the latest value, so constant series stay exact."""
    latest = F.element_at(history, -1)
    weighted_offset_sum = F.aggregate(
        history, F.lit(0.0), lambda acc, value: acc * decay + (value - latest)
    )
    total_weight = (1 - F.pow(decay, F.size(history))) / (1 - decay)
    return latest + weighted_offset_sum / total_weight

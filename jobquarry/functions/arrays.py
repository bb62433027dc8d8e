"""Helpers for array expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression referenced inside a lambda for every element, which takes
    quadratic time on long texts. Binding the value to a lambda variable prevents that.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap a value in a generator so that downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))


def typed_lit(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would call the JVM once per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def array_digest(items: Column) -> Column:
    """Hash an array to a 16-byte grouping or join key, to avoid shuffling the array itself."""
    return F.unhex(F.substring(F.sha2(F.to_json(items), 256), 1, 32))


def value_counts(items: Column) -> Column:
    """Return the distinct items, sorted ascending, and their counts: ``struct<values, counts>``."""

    def run_length_encode(sorted_items: Column) -> Column:
        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_items)),
            lambda i: ~F.get(sorted_items, i).eqNullSafe(F.get(sorted_items, i - 1)),
        )
        counts = let(
            boundaries,
            lambda offsets: F.transform(
                F.slice(offsets, 2, F.size(offsets)), lambda end, i: end - offsets[i]
            ),
        )
        return F.struct(
            F.array_distinct(sorted_items).alias("values"), counts.alias("counts")
        )

    return let(F.sort_array(items), run_length_encode)

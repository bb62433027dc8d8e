"""Detects benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is its minimum k-gram hash. Adjacent windows usually share a
fingerprint, so each text produces few of them. Identical windows always share one, so no overlap
of at least one window is missed. Training and benchmark data are joined on fingerprint, and each
candidate match is expanded into its windows, which are then compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import let
from jobquarry.llm.tables import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    select_keyed_texts,
    runs_in_steps,
    text_or_empty,
)
from jobquarry.llm.words import (
    RollingHasher,
    Words,
    expand_row_indices,
    run_bounds,
    slice_batches,
    split_words,
)
from jobquarry.operators.joins import lookup
from jobquarry.sources.scratch import materialize

# After A-Z are lower-cased, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Size of the benchmark fingerprint bitset in 64-bit words (8 MB). This prefilter drops nearly all
# training fingerprints before the join. A denser bitset has more false positives but never
# changes the result.
SIEVE_WORDS = 1 << 20

_FINGERPRINT_SCHEMA = "fingerprint bigint, width int, start bigint, passage string"


@runs_in_steps
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find the word spans in each document that match ``benchmark`` (``item_id``, ``text``).

    Matching uses sliding windows of ``window`` words; a shorter item is matched as a whole.
    ASCII case and punctuation are ignored. Returns ``doc_id, text_hash, n_words, n_hit``,
    ``item_ids`` (sorted), ``spans`` (word ranges, end exclusive) and ``contaminated``.

    Produces one row per input row, regardless of id. Null texts and texts with no words never
    match, on either side. Duplicate items count once. Items with a null id still match but are
    omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    benchmark_fingerprints = materialize(
        _fingerprint_benchmark(benchmark, window), "test"
    )
    scanned_docs = materialize(
        _scan(select_keyed_texts(docs), benchmark_fingerprints), "scanned"
    )
    doc_fingerprints = scanned_docs.select(*DOC_KEY, F.inline("fingerprints"))
    benchmark_keys = benchmark_fingerprints.select("fingerprint").distinct()
    candidates = materialize(
        lookup(doc_fingerprints, benchmark_keys, ["fingerprint"], "left_semi"), "hits"
    )
    benchmark_windows = (
        _explode_windows(benchmark_fingerprints)
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    word_range = F.struct("start", (F.col("start") + F.col("width")).alias("end"))
    matches_by_doc = (
        lookup(_explode_windows(candidates), benchmark_windows, ["words"], "inner")
        .groupBy(DOC_KEY)
        .agg(
            F.collect_set(word_range).alias("reaches"),
            F.collect_set("item_ids").alias("item_ids"),
        )
    )
    item_ids = F.sort_array(
        F.array_distinct(F.coalesce(F.flatten("item_ids"), F.array()))
    )
    spans = _merge_ranges(F.sort_array(F.coalesce("reaches", F.array())))
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        lookup(scanned_docs.drop("fingerprints"), matches_by_doc, DOC_KEY)
        .select(*DOC_KEY, "n_words", item_ids.alias("item_ids"), spans.alias("spans"))
        .withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})
    )


def _winnow(
    words: Words, hasher: RollingHasher, width: int, rows: np.ndarray
) -> list[np.ndarray]:
    """Group consecutive windows that share a minimum k-gram hash into runs.

    Returns arrays of each run's row, fingerprint, start word index and exclusive end word index.
    """
    k = (width + 1) // 2
    kgram_hashes = hasher.runs(slice(None, -k), slice(k, None))
    min_hashes = kgram_hashes.copy()
    for shift in range(1, width - k + 1):
        np.minimum(min_hashes[:-shift], kgram_hashes[shift:], out=min_hashes[:-shift])

    bounds = words.bounds
    row_idx, offsets = expand_row_indices(
        np.maximum(np.diff(bounds)[rows] - width + 1, 0)
    )
    starts = bounds[rows][row_idx] + offsets
    fingerprints = min_hashes[starts]
    runs = run_bounds(fingerprints + row_idx.astype(np.uint64))
    first, last = runs[:-1], runs[1:] - 1
    return [
        rows[row_idx[first]],
        fingerprints[first].view(np.int64),
        starts[first],
        starts[last] + width,
    ]


def _iter_fingerprint_records(
    words: Words, width: int, runs: list[np.ndarray]
) -> Iterator[tuple[int, dict]]:
    bounds = words.bounds
    for row, fingerprint, first_word, end_word in zip(*runs):
        passage = words.data[
            words.starts[first_word] : words.ends[end_word - 1]
        ].decode()
        start = first_word - bounds[row]
        yield row, {
            "fingerprint": fingerprint,
            "width": width,
            "start": start,
            "passage": passage,
        }


def _to_arrow_array(records: Iterator[tuple[int, dict]], n_rows: int) -> pa.Array:
    records_by_row: list[list[dict]] = [[] for _ in range(n_rows)]
    for row, record in records:
        records_by_row[row].append(record)
    fields = {
        "fingerprint": "int64",
        "width": "int32",
        "start": "int64",
        "passage": "string",
    }
    return pa.array(records_by_row, pa.list_(pa.struct(fields)))


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    def iter_records(words: Words) -> Iterator[tuple[int, dict]]:
        hasher = RollingHasher(words.hashes())
        widths = np.minimum(np.diff(words.bounds), window)
        for width in set(widths.tolist()) - {0}:
            runs = _winnow(words, hasher, width, np.flatnonzero(widths == width))
            yield from _iter_fingerprint_records(words, width, runs)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = _to_arrow_array(
                iter_records(split_words(batch["text"], _SEPARATORS, True)), len(batch)
            )
            yield batch.select(["item_id"]).append_column("fingerprints", fingerprints)

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    schema = f"item_id {items.dtypes[0][1]}, fingerprints array<struct<{_FINGERPRINT_SCHEMA}>>"
    return items.mapInArrow(fingerprint_batches, schema).select(
        "item_id", F.inline("fingerprints")
    )


def _scan(texts: DataFrame, benchmark_fingerprints: DataFrame) -> DataFrame:
    """Return each document's word count and the fingerprints that pass the bitset prefilter."""
    widths = [
        row.width for row in benchmark_fingerprints.select("width").distinct().collect()
    ]
    prefilter = texts.sparkSession.sparkContext.broadcast(
        _build_prefilter(benchmark_fingerprints)
    )

    def iter_records(words: Words, n_rows: int) -> Iterator[tuple[int, dict]]:
        hasher = RollingHasher(words.hashes())
        for width in widths:
            runs = _winnow(words, hasher, width, np.arange(n_rows))
            bits = prefilter.value[(runs[1] >> 6) % SIEVE_WORDS] >> (runs[1] & 63)
            candidates = np.flatnonzero(bits & 1)
            yield from _iter_fingerprint_records(
                words, width, [column[candidates] for column in runs]
            )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], _SEPARATORS, True)
            fingerprints = _to_arrow_array(iter_records(words, len(batch)), len(batch))
            with_counts = batch.select(DOC_KEY).append_column(
                "n_words", np.diff(words.bounds)
            )
            yield with_counts.append_column("fingerprints", fingerprints)

    schema = f"{DOC_KEY_FIELDS}, n_words bigint, fingerprints array<struct<{_FINGERPRINT_SCHEMA}>>"
    return texts.mapInArrow(scan_batches, schema)


def _build_prefilter(benchmark_fingerprints: DataFrame) -> np.ndarray:
    word_index = F.pmod(F.shiftright("fingerprint", 6), F.lit(SIEVE_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(fingerprint & 63))")
    word_masks = (
        benchmark_fingerprints.groupBy(word_index).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitset = np.zeros(SIEVE_WORDS, np.int64)
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bitset


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint's passage into one row per window, with ``start`` and ``words``."""
    width = F.col("width")

    def build_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - width + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )

    windows = let(
        F.regexp_extract_all("passage", F.lit(WORD_PATTERN), 0), build_windows
    )
    exploded = fingerprints.select("*", F.posexplode(windows).alias("shift", "words"))
    return exploded.withColumn("start", F.col("start") + F.col("shift")).drop(
        "shift", "passage"
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges in a sorted array of ``struct<start, end>``."""

    def to_ranges(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        return F.zip_with(
            starts,
            ends,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    covered_positions = F.flatten(
        F.transform(ranges, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return let(F.array_distinct(covered_positions), to_ranges)

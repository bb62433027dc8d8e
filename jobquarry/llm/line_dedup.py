"""Removes exact and near-duplicates of earlier lines using a deletion-neighbourhood join.

Two lines are within ``k`` word edits only if deleting at most ``k`` words from each makes them
equal (Bocek et al., 2007). Each candidate line therefore emits all its deletion variants as hashed
join keys, and the resulting pairs are verified by edit distance.

Three optimisations keep the join small without missing a match. Exact duplicates are removed
first. A line emits no variants if none of its ``k + 1`` segments occurs in another line, since
``k`` edits leave at least one segment intact. Among lines that produce a variant by deleting at the
same positions, only the earliest is kept as a match candidate, because it is as close to any other
line as the rest are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import let
from jobquarry.llm.tables import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    left_join_results,
    select_keyed_texts,
    runs_in_steps,
)
from jobquarry.llm.words import (
    RollingHasher,
    to_list_array,
    sizes_to_bounds,
    expand_row_indices,
    mix64,
    row_sums,
    run_bounds,
    salted_hash,
    slice_batches,
    split_words,
)
from jobquarry.operators.joins import lookup
from jobquarry.sources.scratch import materialize

VARIANTS_PER_BATCH = 1 << 18

# In a shorter line, one edit changes a third of the words or more, so unrelated lines would match.
MIN_WORDS = 4


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove the duplicate lines found by :func:`repeated_lines` from each text.

    Returns ``doc_id, n_lines, n_exact, n_near, text``, with one row per input row. A null text
    stays null and has no lines; a text whose lines are all removed becomes empty.
    """
    texts = docs.select("doc_id", "text")
    text = F.col("doc.text")
    distances = F.coalesce("result.distances", F.array())
    n_near = F.size(F.array_remove(distances, 0))
    return left_join_results(
        texts, group_repeats_by_document(repeated_lines(texts, max_edits, min_words))
    ).select(
        "key.doc_id",
        F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        (F.size(distances) - n_near).cast("long").alias("n_exact"),
        n_near.cast("long").alias("n_near"),
        drop_lines(text, F.col("result.line_nos")).alias("text"),
    )


def group_repeats_by_document(duplicates: DataFrame) -> DataFrame:
    """Aggregate :func:`repeated_lines` into ``line_nos`` and ``distances`` arrays per document."""
    return duplicates.groupBy(DOC_KEY).agg(
        F.collect_list("line_no").alias("line_nos"),
        F.collect_list("distance").alias("distances"),
    )


def drop_lines(text: Column, line_nos: Column) -> Column:
    """Remove the given zero-based lines. The text is unchanged if ``line_nos`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(line_nos.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining)
    )


@runs_in_steps
def repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = MIN_WORDS
) -> DataFrame:
    """Find lines within ``max_edits`` word edits of an earlier line in any document.

    Lines are split on line feeds and compared as sequences of words separated by ASCII whitespace.
    An edit inserts, deletes or replaces one word. Lines with fewer than ``min_words`` words must
    match exactly, and blank lines never match. A line of ``n`` words has about ``n ** max_edits``
    variants.

    Returns ``doc_id, text_hash, line_no`` (zero-based), and the earlier line's ``source_doc_id``,
    ``source_line_no`` and ``distance``. Lines are ordered by ``doc_id`` (nulls first),
    ``text_hash`` and position. Duplicate rows count as one document, and null texts have no lines.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and below min_words")
    lines = materialize(_scan(select_keyed_texts(docs), max_edits, min_words), "lines")
    distinct_lines = lines.groupBy("head", "tail").agg(
        F.min("at").alias("at"),
        F.count("*").alias("copies"),
        F.first("segments").alias("segments"),
    )
    distinct_lines = materialize(
        distinct_lines.withColumn("line", F.monotonically_increasing_id()), "firsts"
    )
    sources = distinct_lines.where(F.col("copies") > 1).select(
        "head", "tail", F.col("at").alias("source")
    )
    exact_duplicates = (
        lookup(lines.drop("segments"), sources, ["head", "tail"], "inner")
        .where(F.col("at") != F.col("source"))
        .select("at", "source", F.lit(0).alias("distance"))
        .distinct()
    )
    return exact_duplicates.union(
        _find_near_duplicates(_find_candidate_lines(docs, distinct_lines), max_edits)
    ).select(
        "at.*",
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.line_no").alias("source_line_no"),
        "distance",
    )


def _scan(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return each non-blank line's location ``at``, 128-bit hash ``head, tail`` and ``segments``."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            line_ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
            rows, line_nos = expand_row_indices(
                np.diff(np.searchsorted(line_ends, words.text_starts))
            )
            bounds = np.append(0, np.searchsorted(words.starts, line_ends))
            starts = bounds[:-1]
            sizes = np.diff(bounds)
            hashes = words.hashes()
            hasher = RollingHasher(hashes)
            has_min_words = sizes >= min_words
            segments = _segment_keys(
                hasher, starts[has_min_words], sizes[has_min_words], max_edits
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in DOC_KEY},
                    "line_no": line_nos.astype(np.int32),
                    "head": hasher.runs(starts, bounds[1:]).view(np.int64),
                    "tail": row_sums(
                        salted_hash(hashes, expand_row_indices(sizes)[1]), bounds
                    ).view(np.int64),
                    "segments": to_list_array(
                        segments.ravel(),
                        sizes_to_bounds(has_min_words) * segments.shape[1],
                    ),
                }
            ).filter(sizes > 0)

    schema = f"{DOC_KEY_FIELDS}, line_no int, head bigint, tail bigint, segments array<bigint>"
    return texts.mapInArrow(hash_lines, schema).select(
        F.struct(*DOC_KEY, "line_no").alias("at"), "head", "tail", "segments"
    )


def _segment_keys(
    hasher: RollingHasher, starts: np.ndarray, sizes: np.ndarray, k: int
) -> np.ndarray:
    """Compute blocking keys such that lines within ``k`` edits share at least one.

    The keys hash the ``k + 1`` evenly sized segments of a matching line up to ``k`` words shorter,
    at every position the edits could have shifted them to (Li et al., 2011).
    """
    keys = []
    for size_diff, segment in product(range(k + 1), repeat=2):
        match_sizes = sizes - size_diff
        begin, end = starts + match_sizes * segment // (k + 1), starts + match_sizes * (
            segment + 1
        ) // (k + 1)
        for shift in range(
            max(-segment, size_diff - k + segment),
            min(segment, size_diff + k - segment) + 1,
        ):
            shifted_bounds = (
                np.clip(bound + shift, starts, starts + sizes) for bound in (begin, end)
            )
            keys.append(
                salted_hash(
                    hasher.runs(*shifted_bounds), match_sizes * (k + 1) + segment
                )
            )
    return np.column_stack(keys).view(np.int64)


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one distinct ``line``."""
    key_flags = df.groupBy(key).agg((F.min("line") < F.max("line")).alias("is_shared"))
    return lookup(df, key_flags.where("is_shared").select(key), [key], "left_semi")


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return ``line, at, text`` for the distinct lines that share a segment with another line."""
    segments = distinct_lines.select("line", F.explode("segments").alias("segment"))
    candidates_by_doc = (
        distinct_lines.join(
            _filter_shared_keys(segments, "segment"), "line", "left_semi"
        )
        .groupBy("at.doc_id", "at.text_hash")
        .agg(F.collect_list(F.struct("line", "at")).alias("wanted"))
    )

    def add_line_text(lines: Column) -> Column:
        return F.transform(
            "result.wanted", lambda x: x.withField("text", lines[x["at"]["line_no"]])
        )

    matched_docs = left_join_results(
        docs.select("doc_id", "text"), candidates_by_doc
    ).where(F.isnotnull("result"))
    candidates = matched_docs.select(
        F.inline(let(F.split("doc.text", "\n"), add_line_text))
    )
    return materialize(candidates.dropDuplicates(["line"]), "suspects")


def _find_near_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Return ``at, source, distance`` for each candidate within ``k`` edits of an earlier one."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for rows, variants, gaps in _iter_deletion_variants(batch["text"], k):
                yield pa.record_batch(
                    {
                        "line": batch["line"].take(rows),
                        "variant": variants.view(np.int64),
                        "gaps": to_list_array(
                            gaps.ravel(), np.arange(len(rows) + 1) * gaps.shape[1]
                        ),
                    }
                )

    @F.pandas_udf("int")
    def edit_distance_udf(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = zip(left.str.encode("utf-8"), right.str.encode("utf-8"))
        return pd.Series(
            [edit_distance(a.split(), b.split(), k) for a, b in pairs], dtype="int32"
        )

    variants = candidates.select("line", "text").mapInArrow(
        generate_variants, "line bigint, variant bigint, gaps array<bigint>"
    )
    shared_variants = materialize(
        _filter_shared_keys(variants, "variant").join(candidates.drop("text"), "line"),
        "met",
    )
    pairs = materialize(_find_earlier_matches(shared_variants, k), "pairs")
    source_lines = candidates.toDF("partner", "source", "source_text")
    scored_pairs = (
        lookup(pairs, source_lines, ["partner"], "inner")
        .join(candidates, "line")
        .select(
            "at",
            F.struct(
                edit_distance_udf("text", "source_text").alias("distance"), "source"
            ).alias("match"),
        )
    )
    best_matches = scored_pairs.groupBy("at").agg(F.min("match").alias("match"))
    return best_matches.select("at", "match.source", "match.distance").where(
        F.col("distance") <= k
    )


def _find_earlier_matches(variants: DataFrame, k: int) -> DataFrame:
    """Pair each ``line`` with earlier ``partner`` lines whose deletions imply at most ``k`` edits.

    Deletions at the same gap in both lines count as one substitution. The join key therefore
    includes each subset of a variant's gaps, and each key matches one partner per deletion count,
    regardless of how many lines share the variant.
    """
    gap_subsets = F.transform(
        F.sequence(F.lit(0), F.expr("shiftleft(1, size(gaps)) - 1")),
        lambda mask: F.filter("gaps", lambda gap, i: F.getbit(mask, i) == 1),
    )
    keyed_variants = variants.select(
        "line",
        "at",
        "variant",
        F.size("gaps").alias("n_own"),
        F.explode(gap_subsets).alias("common"),
    )
    earliest = keyed_variants.groupBy(
        "variant", "common", F.col("n_own").alias("n_theirs")
    ).agg(F.min(F.struct("at", "line")).alias("partner"))
    n_edits = F.col("n_own") + F.col("n_theirs") - F.size("common")
    return (
        lookup(keyed_variants, earliest, ["variant", "common"], "inner")
        .where((n_edits <= k) & (F.col("partner.at") < F.col("at")))
        .select("line", F.col("partner.line").alias("partner"))
        .distinct()
    )


def _iter_deletion_variants(
    lines: pa.Array, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, hash and gaps of every variant with up to ``k`` deletions, in bounded batches.

    A gap encodes a deletion as ``k`` times its position in the variant, plus the number of earlier
    deletions at that position.
    """
    words = split_words(lines)
    hasher = RollingHasher(words.hashes())
    bounds = words.bounds

    def expand_variants(
        rows: np.ndarray,
        next_word: np.ndarray,
        prefix_hash: np.ndarray,
        gaps: np.ndarray,
    ) -> Iterator:
        """Yield variants recursively. ``prefix_hash`` covers the words kept before ``next_word``."""
        origin = bounds[rows] + gaps.shape[1]
        end = bounds[rows + 1]
        yield rows, mix64(prefix_hash + hasher.part(next_word, end, origin)), gaps
        if gaps.shape[1] == k:
            return
        n_remaining = end - next_word
        for batch_start, batch_end in pairwise(
            run_bounds(sizes_to_bounds(n_remaining)[:-1] // VARIANTS_PER_BATCH)
        ):
            parent, offset = expand_row_indices(n_remaining[batch_start:batch_end])
            parent += batch_start
            deleted_word = next_word[parent] + offset
            position = deleted_word - origin[parent]
            gap = position * k + (gaps[parent] // k == position[:, None]).sum(axis=1)
            next_prefix_hash = prefix_hash[parent] + hasher.part(
                next_word[parent], deleted_word, origin[parent]
            )
            yield from expand_variants(
                rows[parent],
                deleted_word + 1,
                next_prefix_hash,
                np.column_stack([gaps[parent], gap]),
            )

    n = len(lines)
    return expand_variants(
        np.arange(n), bounds[:-1], np.zeros(n, np.uint64), np.zeros((n, 0), np.int64)
    )


def edit_distance(a: list[bytes], b: list[bytes], limit: int) -> int:
    """Return the Levenshtein distance between two word lists, capped at ``limit + 1``."""
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if prefix_len is None:
        return min(abs(len(a) - len(b)), limit + 1)
    if limit == 0:
        return 1
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return 1 + min(
        edit_distance(a[prefix_len + i :], b[prefix_len + j :], limit - 1)
        for i, j in edit_offsets
    )

"""An exact n-gram Jaccard self-join, implemented as a blocked sparse matrix product.

If ``A`` is the document by shingle incidence matrix, ``A @ A.T`` holds all intersection sizes.
Identical rows are deduplicated, and rows that share a rare shingle are assigned to the same block,
so the product has few off-diagonal tiles. Tiles ruled out by prefix filtering are never built.
The others are multiplied and immediately reduced to link counts and a spanning forest, so even a
large group of near-duplicates is split across bounded tiles and never materialized as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.llm.incidence import build_incidence_rows
from jobquarry.llm.tables import DOC_KEY, select_keyed_texts, runs_in_steps
from jobquarry.llm.words import from_blobs
from jobquarry.operators.graphs import connected_components
from jobquarry.operators.joins import lookup
from jobquarry.sources.scratch import materialize
from jobquarry.sources.tables import empty_table

# A row's weight is its shared shingle count plus ROW_WEIGHT, which limits a block to about 4 MB
# and 1,000 rows.
BLOCK_WEIGHT = 1 << 19
ROW_WEIGHT = 1 << 9

# Maximum number of cells per dense panel when multiplying the common columns of two blocks.
PANEL_CELLS = 1 << 21

_MEMBER_COLUMNS = ["node", "copies", "n_shared", "leader", "is_united"]
_LINK_SCHEMA = "node bigint, root bigint, n_links bigint"


@runs_in_steps
def jaccard_join(
    docs: DataFrame, n: int = 5, threshold: float = 0.75, count_links: bool = True
) -> DataFrame:
    """Link documents whose ``n``-word shingle sets have a Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``n`` words
    is a single shingle. Shingles are compared by 64-bit hashes. Returns ``doc_id, text_hash``,
    ``n_shingles``, ``component_id`` (the minimum id in the connected component), ``n_links`` (the
    number of directly linked rows) and ``is_first``, which flags the document to keep in each
    component.

    Counting links is quadratic in the size of a group of distinct near-duplicates. With
    ``count_links=False``, ``n_links`` is omitted and a well-connected group takes linear time.

    Each input row produces one output row. Null texts and texts without words have no links.
    Duplicate rows link to each other and get the same flag. Null ids sort last, and ties on id are
    broken by ``text_hash``.
    """
    bound = Fraction(threshold).limit_denominator(1_000_000)
    if n < 1 or not 0 < bound <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    matrix = build_incidence_rows(select_keyed_texts(docs), n, bound)
    rows = materialize(
        matrix.withColumn("node", F.monotonically_increasing_id()), "rows"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *DOC_KEY)
    candidates = rows.where(F.size("rarest") > 0)
    distinct_sets = materialize(
        candidates.groupBy("digest", "n_shared").agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        ),
        "sets",
    )
    entries = _prefix_filter_entries(
        candidates.join(distinct_sets, "node", "left_semi")
    )
    members = (
        entries.groupBy("node")
        .agg(F.min("leader").alias("leader"))
        .join(distinct_sets, "node")
    )
    assignments = _assign_blocks(members.withColumn("is_united", F.lit(False)))
    spanning_links = empty_table(docs.sparkSession, _LINK_SCHEMA)
    if not count_links and not assignments.where(F.col("part") > 0).isEmpty():
        spanning_links = _multiply(
            _build_spanning_tiles(assignments), rows, assignments, bound
        )
        assignments = _assign_blocks(
            _regroup_connected_rows(assignments, spanning_links)
        )
    links = _multiply(
        _find_candidate_tiles(entries, assignments), rows, assignments, bound
    ).union(spanning_links)

    first_doc = F.coalesce("first", sort_key)
    doc_digests = rows.select(*DOC_KEY, "n_shingles", "digest")
    joined = lookup(
        doc_digests, _find_connected_components(distinct_sets, links), ["digest"]
    ).select(
        *DOC_KEY,
        "n_shingles",
        first_doc["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (first_doc == sort_key).alias("is_first"),
    )
    return joined if count_links else joined.drop("n_links")


def _prefix_filter_entries(rows: DataFrame) -> DataFrame:
    """Return ``node, shingle, is_core, leader`` for prefix shingles that yield candidate pairs.

    ``leader`` is the minimum node among the rows with that shingle in their prefix.
    """
    prefixes = materialize(rows.select("node", "n_core", "rarest"), "rarest")
    entries = prefixes.select(
        "*", F.posexplode("rarest").alias("index", "shingle")
    ).select("node", "shingle", (F.col("index") < F.col("n_core")).alias("is_core"))
    has_candidates = (F.count("*") > 1) & F.bool_or("is_core")
    leaders = entries.groupBy("shingle").agg(
        F.when(has_candidates, F.min("node")).alias("leader")
    )
    return materialize(
        lookup(entries, leaders.dropna(), ["shingle"], "inner"), "entries"
    )


def _total_weight() -> Column:
    return F.sum(F.col("n_shared") + ROW_WEIGHT).alias("weight")


def _block(part: Column) -> Column:
    return F.xxhash64("leader", "is_united", part)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Add the total ``weight`` of each leader's group, and each row's ``part`` and ``block``."""
    materialized = materialize(members.select(_MEMBER_COLUMNS), "followers")
    group_keys = ["leader", "is_united"]
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("weight") / BLOCK_WEIGHT))
    with_weights = lookup(
        materialized, materialized.groupBy(group_keys).agg(_total_weight()), group_keys
    )
    return materialize(
        with_weights.withColumns({"part": part, "block": _block(part)}), "places"
    )


def _build_spanning_tiles(places: DataFrame) -> DataFrame:
    """Return the tiles that form a binary spanning tree over the blocks of each group."""
    parent = _block(F.shiftright(F.col("part") - 1, 1)).alias("light")
    return (
        places.where(F.col("part") > 0)
        .select(parent, F.col("block").alias("heavy"))
        .distinct()
    )


def _regroup_connected_rows(places: DataFrame, links: DataFrame) -> DataFrame:
    """Move each connected component larger than a block to its own group, flagged ``is_united``."""
    roots = connected_components(links.select("node", "root"))
    with_roots = places.select(_MEMBER_COLUMNS).join(roots, "node", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "node")), "rooted"
    )
    is_large = F.col("weight") > BLOCK_WEIGHT
    leader = F.when(is_large, F.col("root")).otherwise(F.col("leader"))
    with_weights = lookup(
        with_roots, with_roots.groupBy("root").agg(_total_weight()), ["root"]
    )
    return with_weights.withColumns({"leader": leader, "is_united": is_large})


def _find_candidate_tiles(entries: DataFrame, places: DataFrame) -> DataFrame:
    """Return the distinct block pairs ``light, heavy`` that pass the prefix filter.

    ``light`` is null for a diagonal tile (a block multiplied by itself). The blocks of an already
    connected (``is_united``) group share a ``team`` id, and no tiles are generated within that
    group. Every other block has its own ``team`` id.
    """
    team_id = (
        F.when(F.col("is_united"), F.col("leader"))
        .otherwise(F.col("block"))
        .alias("team")
    )
    inverted_index = (
        entries.select("node", "shingle", "is_core")
        .join(places, "node")
        .groupBy("shingle", team_id, F.struct("weight", "block").alias("side"))
        .agg(F.bool_or("is_core").alias("is_core"))
    )
    left = materialize(inverted_index, "reach")
    right = left.toDF("shingle", "other_team", "other_side", "other_is_core")
    off_diagonal = (
        left.join(right.select("shingle", "other_team").distinct(), "shingle")
        .where(F.col("team") < F.col("other_team"))
        .join(right, ["shingle", "other_team"])
        .where("is_core OR other_is_core")
        .select(
            F.least("side", "other_side")["block"],
            F.greatest("side", "other_side")["block"],
        )
    )
    diagonal = places.where("NOT is_united").select(F.lit(None), "block")
    return off_diagonal.toDF("light", "heavy").union(diagonal).distinct()


def _multiply(
    tiles: DataFrame, rows: DataFrame, places: DataFrame, bound: Fraction
) -> DataFrame:
    """Multiply each tile and return ``node, root, n_links`` for every row with a link in it."""

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_links = [
                _find_tile_links(light_rows, heavy_rows, bound)
                for light_rows, heavy_rows in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(np.hstack(tile_links)), names=["node", "root", "n_links"]
            )

    members = F.collect_list(F.struct("node", "copies", "n_shingles", "shared"))
    blocks = rows.join(places, "node").groupBy("block").agg(members).hint("merge")
    # Only the light block is shuffled once per tile; the heavy block is joined last to avoid that.
    tiles_with_rows = tiles.join(
        blocks.toDF("light", "light_rows"), "light", "left"
    ).join(blocks.toDF("heavy", "heavy_rows"), "heavy")
    links = tiles_with_rows.select("light_rows", "heavy_rows").mapInArrow(
        multiply_tiles, _LINK_SCHEMA
    )
    return materialize(links, "links")


class _Block(NamedTuple):
    """Incidence matrix rows in coordinate (COO) format, with ones at ``(rows[i], shingles[i])``."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> _Block:
        *numeric_columns, shared = members.values.flatten()
        shingles, bounds = from_blobs(shared, np.uint64)
        rows = np.repeat(np.arange(len(shared)), np.diff(bounds))
        return cls(*(column.to_numpy() for column in numeric_columns), rows, shingles)

    def panel(self, columns: np.ndarray, start: int, end: int) -> np.ndarray:
        in_range = (columns >= start) & (columns < end)
        dense = np.zeros((len(self.nodes), end - start), np.float32)
        dense[self.rows[in_range], columns[in_range] - start] = 1
        return dense


def _intersection_sizes(a: _Block, b: _Block) -> np.ndarray:
    """Compute ``a @ b.T`` in dense panels, using only columns shared by two different rows."""
    codes, shingles = pd.factorize(
        a.shingles if a is b else np.append(a.shingles, b.shingles)
    )
    a_columns, b_columns = codes[: len(a.shingles)], codes[-len(b.shingles) :]
    a_counts, b_counts = (
        np.bincount(side, minlength=len(shingles)) for side in (a_columns, b_columns)
    )
    is_common = a_counts * b_counts > (a is b)
    column_map = np.where(is_common, np.cumsum(is_common) - 1, -1)
    a_columns, b_columns, n_common = (
        column_map[a_columns],
        column_map[b_columns],
        int(is_common.sum()),
    )

    overlaps = np.zeros((len(a.nodes), len(b.nodes)), np.int64)
    panel_width = max(1, PANEL_CELLS // max(overlaps.shape))
    for start in range(0, n_common, panel_width):
        end = min(start + panel_width, n_common)
        overlaps += (
            a.panel(a_columns, start, end) @ b.panel(b_columns, start, end).T
        ).astype(np.int64)
    return overlaps


def _find_tile_links(
    light_rows: pa.ListScalar, heavy_rows: pa.ListScalar, threshold: Fraction
) -> np.ndarray:
    """Return a tile's linked nodes, their component roots within the tile and their link counts."""
    a = _Block.of(heavy_rows)
    b = _Block.of(light_rows) if light_rows.is_valid else a
    # A Jaccard similarity of t requires an overlap of t / (1 + t) times the sum of the set sizes.
    overlap_ratio = threshold / (1 + threshold)
    adjacency = (
        _intersection_sizes(a, b) * overlap_ratio.denominator
        >= (a.sizes[:, None] + b.sizes) * overlap_ratio.numerator
    )
    if a is b:
        np.fill_diagonal(adjacency, False)
        nodes, n_links, (left, right) = (
            a.nodes,
            adjacency @ a.copies,
            np.nonzero(np.triu(adjacency)),
        )
    else:
        nodes = np.append(a.nodes, b.nodes)
        n_links = np.append(adjacency @ b.copies, a.copies @ adjacency)
        left, right = np.nonzero(adjacency)
        right = right + len(a.nodes)
    sorted_nodes = np.sort(nodes)
    ranks = np.searchsorted(sorted_nodes, nodes)
    roots = sorted_nodes[
        _find_component_roots(len(nodes), ranks[left], ranks[right])[ranks]
    ]
    return np.vstack([nodes, roots, n_links])[:, n_links > 0]


def _find_component_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``n`` vertices with the minimum vertex in its connected component."""
    roots = np.arange(n)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _find_connected_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's ``digest``, ``n_links`` and the ``first`` document of its component."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(links.select("node", "root"))
    with_roots = materialize(
        distinct_sets.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            "first",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "rooted",
    )
    first_docs = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return lookup(with_roots.drop("first"), first_docs, ["root"]).drop("root")

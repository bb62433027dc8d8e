"""Detect and redact PII using regex patterns and a conditional random field (CRF).

The patterns match PII with a fixed format. The CRF adds PII that can only be recognised from token
shape and context, such as local phone numbers, credentials and names. It learns its entity kinds
from a small labelled table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.llm.crf import Crf, Span, train_crf
from jobquarry.llm.pii_patterns import (
    PREFILTER_PATTERN,
    is_plausible,
    find_pattern_spans,
)
from jobquarry.llm.words import slice_batches

SPAN_SCHEMA = "struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>"

_SPAN_TYPE = pa.struct(
    {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
)


def train_tagger(
    labelled_df: DataFrame,
    max_examples: int = 5_000,
    max_chars: int = 2_000,
    epochs: int = 6,
) -> Crf:
    """Train a CRF tagger on ``text`` and ``spans`` (``kind, start, end`` in code points).

    To bound the model size, training uses a deterministic sample of up to ``max_examples`` texts
    of at most ``max_chars`` characters. Null texts are skipped, and null spans are treated as empty.
    """
    eligible_df = labelled_df.select("text", "spans").filter(
        F.length("text") <= max_chars
    )
    examples = eligible_df.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    spans = [
        [Span(s.kind, s.start, s.end) for s in row.spans or [] if s and None not in s]
        for row in examples
    ]
    return train_crf([row.text for row in examples], spans, epochs)


def find_pii(docs: DataFrame, tagger: Crf, redact: bool = False) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each full text, ordered by start offset.

    A span has ``kind, start, end`` (code points, end exclusive) and ``by_pattern``. All pattern
    matches are kept. Tagger spans are added if they overlap no pattern match and pass validation
    for their kind. ``redact`` adds a ``text`` column with each span replaced by a placeholder for
    its kind, such as ``[EMAIL]``.

    Returns one row per input row, even for null or duplicate ids. Null and empty texts have no
    spans and are left unchanged.
    """

    def detect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            spans = _detect_spans(batch["text"], tagger)
            columns = {
                "doc_id": batch["doc_id"],
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            }
            if redact:
                redacted = map(_redact_spans, batch["text"].to_pylist(), spans)
                columns["text"] = pa.array(redacted, pa.string())
            yield pa.record_batch(columns)

    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        detect_batches,
        f"doc_id bigint, spans array<{SPAN_SCHEMA}>" + ", text string" * redact,
    )


def _detect_spans(texts: pa.Array, tagger: Crf) -> list[list[tuple]]:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    predictions_by_row: dict[int, list[Span]] = {
        row: [] for row in candidate_rows.to_pylist()
    }
    for row, span in tagger.tag(texts):
        predictions_by_row.setdefault(row, []).append(span)

    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row, predictions in predictions_by_row.items():
        text = texts[row].as_py()
        pattern_mask = np.zeros(len(text), bool)
        for span in find_pattern_spans(text):
            pattern_mask[span.start : span.end] = True
            spans_by_row[row].append((*span, True))
        for kind, start, end in predictions:
            if not pattern_mask[start:end].any() and is_plausible(
                kind, text[start:end]
            ):
                spans_by_row[row].append((kind, start, end, False))
        spans_by_row[row].sort(key=lambda span: span[1])
    return spans_by_row


def _redact_spans(text: str | None, spans: list[tuple]) -> str | None:
    """Replace spans with placeholders. Overlapping spans are merged and use the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]

"""Token counts match a reference Viterbi search and a third-party unigram tokenizer."""

import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from jobquarry.llm.token_counts import count_tokens
from jobquarry.llm.vocabulary import COST_UNIT, FALLBACK_PENALTY, load_pieces
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_prose


def reference_viterbi(
    text: str | None, pieces: dict[bytes, float]
) -> tuple[int, float]:
    """Run Viterbi over the whole text, without pre-tokenization or a trie."""
    data = f" {text}".encode() if text else b""
    fallback_score = min(pieces.values()) - FALLBACK_PENALTY
    max_piece_len = max(map(len, pieces))
    best = [(0, 0)]
    for end in range(1, len(data) + 1):
        candidates = []
        for start in range(max(0, end - max_piece_len), end):
            score = pieces.get(
                data[start:end], fallback_score if end - start == 1 else None
            )
            if score is not None:
                candidates.append(
                    (best[start][0] + round(-score / COST_UNIT), best[start][1] + 1)
                )
        best.append(min(candidates))
    return best[-1][1], -best[-1][0] * COST_UNIT


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"])
def test_counts_match_reference_viterbi(spark, file):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(1)
    rows = [
        *enumerate(random_prose(rng) for _ in range(30)),
        (30, "def f():\n      x  = 12"),
        *edge_case_rows(),
    ]
    expected = [(doc_id, *reference_viterbi(text, pieces)) for doc_id, text in rows]
    assert_same_rows(count_tokens(documents(spark, rows), pieces), expected)


def test_counts_match_unigram_tokenizer(spark):
    pieces, rng = load_pieces(), random.Random(2)
    vocab = [(piece.decode(), score) for piece, score in pieces.items()]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocab], 0, False))
    rows = list(enumerate(random_prose(rng) for _ in range(30)))
    expected = [(doc_id, len(tokenizer.encode(f" {text}"))) for doc_id, text in rows]
    assert_same_rows(
        count_tokens(documents(spark, rows), pieces).drop("log_prob"), expected
    )


def test_load_pieces_preserves_unigram_scores(spark, tmp_path):
    # Synthetic model, serialized as protobuf entries of piece, score and type.
    scores = {
        "<unk>": 0.0,
        "▁": -2.5,
        "a": -1.5,
        "b": -1.75,
        "ab": -4.25,
        "▁a": -1.125,
        "bb": -2.5,
    }
    entries = (
        struct.pack(
            f"<B{len(piece.encode()) + 1}pBfBB",
            10,
            piece.encode(),
            21,
            score,
            24,
            piece_type,
        )
        for piece, score in scores.items()
        for piece_type in [2 if piece == "<unk>" else 1]
    )
    model_path = tmp_path / "tiny.model"
    model_path.write_bytes(
        b"".join(bytes([10, len(entry)]) + entry for entry in entries)
    )
    pieces = load_pieces(str(model_path))
    model = SentencePieceProcessor(model_file=str(model_path))
    assert pieces[b" a"] == -1.125 and b"<unk>" not in pieces
    rows = list(enumerate(["ab", "abb bab", "b a bbb abab"]))
    expected = [(doc_id, len(model.encode(text))) for doc_id, text in rows]
    assert_same_rows(
        count_tokens(documents(spark, rows), pieces).drop("log_prob"), expected
    )


def test_selects_most_likely_segmentation_with_fewest_tokens_on_ties(spark):
    pieces = {b"a": -1.0, b"b": -1.0, b"c": -1.0, b"ab": -2.0, b"bc": -5.0}
    counts = count_tokens(
        documents(spark, [(1, "ab"), (2, "bc"), (3, "é")]), pieces, False
    )
    assert_same_rows(counts, [(1, 1, -2.0), (2, 2, -2.0), (3, 2, -30.0)])


def test_handles_single_very_long_word(spark):
    counts = count_tokens(documents(spark, [(1, "x" * 300_001)]), {b"xx": -1.0}, False)
    assert_same_rows(counts, [(1, 150_001, -150_011.0)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    counts = count_tokens(documents(spark, rows), {}, leading_space=False)
    assert_same_rows(counts, [(1, 0, 0.0)] * len(rows))

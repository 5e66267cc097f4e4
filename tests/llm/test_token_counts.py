"""Test trie-based token counts against a full-text Viterbi reference and against SentencePiece."""

import math

import pytest
from sentencepiece import SentencePieceProcessor

from patronage.llm import queries
from patronage.llm.pieces import PieceVocabulary
from patronage.llm.pretokens import read_vocabulary
from patronage.llm.token_counts import (
    ForwardTrie,
    UnigramModel,
    count_tokens,
    zipf_log_probabilities,
)
from tests.llm.corpora import to_multiset, documents, edge_case_rows, get_physical_plan
from tests.llm.piece_models import build_unigram_model


def viterbi(text, scores):
    unknown_score = min(scores.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = [
            start for start in range(max(end - 16, 0), end) if text[start:end] in scores
        ]
        candidates = [
            (best[start][0] + scores[text[start:end]], best[start][1] + 1)
            for start in starts
        ]
        candidates.append(
            (best[-1][0] + unknown_score, best[-1][1] + len(text[end - 1].encode()))
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][::-1]


def assert_counts(counts_df, rows, piece_model):
    vocabulary = PieceVocabulary(read_vocabulary(piece_model))
    scores = zipf_log_probabilities(list(vocabulary.ids))
    expected = [
        (doc_id, *viterbi(*vocabulary.normalize([text or ""]), scores))
        for doc_id, text, _ in rows
    ]
    actual, expected = (
        sorted(records, key=lambda row: (str(row[0]), row[2]))
        for records in (counts_df.collect(), expected)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


def test_counts_match_viterbi_on_edge_cases(spark, piece_model):
    counts_df = count_tokens(
        documents(spark, edge_case_rows()), piece_model, scores_are_ranks=True
    )
    assert_counts(counts_df, edge_case_rows(), piece_model)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_counts_match_viterbi_on_sample_documents(
    spark, sample_dir, sample_rows, piece_model
):
    assert_counts(
        queries.unigram_token_counts(spark, sample_dir), sample_rows, piece_model
    )


def test_unigram_counts_match_sentencepiece(spark, sample_rows, piece_model, tmp_path):
    scores = zipf_log_probabilities(
        list(PieceVocabulary(read_vocabulary(piece_model)).ids)
    )
    # Integer scores sum exactly in SentencePiece's float32 arithmetic and produce many ties.
    model = build_unigram_model(
        {piece: round(score) for piece, score in scores.items()}
    )
    (tmp_path / "unigram.model").write_bytes(model)
    processor = SentencePieceProcessor(model_proto=model)
    rows = [*edge_case_rows(), *sample_rows]

    counts_df = count_tokens(
        documents(spark, rows), str(tmp_path / "unigram.model")
    ).select("doc_id", "n_tokens")
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(processor.encode(text or ""))) for doc_id, text, _ in rows
    )


def test_empty_input_returns_no_rows(spark, piece_model):
    assert count_tokens(documents(spark, []), piece_model).collect() == []


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(UnigramModel({"a": -1.0, "b": -1.0, "ab": -3.0, "abb": -2.5}))
    assert [trie.insert(word) for word in ("abb", "ab", "aba", "abb")] == [
        (1, -2.5),
        (2, -2.0),
        (3, -3.0),
        (1, -2.5),
    ]
    assert len(trie.scores) == 1 + len({"a", "ab", "abb", "aba"})


def test_ties_prefer_longer_piece_and_unknown_characters_use_byte_fallback():
    trie = ForwardTrie(UnigramModel({"a": -1.0, "aa": -2.0}))
    assert trie.insert("aa") == (1, -2.0)
    assert trie.insert("a€") == (4, -13.0)


def test_zipf_probabilities_sum_to_one():
    assert list(
        map(math.exp, zipf_log_probabilities(list("abc")).values())
    ) == pytest.approx([6 / 11, 3 / 11, 2 / 11])

"""Test the backtracking encoder against the SentencePiece library and standard BPE merging."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from patronage.errors import InvalidSettingsError, MissingInputError
from patronage.llm import queries
from patronage.llm.piece_encoding import (
    BacktrackingEncoder,
    decode_documents,
    encode_documents,
)
from patronage.llm.pieces import PieceVocabulary
from patronage.llm.pretokens import PretokenCache, tokenizer_path
from tests.builders import make_df
from tests.llm import piece_models
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_document_rows,
    edge_case_rows,
    get_physical_plan,
)

TEXT_FRAGMENTS = [
    "the",
    "ing",
    "tion",
    "a",
    "e",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "=",
    "-",
    "*",
    "é",
    "中",
    "😀",
    "▁",
    "0",
    ";",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def round_trip_with_library(tokenizer, rows):
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_eos=True)) for doc_id, text, _ in rows
    ]
    return [(doc_id, ids, tokenizer.decode(ids)) for doc_id, ids in encoded]


def test_round_trip_matches_sentencepiece_on_edge_cases(
    spark, piece_model, piece_library
):
    encoded_df = encode_documents(
        documents(spark, edge_case_rows()), piece_model, round_trip=True
    )
    assert to_multiset(encoded_df) == to_multiset(
        round_trip_with_library(piece_library, edge_case_rows())
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


@settings(max_examples=3)
@given(st.randoms(use_true_random=True))
def test_round_trip_matches_sentencepiece_on_random_text(
    spark, piece_model, piece_library, rng
):
    fragments = [
        *TEXT_FRAGMENTS * 20,
        *(piece_library.id_to_piece(rng.randrange(32_000)) for _ in range(400)),
    ]
    rows = make_document_rows(
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)
    )
    encoded_df = encode_documents(
        documents(spark, rows).coalesce(1), piece_model, round_trip=True
    )
    assert to_multiset(encoded_df) == to_multiset(
        round_trip_with_library(piece_library, rows)
    )


def test_round_trip_matches_sentencepiece_on_sample_data(
    spark, sample_dir, sample_rows, piece_library
):
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        for doc_id, ids, decoded in round_trip_with_library(piece_library, sample_rows)
    ]
    assert to_multiset(queries.piece_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )


def test_decoding_restores_original_text(spark, piece_model, sample_rows):
    encoded_df = encode_documents(
        documents(spark, sample_rows).coalesce(1), piece_model, add_end=False
    )
    assert to_multiset(decode_documents(encoded_df, piece_model)) == to_multiset(
        row[:2] for row in sample_rows
    )


def test_decoding_skips_nulls(spark, piece_model, piece_library):
    (token_id,) = piece_library.encode("word")
    encoded_df = make_df(
        spark,
        [(1, None), (2, []), (None, [None, token_id])],
        "doc_id long, token_ids array<int>",
    )
    assert to_multiset(decode_documents(encoded_df, piece_model)) == to_multiset(
        [(1, ""), (2, ""), (None, "word")]
    )


def test_handles_empty_input(spark, piece_model):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), piece_model), piece_model
        ).collect()
        == []
    )


@settings(max_examples=300)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5),
        st.integers(-4, 0).map(float),
        max_size=14,
    ),
    st.text("ab", max_size=40),
)
def test_backtracking_matches_bpe_for_any_vocabulary_including_ties(scores, text):
    encoder = BacktrackingEncoder({"ab": -2.0} | scores)
    assert encoder.split(text) == encoder.merge(text)


def test_backtracks_when_longest_match_conflicts_with_bpe():
    encoder = BacktrackingEncoder({"ab": -2.0, "abc": -3.0, "cd": -1.0})
    assert encoder.split("abc") == ["abc"]
    assert encoder.split("abcd") == ["ab", "cd"]


def test_only_spaces_merge_with_following_whitespace(piece_model):
    assert PieceVocabulary(Path(piece_model).read_bytes()).glue() == " "


def test_cache_computes_each_pretoken_once_and_eviction_preserves_results():
    computed = []

    def encode_lengths(pretokens):
        computed.extend(pretokens)
        return [np.int32(len(pretoken)).tobytes() for pretoken in pretokens]

    texts = ["a  bb bb\nc ", "", " bb"]
    for max_bytes, n_computed in ((10_000, 5), (0, 10)):
        computed.clear()
        cache = PretokenCache(encode_lengths, np.int32, " ", max_bytes)
        for _ in range(2):
            assert [values.tolist() for values in cache(texts)] == [
                [1, 4, 3, 2, 1],
                [],
                [3],
            ]
        assert len(computed) == n_computed
    assert [values.tolist() for values in cache(["", ""])] == [[], []]


@pytest.mark.parametrize("max_bytes", [300, 10**6])
def test_cache_stays_correct_and_within_size_limit_across_batches(max_bytes):
    cache = PretokenCache(
        lambda pretokens: map(str.encode, pretokens), np.uint8, " ", max_bytes
    )
    rng = np.random.default_rng(0)
    for n_words in rng.integers(0, 40, 600):
        texts = [
            "",
            " ".join(f"wörd{number}" for number in rng.integers(0, 3_000, n_words)),
            "x" * 10 * n_words,
        ]
        assert [values.tobytes().decode() for values in cache(texts)] == texts
        assert cache.n_bytes <= max_bytes


@pytest.mark.parametrize("kind", ["unigram", "user-defined symbol"])
def test_rejects_models_incompatible_with_bpe_merging(
    spark, piece_model, tmp_path, kind
):
    model = Path(piece_model).read_bytes()
    if kind == "unigram":
        model = piece_models.build_unigram_model(
            dict.fromkeys(PieceVocabulary(model).ids, -1.0)
        )
    else:
        model += piece_models.serialize_piece("<sep>", piece_models.USER_DEFINED)
    (tmp_path / "other.model").write_bytes(model)
    with pytest.raises(PythonException, match="must be of merge type"):
        encode_documents(
            documents(spark, make_document_rows(["a<sep>b"])),
            str(tmp_path / "other.model"),
        ).collect()


def test_missing_tokenizer_error_names_file_or_env_var(spark, tmp_path, monkeypatch):
    with pytest.raises(MissingInputError, match="absent.model"):
        encode_documents(documents(spark, []), str(tmp_path / "absent.model"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InvalidSettingsError, match="TOKENIZER_DIR"):
        tokenizer_path("any.model")

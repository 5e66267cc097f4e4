"""Test token file contents against the tokenizers library and verify their Parquet layout."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import AddedToken, Tokenizer

from patronage.errors import InvalidSettingsError, MissingInputError
from patronage.llm import queries
from patronage.llm.pretokens import tokenizer_path
from patronage.llm.token_files import ShardLayout, TokenFiles, write_token_files
from tests.llm.corpora import to_multiset, documents, edge_case_rows

EOS_TOKEN_ID = 2
ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encode(tokenizer):
    hf_tokenizer = Tokenizer.from_file(tokenizer)
    return lambda text: [
        *hf_tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def written(many_partitions, sample_rows, tokenizer, tmp_path_factory):
    docs = documents(many_partitions, [*edge_case_rows(), *sample_rows[::-1]])
    return write_token_files(
        docs, str(tmp_path_factory.mktemp("tokens")), tokenizer, EOS_TOKEN_ID
    )


def test_edge_case_rows_form_contiguous_stream_ordered_by_doc_id(
    written, sample_rows, encode
):
    stored_rows = sorted(written.documents().collect(), key=lambda row: row.start)
    expected = [
        (doc_id, encode(text)) for doc_id, text, _ in [*edge_case_rows(), *sample_rows]
    ]
    doc_ids = [row.doc_id for row in stored_rows]

    assert to_multiset(
        (row.doc_id, row.token_ids) for row in stored_rows
    ) == to_multiset(expected)
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.token_ids) for row in stored_rows)
    )
    assert written.manifest().count() > 3


@pytest.mark.parametrize(
    ("start", "stop"),
    [(0, 1), (700, 90_000), (5, 5), (100_000, 10**12), (10**12, 10**13)],
)
def test_token_range_matches_stream_slice(written, start, stop):
    def collect_tokens(df):
        return [
            token
            for row in sorted(df.collect(), key=lambda row: row.start)
            for token in row.token_ids
        ]

    assert (
        collect_tokens(written.token_range(start, stop))
        == collect_tokens(written.documents())[start:stop]
    )


def test_metadata_lookup_pushes_down_filter_and_prunes_token_column(written, capsys):
    written.documents().filter("doc_id = 7").select("start").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan
    assert "token_ids" not in plan


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_layout_sets_encoding_row_groups_and_page_indexes(
    spark, sample_rows, tokenizer, encode, tmp_path, encoding
):
    layout = ShardLayout(encoding, row_group_bytes=200_000, page_bytes=100_000)
    token_files = write_token_files(
        documents(spark, sample_rows), str(tmp_path), tokenizer, EOS_TOKEN_ID, layout
    )
    (footer,) = map(pq.read_metadata, Path(tmp_path, "shards").glob("*.parquet"))
    id_column, *_, token_column = map(
        footer.row_group(0).column, range(footer.num_columns)
    )

    assert footer.num_row_groups > 1
    assert ENCODINGS[encoding] in token_column.encodings
    assert id_column.has_column_index and token_column.has_offset_index
    assert to_multiset(
        token_files.documents().select("doc_id", "token_ids")
    ) == to_multiset((row[0], encode(row[1])) for row in sample_rows)


def test_index_matches_reference_on_sample_documents(
    spark, sample_dir, sample_rows, encode
):
    expected, start = [], 0
    for doc_id, text, _ in sorted(sample_rows):
        token_ids = encode(text)
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert to_multiset(queries.token_file_index(spark, sample_dir)) == to_multiset(
        expected
    )


def test_empty_input_writes_empty_files_that_cannot_be_overwritten(
    spark, tokenizer, tmp_path
):
    with pytest.raises(MissingInputError):
        TokenFiles(spark, str(tmp_path)).documents()
    token_files = write_token_files(
        documents(spark, []), str(tmp_path), tokenizer, EOS_TOKEN_ID
    )
    assert (
        token_files.documents().collect()
        == token_files.token_range(0, 9).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer, EOS_TOKEN_ID)


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(InvalidSettingsError, match="byte-level"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            tokenizer_path("word_bpe_49k.json"),
            EOS_TOKEN_ID,
        )


def with_added_token(tokenizer, added_token, output_dir):
    hf_tokenizer = Tokenizer.from_file(tokenizer)
    hf_tokenizer.add_tokens([added_token])
    hf_tokenizer.save(path := str(output_dir / "tokenizer.json"))
    return hf_tokenizer, path


@pytest.mark.parametrize(
    "added",
    [AddedToken("<mask>", lstrip=True), AddedToken("<mask>", rstrip=True), "new york"],
)
def test_rejects_added_token_spanning_whitespace(spark, tokenizer, tmp_path, added):
    _, path = with_added_token(tokenizer, added, tmp_path)
    with pytest.raises(InvalidSettingsError, match="white space"):
        write_token_files(documents(spark, []), str(tmp_path), path, EOS_TOKEN_ID)


def test_supported_added_token_matches_reference_encoding(spark, tokenizer, tmp_path):
    hf_tokenizer, path = with_added_token(tokenizer, "<mäsk>", tmp_path)
    text = "one <mäsk> two  three<mäsk>x\n<mäsk> two one"
    token_files = write_token_files(
        documents(spark, [(1, text, "web")]), str(tmp_path), path, EOS_TOKEN_ID
    )
    assert token_files.documents().first().token_ids == [
        *hf_tokenizer.encode(text, add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
